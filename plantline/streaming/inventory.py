"""Inventory counts validated as they arrive, routed to clean, quarantine and undecided sinks.

The stream is joined to the fixed plant and product keys (stream-static left
joins) and annotated by rules 10-12. Each micro-batch writes its rows into
three tables partitioned by batch id; a replayed batch replaces its own
partitions, so a restart from the checkpoint writes no row twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline import schemas as S
from plantline.operators import silver
from plantline.operators.validate import CLEAN, QUARANTINED, UNDECIDED
from plantline.sources.lake import Lake

SINKS = {CLEAN: "stream_inventory_clean", QUARANTINED: "stream_inventory_quarantine", UNDECIDED: "stream_inventory_undecided"}
OUTPUT = S.SOURCE_SCHEMAS[S.INVENTORY].fieldNames() + ["status", "dq_reason"]
SINK_SCHEMA = T.StructType(
    S.SOURCE_SCHEMAS[S.INVENTORY].fields
    + [
        T.StructField(S.INGESTION_TS, T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("dq_reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_inventory_stream(
    lake: Lake,
    inventory_stream: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    checkpoint: str,
    run_ts: str | datetime,
    available_now: bool = True,
):
    routed = silver.validate_inventory(
        silver.stamp_ingestion(inventory_stream, run_ts), plants, products
    ).routed()

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for status, table in SINKS.items():
                lake.replace_partitions(batch.where(F.col("status") == status), table, ["batch_id"])
        finally:
            batch.unpersist()

    writer = routed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def routed_inventory(lake: Lake) -> DataFrame:
    """Every routed count so far: the five source columns, status and reason."""
    parts = [lake.read_or_empty(t, SINK_SCHEMA).select(*OUTPUT) for t in SINKS.values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stream_inventory_validation(
    lake: Lake,
    inventory_stream: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    checkpoint: str,
    run_ts: str | datetime,
) -> DataFrame:
    query = start_inventory_stream(lake, inventory_stream, plants, products, checkpoint, run_ts)
    query.awaitTermination()
    return routed_inventory(lake)
