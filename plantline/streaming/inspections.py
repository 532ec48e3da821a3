"""Quality inspections matched to production runs while both arrive as streams.

An inspection may come before its run, so it waits instead of being rejected.
Each run id is first seen in exactly one micro-batch. That batch releases what
waited for it, so the store of waiting inspections is only ever added to and no
batch rewrites another one's rows. A replayed batch reads what earlier batches
stored and replaces its own rows: a restart from the checkpoint writes no
inspection twice and loses none that waits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline import schemas as S
from plantline.functions.frames import union_all
from plantline.operators import silver
from plantline.sources.lake import Lake

MATCHED, UNMATCHED, WAITING = "matched", "unmatched", "waiting"
SINKS = {status: f"stream_inspections_{status}" for status in (MATCHED, UNMATCHED, WAITING)}
#: Inspections whose run had not come when the streams ended.
RUN_NEVER_CAME = "stream_inspections_without_run"
RUNS = "stream_inspected_runs"

INSPECTION = S.SOURCE_SCHEMAS[S.QUALITYINSPECTIONS].fieldNames()
RUN_COLUMNS = ["WorkOrderID", "RunDate"]
OUTPUT = [*INSPECTION, "status", *RUN_COLUMNS]
BATCH = T.StructField("batch_id", T.LongType())
RUNS_SCHEMA = T.StructType([S.SOURCE_SCHEMAS[S.PRODUCTIONRUNS][name] for name in ("ProductionRunID", *RUN_COLUMNS)] + [BATCH])
SINK_SCHEMA = T.StructType(
    S.SOURCE_SCHEMAS[S.QUALITYINSPECTIONS].fields
    + [T.StructField("status", T.StringType())]
    + [S.SOURCE_SCHEMAS[S.PRODUCTIONRUNS][name] for name in RUN_COLUMNS]
    + [BATCH]
)


def match_to_runs(inspections: DataFrame, runs: DataFrame, wait_days: int) -> DataFrame:
    """Inspections with their ``status`` and, if matched, the run's work order and date.

    ``runs`` has one row per id. An inspection whose run isn't there waits,
    unless its run id or date is NULL, which no run can mend.
    """
    found = runs.select(F.col("ProductionRunID").alias("run_id"), *[F.col(name).alias(f"run_{name}") for name in RUN_COLUMNS])
    joined = inspections.select(*INSPECTION).join(found, F.col("ProductionRunID") == F.col("run_id"), "left")
    in_time = F.coalesce(F.col("run_RunDate") <= F.date_add("InspectionDate", wait_days), F.lit(False))
    hopeless = F.col("ProductionRunID").isNull() | F.col("InspectionDate").isNull()
    status = F.when(in_time, MATCHED).when(F.col("run_id").isNotNull() | hopeless, UNMATCHED).otherwise(WAITING)
    return joined.select(*INSPECTION, status.alias("status"), *[F.when(in_time, F.col(f"run_{name}")).alias(name) for name in RUN_COLUMNS])


def start_matching(
    lake: Lake,
    inspections_stream: DataFrame,
    runs_stream: DataFrame,
    clean_workorders: DataFrame,
    checkpoint: str,
    wait_days: int = 7,
    available_now: bool = True,
):
    """Start the streaming query; ``clean_workorders`` decides which runs count.

    Rows that repeat a run are taken to be equal, so the first one stands for all.
    """

    def tagged(stream: DataFrame, kind: str) -> DataFrame:
        return stream.select(*[F.struct("*").alias(k) if k == kind else F.lit(None).cast(S.SOURCE_SCHEMAS[k]).alias(k) for k in (S.QUALITYINSPECTIONS, S.PRODUCTIONRUNS)])

    def arrived(batch: DataFrame, kind: str) -> DataFrame:
        return batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")

    def match(batch: DataFrame, batch_id: int) -> None:
        this_batch = F.lit(batch_id).cast("bigint").alias("batch_id")
        earlier = F.col("batch_id") < batch_id
        runs = silver.clean_runs_from(arrived(batch, S.PRODUCTIONRUNS), clean_workorders).where("ProductionRunID is not null")
        known = lake.read_or_empty(RUNS, RUNS_SCHEMA).where(earlier)
        first_seen = runs.dropDuplicates(["ProductionRunID"]).join(known, "ProductionRunID", "left_anti")
        first_seen = first_seen.select("ProductionRunID", *RUN_COLUMNS, this_batch).persist(StorageLevel.MEMORY_AND_DISK)
        lake.replace_partitions(first_seen, RUNS, ["batch_id"])
        waiting = lake.read_or_empty(SINKS[WAITING], SINK_SCHEMA).where(earlier)
        released = match_to_runs(waiting, first_seen, wait_days).where(F.col("status") != WAITING)
        new = silver.inspections_passing_row_rules(arrived(batch, S.QUALITYINSPECTIONS))
        settled = match_to_runs(new, known.unionByName(first_seen), wait_days).unionByName(released)
        settled = settled.select("*", this_batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for status, table in SINKS.items():
                lake.replace_partitions(settled.where(F.col("status") == status), table, ["batch_id"])
        finally:
            settled.unpersist()
            first_seen.unpersist()

    both = tagged(inspections_stream, S.QUALITYINSPECTIONS).unionByName(tagged(runs_stream, S.PRODUCTIONRUNS))
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(match)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def end_matching(lake: Lake) -> DataFrame:
    """Stores inspections that still wait as unmatched, once both streams have ended; returns all inspections.

    If the streams go on later, waiting inspections are matched as before, and
    the next call replaces what this one stored.
    """
    waiting = lake.read_or_empty(SINKS[WAITING], SINK_SCHEMA)
    left = waiting.join(lake.read_or_empty(RUNS, RUNS_SCHEMA), "ProductionRunID", "left_anti")
    ended = lake.overwrite(left.withColumn("status", F.lit(UNMATCHED)).select(*OUTPUT), RUN_NEVER_CAME)
    return union_all([lake.read_or_empty(SINKS[status], SINK_SCHEMA).select(*OUTPUT) for status in (MATCHED, UNMATCHED)] + [ended])


def stream_inspection_matching(
    lake: Lake,
    inspections_stream: DataFrame,
    runs_stream: DataFrame,
    workorders: DataFrame,
    checkpoint: str,
    wait_days: int = 7,
) -> DataFrame:
    """Match everything available in both streams, then settle what still waits."""
    clean = silver.validate_workorders(workorders).clean().select("WorkOrderID")
    stored = lake.overwrite(clean, "stream_clean_workorders")
    start_matching(lake, inspections_stream, runs_stream, stored, checkpoint, wait_days).awaitTermination()
    return end_matching(lake)
