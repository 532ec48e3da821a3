"""Running totals of a stream, kept as one set of sums per micro-batch.

No state is carried between batches: each batch is summed on its own and stored
under its batch id, and a table's current totals are the sums over all stored
batches. A replayed batch replaces its own sums, so a restart from the
checkpoint counts no row twice and misses none. Late-dated rows add to old
dates; nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.sources.lake import Lake


def start_batch_sums(
    lake: Lake,
    arrivals: DataFrame,
    sums: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Store ``sums`` of every micro-batch in ``table``; returns the running ``StreamingQuery``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(sums(batch).withColumn("batch_id", F.lit(batch_id)), table, ["batch_id"])

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
