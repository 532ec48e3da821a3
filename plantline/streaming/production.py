"""Daily production maintained while production runs arrive as a stream.

The runs of each micro-batch that pass the row rules are summed per work order
and day before they meet the clean work orders, so a busy work order reaches
the join as one row per day. The join is also the work-order check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators import gold, lineage, silver
from plantline.sources.lake import Lake
from plantline.streaming.batches import start_batch_sums

SUMS = "stream_production_sums"
SUMS_SCHEMA = "RunDate date, PlantID bigint, ProductID bigint, actual bigint, scrap bigint"


def start_production_stream(
    lake: Lake, runs_stream: DataFrame, clean_workorders: DataFrame, checkpoint: str, available_now: bool = True
):
    """Start the streaming query; returns the running ``StreamingQuery``."""

    def daily_sums(runs: DataFrame) -> DataFrame:
        output = lineage.daily_work_order_output(silver.runs_passing_row_rules(runs), clean_workorders)
        return output.groupBy("RunDate", "PlantID", "ProductID").agg(
            F.sum("actual").alias("actual"), F.sum("scrap").alias("scrap")
        )

    return start_batch_sums(lake, runs_stream, daily_sums, SUMS, checkpoint, available_now)


def current_production(lake: Lake, plants: DataFrame, products: DataFrame) -> DataFrame:
    """The daily production table over all batches so far, labelled like gold."""
    return gold.gold_production_daily(lake.read_or_empty(SUMS, SUMS_SCHEMA), plants, products)


def stream_production_daily(
    lake: Lake,
    runs_stream: DataFrame,
    workorders: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    checkpoint: str,
) -> DataFrame:
    """Run the stream over everything available, then return the maintained table.

    Clean work orders are validated once and stored, so each micro-batch
    joins a stored table instead of re-validating the work orders.
    """
    clean = lake.overwrite(silver.validate_workorders(workorders).clean(), "stream_clean_workorders")
    start_production_stream(lake, runs_stream, clean, checkpoint).awaitTermination()
    return current_production(lake, plants, products)
