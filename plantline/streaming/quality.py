"""Daily defects maintained while quality inspections arrive as a stream.

Inspections of each micro-batch that pass the row rules are joined to the clean
runs with their work orders, which is also the run check, and summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators import gold, lineage, silver
from plantline.sources.lake import Lake
from plantline.streaming.batches import start_batch_sums

SUMS = "stream_quality_sums"
SUMS_SCHEMA = "InspectionDate date, PlantID bigint, ProductID bigint, DefectType string, defects bigint"


def start_quality_stream(
    lake: Lake, inspections_stream: DataFrame, run_lineage: DataFrame, checkpoint: str, available_now: bool = True
):
    """Start the streaming query; ``run_lineage`` holds the clean runs with their plants and products."""
    runs = run_lineage.select("ProductionRunID", "PlantID", "ProductID")

    def daily_sums(inspections: DataFrame) -> DataFrame:
        return (
            silver.inspections_passing_row_rules(inspections)
            .join(runs, "ProductionRunID")
            .groupBy("InspectionDate", "PlantID", "ProductID", "DefectType")
            .agg(F.sum("DefectCount").alias("defects"))
        )

    return start_batch_sums(lake, inspections_stream, daily_sums, SUMS, checkpoint, available_now)


def current_quality(lake: Lake, plants: DataFrame, products: DataFrame) -> DataFrame:
    """The daily defect table over all batches so far, labelled like gold."""
    return gold.gold_quality_daily(lake.read_or_empty(SUMS, SUMS_SCHEMA), plants, products)


def stream_quality_daily(
    lake: Lake,
    inspections_stream: DataFrame,
    runs: DataFrame,
    workorders: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    checkpoint: str,
) -> DataFrame:
    """Run the stream over everything available, then return the maintained table.

    The clean runs are found and joined to their work orders once and stored,
    so each micro-batch joins one stored table.
    """
    clean_orders = silver.validate_workorders(workorders).clean()
    clean = lineage.run_work_order_lineage(silver.runs_passing_row_rules(runs), clean_orders)
    stored = lake.overwrite(clean.select("ProductionRunID", "PlantID", "ProductID"), "stream_run_lineage")
    start_quality_stream(lake, inspections_stream, stored, checkpoint).awaitTermination()
    return current_quality(lake, plants, products)
