"""Row-level lineage from inspections through runs to work orders.

``runs`` may be the clean silver runs or any runs that pass the row rules:
the inner join with clean work orders is itself the work-order check, so
both give the same pairs. Likewise for inspections and clean runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_LINEAGE_COLUMNS = [
    "ProductionRunID",
    "WorkOrderID",
    "PlantID",
    "ProductID",
    "RunDate",
    "ActualQuantity",
    "ScrapQuantity",
]

INSPECTION_LINEAGE_COLUMNS = [
    "InspectionID",
    "ProductionRunID",
    "WorkOrderID",
    "PlantID",
    "ProductID",
    "InspectionDate",
    "RunDate",
    "DefectType",
    "DefectCount",
]


def run_work_order_lineage(runs: DataFrame, workorders: DataFrame) -> DataFrame:
    """One row per pair of a run row and a clean work-order row with equal id.

    A work order repeated in the clean table pairs each time. Adaptive skew
    splitting divides the runs of a very busy work order among tasks.
    """
    orders = workorders.select("WorkOrderID", "PlantID", "ProductID")
    return runs.join(orders, "WorkOrderID", "inner").select(*RUN_LINEAGE_COLUMNS)


def inspection_lineage(inspections: DataFrame, runs: DataFrame, workorders: DataFrame) -> DataFrame:
    """One row per triple of inspection, run and work order rows with matching ids.

    Inspections meet the run lineage on the run id, which no run dominates.
    """
    insp = inspections.select(
        "InspectionID", "ProductionRunID", "InspectionDate", "DefectType", "DefectCount"
    )
    runs_with_orders = run_work_order_lineage(runs, workorders).select(
        "ProductionRunID", "WorkOrderID", "PlantID", "ProductID", "RunDate"
    )
    return insp.join(runs_with_orders, "ProductionRunID", "inner").select(*INSPECTION_LINEAGE_COLUMNS)


def daily_work_order_output(runs: DataFrame, workorders: DataFrame) -> DataFrame:
    """Run totals per work-order row and run date.

    Runs are summed per (WorkOrderID, RunDate) before meeting the work
    orders, so a work order with a huge number of runs arrives at the join as
    one row per day. Grouping this frame by any of its keys gives the same
    sums as grouping :func:`run_work_order_lineage`.
    Columns: WorkOrderID, PlantID, ProductID, RunDate, actual, scrap, runs.
    """
    totals = runs.groupBy("WorkOrderID", "RunDate").agg(
        F.sum("ActualQuantity").alias("actual"),
        F.sum("ScrapQuantity").alias("scrap"),
        F.count(F.lit(1)).alias("runs"),
    )
    orders = workorders.select("WorkOrderID", "PlantID", "ProductID")
    return totals.join(orders, "WorkOrderID", "inner").select(
        "WorkOrderID", "PlantID", "ProductID", "RunDate", "actual", "scrap", "runs"
    )


def daily_work_order_defects(inspections: DataFrame, runs: DataFrame, workorders: DataFrame) -> DataFrame:
    """Defect totals per work-order row, inspection date and defect type.

    Inspections meet their runs first (run ids are nearly unique, so this
    join is even), are summed per work order, and only then meet the work
    orders. Grouping this frame gives the same sums as grouping
    :func:`inspection_lineage`.
    Columns: WorkOrderID, PlantID, ProductID, InspectionDate, DefectType, defects.
    """
    insp = inspections.select("ProductionRunID", "InspectionDate", "DefectType", "DefectCount")
    run_keys = runs.select("ProductionRunID", "WorkOrderID")
    per_order = (
        insp.join(run_keys, "ProductionRunID", "inner")
        .groupBy("WorkOrderID", "InspectionDate", "DefectType")
        .agg(F.sum("DefectCount").alias("defects"))
    )
    orders = workorders.select("WorkOrderID", "PlantID", "ProductID")
    return per_order.join(orders, "WorkOrderID", "inner").select(
        "WorkOrderID", "PlantID", "ProductID", "InspectionDate", "DefectType", "defects"
    )
