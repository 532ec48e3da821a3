"""Planned work against what was produced: when orders were finished, and how loaded plants are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_orders(clean_workorders: DataFrame) -> DataFrame:
    """Each work order once; repeated rows of an id are copies."""
    plan = F.struct("PlantID", "PlannedQuantity", "PlannedStartDate", "PlannedEndDate")
    return clean_workorders.groupBy("WorkOrderID").agg(F.min(plan).alias("plan")).select("WorkOrderID", "plan.*")


def work_order_completion(clean_workorders: DataFrame, runs_passing: DataFrame) -> DataFrame:
    """For each work order, the first day by which its good output reached the planned quantity.

    Runs are summed per work order and day before the running total is taken,
    so a work order with a third of all runs is one row a day there. A sum that
    falls again later doesn't undo a completion. Runs without a date are left out.
    """
    daily = (
        runs_passing.where("RunDate is not null and WorkOrderID is not null")
        .groupBy("WorkOrderID", "RunDate")
        .agg(F.sum(F.col("ActualQuantity").cast("bigint") - F.col("ScrapQuantity")).alias("good"))
    )
    through = Window.partitionBy("WorkOrderID").orderBy("RunDate")
    reached = daily.select(F.col("WorkOrderID").alias("order"), "RunDate", F.sum("good").over(through).alias("good_so_far"))
    orders = distinct_orders(clean_workorders)
    enough = (F.col("WorkOrderID") == F.col("order")) & (F.col("good_so_far") >= F.col("PlannedQuantity"))
    completed = orders.join(reached, enough, "left").groupBy("WorkOrderID").agg(
        F.any_value("PlannedQuantity").alias("planned_qty"),
        F.any_value("PlannedEndDate").alias("planned_end"),
        F.min("RunDate").alias("completed_on"),
    )
    return completed.withColumn("days_late", F.date_diff("completed_on", "planned_end"))


def planned_load_daily(clean_workorders: DataFrame) -> DataFrame:
    """Open work orders and their planned units per plant and day, both ends of the plan included.

    Each order adds its quantity on its first day and takes it away after its
    last. Running totals over these events give the load, so the work depends on
    orders and calendar days, not on how long orders stay open.
    """
    orders = distinct_orders(clean_workorders)
    event = lambda day, sign: F.struct(
        day.alias("date"), F.lit(sign).alias("orders"), (sign * F.col("PlannedQuantity").cast("bigint")).alias("qty")
    )
    events = orders.select(
        "PlantID",
        F.inline(F.array(event(F.col("PlannedStartDate"), 1), event(F.date_add("PlannedEndDate", 1), -1))),
    )
    daily = events.groupBy("PlantID", "date").agg(F.sum("orders").alias("orders"), F.sum("qty").alias("qty"))
    by_day = Window.partitionBy("PlantID").orderBy("date")
    load = daily.select(
        "PlantID",
        F.col("date").alias("since"),
        F.lead("date").over(by_day).alias("until"),
        F.sum("orders").over(by_day).alias("open_orders"),
        F.sum("qty").over(by_day).alias("open_qty"),
    )
    return load.where("open_orders > 0").select(
        "PlantID", F.explode(F.sequence("since", F.date_sub("until", 1))).alias("date"), "open_orders", "open_qty"
    )
