"""Production reports built on the daily work-order output.

Most reports take :func:`plantline.operators.lineage.daily_work_order_output`
(run totals per work-order row and day): it has the sums of the run lineage
at a fraction of its size and without the skew of a very busy work order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.calendar import month_start, weekday_num
from plantline.functions.measures import scrap_rate


def plant_performance(daily_output: DataFrame) -> DataFrame:
    """Monthly runs, actual and scrap per plant, scrap rate as a ratio of sums."""
    out = (
        daily_output.where(F.col("RunDate").isNotNull())
        .groupBy("PlantID", month_start("RunDate").alias("month"))
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("actual").alias("total_actual_qty"),
            F.sum("scrap").alias("total_scrap_qty"),
        )
    )
    return out.select(
        "PlantID",
        "month",
        "runs",
        "total_actual_qty",
        "total_scrap_qty",
        scrap_rate("total_scrap_qty", "total_actual_qty").alias("scrap_rate"),
    )


def plant_output_month_change(performance: DataFrame) -> DataFrame:
    """Monthly actual output and its change from the calendar month before.

    The previous month is found by a join on the shifted month, so a gap of a
    month gives NULL instead of bridging to an older month.
    """
    cur = performance.where(F.col("PlantID").isNotNull()).select("PlantID", "month", "total_actual_qty")
    prev = cur.select(
        "PlantID",
        F.add_months("month", 1).alias("month"),
        F.col("total_actual_qty").alias("prev_actual_qty"),
    )
    return cur.join(prev, ["PlantID", "month"], "left").select(
        "PlantID",
        "month",
        "total_actual_qty",
        "prev_actual_qty",
        (F.col("total_actual_qty") - F.col("prev_actual_qty")).alias("change_qty"),
    )


def plant_daily_output(daily_output: DataFrame) -> DataFrame:
    """Actual and scrap per plant and run date, NULL plants and dates left out."""
    return (
        daily_output.where(F.col("PlantID").isNotNull() & F.col("RunDate").isNotNull())
        .groupBy("PlantID", F.col("RunDate").alias("date"))
        .agg(F.sum("actual").alias("actual"), F.sum("scrap").alias("scrap"))
    )


def rolling_7day_production(daily_output: DataFrame) -> DataFrame:
    """Per plant and production day, totals over the seven calendar days ending that day.

    The window runs over one row per plant and day, so its partitions are
    bounded by the number of days, not by the number of runs.
    """
    daily = plant_daily_output(daily_output).withColumn("_day", F.unix_date("date"))
    week = Window.partitionBy("PlantID").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "PlantID",
        "date",
        F.sum("actual").over(week).alias("actual_7d"),
        F.sum("scrap").over(week).alias("scrap_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_with_output_7d"),
    )


def production_by_weekday(daily_output: DataFrame) -> DataFrame:
    """Average daily actual output per plant and day of the week (1 = Sunday)."""
    daily = plant_daily_output(daily_output)
    out = daily.groupBy("PlantID", weekday_num("date").alias("weekday_num")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("actual").alias("total_actual_qty")
    )
    return out.select(
        "PlantID",
        "weekday_num",
        "days",
        "total_actual_qty",
        (F.col("total_actual_qty") / F.col("days")).alias("avg_daily_actual"),
    )


def top_scrap_products(daily_output: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most scrap; ties by ProductID."""
    per_product = (
        daily_output.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.sum("scrap").alias("total_scrap_qty"), F.sum("actual").alias("total_actual_qty"))
    )
    top = per_product.orderBy(F.col("total_scrap_qty").desc(), F.col("ProductID").asc()).limit(n)
    rank = Window.orderBy(F.col("total_scrap_qty").desc(), F.col("ProductID").asc())
    return top.select(
        F.row_number().over(rank).alias("rank"),
        "ProductID",
        "total_scrap_qty",
        "total_actual_qty",
        scrap_rate("total_scrap_qty", "total_actual_qty").alias("scrap_rate"),
    )


def category_production_rollup(daily_output: DataFrame, products: DataFrame) -> DataFrame:
    """Totals per category and month, per category, and overall.

    Output is summed per product and month first; only that small frame meets
    the product labels and the roll-up.
    """
    per_product = (
        daily_output.where(F.col("RunDate").isNotNull())
        .groupBy("ProductID", month_start("RunDate").alias("month"))
        .agg(F.sum("actual").alias("actual"), F.sum("scrap").alias("scrap"))
    )
    labelled = per_product.join(products.select("ProductID", "Category"), "ProductID", "left")
    totals = [F.sum("actual").alias("total_actual_qty"), F.sum("scrap").alias("total_scrap_qty")]
    rolled = labelled.rollup("Category", "month").agg(*totals, F.grouping_id().alias("_level"))
    level = F.when(F.col("_level") == 0, "category_month").otherwise("category")
    columns = ["Category", "month", "total_actual_qty", "total_scrap_qty"]
    parts = rolled.where(F.col("_level") < 3).select(level.alias("level"), *columns)
    # A roll-up of no rows has no total; an aggregate without keys has one.
    total = labelled.agg(*totals).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("Category"),
        F.lit(None).cast("date").alias("month"),
        *columns[2:],
    )
    return parts.unionByName(total)


def work_order_fulfilment(clean_workorders: DataFrame, clean_runs: DataFrame) -> DataFrame:
    """Planned versus produced good quantity for each clean work order."""
    orders = clean_workorders.select("WorkOrderID", F.col("PlannedQuantity").alias("planned_qty")).distinct()
    totals = clean_runs.groupBy("WorkOrderID").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("ActualQuantity").alias("actual_qty"),
        F.sum("ScrapQuantity").alias("scrap_qty"),
    )
    joined = orders.join(totals, "WorkOrderID", "left")
    runs = F.coalesce(F.col("runs"), F.lit(0)).cast("bigint")
    actual = F.coalesce(F.col("actual_qty"), F.lit(0)).cast("bigint")
    scrap = F.coalesce(F.col("scrap_qty"), F.lit(0)).cast("bigint")
    return joined.select(
        "WorkOrderID",
        "planned_qty",
        runs.alias("runs"),
        actual.alias("actual_qty"),
        scrap.alias("scrap_qty"),
        (actual - scrap).alias("good_qty"),
        F.try_divide((actual - scrap).cast("double"), F.col("planned_qty").cast("double")).alias(
            "fulfilment"
        ),
    )


def runs_outside_plan_window(clean_runs: DataFrame, clean_workorders: DataFrame) -> DataFrame:
    """Clean runs dated before their work order's start or after its end."""
    runs = clean_runs.where(F.col("RunDate").isNotNull()).select("ProductionRunID", "WorkOrderID", "RunDate")
    orders = clean_workorders.select("WorkOrderID", "PlannedStartDate", "PlannedEndDate").distinct()
    run_date, start, end = F.col("RunDate"), F.col("PlannedStartDate"), F.col("PlannedEndDate")
    days = F.when(run_date < start, F.datediff(start, run_date)).otherwise(F.datediff(run_date, end))
    return (
        runs.join(orders, "WorkOrderID", "inner")
        .where((run_date < start) | (run_date > end))
        .select(
            "ProductionRunID",
            "WorkOrderID",
            "RunDate",
            "PlannedStartDate",
            "PlannedEndDate",
            days.cast("int").alias("days_outside"),
        )
        .distinct()
    )


def approx_scrap_rate_quantiles(daily_output: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each plant's daily scrap rate.

    ``percentile_approx`` keeps a bounded summary per plant; its rank error
    is at most ``days / accuracy``.
    """
    daily = plant_daily_output(daily_output).select(
        "PlantID", scrap_rate("scrap", "actual").alias("rate")
    )
    q = F.percentile_approx("rate", [0.5, 0.9], accuracy)
    out = daily.groupBy("PlantID").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return out.select("PlantID", "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_active_work_orders(daily_output: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct work orders with clean output per plant and month.

    One HyperLogLog sketch of 2 ** ``log_size`` cells per group; it starts as a
    plain list of values, so small groups are counted exactly.
    """
    return (
        daily_output.where(F.col("RunDate").isNotNull())
        .groupBy("PlantID", month_start("RunDate").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("WorkOrderID", log_size)).alias("active_work_orders"))
    )


def plant_daily_scorecard(daily_output: DataFrame, daily_defects: DataFrame, clean_inventory: DataFrame) -> DataFrame:
    """Output, scrap, defects and on-hand per plant and day.

    The three measures are stacked into one frame and summed once, so a key
    missing from a source simply has NULL for that measure (no outer joins).
    """
    null = F.lit(None).cast("bigint")
    out = daily_output.select(
        F.col("RunDate").alias("date"), "PlantID", F.col("actual").alias("a"), F.col("scrap").alias("s"),
        null.alias("d"), null.alias("q"),
    )
    defects = daily_defects.select(
        F.col("InspectionDate").alias("date"), "PlantID", null.alias("a"), null.alias("s"),
        F.col("defects").alias("d"), null.alias("q"),
    )
    stock = clean_inventory.select(
        F.col("LastUpdated").alias("date"), "PlantID", null.alias("a"), null.alias("s"), null.alias("d"),
        F.col("QuantityOnHand").cast("bigint").alias("q"),
    )
    stacked = out.unionByName(defects).unionByName(stock)
    return (
        stacked.where(F.col("date").isNotNull() & F.col("PlantID").isNotNull())
        .groupBy("date", "PlantID")
        .agg(
            F.sum("a").alias("total_actual_qty"),
            F.sum("s").alias("total_scrap_qty"),
            F.sum("d").alias("total_defects"),
            F.sum("q").alias("qty_on_hand"),
        )
    )
