"""Inventory positions: latest counts, availability and a daily carried-forward series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.calendar import date_lit


def daily_counts(clean_inventory: DataFrame) -> DataFrame:
    """Sum of on-hand per plant, product and counted day; NULL days left out."""
    return (
        clean_inventory.where(F.col("LastUpdated").isNotNull())
        .groupBy("PlantID", "ProductID", F.col("LastUpdated").alias("date"))
        .agg(F.sum("QuantityOnHand").alias("qty"))
    )


def inventory_latest_position(clean_inventory: DataFrame) -> DataFrame:
    """Latest counted day and that day's summed on-hand per plant and product."""
    return (
        daily_counts(clean_inventory)
        .groupBy("PlantID", "ProductID")
        .agg(F.max("date").alias("latest_date"), F.max_by("qty", "date").alias("qty_on_hand"))
    )


def inventory_availability(latest: DataFrame) -> DataFrame:
    """Per plant, the share of tracked products whose latest on-hand is above zero."""
    out = latest.groupBy("PlantID").agg(
        F.count(F.lit(1)).alias("products_tracked"),
        F.count_if(F.col("qty_on_hand") > 0).alias("products_in_stock"),
    )
    return out.select(
        "PlantID",
        "products_tracked",
        "products_in_stock",
        (F.col("products_in_stock") / F.col("products_tracked")).alias("in_stock_share"),
    )


def inventory_daily_carry_forward(clean_inventory: DataFrame, end_date: str | date) -> DataFrame:
    """Every day from a pair's first count to ``end_date``, carrying the last count.

    Each counted day knows the next counted day (a window over one row per
    counted day of the pair) and expands to the days up to it, so the work is
    spread over all pairs and proportional to the output.
    """
    end = date_lit(end_date)
    counts = daily_counts(clean_inventory).where(F.col("date") <= end)
    nxt = Window.partitionBy("PlantID", "ProductID").orderBy("date")
    spans = counts.select(
        "PlantID",
        "ProductID",
        "date",
        "qty",
        F.coalesce(F.date_sub(F.lead("date").over(nxt), 1), end).alias("_until"),
    )
    days = spans.select(
        "PlantID",
        "ProductID",
        F.col("date").alias("_counted"),
        "qty",
        F.explode(F.sequence(F.col("date"), F.least(F.col("_until"), end))).alias("date"),
    )
    return days.select(
        "PlantID",
        "ProductID",
        "date",
        F.col("qty").alias("qty_on_hand"),
        (F.col("date") == F.col("_counted")).alias("counted"),
    )


def stock_out_periods(clean_inventory: DataFrame, end_date: str | date) -> DataFrame:
    """Unbroken series of days on which a plant had none of a product on hand.

    A count of zero lasts until the next count. Counts of zero that no positive
    count parts are one period, found by numbering them by the positive counts
    before them; days are never spelled out. A period that reaches ``end_date``
    is still open.
    """
    end = date_lit(end_date)
    counts = daily_counts(clean_inventory).where(F.col("date") <= end)
    by_day = Window.partitionBy("PlantID", "ProductID").orderBy("date")
    spans = counts.select(
        "PlantID",
        "ProductID",
        "date",
        "qty",
        F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), end).alias("until"),
        F.count_if(F.col("qty") != 0).over(by_day).alias("refills"),
    )
    periods = spans.where("qty = 0").groupBy("PlantID", "ProductID", "refills").agg(
        F.min("date").alias("first_day"), F.max("until").alias("last_day")
    )
    return periods.select(
        "PlantID",
        "ProductID",
        "first_day",
        "last_day",
        (F.date_diff("last_day", "first_day") + 1).alias("days"),
        (F.col("last_day") == end).alias("still_out"),
    )
