"""Distributed rank and running total against a plain window, on made-up rows.

One group holds most rows, so it spans several range partitions; ties on the
value are broken by the second order column.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from plantline.operators.ranking import rank_with_running_total


def test_matches_a_window_over_whole_groups(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") < 4000, F.lit(1)).otherwise(F.col("id") % 7 + 2).alias("g"),
        (F.col("id") * 7919 % 113).alias("v"),
        F.format_string("t%05d", F.col("id")).alias("t"),
    )
    order = [F.col("v").desc(), F.col("t").asc()]
    got = rank_with_running_total(rows, "g", order, "v", partitions=6)
    w = Window.partitionBy("g").orderBy(*order)
    expected = rows.select(
        "g", "v", "t",
        F.row_number().over(w).alias("rank"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_total"),
        F.sum("v").over(Window.partitionBy("g")).alias("group_total"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    # The large group really was split over several partitions.
    spread = rows.repartitionByRange(6, F.col("g"), *order).where("g = 1").select(F.spark_partition_id()).distinct()
    assert spread.count() > 1


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    rows = spark.range(120_000).select(F.lit(1).alias("g"), (F.col("id") % 1_000).alias("v"), F.col("id").alias("t"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_with_running_total(rows, "g", [F.col("v").desc(), F.col("t")], "v", partitions=8)
        wrong = F.col("rank") != (999 - F.col("v")) * 120 + F.floor(F.col("t") / 1_000) + 1
        assert ranked.where(wrong).count() == 0 and ranked.count() == 120_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_empty_input(spark):
    rows = spark.createDataFrame([], "g bigint, v bigint, t string")
    out = rank_with_running_total(rows, "g", [F.col("v").desc(), F.col("t")], "v", partitions=3)
    assert out.count() == 0 and out.columns == ["g", "v", "t", "rank", "running_total", "group_total"]
