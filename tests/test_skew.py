"""A key holding a third of all rows is split across tasks, not sent to one.

The tables are made up for the test: one work order id carries every third
run, the rest spread over many ids.
"""

from pyspark.sql import functions as F

from plantline.operators.lineage import daily_work_order_output, run_work_order_lineage
from plantline.operators.validate import flag_missing_key
from plantline.session import apply_job_conf

RUNS = 300_000
ORDERS = 20_000
HOT = ORDERS


def skewed_frames(spark):
    runs = spark.range(RUNS).select(
        F.col("id").alias("ProductionRunID"),
        F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.col("id") % ORDERS).alias("WorkOrderID"),
        F.lit(10).alias("ActualQuantity"),
        F.lit(1).alias("ScrapQuantity"),
        F.date_add(F.lit("2026-10-01").cast("date"), (F.col("id") % 30).cast("int")).alias("RunDate"),
    )
    orders = spark.range(ORDERS + 1).select(
        F.col("id").alias("WorkOrderID"), (F.col("id") % 50).alias("PlantID"), (F.col("id") % 700).alias("ProductID")
    )
    return runs, orders


def final_plan(spark, df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def with_small_partitions(spark, fn):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_key_check_splits_the_hot_key(spark):
    runs, orders = skewed_frames(spark)
    checked = flag_missing_key(runs, "WorkOrderID", orders, "WorkOrderID", "_missing").where(F.col("_missing"))
    plan = with_small_partitions(spark, lambda: final_plan(spark, checked))
    assert "skewed" in plan


def test_lineage_join_splits_the_hot_key(spark):
    runs, orders = skewed_frames(spark)
    pairs = run_work_order_lineage(runs, orders)
    assert "skewed" in with_small_partitions(spark, lambda: final_plan(spark, pairs.where("ActualQuantity = 10")))
    assert pairs.where(F.col("WorkOrderID") == HOT).count() == RUNS // 3


def test_daily_output_meets_orders_as_one_row_per_day(spark):
    runs, orders = skewed_frames(spark)
    daily = daily_work_order_output(runs, orders)
    hot = daily.where(F.col("WorkOrderID") == HOT)
    assert hot.count() == 10
    assert hot.agg(F.sum("runs")).first()[0] == RUNS // 3


def test_tasks_read_little_however_large_a_table_is(spark):
    apply_job_conf(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(6_000_000).select(F.xxhash64("id").alias("key"), F.xxhash64("id", F.lit(1)).alias("value"))
        # 96 MB that don't compress.
        assert rows.repartition("key").rdd.getNumPartitions() >= 6
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
