"""Shuffles must get more partitions as the source tables grow, or a task's memory grows with them."""

from pyspark.sql import functions as F

from plantline import jobs, session


def test_shuffles_get_more_partitions_with_larger_tables(spark, sf001, monkeypatch):
    coalesce = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", 1000)
    runs = jobs.silver_productionruns(spark, sf001)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    spark.conf.set(coalesce, "1b")
    try:
        counted = runs.groupBy("ProductionRunID").count().select(F.spark_partition_id().alias("part"))
        assert counted.distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset(coalesce)
        monkeypatch.undo()
        jobs.prepare(spark, sf001)
    assert spark.conf.get(session.INITIAL_PARTITIONS, None) is None


def test_tables_divided_by_a_few_values_are_written_without_a_sort(spark, sf001, tmp_path):
    jobs.prepare(spark, sf001)
    spark.sql(f"CREATE TABLE divided (id bigint, status string) USING parquet PARTITIONED BY (status) LOCATION '{tmp_path}/divided'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO divided SELECT id, cast(id % 3 AS string) FROM range(9)").first()[0]
        assert "Sort" not in plan
    finally:
        spark.sql("DROP TABLE divided")
