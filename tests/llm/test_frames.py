"""Tables stored between steps."""

from pyspark.sql import functions as F

from plantline.llm.frames import SHUFFLE_CLEANUP, stored


def shuffle_bytes(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().endswith(".data"))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_bytes(spark)
    table = spark.range(100_000).groupBy(F.xxhash64("id").alias("key")).count()
    assert stored(table, "grouped").count() == 100_000
    assert shuffle_bytes(spark) < before + 100_000
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
    assert table.count() == 100_000
