"""Rank and running total within groups that may be too large for one task.

A window partitioned by the group sorts a whole group in one task. Here the
rows are range-partitioned on (group, order), so a large group spreads over
many partitions; each (partition, group) piece is numbered and summed on its
own, and a small table of per-piece counts and sums gives every piece the
offsets of the rows of its group that sorted into earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import ensure_checkpoint_dir


def rank_with_running_total(
    df: DataFrame, group: str, order: list[Column], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``rank`` (1, 2, ... within ``group`` by ``order``), ``running_total``
    (sum of ``value`` over ranks up to this one) and ``group_total`` (over all).

    ``order`` must make rows unique within a group. A piece is the rows of one
    group inside one range partition, so no window sees more than one
    partition's rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Piece ids are stored with the rows: range bounds are sampled, so pieces
    # that were dealt out again could differ between numbering and offsets.
    pieces = df.repartitionByRange(n, F.col(group), *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    in_piece = Window.partitionBy("_pid", group).orderBy(*order)
    numbered = pieces.select(
        "*",
        F.row_number().over(in_piece).alias("_local_rank"),
        F.sum(value).over(in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_sum"),
    )
    per_piece = numbered.groupBy("_pid", group).agg(
        F.max("_local_rank").alias("_n"), F.max_by("_local_sum", "_local_rank").alias("_s")
    )
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_piece.select(
        "_pid",
        group,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank_off"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_sum_off"),
        F.sum("_s").over(Window.partitionBy(group)).alias("group_total"),
    )
    out = numbered.join(offsets, ["_pid", group])
    return out.select(
        *df.columns,
        (F.col("_local_rank") + F.col("_rank_off")).cast("int").alias("rank"),
        (F.col("_local_sum") + F.col("_sum_off")).alias("running_total"),
        "group_total",
    )
