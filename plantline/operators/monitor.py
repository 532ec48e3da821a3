"""Monitoring of rule counts and table volumes across daily batches.

Each calendar day of inventory counts is treated as one batch, identified by
its ISO date. Statistics run over one row per batch and rule, so the windows
stay small whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.operators.validate import rule_flag


def batch_rule_counts(annotated: DataFrame, rules, batch_column: str) -> DataFrame:
    """Count each rule per batch (NULL batch left out), zeros included."""
    counts = (
        annotated.where(F.col(batch_column).isNotNull())
        .groupBy(F.date_format(batch_column, "yyyy-MM-dd").alias("run_id"))
        .agg(*[F.count_if(F.col(rule_flag(i))).alias(f"c{i}") for i in range(len(rules))])
    )
    rows = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule_name"), F.col(f"c{i}").cast("bigint").alias("issue_count"))
            for i, rule in enumerate(rules)
        ]
    )
    return counts.select("run_id", F.inline(rows))


def dq_trend(batch_counts: DataFrame, series: tuple[str, ...] = ("rule_name",)) -> DataFrame:
    """Each rule's count per batch and its change from the previous batch of the same series."""
    prev = Window.partitionBy(*series).orderBy("run_id")
    prev_count = F.lag("issue_count").over(prev)
    return batch_counts.select(
        *[c for c in batch_counts.columns if c not in ("run_id", "rule_name", "issue_count")],
        "run_id",
        "rule_name",
        "issue_count",
        prev_count.alias("prev_count"),
        (F.col("issue_count") - prev_count).alias("change"),
    )


def drift_columns(value: str, series: list[str], order: str, k: int, z: float) -> list[Column]:
    """mean_prev, sd_prev and flagged of ``value`` against its previous ``k`` batches.

    Both statistics are NULL with fewer than two earlier batches; a zero
    deviation flags any change; no statistics means no flag.
    """
    frame = Window.partitionBy(*series).orderBy(order).rowsBetween(-k, -1)
    n = F.count(F.col(value)).over(frame)
    mean = F.when(n >= 2, F.avg(F.col(value)).over(frame))
    sd = F.when(n >= 2, F.stddev_samp(F.col(value)).over(frame))
    x = F.col(value).cast("double")
    flagged = (
        F.when(mean.isNull(), F.lit(False))
        .when(sd == 0, x != mean)
        .otherwise(F.abs(x - mean) > F.lit(float(z)) * sd)
    )
    return [mean.alias("mean_prev"), sd.alias("sd_prev"), flagged.alias("flagged")]


def dq_drift(batch_counts: DataFrame, k: int = 7, z: float = 3.0) -> DataFrame:
    """Flag rule counts more than ``z`` sample deviations from the previous ``k`` batches."""
    return batch_counts.select(
        "run_id", "rule_name", "issue_count", *drift_columns("issue_count", ["rule_name"], "run_id", k, z)
    )


def volume_anomalies(
    batches: DataFrame, gold_inventory: DataFrame, k: int = 7, z: float = 3.0
) -> DataFrame:
    """Flag batches whose gold inventory row count is far from the previous ``k`` batches.

    ``batches`` has one ``run_id`` per batch; a batch with no gold rows has value 0.
    """
    per_day = gold_inventory.where(F.col("date").isNotNull()).groupBy(
        F.date_format("date", "yyyy-MM-dd").alias("run_id")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    values = batches.join(per_day, "run_id", "left").select(
        "run_id",
        F.lit("gold_inventory_rows").alias("metric"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("value"),
    )
    return values.select("run_id", "metric", "value", *drift_columns("value", ["metric"], "run_id", k, z))


def daily_batches(df: DataFrame, batch_column: str) -> DataFrame:
    """Distinct ISO dates of a table's date column, NULL left out."""
    return (
        df.where(F.col(batch_column).isNotNull())
        .select(F.date_format(batch_column, "yyyy-MM-dd").alias("run_id"))
        .distinct()
    )
