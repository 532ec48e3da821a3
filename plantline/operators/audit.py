"""Audit tables: the data-quality log and the gold run summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.calendar import timestamp_lit


def dq_log_rows(rule_counts: DataFrame, run_id: str, run_ts: str | datetime) -> DataFrame:
    """Rule counts of one run as data-quality log rows."""
    return rule_counts.select(
        F.lit(run_id).alias("run_id"),
        "table_name",
        "rule_name",
        F.col("issue_count").cast("bigint").alias("issue_count"),
        timestamp_lit(run_ts).alias("logged_at"),
    )


def run_summary_row(
    gold_production: DataFrame,
    gold_quality: DataFrame,
    gold_inventory: DataFrame,
    run_id: str,
    run_ts: str | datetime,
) -> DataFrame:
    """One row with the row counts of the three gold tables, in one job."""
    tagged = (
        gold_production.select(F.lit(0).alias("t"))
        .unionByName(gold_quality.select(F.lit(1).alias("t")))
        .unionByName(gold_inventory.select(F.lit(2).alias("t")))
    )
    return tagged.agg(
        F.lit(run_id).alias("run_id"),
        F.count_if(F.col("t") == 0).alias("gold_production_rows"),
        F.count_if(F.col("t") == 1).alias("gold_quality_rows"),
        F.count_if(F.col("t") == 2).alias("gold_inventory_rows"),
        timestamp_lit(run_ts).alias("logged_at"),
    )


def dq_run_count(log: DataFrame) -> DataFrame:
    """Number of distinct non-NULL run ids in the log."""
    return log.agg(F.count_distinct("run_id").alias("runs"))


def run_trace(log: DataFrame, summary: DataFrame, rule_names: list[str]) -> DataFrame:
    """One row per run of either log: each rule's issue count, then the gold row counts.

    A run that only one log has, such as one stopped before gold, has NULL in
    the other log's columns.
    """
    issues = log.groupBy("run_id").agg(
        *[F.max(F.when(F.col("rule_name") == name, F.col("issue_count"))).alias(name) for name in rule_names],
        F.max("logged_at").alias("checked_at"),
    )
    gold_rows = ["gold_production_rows", "gold_quality_rows", "gold_inventory_rows"]
    return issues.join(summary, "run_id", "full").select(
        "run_id", *rule_names, *gold_rows, F.coalesce("logged_at", "checked_at").alias("logged_at")
    )


def latest_dq_issues(log: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` log rows, ties broken by run, table and rule."""
    return log.orderBy(
        F.col("logged_at").desc_nulls_last(),
        F.col("run_id").asc_nulls_first(),
        F.col("table_name").asc_nulls_first(),
        F.col("rule_name").asc_nulls_first(),
    ).limit(n)


def quarantine_reason_summary(quarantines: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and first-failure reason, for reasons that occur."""
    parts = [
        q.groupBy("dq_reason")
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
        .select(F.lit(name).alias("table_name"), "dq_reason", "quarantined_rows")
        for name, q in quarantines.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_daily_counts(quarantines: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Quarantined rows per table, business date and reason (NULL date a value of its own).

    ``quarantines`` maps a silver table name to its quarantine rows and the
    name of its business date column.
    """
    parts = [
        q.groupBy(F.col(date_col).alias("date"), "dq_reason")
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
        .select(F.lit(name).alias("table_name"), "date", "dq_reason", "quarantined_rows")
        for name, (q, date_col) in quarantines.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gold_reconciliation(
    daily_output: DataFrame,
    daily_defects: DataFrame,
    clean_inventory: DataFrame,
    gold_production: DataFrame,
    gold_quality: DataFrame,
    gold_inventory: DataFrame,
) -> DataFrame:
    """Each gold total next to the same total taken before the label joins.

    A difference means repeated or conflicting plant or product rows
    multiplied gold rows. One aggregate over a stacked frame gives all four
    measures in one job.
    """
    null = F.lit(None).cast("bigint")

    def part(df: DataFrame, measure: str, lineage: str | None, gold_col: str | None) -> DataFrame:
        return df.select(
            F.lit(measure).alias("m"),
            (F.col(lineage).cast("bigint") if lineage else null).alias("l"),
            (F.col(gold_col).cast("bigint") if gold_col else null).alias("g"),
        )

    stacked = (
        part(daily_output, "total_actual_qty", "actual", None)
        .unionByName(part(daily_output, "total_scrap_qty", "scrap", None))
        .unionByName(part(daily_defects, "total_defects", "defects", None))
        .unionByName(part(clean_inventory, "qty_on_hand", "QuantityOnHand", None))
        .unionByName(part(gold_production, "total_actual_qty", None, "total_actual_qty"))
        .unionByName(part(gold_production, "total_scrap_qty", None, "total_scrap_qty"))
        .unionByName(part(gold_quality, "total_defects", None, "total_defects"))
        .unionByName(part(gold_inventory, "qty_on_hand", None, "qty_on_hand"))
    )
    tables = {
        "total_actual_qty": "gold_production_daily",
        "total_scrap_qty": "gold_production_daily",
        "total_defects": "gold_quality_daily",
        "qty_on_hand": "gold_inventory_snapshot",
    }
    table_name = F.create_map(*[x for k, v in tables.items() for x in (F.lit(k), F.lit(v))])[F.col("m")]
    totals = stacked.groupBy("m").agg(
        F.coalesce(F.sum("l"), F.lit(0)).alias("lineage_total"), F.coalesce(F.sum("g"), F.lit(0)).alias("gold_total")
    )
    return totals.select(
        table_name.alias("table_name"),
        F.col("m").alias("measure"),
        "lineage_total",
        "gold_total",
        (F.col("gold_total") - F.col("lineage_total")).alias("difference"),
    )
