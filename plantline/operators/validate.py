"""Split a table into clean, quarantined and undecided rows under ordered rules.

A row is clean when every rule is false, quarantined when any rule is true
and undecided when no rule is true but some cannot be decided because a
compared value is NULL. Quarantined rows carry the reason of the first true
rule; each rule is also counted on its own, so a row breaking two rules
counts twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions.calendar import timestamp_lit
from plantline.functions.rules import Rule, any_bad, first_reason

STATUS = "_dq_status"
REASON = "dq_reason"
CLEAN, QUARANTINED, UNDECIDED = "clean", "quarantined", "undecided"


def flag_missing_key(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when ``key`` is NULL or matches no ``parent_key``.

    The parent keys are deduplicated first, so a parent repeated many times
    never multiplies the child rows; a NULL key matches nothing. A key that
    many rows carry is divided among tasks by adaptive skew splitting.
    """
    matched = f"_{flag}_match"
    keys = parent.select(F.col(parent_key).alias(matched)).where(F.col(matched).isNotNull()).distinct()
    joined = df.join(keys, F.col(key) == F.col(matched), "left")
    return joined.withColumn(flag, F.col(matched).isNull()).drop(matched)


@dataclass
class Validation:
    """Rows of one table annotated once with every rule and a status."""

    table_name: str
    columns: list[str]
    rules: tuple[Rule, ...]
    annotated: DataFrame

    def clean(self) -> DataFrame:
        return self.annotated.where(F.col(STATUS) == CLEAN).select(*self.columns)

    def quarantined(self, run_ts: str | datetime) -> DataFrame:
        return self.annotated.where(F.col(STATUS) == QUARANTINED).select(
            *self.columns, F.col(REASON), timestamp_lit(run_ts).alias("quarantined_at")
        )

    def undecided(self) -> DataFrame:
        return self.annotated.where(F.col(STATUS) == UNDECIDED).select(*self.columns)

    def routed(self) -> DataFrame:
        """Every row with its status ('clean', 'quarantined', 'undecided') and reason."""
        return self.annotated.select(*self.columns, F.col(STATUS).alias("status"), F.col(REASON))

    def rule_counts(self) -> DataFrame:
        """One row per rule, zeros included: table_name, rule_name, issue_count."""
        return rule_counts(self.annotated, self.table_name, self.rules)

    def status_counts(self) -> DataFrame:
        """table_name, input_rows, clean_rows, quarantined_rows, undecided_rows."""
        status = F.col(STATUS)
        return self.annotated.agg(
            F.lit(self.table_name).alias("table_name"),
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(status == CLEAN).alias("clean_rows"),
            F.count_if(status == QUARANTINED).alias("quarantined_rows"),
            F.count_if(status == UNDECIDED).alias("undecided_rows"),
        )


def rule_flag(index: int) -> str:
    return f"_rule_{index}"


def annotate(df: DataFrame, rules: tuple[Rule, ...] | list[Rule]) -> DataFrame:
    """Add one flag per rule, the status and the first reason in a single projection."""
    rules = tuple(rules)
    bad = any_bad(rules)
    status = F.when(bad, F.lit(QUARANTINED)).when(~bad, F.lit(CLEAN)).otherwise(F.lit(UNDECIDED))
    return df.select(
        "*",
        *[rule.bad.alias(rule_flag(i)) for i, rule in enumerate(rules)],
        status.alias(STATUS),
        first_reason(rules).alias(REASON),
    )


def validate(
    df: DataFrame, table_name: str, columns: list[str], rules: tuple[Rule, ...] | list[Rule]
) -> Validation:
    rules = tuple(rules)
    return Validation(table_name, list(columns), rules, annotate(df, rules))


def rule_counts(annotated: DataFrame, table_name: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Count each rule on its own in one aggregate, then turn the counts into rows."""
    counts = annotated.agg(
        *[F.count_if(F.col(rule_flag(i))).alias(f"c{i}") for i in range(len(rules))]
    )
    return unpivot_counts(counts, table_name, rules)


def unpivot_counts(counts: DataFrame, table_name: str, rules: tuple[Rule, ...]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(rule.name).alias("rule_name"),
                F.col(f"c{i}").cast("bigint").alias("issue_count"),
            )
            for i, rule in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def passes(rules: tuple[Rule, ...] | list[Rule]) -> Column:
    """True only when every given rule is decided and false."""
    return ~any_bad(tuple(rules))
