"""Silver layer: typed, validated copies of the bronze tables.

Work orders are checked on their own; runs need a clean work order,
inspections a clean run, so a rejected work order rejects its runs and their
inspections. Inventory counts are checked against the plant and product
reference tables as given. Reference tables are copied with their declared
types and nothing removed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline import schemas as S
from plantline.functions.calendar import timestamp_lit
from plantline.functions.rules import (
    Rule,
    check_date_order,
    check_non_negative,
    check_not_null,
    check_positive,
)
from plantline.operators.validate import Validation, flag_missing_key, passes, validate
from plantline.sources.tables import conform


def stamp_ingestion(df: DataFrame, ingest_ts: str | datetime) -> DataFrame:
    """Add ``ingestion_ts`` and change nothing else."""
    return df.withColumn(S.INGESTION_TS, timestamp_lit(ingest_ts))


def silver_columns(source: str) -> list[str]:
    return S.SOURCE_SCHEMAS[source].fieldNames() + [S.INGESTION_TS]


def conform_bronze(bronze: DataFrame, source: str) -> DataFrame:
    """Cast a bronze table to its declared silver schema, keeping ``ingestion_ts``."""
    schema = S.SOURCE_SCHEMAS[source]
    if S.INGESTION_TS in bronze.columns:
        schema = T.StructType(schema.fields + [T.StructField(S.INGESTION_TS, T.TimestampType(), True)])
    return conform(bronze, schema)


# Rules in priority order. Names go to the data-quality log, reasons to the
# quarantine tables; both are fixed texts that reports match on. Each entry is
# (rule name, quarantine reason, predicate builder).
RULE_SPECS = {
    S.WORKORDERS: (
        ("PlannedQuantity_not_null", "PlannedQuantity is NULL", lambda: check_not_null("PlannedQuantity")),
        ("PlannedQuantity_positive", "PlannedQuantity <= 0", lambda: check_positive("PlannedQuantity")),
        (
            "EndDate_after_StartDate",
            "PlannedEndDate < PlannedStartDate",
            lambda: check_date_order("PlannedStartDate", "PlannedEndDate"),
        ),
    ),
    S.PRODUCTIONRUNS: (
        ("ActualQuantity_nonnegative", "ActualQuantity < 0", lambda: check_non_negative("ActualQuantity")),
        ("ScrapQuantity_nonnegative", "ScrapQuantity < 0", lambda: check_non_negative("ScrapQuantity")),
        ("WorkOrderID_exists", "WorkOrderID not found in silver_workorders", lambda: F.col("_missing_workorder")),
    ),
    S.QUALITYINSPECTIONS: (
        ("DefectCount_not_null", "DefectCount is NULL", lambda: check_not_null("DefectCount")),
        ("DefectCount_nonnegative", "DefectCount < 0", lambda: check_non_negative("DefectCount")),
        (
            "ProductionRunID_exists",
            "ProductionRunID not found in silver_productionruns",
            lambda: F.col("_missing_run"),
        ),
    ),
    S.INVENTORY: (
        ("QuantityOnHand_nonnegative", "QuantityOnHand < 0", lambda: check_non_negative("QuantityOnHand")),
        ("ProductID_exists", "ProductID not found in products", lambda: F.col("_missing_product")),
        ("PlantID_exists", "PlantID not found in plants", lambda: F.col("_missing_plant")),
    ),
}

# How many leading rules of each table look only at the row itself; the rest
# look a key up in another table.
ROW_RULE_COUNT = {S.WORKORDERS: 3, S.PRODUCTIONRUNS: 2, S.QUALITYINSPECTIONS: 2, S.INVENTORY: 1}


def rules_for(source: str) -> tuple[Rule, ...]:
    """The validation rules of an operational table, in priority order."""
    return tuple(Rule(name, reason, build()) for name, reason, build in RULE_SPECS[source])


def row_rules_for(source: str) -> tuple[Rule, ...]:
    return rules_for(source)[: ROW_RULE_COUNT[source]]


def validate_workorders(bronze: DataFrame) -> Validation:
    """Rules 1-3. Plant and product ids are not checked."""
    df = conform_bronze(bronze, S.WORKORDERS)
    return validate(df, S.silver_name(S.WORKORDERS), silver_columns(S.WORKORDERS), rules_for(S.WORKORDERS))


def validate_productionruns(bronze: DataFrame, clean_workorders: DataFrame) -> Validation:
    """Rules 4-6; rule 6 looks the run's work order up among clean work orders."""
    df = conform_bronze(bronze, S.PRODUCTIONRUNS)
    df = flag_missing_key(df, "WorkOrderID", clean_workorders, "WorkOrderID", "_missing_workorder")
    return validate(
        df, S.silver_name(S.PRODUCTIONRUNS), silver_columns(S.PRODUCTIONRUNS), rules_for(S.PRODUCTIONRUNS)
    )


def validate_qualityinspections(bronze: DataFrame, clean_runs: DataFrame) -> Validation:
    """Rules 7-9; rule 9 looks the inspected run up among clean runs."""
    df = conform_bronze(bronze, S.QUALITYINSPECTIONS)
    df = flag_missing_key(df, "ProductionRunID", clean_runs, "ProductionRunID", "_missing_run")
    return validate(
        df,
        S.silver_name(S.QUALITYINSPECTIONS),
        silver_columns(S.QUALITYINSPECTIONS),
        rules_for(S.QUALITYINSPECTIONS),
    )


def validate_inventory(bronze: DataFrame, plants: DataFrame, products: DataFrame) -> Validation:
    """Rules 10-12, against the reference tables as given."""
    df = conform_bronze(bronze, S.INVENTORY)
    df = flag_missing_key(df, "ProductID", products, "ProductID", "_missing_product")
    df = flag_missing_key(df, "PlantID", plants, "PlantID", "_missing_plant")
    return validate(df, S.silver_name(S.INVENTORY), silver_columns(S.INVENTORY), rules_for(S.INVENTORY))


def copy_reference(bronze: DataFrame, source: str) -> DataFrame:
    """Plants, products or suppliers with declared types; no rules, no deduplication."""
    return conform_bronze(bronze, source)


def runs_passing_row_rules(bronze_runs: DataFrame) -> DataFrame:
    """Runs whose quantities pass rules 4 and 5 (both non-NULL and not negative).

    Joining these to clean work orders is exactly rule 6, so the pairs of a
    clean run and its clean work order come from one inner join.
    """
    return conform_bronze(bronze_runs, S.PRODUCTIONRUNS).where(passes(row_rules_for(S.PRODUCTIONRUNS)))


def inspections_passing_row_rules(bronze_inspections: DataFrame) -> DataFrame:
    """Inspections whose defect count passes rules 7 and 8."""
    return conform_bronze(bronze_inspections, S.QUALITYINSPECTIONS).where(passes(row_rules_for(S.QUALITYINSPECTIONS)))


def clean_runs_from(bronze_runs: DataFrame, clean_workorders: DataFrame) -> DataFrame:
    """Clean runs: pass rules 4 and 5 and have at least one clean work order."""
    keys = clean_workorders.select("WorkOrderID").where(F.col("WorkOrderID").isNotNull())
    return runs_passing_row_rules(bronze_runs).join(keys, "WorkOrderID", "left_semi")


def clean_inspections_from(bronze_inspections: DataFrame, clean_runs: DataFrame) -> DataFrame:
    keys = clean_runs.select("ProductionRunID").where(F.col("ProductionRunID").isNotNull())
    return inspections_passing_row_rules(bronze_inspections).join(keys, "ProductionRunID", "left_semi")
