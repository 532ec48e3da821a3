"""Quarantined rows that pass the rules once their parents were repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline import schemas as S
from plantline.operators import silver
from plantline.plans.model import FactoryModel


def recovered_rows(earlier: FactoryModel, current: FactoryModel, changes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per source table, the quarantined rows that pass now, with all source columns and their old ``dq_reason``.

    A row counts if it was not changed itself (``changes`` holds each table's
    feed) but a parent it lacked exists and is clean in the current tables. Only
    such reasons are looked at, since a row's own faults stay unless it changes.
    """
    recheck = {
        S.PRODUCTIONRUNS: lambda rows: silver.validate_productionruns(rows, current.clean_workorders),
        S.QUALITYINSPECTIONS: lambda rows: silver.validate_qualityinspections(rows, current.clean_runs),
        S.INVENTORY: lambda rows: silver.validate_inventory(rows, current.sources.plants, current.sources.products),
    }
    recovered = {}
    for source, validate in recheck.items():
        id_col = S.ID_COLUMN[source]
        quarantine = getattr(earlier, source).quarantined(earlier.ingest_ts)
        unchanged = quarantine.join(changes[source].select(id_col), id_col, "left_anti")
        parts = []
        for rule in silver.rules_for(source)[silver.ROW_RULE_COUNT[source] :]:
            lacked_parent = unchanged.where(F.col("dq_reason") == rule.reason)
            passing = validate(lacked_parent).clean().select(S.SOURCE_SCHEMAS[source].fieldNames())
            parts.append(passing.withColumn("dq_reason", F.lit(rule.reason)))
        recovered[source] = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return recovered
