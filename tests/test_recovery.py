"""Quarantine recovery and run trace on a small factory made up for the test."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plantline import jobs
from plantline import schemas as S
from plantline.operators.audit import run_trace
from plantline.session import fresh_workspace

DAY = date(2026, 10, 1)

TABLES = {
    S.PLANTS: [(1, "North", "Town")],
    S.PRODUCTS: [(1, "Bolt", "Parts")],
    S.SUPPLIERS: [],
    S.WORKORDERS: [(10, 1, 1, 0, DAY, DAY), (11, 1, 1, 5, DAY, DAY), (12, 1, 1, -1, DAY, DAY)],
    S.PRODUCTIONRUNS: [
        (100, 10, 5, 0, DAY),
        (100, 10, 5, 0, DAY),
        (101, 11, 5, 0, DAY),
        (102, 12, 5, 0, DAY),
        (103, 10, -5, 0, DAY),
        (104, 10, 5, 0, DAY),
        (105, 10, None, 0, DAY),
        (106, None, 5, 0, DAY),
    ],
    S.QUALITYINSPECTIONS: [(200, 100, "dent", 1, DAY), (201, 102, "dent", 1, DAY), (202, 101, "dent", None, DAY)],
    S.INVENTORY: [(300, 1, 2, 5, DAY), (301, 2, 2, 5, DAY), (302, 3, 1, 5, DAY), (303, 1, 2, -5, DAY)],
}

# Work order 10 is repaired (its newest change counts), run 104 is changed itself, plant 2 and product 2 are new.
CHANGES = {
    S.PLANTS: [(1, (2, "South", None)), (2, (None, "Nowhere", None))],
    S.PRODUCTS: [(1, (2, "Nut", None))],
    S.WORKORDERS: [(2, (10, 1, 1, 7, DAY, DAY)), (1, (10, 1, 1, -7, DAY, DAY)), (2, (10, 1, 1, 7, DAY, DAY))],
    S.PRODUCTIONRUNS: [(1, (104, 10, 6, 0, DAY))],
    S.QUALITYINSPECTIONS: [],
    S.INVENTORY: [],
}


@pytest.fixture(scope="module")
def folder(spark):
    folder = fresh_workspace(spark, "recovery-test")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, S.SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    for name, changes in CHANGES.items():
        numbered = [(*row, number) for number, row in changes]
        feed = spark.createDataFrame(numbered, S.SOURCE_SCHEMAS[name].simpleString()[7:-1] + ", ChangeID: bigint")
        feed.withColumn("ChangeType", F.lit("update")).write.parquet(f"{folder}/{name}_changes.parquet")
    return folder


def test_rows_recover_through_their_parents(spark, folder):
    got = sorted(tuple(row) for row in jobs.quarantine_recovery(spark, folder).collect())
    assert got == [
        ("silver_inventory", 300, "PlantID not found in plants"),
        ("silver_inventory", 301, "ProductID not found in products"),
        ("silver_productionruns", 100, "WorkOrderID not found in silver_workorders"),
        ("silver_productionruns", 100, "WorkOrderID not found in silver_workorders"),
        ("silver_qualityinspections", 200, "ProductionRunID not found in silver_productionruns"),
    ]


def test_trace_shows_both_refreshes(spark, folder):
    first, second = sorted(jobs.run_trace(spark, folder).collect())
    assert (first.run_id, first.PlannedQuantity_positive, first.WorkOrderID_exists, first.PlantID_exists) == (
        "run-0001", 2, 7, 3
    )
    assert (second.run_id, second.PlannedQuantity_positive, second.WorkOrderID_exists, second.PlantID_exists) == (
        "run-0002", 1, 2, 0
    )
    assert (first.gold_production_rows, first.gold_quality_rows, first.gold_inventory_rows) == (1, 0, 0)
    assert (second.gold_production_rows, second.gold_quality_rows, second.gold_inventory_rows) == (1, 1, 2)
    assert str(second.logged_at) == "2026-12-07 00:00:00"


def test_trace_keeps_runs_of_one_log(spark):
    log = spark.createDataFrame([("a", "t", "r", 4, None)], S.DQ_LOG_SCHEMA)
    summary = spark.createDataFrame([("b", 1, 2, 3, None)], S.RUN_SUMMARY_SCHEMA)
    rows = sorted(map(tuple, run_trace(log, summary, ["r"]).collect()))
    assert rows == [("a", 4, None, None, None, None), ("b", None, 1, 2, 3, None)]
