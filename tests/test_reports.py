"""Reports on hand-made rows with known answers; all rows are made up for the tests."""

from datetime import date

from pyspark.sql import functions as F

from plantline.functions.labels import defect_class
from plantline.operators.production import approx_active_work_orders, category_production_rollup
from plantline.operators.profiling import late_arrival_report

DAILY = "WorkOrderID bigint, PlantID bigint, ProductID bigint, RunDate date, actual bigint, scrap bigint"


def test_late_rows_are_those_after_a_row_of_a_later_week(spark):
    # Row 7 is dated 1 October and arrived after row 5, dated 9 October.
    rows = [(1, date(2026, 10, 1)), (2, date(2026, 10, 2)), (5, date(2026, 10, 9)), (7, date(2026, 10, 1)), (9, None)]
    runs = spark.createDataFrame(rows, "ProductionRunID bigint, RunDate date")
    report = late_arrival_report([("productionruns", runs, "RunDate")]).collect()
    assert {(r.date.day, r.rows, r.late_rows) for r in report} == {(1, 2, 1), (2, 1, 0), (9, 1, 0)}


def test_rollup_of_no_runs_has_a_total(spark):
    products = spark.createDataFrame([(1, "Gears")], "ProductID bigint, Category string")
    [total] = category_production_rollup(spark.createDataFrame([], DAILY), products).collect()
    assert tuple(total) == ("total", None, None, None, None)


def test_small_groups_of_work_orders_are_counted_exactly(spark):
    rows = [(order, group, 1, date(2026, 10, 1), 1, 0) for group in range(1, 151) for order in range(group)]
    counted = approx_active_work_orders(spark.createDataFrame(rows * 2, DAILY)).collect()
    assert all(r.active_work_orders == r.PlantID for r in counted if r.PlantID < 100) and len(counted) == 150
    assert all(abs(r.active_work_orders - r.PlantID) <= 2 for r in counted)


def test_any_white_space_at_the_edges_of_a_defect_is_removed(spark):
    spaced = ["\u2003Crack\u3000", "crack\u00a0", "\tCRACK\n", "crack\u200b", "\u2003", None]
    folded = spark.createDataFrame([(s,) for s in spaced], "s string").select(defect_class(F.col("s"))).collect()
    assert [r[0] for r in folded] == ["crack", "crack", "crack", "crack\u200b", "unknown", "unknown"]
