"""Change feeds, versions, archives and profiles on small tables made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from plantline import schemas as S
from plantline.operators import gold, inventory, planning
from plantline.plans import lifecycle
from plantline.session import fresh_workspace
from plantline.sources.lake import Lake

DAY = date(2026, 10, 1)


def day(n):
    return date(2026, 10, n)


def at(n, hour=12):
    return datetime(2026, 10, n, hour)


def lake_for(spark, label):
    return Lake(spark, fresh_workspace(spark, label))


def table(spark, source, rows):
    return spark.createDataFrame(rows, S.SOURCE_SCHEMAS[source])


def feed(spark, source, rows):
    """Changes given as (ChangeID, ChangedAt, columns of the source)."""
    columns = S.SOURCE_SCHEMAS[source].simpleString()[7:-1].replace(":", " ")
    rows = [(number, "update", time, *row) for number, time, row in rows]
    return spark.createDataFrame(rows, f"ChangeID bigint, ChangeType string, ChangedAt timestamp_ntz, {columns}")


def values(df, *order):
    return [tuple(row) for row in (df.orderBy(*order) if order else df).collect()]


# Change feeds ------------------------------------------------------------------
PLANTS = [(1, "a", None), (1, "a", None), (2, "b", None), (2, "B", None), (3, "c", None)]
CHANGES = [(5, None, (2, "b2", None)), (4, at(1), (2, "b1", None)), (5, None, (2, "b2", None)), (6, at(1), (4, "d", None)),
           (7, at(1), (None, "lost", None)), (7, at(1), (None, "lost", None))]
CURRENT = [(1, "a"), (1, "a"), (2, "b2"), (3, "c"), (4, "d")]


# Versions -----------------------------------------------------------------------
def order(order_id, quantity, start=DAY, end=DAY, plant=1):
    return (order_id, 1, plant, quantity, start, end)


def test_labels_hold_until_the_day_of_a_change(spark):
    plants = table(spark, S.PLANTS, [(1, "old", None), (2, "x", None), (2, "y", None)])
    changed = feed(
        spark, S.PLANTS,
        [(1, at(5, 1), (1, "morning", None)), (2, at(5), (1, "new", None)), (3, at(8), (1, "newest", None)),
         (9, None, (1, "untimed", None)), (4, at(5), (3, "late", None))],
    )
    products = table(spark, S.PRODUCTS, [(1, "p", "c")])
    facts = spark.createDataFrame(
        [(d, plant, 1, 10, 1) for d, plant in
         [(day(4), 1), (day(5), 1), (day(7), 1), (day(8), 1), (None, 1), (day(4), 2), (day(4), 3), (day(6), 3), (day(4), None)]],
        "RunDate date, PlantID bigint, ProductID bigint, actual bigint, scrap bigint",
    )
    daily = gold.gold_production_as_of(
        facts, gold.label_versions(plants, changed, S.PLANTS), gold.label_versions(products, feed(spark, S.PRODUCTS, []), S.PRODUCTS)
    )
    assert values(daily.select("PlantID", "date", "PlantName", "ProductName", "total_actual_qty"), *"PlantID date PlantName".split()) == [
        (None, day(4), None, "p", 10), (1, None, "untimed", "p", 10), (1, day(4), "old", "p", 10), (1, day(5), "new", "p", 10),
        (1, day(7), "new", "p", 10), (1, day(8), "newest", "p", 10), (2, day(4), "x", "p", 10), (2, day(4), "y", "p", 10),
        (3, day(4), None, "p", 10), (3, day(6), "late", "p", 10),
    ]


# Production ------------------------------------------------------------------------
def run(run_id, order_id, actual, n, scrap=0):
    return (run_id, order_id, actual, scrap, n and day(n))


def test_completion_stands_when_the_total_falls_again(spark):
    orders = table(spark, S.WORKORDERS, [order(1, 10, end=day(3)), order(1, 10, end=day(3)), order(2, 10), order(3, 5), order(4, 4)])
    runs = table(
        spark, S.PRODUCTIONRUNS,
        [run(1, 1, 6, 1), run(2, 1, 5, 2, 1), run(3, 1, 0, 4, 9), run(4, 1, 9, 6), run(5, 2, 9, 1), run(6, 2, 9, None),
         run(7, 4, 2, 5), run(7, 4, 2, 5)],
    )
    found = planning.work_order_completion(orders, runs)
    assert values(found.drop("planned_end"), "WorkOrderID") == [
        (1, 10, day(2), -1), (2, 10, None, None), (3, 5, None, None), (4, 4, day(5), 4)
    ]


def test_load_counts_every_open_day(spark):
    rows = [order(1, 5, day(1), day(3)), order(1, 5, day(1), day(3)), order(2, 7, day(3), day(3)), order(3, 2, day(6), day(7)),
            order(4, 1, day(1), day(2), plant=None)]
    load = planning.planned_load_daily(table(spark, S.WORKORDERS, rows))
    expected = {}
    for order_id, _, plant, quantity, start, end in set(rows):
        for n in range(start.day, end.day + 1):
            held = expected.setdefault((plant, day(n)), [0, 0])
            held[0] += 1
            held[1] += quantity
    assert {(r.PlantID, r.date): [r.open_orders, r.open_qty] for r in load.collect()} == expected
    assert load.count() == len(expected)


def test_stock_outs_end_with_a_positive_count(spark):
    counts = [(1, 1, 1, 0, day(2)), (2, 1, 1, 0, day(4)), (3, 1, 1, 5, day(6)), (4, 1, 1, 0, day(7)), (5, 1, 1, 3, day(7)),
              (6, 1, 1, 0, day(9)), (7, 2, 1, 4, day(1)), (8, 3, 1, 0, day(30)), (9, 3, 1, 0, None)]
    periods = inventory.stock_out_periods(table(spark, S.INVENTORY, counts), "2026-10-10")
    assert values(periods, "ProductID", "first_day") == [(1, 1, day(2), day(5), 4, False), (1, 1, day(9), day(10), 2, True)]


# Batches -----------------------------------------------------------------------------
def batches(lake):
    return {(r.batch_id, r.place, r.row_count) for r in lifecycle.batch_report(lake).where("table_name = 'plants'").collect()}


def test_no_batch_is_lost_by_a_stop_and_another_cutoff(spark, monkeypatch):
    lake = lake_for(spark, "archive-stop")
    empty = {name: table(spark, name, []) for name in S.SOURCE_TABLES}
    for n in (1, 2, 3):
        plants = [(i, f"batch {n}", None) for i in [1, *range(n)]]
        lifecycle.bronze_history_ingest(lake, empty | {S.PLANTS: table(spark, S.PLANTS, plants)}, f"b{n}", "2026-12-01")
    everything = {("b1", 2), ("b2", 3), ("b3", 4)}
    place = lifecycle._place_batches

    def stop(*_):
        raise RuntimeError("stopped between the two writes")

    monkeypatch.setattr(lifecycle, "_place_batches", stop)
    with pytest.raises(RuntimeError):
        lifecycle.archive_table_batches(lake, S.PLANTS, "b3")
    assert batches(lake) == {(b, "history", n) for b, n in everything}
    monkeypatch.setattr(lifecycle, "_place_batches", place)
    # After the record is written, but before history lets go of the batch.
    monkeypatch.setattr(lake, "empty_partitions", stop)
    with pytest.raises(RuntimeError):
        lifecycle.archive_table_batches(lake, S.PLANTS, "b2")
    monkeypatch.undo()
    moved = {("b1", "archive", 2), ("b2", "history", 3), ("b3", "history", 4)}
    assert batches(lake) == moved
    for cutoff in ("b2", "b1"):
        lifecycle.archive_table_batches(lake, S.PLANTS, cutoff)
        assert batches(lake) == moved
    assert lake.read("bronze_history_plants").where("batch_id = 'b1'").isEmpty()
    lifecycle.archive_table_batches(lake, S.PLANTS, "z")
    assert batches(lake) == {("b1", "archive", 2), ("b2", "archive", 3), ("b3", "history", 4)}
    assert lifecycle.read_current_bronze(lake, S.PLANTS).count() == 4
    lifecycle.bronze_history_ingest(lake, empty | {S.PLANTS: table(spark, S.PLANTS, [(1, "again", None)])}, "b1", "2026-12-01")
    assert ("b1", "history", 1) in batches(lake) and len(batches(lake)) == 3


def test_merged_profiles_stay_near_the_exact_answer(spark):
    lake = lake_for(spark, "profiles")
    empty = {name: table(spark, name, []) for name in S.SOURCE_TABLES}
    parts = [spark.range(0, 60_000), spark.range(40_000, 90_000)]
    runs = [
        p.select(
            F.col("id").alias("ProductionRunID"), F.lit(1).cast("bigint").alias("WorkOrderID"),
            (F.col("id") * 7919 % 1000).cast("int").alias("ActualQuantity"), F.lit(None).cast("int").alias("ScrapQuantity"),
            F.lit(DAY).alias("RunDate"),
        )
        for p in parts
    ]
    plants = [table(spark, S.PLANTS, [(1, "", None), (2, "A", None)]), table(spark, S.PLANTS, [(1, "", None), (3, "a", None)])]
    for n in (0, 1, 1):
        lifecycle.record_column_profiles(lake, empty | {S.PRODUCTIONRUNS: runs[n], S.PLANTS: plants[n]}, f"b{n}")
    found = {(r.table_name, r.column_name): r for r in lifecycle.column_profile_history(lake).collect()}
    assert len(found) == sum(len(schema) for schema in S.SOURCE_SCHEMAS.values())
    ids, actual = found["productionruns", "ProductionRunID"], found["productionruns", "ActualQuantity"]
    assert (ids.row_count, ids.null_count, ids.p50) == (110_000, 0, None)
    assert ids.distinct_values == pytest.approx(90_000, rel=0.05)
    exact = sorted(r[0] for part in runs for r in part.select("ActualQuantity").collect())
    for value, q in ((actual.p50, 0.5), (actual.p90, 0.9)):
        assert sum(x < value for x in exact) <= (q + 0.01) * len(exact)
        assert sum(x <= value for x in exact) >= (q - 0.01) * len(exact)
    names = found["plants", "PlantName"]
    assert (names.row_count, names.distinct_values) == (4, 3)
    scrap, none = found["productionruns", "ScrapQuantity"], found["inventory", "QuantityOnHand"]
    assert (scrap.null_count, scrap.distinct_values, scrap.p50) == (110_000, 0, None)
    assert (none.row_count, none.distinct_values, none.p90) == (0, 0, None)
