"""Edge rows for the twelve rules, NULL logic, label joins and ratios.

Every table here is made up for the test.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plantline import schemas as S
from plantline.functions.labels import defect_class
from plantline.functions.measures import scrap_rate
from plantline.operators import star
from plantline.plans.model import FactoryModel
from plantline.sources.tables import conform, sources_from_frames

D = date(2026, 10, 5)


def frames(spark, **rows):
    out = {}
    for name in S.SOURCE_TABLES:
        out[name] = spark.createDataFrame(rows.get(name, []), S.SOURCE_SCHEMAS[name])
    return out


def model(spark, **rows):
    return FactoryModel(sources_from_frames(frames(spark, **rows)))


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def counts(m):
    rows = []
    for v in m.validations():
        rows += [(r.rule_name, r.issue_count) for r in v.rule_counts().collect()]
    return dict(rows)


PLANT = [(1, "Plant One", "North")]
PRODUCT = [(10, "Bolt", "Fasteners")]


def test_work_order_rules_and_undecided(spark):
    m = model(
        spark,
        plants=PLANT,
        products=PRODUCT,
        workorders=[
            (1, 10, 1, 1, D, D),  # quantity 1, start = end: clean
            (2, 10, 1, None, D, date(2026, 10, 1)),  # NULL quantity and end < start
            (3, 10, 1, 10, D, None),  # positive quantity, NULL end: undecided
            (4, 10, 1, 0, D, D),  # zero quantity
            (5, 10, 1, -3, None, None),  # negative quantity, NULL dates
        ],
    )
    wo = m.workorders
    assert ids(wo.clean(), "WorkOrderID") == [1]
    q = {r.WorkOrderID: r.dq_reason for r in wo.quarantined("2026-12-01 00:00:00").collect()}
    assert q == {2: "PlannedQuantity is NULL", 4: "PlannedQuantity <= 0", 5: "PlannedQuantity <= 0"}
    assert ids(wo.undecided(), "WorkOrderID") == [3]
    c = counts(m)
    assert c["PlannedQuantity_not_null"] == 1
    assert c["PlannedQuantity_positive"] == 2
    assert c["EndDate_after_StartDate"] == 1


def test_run_rules_cascade_and_null_keys(spark):
    m = model(
        spark,
        plants=PLANT,
        products=PRODUCT,
        workorders=[(1, 10, 1, 5, D, D), (2, 10, 1, None, D, D), (3, 10, 1, 10, D, None)],
        productionruns=[
            (100, 1, 10, 1, D),  # clean
            (101, 2, 10, 1, D),  # work order quarantined: rule 6
            (102, 3, 10, 1, D),  # work order undecided: rule 6
            (103, None, 10, 1, D),  # NULL work order: rule 6
            (104, 1, None, -1, D),  # NULL actual, scrap -1: rule 5
            (105, 1, None, 0, D),  # NULL actual, clean work order: undecided
            (106, 1, -2, 0, D),  # rule 4
            (107, 99, 0, 0, D),  # unknown work order: rule 6
        ],
        qualityinspections=[
            (500, 100, "Burr", 2, D),  # clean
            (501, 101, "Burr", 1, D),  # run rejected: rule 9
            (502, 100, "Burr", None, D),  # rule 7
            (503, None, "Burr", 1, D),  # rule 9
        ],
    )
    runs = m.productionruns
    assert ids(runs.clean(), "ProductionRunID") == [100]
    reasons = {r.ProductionRunID: r.dq_reason for r in runs.quarantined("2026-12-01").collect()}
    assert reasons[101] == reasons[102] == reasons[103] == reasons[107] == "WorkOrderID not found in silver_workorders"
    assert reasons[104] == "ScrapQuantity < 0"
    assert reasons[106] == "ActualQuantity < 0"
    assert ids(runs.undecided(), "ProductionRunID") == [105]
    insp = m.qualityinspections
    assert ids(insp.clean(), "InspectionID") == [500]
    assert insp.undecided().count() == 0
    reasons = {r.InspectionID: r.dq_reason for r in insp.quarantined("2026-12-01").collect()}
    assert reasons == {
        501: "ProductionRunID not found in silver_productionruns",
        502: "DefectCount is NULL",
        503: "ProductionRunID not found in silver_productionruns",
    }


def test_inventory_reason_order_and_independent_counts(spark):
    m = model(
        spark,
        plants=PLANT,
        products=PRODUCT,
        inventory=[(1, 77, 88, -1, D), (2, 10, 1, None, D), (3, 10, 1, 0, D), (4, None, 1, 5, D)],
    )
    inv = m.inventory
    q = {r.InventoryID: r.dq_reason for r in inv.quarantined("2026-12-01").collect()}
    assert q == {1: "QuantityOnHand < 0", 4: "ProductID not found in products"}
    assert ids(inv.undecided(), "InventoryID") == [2]
    assert ids(inv.clean(), "InventoryID") == [3]
    c = counts(m)
    assert (c["QuantityOnHand_nonnegative"], c["ProductID_exists"], c["PlantID_exists"]) == (1, 2, 1)


def test_malformed_quantity_meets_rule_one(spark):
    raw = spark.createDataFrame(
        [(1, 10, 1, "x", D, D)],
        "WorkOrderID bigint, ProductID bigint, PlantID bigint, PlannedQuantity string, "
        "PlannedStartDate date, PlannedEndDate date",
    )
    typed = conform(raw, S.SOURCE_SCHEMAS[S.WORKORDERS])
    f = frames(spark)
    f[S.WORKORDERS] = typed
    m = FactoryModel(sources_from_frames(f))
    assert [r.dq_reason for r in m.workorders.quarantined("2026-12-01").collect()] == ["PlannedQuantity is NULL"]


def test_repeated_plant_doubles_gold_and_unknown_plant_keeps_null_label(spark):
    m = model(
        spark,
        plants=[(1, "Plant One", "North"), (1, "Plant One", "North")],
        products=PRODUCT,
        workorders=[(1, 10, 1, 5, D, D), (2, 10, 42, 5, D, D)],
        productionruns=[(100, 1, 100, 0, D), (101, 2, 7, 1, D)],
    )
    gold = {r.PlantID: (r.PlantName, r.total_actual_qty) for r in m.gold_production.collect()}
    assert gold == {1: ("Plant One", 200), 42: (None, 7)}
    assert m.dim_plant.count() == 1


def test_inventory_counts_of_a_day_add_up(spark):
    m = model(
        spark, plants=PLANT, products=PRODUCT, inventory=[(1, 10, 1, 5, D), (2, 10, 1, 7, D)]
    )
    assert [r.qty_on_hand for r in m.gold_inventory.collect()] == [12]


def test_long_labels_are_cut_in_the_dimension_only(spark):
    long_name = "P" * 120
    m = model(
        spark,
        plants=[(1, long_name, "North")],
        products=PRODUCT,
        workorders=[(1, 10, 1, 5, D, D)],
        productionruns=[(100, 1, 3, 0, D)],
    )
    assert len(m.gold_production.first().PlantName) == 120
    assert len(m.dim_plant.first().PlantName) == 100


def test_weekday_numbers_start_on_sunday(spark):
    gold = spark.createDataFrame([(date(2024, 1, 7),), (date(2024, 1, 9),)], "date date")
    got = {r.date: r.weekday_num for r in star.dim_date(gold).collect()}
    assert got == {date(2024, 1, 7): 1, date(2024, 1, 9): 3}


def test_scrap_rate_divides_by_actual_and_is_zero_without_output(spark):
    df = spark.createDataFrame([(0, 5), (100, 5), (2, 5)], "a bigint, s bigint")
    got = sorted(r.rate for r in df.select(scrap_rate("s", "a").alias("rate")).collect())
    assert got == [0.0, 0.05, 2.5]


def test_empty_sources_give_twelve_zero_counts(spark):
    c = counts(model(spark))
    assert len(c) == 12 and set(c.values()) == {0}


@pytest.mark.parametrize(
    "raw, folded",
    [
        (" Burr ", "burr"),
        ("BURR", "burr"),
        ("\u00a0Burr", "burr"),
        ("", "unknown"),
        (None, "unknown"),
        ("Bur\u200br", "bur\u200br"),
        ("B\u00farr", "b\u00farr"),
    ],
)
def test_defect_class_folds_case_and_edge_space_only(spark, raw, folded):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(defect_class(F.col("t"))).first()[0] == folded


def test_reconciliation_is_zero_with_unique_labels_and_shows_repeats(spark):
    from plantline.operators.audit import gold_reconciliation

    def differences(plants):
        m = model(
            spark,
            plants=plants,
            products=PRODUCT,
            workorders=[(1, 10, 1, 5, D, D)],
            productionruns=[(100, 1, 40, 2, D)],
            qualityinspections=[(500, 100, "Burr", 3, D)],
            inventory=[(1, 10, 1, 9, D)],
        )
        out = gold_reconciliation(
            m.daily_output, m.daily_defects, m.clean_inventory, m.gold_production, m.gold_quality, m.gold_inventory
        )
        return {r.measure: r.difference for r in out.collect()}

    assert set(differences(PLANT).values()) == {0}
    doubled = differences(PLANT + PLANT)
    assert doubled == {"total_actual_qty": 40, "total_scrap_qty": 2, "total_defects": 3, "qty_on_hand": 9}
