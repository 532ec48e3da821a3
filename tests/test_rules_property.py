"""Random tables (made up by the test) classified by Spark and by a plain Python
reading of the twelve rules must agree row for row, NULLs and cascades included."""

from collections import Counter
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plantline import schemas as S
from plantline.plans.model import FactoryModel
from plantline.sources.tables import sources_from_frames

D0 = date(2026, 10, 1)
maybe_int = st.one_of(st.none(), st.integers(-3, 5))
maybe_date = st.one_of(st.none(), st.integers(0, 4).map(lambda d: D0 + timedelta(days=d)))
small_id = st.one_of(st.none(), st.integers(1, 6))

workorders = st.lists(st.tuples(st.integers(1, 6), small_id, small_id, maybe_int, maybe_date, maybe_date), max_size=12)
runs = st.lists(st.tuples(st.integers(1, 8), small_id, maybe_int, maybe_int, maybe_date), max_size=15)
inspections = st.lists(st.tuples(st.integers(1, 8), st.one_of(st.none(), st.integers(1, 8)), st.just("Burr"), maybe_int, maybe_date), max_size=15)
inventory = st.lists(st.tuples(st.integers(1, 8), small_id, small_id, maybe_int, maybe_date), max_size=12)
PLANTS = [(1, "A", "X"), (2, "B", "Y"), (2, "B2", "Y")]
PRODUCTS = [(1, "P", "C"), (3, "Q", "C")]


def lt(a, b):
    return None if a is None or b is None else a < b


def classify(rules):
    if any(r is True for r in rules):
        return "quarantined", next(i for i, r in enumerate(rules) if r is True)
    if all(r is False for r in rules):
        return "clean", None
    return "undecided", None


def brute_force(wo, rn, qi, iv):
    out = Counter()
    clean_wo = set()
    for row in wo:
        q, s, e = row[3], row[4], row[5]
        st_, i = classify([q is None, None if q is None else q <= 0, lt(e, s)])
        out[("wo", row, st_, i)] += 1
        if st_ == "clean":
            clean_wo.add(row[0])
    clean_runs = set()
    for row in rn:
        st_, i = classify([lt(row[2], 0), lt(row[3], 0), row[1] is None or row[1] not in clean_wo])
        out[("run", row, st_, i)] += 1
        if st_ == "clean":
            clean_runs.add(row[0])
    for row in qi:
        st_, i = classify([row[3] is None, lt(row[3], 0), row[1] is None or row[1] not in clean_runs])
        out[("insp", row, st_, i)] += 1
    plants = {p[0] for p in PLANTS}
    products = {p[0] for p in PRODUCTS}
    for row in iv:
        st_, i = classify([lt(row[3], 0), row[1] is None or row[1] not in products, row[2] is None or row[2] not in plants])
        out[("inv", row, st_, i)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(wo=workorders, rn=runs, qi=inspections, iv=inventory)
def test_spark_matches_a_plain_reading_of_the_rules(spark, wo, rn, qi, iv):
    data = {
        S.PLANTS: PLANTS, S.PRODUCTS: PRODUCTS, S.SUPPLIERS: [],
        S.WORKORDERS: wo, S.PRODUCTIONRUNS: rn, S.QUALITYINSPECTIONS: qi, S.INVENTORY: iv,
    }
    frames = {n: spark.createDataFrame(data[n], S.SOURCE_SCHEMAS[n]) for n in S.SOURCE_TABLES}
    model = FactoryModel(sources_from_frames(frames))
    got = Counter()
    for tag, v in zip(("wo", "run", "insp", "inv"), model.validations()):
        reasons = [rule.reason for rule in v.rules]
        cols = S.SOURCE_SCHEMAS[v.table_name.replace("silver_", "")].fieldNames()
        for r in v.routed().collect():
            index = reasons.index(r.dq_reason) if r.dq_reason is not None else None
            got[(tag, tuple(r[c] for c in cols), r.status, index)] += 1
    assert got == brute_force(wo, rn, qi, iv)


plant_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", None]), st.just("L")), max_size=5)
product_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["P", "Q"]), st.sampled_from(["C", "c ", None])), max_size=5)


def brute_gold(wo, rn, plants, products):
    clean_wo = [r for r in wo if classify([r[3] is None, None if r[3] is None else r[3] <= 0, lt(r[5], r[4])])[0] == "clean"]
    clean_ids = {r[0] for r in clean_wo}
    clean_runs = [
        r for r in rn
        if classify([lt(r[2], 0), lt(r[3], 0), r[1] is None or r[1] not in clean_ids])[0] == "clean"
    ]
    sums = Counter()
    scraps = Counter()
    for run in clean_runs:
        for order in clean_wo:
            if order[0] != run[1]:
                continue
            plant_labels = [p[1] for p in plants if order[2] is not None and p[0] == order[2]] or [None]
            product_labels = [(p[1], p[2]) for p in products if order[1] is not None and p[0] == order[1]] or [(None, None)]
            for pname in plant_labels:
                for prod_name, cat in product_labels:
                    key = (run[4], order[2], pname, order[1], prod_name, cat)
                    sums[key] += run[2]
                    scraps[key] += run[3]
    return {k: (sums[k], scraps[k]) for k in sums}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(wo=workorders, rn=runs, plants=plant_rows, products=product_rows)
def test_gold_production_matches_pairwise_sums(spark, wo, rn, plants, products):
    data = {
        S.PLANTS: plants, S.PRODUCTS: products, S.SUPPLIERS: [],
        S.WORKORDERS: wo, S.PRODUCTIONRUNS: rn, S.QUALITYINSPECTIONS: [], S.INVENTORY: [],
    }
    frames = {n: spark.createDataFrame(data[n], S.SOURCE_SCHEMAS[n]) for n in S.SOURCE_TABLES}
    model = FactoryModel(sources_from_frames(frames))
    got = {
        (r.date, r.PlantID, r.PlantName, r.ProductID, r.ProductName, r.Category): (r.total_actual_qty, r.total_scrap_qty)
        for r in model.gold_production.collect()
    }
    assert got == brute_gold(wo, rn, plants, products)


def brute_quality(wo, rn, qi, plants, products):
    clean_wo = [r for r in wo if classify([r[3] is None, None if r[3] is None else r[3] <= 0, lt(r[5], r[4])])[0] == "clean"]
    clean_ids = {r[0] for r in clean_wo}
    clean_runs = [
        r for r in rn
        if classify([lt(r[2], 0), lt(r[3], 0), r[1] is None or r[1] not in clean_ids])[0] == "clean"
    ]
    run_ids = {r[0] for r in clean_runs}
    clean_insp = [
        q for q in qi if classify([q[3] is None, lt(q[3], 0), q[1] is None or q[1] not in run_ids])[0] == "clean"
    ]
    sums = Counter()
    for q in clean_insp:
        for run in clean_runs:
            if run[0] != q[1]:
                continue
            for order in clean_wo:
                if order[0] != run[1]:
                    continue
                plant_labels = [p[1] for p in plants if order[2] is not None and p[0] == order[2]] or [None]
                product_labels = [p[1] for p in products if order[1] is not None and p[0] == order[1]] or [None]
                for pname in plant_labels:
                    for prod_name in product_labels:
                        sums[(q[4], order[2], pname, order[1], prod_name, q[2])] += q[3]
    return dict(sums)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(wo=workorders, rn=runs, qi=inspections, plants=plant_rows, products=product_rows)
def test_gold_quality_matches_triple_sums(spark, wo, rn, qi, plants, products):
    data = {
        S.PLANTS: plants, S.PRODUCTS: products, S.SUPPLIERS: [],
        S.WORKORDERS: wo, S.PRODUCTIONRUNS: rn, S.QUALITYINSPECTIONS: qi, S.INVENTORY: [],
    }
    frames = {n: spark.createDataFrame(data[n], S.SOURCE_SCHEMAS[n]) for n in S.SOURCE_TABLES}
    model = FactoryModel(sources_from_frames(frames))
    got = {
        (r.date, r.PlantID, r.PlantName, r.ProductID, r.ProductName, r.DefectType): r.total_defects
        for r in model.gold_quality.collect()
    }
    assert got == brute_quality(wo, rn, qi, plants, products)
