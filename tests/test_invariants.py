"""Properties that hold for any input."""

from pyspark.sql import functions as F

from plantline import jobs
from plantline.plans.model import FactoryModel


def test_every_row_is_clean_quarantined_or_undecided(spark, odd):
    for r in jobs.undecided_rows(spark, odd).collect():
        assert r.clean_rows + r.quarantined_rows + r.undecided_rows == r.input_rows
        if r.table_name == "silver_qualityinspections":
            assert r.undecided_rows == 0


def test_quarantine_reasons_sum_to_quarantine_size(spark, odd):
    sizes = {r.table_name: r.quarantined_rows for r in jobs.undecided_rows(spark, odd).collect()}
    sums = {}
    for r in jobs.quarantine_reason_summary(spark, odd).collect():
        sums[r.table_name] = sums.get(r.table_name, 0) + r.quarantined_rows
    assert sums == {k: v for k, v in sizes.items() if v}


def test_gold_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        m = FactoryModel.from_folder(spark, sf001)
        results.append(sorted((tuple(r) for r in m.gold_production.collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_gold_sums_equal_lineage_sums_without_labels(spark, sf001):
    m = FactoryModel.from_folder(spark, sf001)
    lineage = m.run_lineage.agg(F.sum("ActualQuantity")).first()[0]
    daily = m.daily_output.agg(F.sum("actual")).first()[0]
    assert lineage == daily
