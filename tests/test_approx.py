"""Sketch-based queries against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from plantline import jobs
from plantline.functions.calendar import month_start
from plantline.functions.measures import scrap_rate
from plantline.plans.model import FactoryModel


def test_quantiles_are_within_the_rank_tolerance(spark, sf01):
    model = FactoryModel.from_folder(spark, sf01)
    daily = (
        model.run_lineage.where(F.col("PlantID").isNotNull() & F.col("RunDate").isNotNull())
        .groupBy("PlantID", "RunDate")
        .agg(F.sum("ScrapQuantity").alias("s"), F.sum("ActualQuantity").alias("a"))
        .select("PlantID", scrap_rate("s", "a").alias("rate"))
    )
    rates = {}
    for r in daily.collect():
        rates.setdefault(r.PlantID, []).append(r.rate)
    got = {r.PlantID: r for r in jobs.approx_scrap_rate_quantiles(spark, sf01).collect()}
    assert set(got) == set(rates)
    for plant, values in rates.items():
        values.sort()
        n = len(values)
        assert got[plant].days == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            value = getattr(got[plant], col)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_active_work_orders_close_and_exact_when_small(spark, sf01):
    model = FactoryModel.from_folder(spark, sf01)
    exact = (
        model.run_lineage.where(F.col("RunDate").isNotNull())
        .groupBy("PlantID", month_start("RunDate").alias("month"))
        .agg(F.count_distinct("WorkOrderID").alias("n"))
    )
    truth = {(r.PlantID, r.month): r.n for r in exact.collect()}
    got = {(r.PlantID, r.month): r.active_work_orders for r in jobs.approx_active_work_orders(spark, sf01).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.1 * n
