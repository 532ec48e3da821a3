"""Stored stages: reruns, restarts, logs and lifecycle jobs over a fresh lake each."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plantline import jobs
from plantline import schemas as S
from plantline.plans import lifecycle, stages
from plantline.plans.model import FactoryModel
from plantline.session import fresh_workspace
from plantline.sources.lake import Lake
from plantline.sources.tables import read_source


def lake_for(spark, label):
    return Lake(spark, fresh_workspace(spark, label))


def raw(spark, folder):
    return {n: read_source(spark, folder, n) for n in S.SOURCE_TABLES}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_is_overwritten_on_rerun(spark, sf001):
    lake = lake_for(spark, "bronze")
    first = rows(stages.bronze_ingest(lake, raw(spark, sf001), "2026-12-01 00:00:00"))
    second = rows(stages.bronze_ingest(lake, raw(spark, sf001), "2026-12-01 00:00:00"))
    assert first == second
    assert lake.read("bronze_workorders").count() == read_source(spark, sf001, S.WORKORDERS).count()


def test_dq_log_appends_runs_and_replaces_a_rerun(spark, sf001):
    lake = lake_for(spark, "dqlog")
    stages.bronze_ingest(lake, raw(spark, sf001), "2026-12-01 00:00:00")
    stages.silver_validation_run(lake, "run-0001", "2026-12-01 00:00:00")
    stages.silver_validation_run(lake, "run-0002", "2026-12-02 00:00:00")
    stages.silver_validation_run(lake, "run-0002", "2026-12-02 00:00:00")
    log = stages.read_dq_log(lake)
    assert log.count() == 24
    per_run = {r.run_id: r.n for r in log.groupBy("run_id").agg(F.sum("issue_count").alias("n")).collect()}
    assert per_run["run-0001"] == per_run["run-0002"]


def test_silver_partitions_every_row(spark, sf001):
    lake = lake_for(spark, "silver")
    stages.bronze_ingest(lake, raw(spark, sf001), "2026-12-01 00:00:00")
    stages.silver_validation_run(lake, "run-0001", "2026-12-01 00:00:00")
    for name in S.OPERATIONAL_TABLES:
        silver = S.silver_name(name)
        parts = sum(lake.read(f"{silver}{suffix}").count() for suffix in ("", "_quarantine", "_undecided"))
        assert parts == lake.read(f"bronze_{name}").count()


def test_refresh_resumes_after_a_stop(spark, sf001):
    sources = raw(spark, sf001)
    whole = stages.daily_refresh_run(lake_for(spark, "whole"), sources, "run-0001", "2026-12-01 00:00:00")
    lake = lake_for(spark, "resumed")
    partial = stages.daily_refresh_run(lake, sources, "run-0001", "2026-12-01 00:00:00", stages=("bronze", "silver"))
    assert {r.stage for r in partial.collect()} == {"bronze", "silver"}
    resumed = stages.daily_refresh_run(lake, sources, "run-0001", "2026-12-01 00:00:00")
    assert rows(resumed) == rows(whole)
    assert resumed.count() == 28
    assert stages.read_dq_log(lake).where("run_id = 'run-0001'").count() == 12
    assert stages.read_run_summary(lake).where("run_id = 'run-0001'").count() == 1


def test_incremental_ingest_adds_nothing_on_rerun(spark, sf001):
    lake = lake_for(spark, "incremental")
    first = {r.table_name: r for r in lifecycle.incremental_ingest(lake, raw(spark, sf001), "2026-12-01").collect()}
    second = {r.table_name: r for r in lifecycle.incremental_ingest(lake, raw(spark, sf001), "2026-12-02").collect()}
    for name in S.OPERATIONAL_TABLES:
        assert first[name].previous_mark is None
        assert second[name].previous_mark == first[name].new_mark
        assert second[name].rows_added == 0
        stored = lake.read(f"bronze_inc_{name}").count()
        assert stored == read_source(spark, sf001, name).count()


def test_incremental_ingest_takes_rows_above_the_mark_only(spark):
    lake = lake_for(spark, "incremental-mark")
    schema = S.SOURCE_SCHEMAS[S.WORKORDERS]
    d = date(2026, 10, 1)
    base = {n: spark.createDataFrame([], S.SOURCE_SCHEMAS[n]) for n in S.SOURCE_TABLES}
    base[S.WORKORDERS] = spark.createDataFrame([(1, 1, 1, 5, d, d), (2, 1, 1, 5, d, d)], schema)
    lifecycle.incremental_ingest(lake, base, "2026-12-01")
    # A later extract, made up for the test: one new id (dated in the past) and a repeat of it.
    later = dict(base)
    later[S.WORKORDERS] = spark.createDataFrame(
        [(1, 1, 1, 5, d, d), (2, 1, 1, 5, d, d), (3, 1, 1, 5, date(2025, 1, 1), d), (3, 1, 1, 5, date(2025, 1, 1), d)],
        schema,
    )
    report = {r.table_name: r for r in lifecycle.incremental_ingest(lake, later, "2026-12-02").collect()}
    assert (report["workorders"].previous_mark, report["workorders"].new_mark, report["workorders"].rows_added) == (2, 3, 2)
    assert lake.read("bronze_inc_workorders").count() == 4
    assert report["inventory"].previous_mark is None and report["inventory"].rows_added == 0


def test_history_keeps_batches_and_replaces_a_rerun(spark, sf001):
    lake = lake_for(spark, "history")
    sources = raw(spark, sf001)
    lifecycle.bronze_history_ingest(lake, sources, "2026-12-01", "2026-12-01")
    lifecycle.bronze_history_ingest(lake, sources, "2026-12-02", "2026-12-02")
    out = lifecycle.bronze_history_ingest(lake, sources, "2026-12-02", "2026-12-02")
    assert out.count() == 14
    current = lake.read_view("bronze_workorders_current")
    assert current.select("batch_id").distinct().collect()[0][0] == "2026-12-02"
    assert current.count() == sources[S.WORKORDERS].count()


def test_date_range_rerun_replaces_only_its_dates(spark, sf001):
    lake = lake_for(spark, "bydate")
    gold = FactoryModel.from_folder(spark, sf001).gold_production
    lifecycle.write_by_date(lake, gold, "t")
    # The range run sees a version where 2026-10-02 lost all its rows.
    changed = gold.where(F.col("date") != F.lit("2026-10-02").cast("date"))
    changed = changed.withColumn(
        "total_actual_qty",
        F.when(F.col("date") == F.lit("2026-10-03").cast("date"), F.lit(-1)).otherwise(F.col("total_actual_qty")).cast("bigint"),
    )
    lifecycle.replace_dates(lake, changed, "t", lifecycle.date_range("2026-10-02", "2026-10-03"))
    stored = lifecycle.read_by_date(lake, "t")

    def by_day(df, d):
        return df.where(F.col("date") == F.lit(d).cast("date"))

    assert by_day(stored, "2026-10-02").count() == 0
    assert {r.total_actual_qty for r in by_day(stored, "2026-10-03").collect()} == {-1}
    untouched = stored.where(~F.col("date").isin("2026-10-02", "2026-10-03") | F.col("date").isNull())
    expected = gold.where(~F.col("date").isin("2026-10-02", "2026-10-03") | F.col("date").isNull())
    assert rows(untouched) == rows(expected)


def test_retention_moves_rows_once(spark, sf001):
    lake = lake_for(spark, "retention")
    sources = raw(spark, sf001)
    lifecycle.seed_retained(lake, sources)
    first = rows(lifecycle.retention_archive(lake, "2026-10-01"))
    again = rows(lifecycle.retention_archive(lake, "2026-10-01"))
    assert first == again
    for name, kept, archived in first:
        assert kept + archived == sources[name].count()
        date_col = S.BUSINESS_DATE[name]
        expected = sources[name].where(F.col(date_col) < F.lit("2026-10-01").cast("date")).count()
        assert archived == expected


@pytest.mark.parametrize("cutoff", ["2026-09-20", "2026-10-01", "2026-10-20"])
def test_retention_recovers_from_a_stop_after_the_archive_write(spark, sf001, cutoff):
    lake = lake_for(spark, f"retention-stop-{cutoff}")
    sources = raw(spark, sf001)
    lifecycle.seed_retained(lake, sources)
    # Stop after step 1: the archive partition is written, the kept version is not moved.
    kept = lifecycle.read_kept(lake, S.PRODUCTIONRUNS)
    old = kept.where(F.col("RunDate") < F.lit("2026-10-01").cast("date"))
    old = old.withColumns({"archived_before": F.lit("2026-10-01"), "kept_version": F.lit(0)})
    lake.replace_partitions(old, f"archive_{S.PRODUCTIONRUNS}", ["kept_version"])
    lifecycle.retention_archive(lake, cutoff)
    columns = sources[S.PRODUCTIONRUNS].columns
    archive = lifecycle.read_archive(lake, S.PRODUCTIONRUNS, lifecycle.kept_versions(lake)[S.PRODUCTIONRUNS])
    both = lifecycle.read_kept(lake, S.PRODUCTIONRUNS).unionByName(archive.select(columns))
    assert both.exceptAll(sources[S.PRODUCTIONRUNS]).isEmpty() and sources[S.PRODUCTIONRUNS].exceptAll(both).isEmpty()


def test_table_metrics_rerun_replaces_its_rows(spark, sf001):
    lake = lake_for(spark, "metrics")
    sources = raw(spark, sf001)
    lifecycle.record_table_metrics(lake, sources, "run-0001", "2026-12-01 00:00:00")
    out = lifecycle.record_table_metrics(lake, sources, "run-0001", "2026-12-01 00:00:00")
    columns = sum(len(S.SOURCE_SCHEMAS[n].fields) for n in S.SOURCE_TABLES)
    assert out.count() == columns
    assert lake.read("table_metrics", S.TABLE_METRICS_SCHEMA).count() == columns


def test_refresh_replaces_only_dates_touched_by_new_runs(spark, sf001):
    model = FactoryModel.from_folder(spark, sf001)
    runs = model.sources.productionruns
    top = runs.agg(F.max("ProductionRunID")).first()[0]
    mark = top - 200
    frames = {n: model.sources.table(n) for n in S.SOURCE_TABLES}
    frames[S.PRODUCTIONRUNS] = runs.where(F.col("ProductionRunID") <= mark)
    from plantline.sources.tables import sources_from_frames

    earlier = FactoryModel(sources_from_frames(frames))
    lake = lake_for(spark, "late-rows")
    lifecycle.write_by_date(lake, earlier.gold_production, "t")
    out = lifecycle.refresh_touched_dates(lake, model.gold_production, runs, mark, "t")
    touched = lifecycle.touched_dates(runs, mark)
    assert touched
    expected = model.gold_production.where(F.date_format("date", "yyyy-MM-dd").isin(touched))
    assert rows(out) == rows(expected)
    # Dates no new run touches keep the earlier totals.
    stored = lifecycle.read_by_date(lake, "t")
    untouched = stored.where(~F.date_format("date", "yyyy-MM-dd").isin(touched) | F.col("date").isNull())
    earlier_untouched = earlier.gold_production.where(
        ~F.date_format("date", "yyyy-MM-dd").isin(touched) | F.col("date").isNull()
    )
    assert rows(untouched) == rows(earlier_untouched)


def test_empty_sources_run_through_every_stage(spark):
    empty = {n: spark.createDataFrame([], S.SOURCE_SCHEMAS[n]) for n in S.SOURCE_TABLES}
    lake = lake_for(spark, "empty")
    out = stages.daily_refresh_run(lake, empty, "run-0001", "2026-12-01 00:00:00")
    assert out.count() == 28
    assert {r.row_count for r in out.collect()} == {0}
    log = stages.read_dq_log(lake).collect()
    assert len(log) == 12 and {r.issue_count for r in log} == {0}
    assert [tuple(r)[1:4] for r in stages.read_run_summary(lake).collect()] == [(0, 0, 0)]


def test_stored_view_is_not_another_queries_view(spark, sf001):
    jobs.vw_production_kpi_daily(spark, sf001).createOrReplaceTempView("vw_production_kpi_daily")
    empty = {n: spark.createDataFrame([], S.SOURCE_SCHEMAS[n]) for n in S.SOURCE_TABLES}
    full, other = lake_for(spark, "view-full"), lake_for(spark, "view-empty")
    counted = stages.daily_refresh_run(full, raw(spark, sf001), "run-0001", "2026-12-01 00:00:00")
    stages.daily_refresh_run(other, empty, "run-0001", "2026-12-01 00:00:00")
    assert other.read_view("vw_production_kpi_daily").count() == 0
    stored = counted.where("table_name = 'vw_production_kpi_daily'").first().row_count
    assert full.read_view("vw_production_kpi_daily").count() == stored > 0


def test_failed_stage_halts_later_stages_and_rerun_completes(spark, sf001):
    import pytest

    good = raw(spark, sf001)
    broken = dict(good)
    # A source made up for the test whose rows fail when the bronze stage reads them.
    broken[S.INVENTORY] = good[S.INVENTORY].withColumn("QuantityOnHand", F.raise_error(F.lit("source unavailable")))
    lake = lake_for(spark, "halt")
    with pytest.raises(Exception):
        stages.daily_refresh_run(lake, broken, "run-0001", "2026-12-01 00:00:00")
    progress = lake.read_or_empty(stages.PROGRESS, stages.PROGRESS_SCHEMA)
    assert progress.count() == 0
    assert stages.read_dq_log(lake).count() == 0
    out = stages.daily_refresh_run(lake, good, "run-0001", "2026-12-01 00:00:00")
    assert out.count() == 28
    assert stages.read_dq_log(lake).count() == 12


def test_silver_reads_the_newest_history_batch(spark, sf001):
    sources = raw(spark, sf001)
    lake = lake_for(spark, "history-silver")
    # An older batch made up for the test: the work orders without their last 100 ids.
    older = dict(sources)
    top = sources[S.WORKORDERS].agg(F.max("WorkOrderID")).first()[0]
    older[S.WORKORDERS] = sources[S.WORKORDERS].where(F.col("WorkOrderID") <= top - 100)
    lifecycle.bronze_history_ingest(lake, older, "2026-11-30", "2026-11-30 00:00:00")
    lifecycle.bronze_history_ingest(lake, sources, "2026-12-01", "2026-12-01 00:00:00")
    from_history = rows(stages.silver_validation_run(lake, "run-h", "2026-12-01 00:00:00", from_history=True))
    plain = lake_for(spark, "plain-silver")
    stages.bronze_ingest(plain, sources, "2026-12-01 00:00:00")
    direct = rows(stages.silver_validation_run(plain, "run-h", "2026-12-01 00:00:00"))
    assert from_history == direct
