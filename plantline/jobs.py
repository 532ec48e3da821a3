"""Runnable queries: each takes a session and a folder of source tables.

Every function reads the seven source tables from ``folder`` (one Parquet
file per table) and returns a DataFrame; jobs that store tables keep them in
a fresh workspace under the session's lake folder and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline import schemas as S
from plantline.functions.frames import union_all
from plantline.operators import (
    audit,
    changes,
    gold,
    inventory,
    monitor,
    planning,
    production,
    profiling,
    quality,
    recovery,
    star,
)
from plantline.operators.silver import RULE_SPECS
from plantline.plans import change_feeds, lifecycle, restore, stages
from plantline.plans.model import (
    DEFAULT_INGEST_TS,
    DEFAULT_RUN_ID,
    DEFAULT_RUN_TS,
    SECOND_RUN_ID,
    SECOND_RUN_TS,
    FactoryModel,
)
from plantline.session import LAKE_CONF, apply_job_conf, fresh_workspace, size_shuffles
from plantline.sources.lake import Lake
from plantline.sources.tables import load_sources, read_source, sources_from_frames, stored_bytes

# Day up to which the carried-forward inventory series runs when none is given.
DEFAULT_CARRY_FORWARD_END = "2026-11-29"

# Time of the refresh that follows the week of changes after the extract.
CHANGES_RUN_TS = "2026-12-07 00:00:00"

# The two validation and gold runs that the log queries record.
LOG_RUNS = [(DEFAULT_RUN_ID, DEFAULT_RUN_TS), (SECOND_RUN_ID, SECOND_RUN_TS)]


def prepare(spark: SparkSession, folder: str) -> None:
    """Set the session up for jobs over the source tables of a folder."""
    apply_job_conf(spark)
    size_shuffles(spark, stored_bytes(spark, folder, S.SOURCE_TABLES))


def _model(spark: SparkSession, folder: str) -> FactoryModel:
    prepare(spark, folder)
    return FactoryModel.from_folder(spark, folder)


def _sources(spark: SparkSession, folder: str):
    prepare(spark, folder)
    return load_sources(spark, folder)


# Silver -----------------------------------------------------------------------
def silver_workorders(spark: SparkSession, folder: str) -> DataFrame:
    """Work orders passing all three work-order rules, unchanged, with ingestion_ts."""
    return _model(spark, folder).workorders.clean()


def silver_workorders_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Work orders breaking a work-order rule, with the first broken rule's reason and the quarantine time."""
    return _model(spark, folder).workorders.quarantined(DEFAULT_RUN_TS)


def silver_productionruns(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with non-negative quantities whose work order is clean, unchanged."""
    return _model(spark, folder).productionruns.clean()


def silver_productionruns_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Runs breaking a run rule, including runs of missing or rejected work orders, with the first reason."""
    return _model(spark, folder).productionruns.quarantined(DEFAULT_RUN_TS)


def silver_qualityinspections(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections with a non-negative count whose run is clean; defect types exactly as given."""
    return _model(spark, folder).qualityinspections.clean()


def silver_qualityinspections_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Inspections breaking an inspection rule, including those of rejected or missing runs, with the first reason."""
    return _model(spark, folder).qualityinspections.quarantined(DEFAULT_RUN_TS)


def silver_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory counts with a non-negative quantity whose product and plant exist in the reference tables."""
    return _model(spark, folder).inventory.clean()


def silver_inventory_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory counts that are negative or name an unknown product or plant, with the first reason."""
    return _model(spark, folder).inventory.quarantined(DEFAULT_RUN_TS)


def silver_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Plants with declared types; nothing removed, repeats and conflicting names kept."""
    return _model(spark, folder).reference(S.PLANTS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with declared types; nothing removed or trimmed."""
    return _model(spark, folder).reference(S.PRODUCTS)


def silver_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers with declared types; nothing removed."""
    return _model(spark, folder).reference(S.SUPPLIERS)


def undecided_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per operational table: input, clean, quarantined and undecided row counts (undecided: a NULL left a rule open)."""
    parts = [v.status_counts() for v in _model(spark, folder).validations()]
    return union_all(parts)


def dq_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve rule counts of one validation, each rule counted on its own, zeros included."""
    return union_all([v.rule_counts() for v in _model(spark, folder).validations()])


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per table and first-failure reason."""
    model = _model(spark, folder)
    return audit.quarantine_reason_summary(
        {v.table_name: v.quarantined(DEFAULT_RUN_TS) for v in model.validations()}
    )


def cascade_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and inspections rejected only by the parent check, by the parent's fate (NULL key, missing, rejected)."""
    model = _model(spark, folder)
    return quality.cascade_rejections(
        model.productionruns.annotated,
        model.qualityinspections.annotated,
        model.sources.workorders,
        model.sources.productionruns,
    )


# Lineage and gold ---------------------------------------------------------------
def run_work_order_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean run paired with each clean row of its work order, carrying plant and product."""
    return _model(spark, folder).run_lineage


def inspection_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean inspection traced through its clean run to its clean work order, plant and product."""
    return _model(spark, folder).inspection_lineage


def gold_production_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily actual and scrap per plant and product, labelled; stored as the gold table and read back."""
    return _store(spark, _model(spark, folder).gold_production, "gold_production_daily")


def gold_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily defects per plant, product and exact defect type, dated by inspection; stored and read back."""
    return _store(spark, _model(spark, folder).gold_quality, "gold_quality_daily")


def gold_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily on-hand per plant and product as the sum of that day's clean counts; stored and read back."""
    return _store(spark, _model(spark, folder).gold_inventory, "gold_inventory_snapshot")


# Star (as queries; the stored build is plans.warehouse) ------------------------
def vw_production_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily output and scrap rate per plant and product, with calendar and labels."""
    return _model(spark, folder).kpi


def latest_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The ten KPI rows with the latest dates, ties broken by ids and labels."""
    return star.latest_kpis(_model(spark, folder).kpi)


# Production reports -------------------------------------------------------------
def plant_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly runs, actual and scrap per plant, scrap rate as a ratio of sums."""
    return production.plant_performance(_model(spark, folder).daily_output)


def plant_output_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly actual output per plant and its change from the calendar month before."""
    return production.plant_output_month_change(production.plant_performance(_model(spark, folder).daily_output))


def rolling_7day_production(spark: SparkSession, folder: str) -> DataFrame:
    """Per plant and production day, totals over the seven calendar days ending that day."""
    return production.rolling_7day_production(_model(spark, folder).daily_output)


def production_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily actual output per plant and day of the week."""
    return production.production_by_weekday(_model(spark, folder).daily_output)


def top_scrap_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most scrapped units over all clean runs."""
    return production.top_scrap_products(_model(spark, folder).daily_output)


def category_production_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Production totals per category and month, per category, and overall."""
    model = _model(spark, folder)
    return production.category_production_rollup(model.daily_output, model.sources.products)


def work_order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Planned versus produced good quantity for each clean work order."""
    model = _model(spark, folder)
    return production.work_order_fulfilment(model.clean_workorders, model.runs_passing)


def runs_outside_plan_window(spark: SparkSession, folder: str) -> DataFrame:
    """Clean runs dated outside their work order's planned window, with the distance in days."""
    model = _model(spark, folder)
    return production.runs_outside_plan_window(model.runs_passing, model.clean_workorders)


def approx_scrap_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each plant's daily scrap rate."""
    return production.approx_scrap_rate_quantiles(_model(spark, folder).daily_output)


def approx_active_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct work orders with clean output per plant and month (exact below 200)."""
    return production.approx_active_work_orders(_model(spark, folder).daily_output)


def plant_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Output, scrap, defects and on-hand stock per plant and day."""
    model = _model(spark, folder)
    return production.plant_daily_scorecard(model.daily_output, model.daily_defects, model.clean_inventory)


# Quality reports ---------------------------------------------------------------
def defect_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Defects per unit produced per date, plant and product."""
    model = _model(spark, folder)
    return quality.defect_rate(model.daily_defects, model.daily_output)


def defect_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Per plant, folded defect types ranked by defects with share and cumulative share."""
    return quality.defect_pareto(_model(spark, folder).daily_defects)


def defect_type_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every defect type as written and the usual spelling it stands for, so reports can count one defect as one."""
    return quality.defect_type_spellings(_sources(spark, folder).qualityinspections)


def inspection_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Clean inspections dated before the run they inspect."""
    model = _model(spark, folder)
    return quality.inspection_date_anomalies(model.inspections_passing, model.clean_runs)


# Inventory ----------------------------------------------------------------------
def inventory_latest_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest counted day and its summed on-hand per plant and product."""
    return inventory.inventory_latest_position(_model(spark, folder).clean_inventory)


def inventory_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per plant, the share of tracked products whose latest on-hand is above zero."""
    return inventory.inventory_availability(
        inventory.inventory_latest_position(_model(spark, folder).clean_inventory)
    )


def inventory_daily_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Daily on-hand per plant and product up to the end date, carrying the last count forward."""
    return inventory.inventory_daily_carry_forward(
        _model(spark, folder).clean_inventory, DEFAULT_CARRY_FORWARD_END
    )


# Monitoring --------------------------------------------------------------------
def _inventory_batch_counts(model: FactoryModel) -> DataFrame:
    v = model.inventory
    return monitor.batch_rule_counts(v.annotated, v.rules, "LastUpdated")


def dq_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rule counts per daily batch and their change from the batch before."""
    return monitor.dq_trend(_inventory_batch_counts(_model(spark, folder)))


def dq_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rule counts flagged when far from the previous seven daily batches."""
    return monitor.dq_drift(_inventory_batch_counts(_model(spark, folder)))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Daily batches whose gold inventory row count is far from the previous seven batches."""
    model = _model(spark, folder)
    batches = monitor.daily_batches(model.sources.inventory, "LastUpdated")
    return monitor.volume_anomalies(batches, model.gold_inventory)


# Profiles ----------------------------------------------------------------------
def source_table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the seven source tables."""
    return profiling.source_table_census(_sources(spark, folder).items())


def next_key_start(spark: SparkSession, folder: str) -> DataFrame:
    """Per operational table, the highest id (or the empty-table default) and the next id."""
    sources = _sources(spark, folder)
    return profiling.next_key_start([(n, sources.table(n)) for n in S.OPERATIONAL_TABLES])


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids found in two or more rows of a source table, with row and version counts."""
    return profiling.duplicate_key_report(_sources(spark, folder).items())


def dimension_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plant and product ids carrying more than one label pair after the 100-character cut."""
    sources = _sources(spark, folder)
    return profiling.dimension_label_conflicts(sources.plants, sources.products)


def workorder_dimension_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Clean work orders whose plant or product is NULL or unknown."""
    model = _model(spark, folder)
    return profiling.workorder_dimension_gaps(model.clean_workorders, model.sources.plants, model.sources.products)


# Stored stages --------------------------------------------------------------------
# These jobs write tables. Each call works in a fresh workspace folder under the
# session's lake folder, so calls never see each other's tables.
FIRST_BATCH_ID = "2026-12-01"
DEFAULT_RANGE = ("2026-10-01", "2026-10-07")
DEFAULT_RETENTION_CUTOFF = "2026-10-01"


def _lake(spark: SparkSession, label: str) -> Lake:
    apply_job_conf(spark)
    return Lake(spark, fresh_workspace(spark, label))


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The source tables exactly as extracted, with their own schemas."""
    prepare(spark, folder)
    return {name: read_source(spark, folder, name) for name in S.SOURCE_TABLES}


def _through_silver(spark: SparkSession, folder: str, label: str, runs: int = 1) -> Lake:
    lake = _lake(spark, label)
    stages.bronze_ingest(lake, _raw(spark, folder), DEFAULT_INGEST_TS)
    for run_id, run_ts in LOG_RUNS[:runs]:
        stages.silver_validation_run(lake, run_id, run_ts)
    return lake


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the seven source tables unchanged plus ingestion_ts; report each table's row count."""
    return stages.bronze_ingest(_lake(spark, "bronze_ingest"), _raw(spark, folder), DEFAULT_INGEST_TS)


def silver_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze then silver: validate, store clean, quarantine and undecided rows, append this run's 12 log rows."""
    lake = _lake(spark, "silver_validation_run")
    stages.bronze_ingest(lake, _raw(spark, folder), DEFAULT_INGEST_TS)
    return stages.silver_validation_run(lake, DEFAULT_RUN_ID, DEFAULT_RUN_TS)


def dq_issues_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log after two validation runs over the same tables."""
    return stages.read_dq_log(_through_silver(spark, folder, "dq_issues_log", runs=2))


def dq_run_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct runs in the data-quality log after two validation runs."""
    return audit.dq_run_count(stages.read_dq_log(_through_silver(spark, folder, "dq_run_count", runs=2)))


def latest_dq_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest data-quality log rows after two validation runs, in a fixed order."""
    return audit.latest_dq_issues(stages.read_dq_log(_through_silver(spark, folder, "latest_dq_issues", runs=2)))


def gold_curation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Through silver, then build the three gold tables and append this run's summary row."""
    lake = _through_silver(spark, folder, "gold_curation_run")
    return stages.gold_curation_run(lake, DEFAULT_RUN_ID, DEFAULT_RUN_TS)


def run_summary_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run-summary log after two gold runs."""
    lake = _through_silver(spark, folder, "run_summary_log")
    for run_id, run_ts in LOG_RUNS:
        stages.gold_curation_run(lake, run_id, run_ts)
    return stages.read_run_summary(lake)


def warehouse_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Through gold, then replace the six warehouse tables and the KPI view; report each object's rows."""
    lake = _through_silver(spark, folder, "warehouse_star_build")
    stages.build_gold(lake)
    return stages.warehouse_star_build(lake)


def daily_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """All four stages in order under one run id; one row per table written."""
    lake = _lake(spark, "daily_refresh_run")
    return stages.daily_refresh_run(lake, _raw(spark, folder), DEFAULT_RUN_ID, DEFAULT_RUN_TS)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the table in the configured lake; without one, write it to a fresh folder."""
    configured = spark.conf.get(LAKE_CONF, None)
    lake = Lake(spark, configured) if configured else _lake(spark, name)
    return lake.overwrite(df, name)


def dim_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plants with labels cut to 100 characters; stored as dim_plant."""
    return _store(spark, star.dim_plant(_model(spark, folder).reference(S.PLANTS)), "dim_plant")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products with labels cut to 100 characters; stored as dim_product."""
    return _store(spark, star.dim_product(_model(spark, folder).reference(S.PRODUCTS)), "dim_product")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every date seen in any gold table with calendar parts; stored as dim_date."""
    return _store(spark, _model(spark, folder).dim_date, "dim_date")


def fact_production_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Gold production without labels; stored as fact_production_daily."""
    return _store(spark, star.fact_production_daily(_model(spark, folder).gold_production), "fact_production_daily")


def fact_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Gold quality without labels, defect type cut to 100 characters; stored as fact_quality_daily."""
    return _store(spark, star.fact_quality_daily(_model(spark, folder).gold_quality), "fact_quality_daily")


def fact_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Gold inventory without labels; stored as fact_inventory_snapshot."""
    return _store(
        spark, star.fact_inventory_snapshot(_model(spark, folder).gold_inventory), "fact_inventory_snapshot"
    )


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """First incremental load: no marks stored yet, so every row is new."""
    return lifecycle.incremental_ingest(_lake(spark, "incremental_ingest"), _raw(spark, folder), DEFAULT_INGEST_TS)


def bronze_history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append every source table as one batch of its bronze history; report rows per table and batch."""
    lake = _lake(spark, "bronze_history_ingest")
    return lifecycle.bronze_history_ingest(lake, _raw(spark, folder), FIRST_BATCH_ID, DEFAULT_INGEST_TS)


def date_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store gold production divided by date, then rerun one date range; return the stored table."""
    lake = _lake(spark, "date_partitioned_write")
    return lifecycle.date_partitioned_write(lake, _model(spark, folder).gold_production, *DEFAULT_RANGE)


def retention_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive operational rows dated before the cutoff, then remove them from the kept tables."""
    lake = _lake(spark, "retention_archive")
    lifecycle.seed_retained(lake, _raw(spark, folder))
    return lifecycle.retention_archive(lake, DEFAULT_RETENTION_CUTOFF)


def table_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Record each source table's row count and every column's NULL count for one run."""
    lake = _lake(spark, "table_metrics")
    return lifecycle.record_table_metrics(lake, _raw(spark, folder), DEFAULT_RUN_ID, DEFAULT_RUN_TS)


# Further checks ------------------------------------------------------------------
def quarantine_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per table, business date and first-failure reason, to see when faults arrived."""
    model = _model(spark, folder)
    return audit.quarantine_daily_counts(
        {
            v.table_name: (v.quarantined(DEFAULT_RUN_TS), S.BUSINESS_DATE[name])
            for name, v in zip(S.OPERATIONAL_TABLES, model.validations())
        }
    )


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Gold totals against the same totals before the label joins; a difference flags repeated labels."""
    model = _model(spark, folder)
    return audit.gold_reconciliation(
        model.daily_output,
        model.daily_defects,
        model.clean_inventory,
        model.gold_production,
        model.gold_quality,
        model.gold_inventory,
    )


def dq_trend_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve rule counts per daily batch of each table's business date, with the change from the batch before."""
    model = _model(spark, folder)
    parts = [
        monitor.batch_rule_counts(v.annotated, v.rules, S.BUSINESS_DATE[name]).select(
            F.lit(v.table_name).alias("table_name"), "run_id", "rule_name", "issue_count"
        )
        for name, v in zip(S.OPERATIONAL_TABLES, model.validations())
    ]
    return monitor.dq_trend(union_all(parts), series=("table_name", "rule_name"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per operational table and business date, and how many arrived after rows dated a week or more later."""
    sources = _sources(spark, folder)
    return profiling.late_arrival_report(
        [(name, sources.table(name), S.BUSINESS_DATE[name]) for name in S.OPERATIONAL_TABLES]
    )


# Change feeds ----------------------------------------------------------------------
FIRST_BATCH, SECOND_BATCH = "batch-0001", "batch-0002"

# The runs that process the two batches.
REFRESHES = [(DEFAULT_RUN_ID, DEFAULT_RUN_TS), (SECOND_RUN_ID, CHANGES_RUN_TS)]


def _changes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, f"{name}_changes")


def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The change feed of every source table that has one; suppliers have none."""
    return {name: _changes(spark, folder, name) for name in S.SOURCE_TABLES if name != S.SUPPLIERS}


def change_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all changes made after the extract to the stored source tables; report what each feed did."""
    lake = _lake(spark, "change_feed_ingest")
    return change_feeds.change_feed_ingest(lake, dict(_sources(spark, folder).items()), _feeds(spark, folder))


def _after_changes(spark: SparkSession, folder: str, lake: Lake) -> dict[str, DataFrame]:
    """The source tables with all changes of their feeds applied, as stored in a lake."""
    tables, feeds = dict(_sources(spark, folder).items()), _feeds(spark, folder)
    change_feeds.change_feed_ingest(lake, tables, feeds)
    return tables | {name: change_feeds.read_current(lake, name) for name in feeds}


def work_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every work order with the time span in which it was valid."""
    return changes.work_order_history(
        _sources(spark, folder).workorders, _changes(spark, folder, S.WORKORDERS)
    )


def production_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily production figures that later corrections and additions alter, before and after."""
    sources = _sources(spark, folder)
    return changes.production_restatement(
        sources.workorders,
        sources.productionruns,
        _changes(spark, folder, S.WORKORDERS),
        _changes(spark, folder, S.PRODUCTIONRUNS),
    )


def gold_production_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Daily production after all changes, labelled with the names that were valid on each date."""
    sources = _sources(spark, folder)
    current = {}
    for name in (S.WORKORDERS, S.PRODUCTIONRUNS):
        latest = changes.latest_changes(_changes(spark, folder, name), name)
        current[name] = changes.replace_rows(sources.table(name), latest, name)
    versions = [
        gold.label_versions(sources.table(name), _changes(spark, folder, name), name) for name in (S.PLANTS, S.PRODUCTS)
    ]
    return gold.gold_production_as_of(FactoryModel(sources_from_frames(current)).daily_output, *versions)


def work_order_completion(spark: SparkSession, folder: str) -> DataFrame:
    """The day each clean work order reached its planned quantity, and how late that was."""
    model = _model(spark, folder)
    return planning.work_order_completion(model.clean_workorders, model.runs_passing)


def planned_load_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Open work orders and their planned units per plant and day."""
    return planning.planned_load_daily(_model(spark, folder).clean_workorders)


def stock_out_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a plant had none of a product on hand, up to the carry-forward end date."""
    return inventory.stock_out_periods(_model(spark, folder).clean_inventory, DEFAULT_CARRY_FORWARD_END)


def _two_batches(spark: SparkSession, folder: str, label: str) -> tuple[Lake, dict[str, dict[str, DataFrame]]]:
    """A lake, and two ingestion batches: the extract, then the tables after their changes."""
    lake = _lake(spark, label)
    return lake, {FIRST_BATCH: _raw(spark, folder), SECOND_BATCH: _after_changes(spark, folder, lake)}


def bronze_batch_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Keep two batches as history, then move the older one to the archive; report where each batch is."""
    lake, batches = _two_batches(spark, folder, "bronze_batch_archive")
    for batch_id, tables in batches.items():
        lifecycle.bronze_history_ingest(lake, tables, batch_id, DEFAULT_INGEST_TS)
    return lifecycle.bronze_batch_archive(lake, SECOND_BATCH)


def column_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Profile two ingestion batches column by column and combine the stored profiles."""
    lake, batches = _two_batches(spark, folder, "column_profile_history")
    for batch_id, tables in batches.items():
        lifecycle.record_column_profiles(lake, tables, batch_id)
    return lifecycle.column_profile_history(lake)


def _two_refreshes(spark: SparkSession, folder: str, label: str) -> tuple[Lake, dict[str, dict[str, DataFrame]]]:
    """Two batches as in ``_two_batches``, each taken through bronze, silver and gold by a run of its own."""
    lake, batches = _two_batches(spark, folder, label)
    for (run_id, run_ts), tables in zip(REFRESHES, batches.values()):
        stages.bronze_ingest(lake, tables, run_ts)
        stages.silver_validation_run(lake, run_id, run_ts)
        stages.gold_curation_run(lake, run_id, run_ts)
    return lake, batches


def run_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts beside gold row counts of two refreshes: the extract, then the tables after their changes."""
    lake, _ = _two_refreshes(spark, folder, "run_trace")
    rule_names = [name for table in S.OPERATIONAL_TABLES for name, _, _ in RULE_SPECS[table]]
    return audit.run_trace(stages.read_dq_log(lake), stages.read_run_summary(lake), rule_names)


def gold_history_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the gold tables of both batches after the first was archived; check them against the run log."""
    lake, batches = _two_refreshes(spark, folder, "gold_history_restore")
    for batch_id, tables in batches.items():
        lifecycle.bronze_history_ingest(lake, tables, batch_id, DEFAULT_INGEST_TS)
    lifecycle.bronze_batch_archive(lake, SECOND_BATCH)
    return restore.gold_history_restore(lake, {batch: run_id for batch, (run_id, _) in zip(batches, REFRESHES)})


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows that pass now that their parents were repaired by the change feeds.

    Each table's rows are stored as ``recovered_<table>`` with all source
    columns, ready for reprocessing; the result lists them all.
    """
    earlier = _model(spark, folder)
    lake = _lake(spark, "quarantine_recovery")
    current = FactoryModel(sources_from_frames(_after_changes(spark, folder, lake)))
    parts = []
    for name, rows in recovery.recovered_rows(earlier, current, _feeds(spark, folder)).items():
        stored = lake.overwrite(rows, f"recovered_{name}")
        parts.append(
            stored.select(
                F.lit(S.silver_name(name)).alias("table_name"), F.col(S.ID_COLUMN[name]).alias("id"), "dq_reason"
            )
        )
    return union_all(parts)
