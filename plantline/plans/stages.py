"""Stage jobs that store the pipeline's tables in a lake folder.

Each stage reads what the stage before it stored, so a long plan is cut at
every layer and a stage can be rerun on its own. Tables are replaced whole;
the logs are partitioned by run id and a rerun replaces only its own run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline import schemas as S
from plantline.operators import audit, gold, lineage, silver, star
from plantline.operators.validate import REASON, STATUS, Validation, rule_flag
from plantline.plans.lifecycle import read_current_bronze
from plantline.sources.lake import Lake
from plantline.functions.frames import union_all


def concurrently(*tasks: Callable[[], object]) -> list[object]:
    """Run independent Spark actions from parallel threads and wait for all.

    Spark schedules the jobs side by side, so small tables do not leave the
    cluster idle while each waits its turn. The first error is raised.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


# Bronze ------------------------------------------------------------------------
def bronze_ingest(lake: Lake, sources: dict[str, DataFrame], ingest_ts: str | datetime) -> DataFrame:
    """Land each source table unchanged plus ``ingestion_ts``; overwrite on rerun.

    Each source is read once, by its write. Returns (source_table,
    target_table, row_count) counted from the stored bronze tables.
    """
    concurrently(
        *[
            (lambda n=name: lake.overwrite(silver.stamp_ingestion(sources[n], ingest_ts), f"bronze_{n}"))
            for name in S.SOURCE_TABLES
        ]
    )
    return union_all(
        [
            lake.read(f"bronze_{name}").agg(
                F.lit(name).alias("source_table"),
                F.lit(f"bronze_{name}").alias("target_table"),
                F.count(F.lit(1)).alias("row_count"),
            )
            for name in S.SOURCE_TABLES
        ]
    )


# Silver ------------------------------------------------------------------------
SILVER_TABLES = [S.silver_name(n) for n in S.OPERATIONAL_TABLES] + [
    S.silver_name(n) for n in S.REFERENCE_TABLES
]
QUARANTINE_TABLES = [f"{S.silver_name(n)}_quarantine" for n in S.OPERATIONAL_TABLES]


def _store_annotated(lake: Lake, v: Validation) -> Validation:
    """Compute the annotated pass (rows, rule flags, status, first reason) once.

    It is stored partitioned by status, which cuts the lineage: the outputs
    then each read one partition and the rule counts only the flag columns,
    without scanning the source or looking its keys up again.
    """
    stored_name = f"{v.table_name}_annotated"
    keep = v.columns + [rule_flag(i) for i in range(len(v.rules))] + [REASON, STATUS]
    stored = lake.overwrite(v.annotated.select(*keep), stored_name, partition_by=[STATUS])
    return Validation(v.table_name, v.columns, v.rules, stored)


def _write_outputs(lake: Lake, stored: Validation, run_ts: str | datetime) -> list[tuple[str, str, int]]:
    """Write clean, quarantine and undecided rows side by side; return the rule counts."""
    counts, *_ = concurrently(
        lambda: stored.rule_counts().collect(),
        lambda: lake.overwrite(stored.clean(), stored.table_name),
        lambda: lake.overwrite(stored.quarantined(run_ts), f"{stored.table_name}_quarantine"),
        lambda: lake.overwrite(stored.undecided(), f"{stored.table_name}_undecided"),
    )
    return [(r.table_name, r.rule_name, int(r.issue_count)) for r in counts]


def silver_validation_run(
    lake: Lake, run_id: str, run_ts: str | datetime, from_history: bool = False
) -> DataFrame:
    """Validate the bronze tables, store silver, quarantine and undecided rows, log the rules.

    Runs are checked against the clean work orders and inspections against
    the clean runs, both read from the stored annotated pass of the level
    above; each level's outputs are written while the next level is checked.
    The log is partitioned by run id: a new run adds 12 rows, a rerun of the
    same id replaces its 12 rows. With ``from_history`` the stage reads the
    newest batch of each bronze history table instead of the bronze tables.
    """
    spark = lake.spark
    if from_history:
        bronze = {n: read_current_bronze(lake, n) for n in S.SOURCE_TABLES}
    else:
        bronze = {n: lake.read(f"bronze_{n}") for n in S.SOURCE_TABLES}

    def chain() -> list:
        orders = _store_annotated(lake, silver.validate_workorders(bronze[S.WORKORDERS]))
        runs_check = silver.validate_productionruns(bronze[S.PRODUCTIONRUNS], orders.clean())
        order_counts, runs = concurrently(
            lambda: _write_outputs(lake, orders, run_ts), lambda: _store_annotated(lake, runs_check)
        )
        insp_check = silver.validate_qualityinspections(bronze[S.QUALITYINSPECTIONS], runs.clean())
        run_counts, insp = concurrently(
            lambda: _write_outputs(lake, runs, run_ts), lambda: _store_annotated(lake, insp_check)
        )
        return order_counts + run_counts + _write_outputs(lake, insp, run_ts)

    def stock() -> list:
        concurrently(
            *[
                (lambda n=name: lake.overwrite(silver.copy_reference(bronze[n], n), S.silver_name(n)))
                for name in S.REFERENCE_TABLES
            ]
        )
        inv = silver.validate_inventory(
            bronze[S.INVENTORY], lake.read(S.silver_name(S.PLANTS)), lake.read(S.silver_name(S.PRODUCTS))
        )
        return _write_outputs(lake, _store_annotated(lake, inv), run_ts)

    chained, stocked = concurrently(chain, stock)
    rule_counts = spark.createDataFrame(chained + stocked, "table_name string, rule_name string, issue_count bigint")
    lake.replace_partitions(audit.dq_log_rows(rule_counts, run_id, run_ts), "dq_issues_log", ["run_id"])
    return read_dq_log(lake).where(F.col("run_id") == run_id)


def read_dq_log(lake: Lake) -> DataFrame:
    return lake.read_or_empty("dq_issues_log", S.DQ_LOG_SCHEMA)


# Gold --------------------------------------------------------------------------
GOLD_TABLES = ["gold_production_daily", "gold_quality_daily", "gold_inventory_snapshot"]


def build_gold(lake: Lake) -> None:
    """Rebuild the three gold tables from the stored silver tables."""
    wo = lake.read(S.silver_name(S.WORKORDERS))
    runs = lake.read(S.silver_name(S.PRODUCTIONRUNS))
    insp = lake.read(S.silver_name(S.QUALITYINSPECTIONS))
    inv = lake.read(S.silver_name(S.INVENTORY))
    plants = lake.read(S.silver_name(S.PLANTS))
    products = lake.read(S.silver_name(S.PRODUCTS))
    daily_output = lineage.daily_work_order_output(runs, wo)
    daily_defects = lineage.daily_work_order_defects(insp, runs, wo)
    concurrently(
        lambda: lake.overwrite(gold.gold_production_daily(daily_output, plants, products), "gold_production_daily"),
        lambda: lake.overwrite(gold.gold_quality_daily(daily_defects, plants, products), "gold_quality_daily"),
        lambda: lake.overwrite(gold.gold_inventory_snapshot(inv, plants, products), "gold_inventory_snapshot"),
    )


def gold_curation_run(lake: Lake, run_id: str, run_ts: str | datetime) -> DataFrame:
    """Rebuild gold and record its row counts once per run id."""
    build_gold(lake)
    row = audit.run_summary_row(*[lake.read(n) for n in GOLD_TABLES], run_id, run_ts)
    lake.replace_partitions(row, "run_summary_log", ["run_id"])
    return read_run_summary(lake).where(F.col("run_id") == run_id)


def read_run_summary(lake: Lake) -> DataFrame:
    return lake.read_or_empty("run_summary_log", S.RUN_SUMMARY_SCHEMA)


# Warehouse ---------------------------------------------------------------------
WAREHOUSE_OBJECTS = [
    ("dim_plant", "dimension"),
    ("dim_product", "dimension"),
    ("dim_date", "dimension"),
    ("fact_production_daily", "fact"),
    ("fact_quality_daily", "fact"),
    ("fact_inventory_snapshot", "fact"),
    ("vw_production_kpi_daily", "view"),
]


def define_kpi_view(lake: Lake) -> DataFrame:
    """(Re)define the KPI view over the stored fact and dimensions."""
    query = star.KPI_QUERY.format(
        fact=lake.source("fact_production_daily"),
        dates=lake.source("dim_date"),
        plants=lake.source("dim_plant"),
        products=lake.source("dim_product"),
    )
    return lake.replace_view(query, "vw_production_kpi_daily")


def warehouse_star_build(lake: Lake) -> DataFrame:
    """Replace the six warehouse tables and the KPI view; report each object's rows."""
    gp, gq, gi = (lake.read(n) for n in GOLD_TABLES)
    concurrently(
        lambda: lake.overwrite(star.dim_plant(lake.read(S.silver_name(S.PLANTS))), "dim_plant"),
        lambda: lake.overwrite(star.dim_product(lake.read(S.silver_name(S.PRODUCTS))), "dim_product"),
        lambda: lake.overwrite(star.dim_date(gp, gq, gi), "dim_date"),
        lambda: lake.overwrite(star.fact_production_daily(gp), "fact_production_daily"),
        lambda: lake.overwrite(star.fact_quality_daily(gq), "fact_quality_daily"),
        lambda: lake.overwrite(star.fact_inventory_snapshot(gi), "fact_inventory_snapshot"),
    )
    view = define_kpi_view(lake)
    kinds = dict(WAREHOUSE_OBJECTS)
    parts = [
        lake.read(name).agg(F.lit(name).alias("object_name"), F.lit(kind).alias("object_kind"),
                            F.count(F.lit(1)).alias("row_count"))
        for name, kind in WAREHOUSE_OBJECTS
        if kind != "view"
    ]
    parts.append(
        view.agg(
            F.lit("vw_production_kpi_daily").alias("object_name"),
            F.lit(kinds["vw_production_kpi_daily"]).alias("object_kind"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )
    return union_all(parts)


# Daily refresh ------------------------------------------------------------------
STAGES = ("bronze", "silver", "gold", "warehouse")
PROGRESS = "refresh_progress"
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def _stage_counts(lake: Lake, stage: str) -> list[str]:
    if stage == "bronze":
        return [f"bronze_{n}" for n in S.SOURCE_TABLES]
    if stage == "silver":
        return SILVER_TABLES + QUARANTINE_TABLES
    if stage == "gold":
        return GOLD_TABLES
    return [name for name, _ in WAREHOUSE_OBJECTS]


def daily_refresh_run(
    lake: Lake,
    sources: dict[str, DataFrame],
    run_id: str,
    run_ts: str | datetime,
    stages: tuple[str, ...] = STAGES,
) -> DataFrame:
    """Run the stages in order under one run id, resuming after the last finished stage.

    A stage records its table counts in the progress table only after all its
    writes committed; a restart skips recorded stages and reruns the first
    unrecorded one, whose writes replace rather than add. ``stages`` limits
    which stages this call may run (the rest wait for a later call).
    """
    schema = PROGRESS_SCHEMA
    done = {
        r.stage
        for r in lake.read_or_empty(PROGRESS, schema).where(F.col("run_id") == run_id).select("stage").distinct().collect()
    }
    for stage in STAGES:
        if stage in done:
            continue
        if stage not in stages:
            break
        if stage == "bronze":
            bronze_ingest(lake, sources, run_ts)
        elif stage == "silver":
            silver_validation_run(lake, run_id, run_ts)
        elif stage == "gold":
            gold_curation_run(lake, run_id, run_ts)
        else:
            warehouse_star_build(lake)
        counts = []
        for name in _stage_counts(lake, stage):
            df = lake.read_view(name) if name == "vw_production_kpi_daily" else lake.read(name)
            counts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
        rows = union_all(counts).select(
            F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"), "table_name", "row_count"
        )
        lake.replace_partitions(rows, PROGRESS, ["run_id", "stage"])
    if "warehouse" in done:
        define_kpi_view(lake)
    progress = lake.read_or_empty(PROGRESS, schema)
    return progress.where(F.col("run_id") == run_id).select("stage", "table_name", "row_count")

