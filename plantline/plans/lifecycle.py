"""Table lifecycle jobs: incremental and historical ingestion, date-partitioned
refreshes, retention and per-run table metrics.

Every job is safe to rerun: writes replace a partition keyed by what the run
is (a load mark, a batch, a date, a cutoff, a run id) instead of appending
blindly, so a restart after a stop neither loses nor doubles rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline import schemas as S
from plantline.functions.calendar import date_lit
from plantline.operators import profiling, silver
from plantline.sources.lake import Lake
from plantline.functions.frames import union_all

MARKS = "ingest_marks"
MARKS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("mark", T.LongType())]
)



# Incremental ingestion --------------------------------------------------------
def stored_marks(lake: Lake) -> dict[str, int | None]:
    """The saved high-water mark of each operational table (one small row each)."""
    rows = lake.read_or_empty(MARKS, MARKS_SCHEMA).collect()
    return {r.table_name: r.mark for r in rows}


def incremental_ingest(
    lake: Lake, sources: dict[str, DataFrame], ingest_ts: str | datetime
) -> DataFrame:
    """Append rows above each table's stored id mark to bronze, then advance the mark.

    New rows of a load are written into a partition named by the mark they
    were selected against, so a restart before the mark was saved rewrites
    that same partition instead of adding the rows again. The mark is saved
    only after the append committed.
    """
    marks = stored_marks(lake)
    report = []
    for name in S.OPERATIONAL_TABLES:
        id_col = S.ID_COLUMN[name]
        src = sources[name]
        previous = marks.get(name)
        new_rows = src if previous is None else src.where(F.col(id_col) > F.lit(previous))
        load = "initial" if previous is None else str(previous)
        batch = silver.stamp_ingestion(new_rows, ingest_ts).withColumn("load_mark", F.lit(load))
        target = f"bronze_inc_{name}"
        lake.replace_partitions(batch, target, ["load_mark"])
        stored_schema = T.StructType(
            batch.schema.fields[:-1] + [T.StructField("load_mark", T.StringType())]
        )
        stats = (
            lake.read(target, stored_schema)
            .where(F.col("load_mark") == load)
            .agg(F.count(F.lit(1)).alias("rows_added"), F.max(id_col).alias("max_new"))
            .first()
        )
        newest = stats.max_new if previous is None else max(previous, stats.max_new or previous)
        lake.replace_partitions(
            lake.spark.createDataFrame([(name, newest)], MARKS_SCHEMA), MARKS, ["table_name"]
        )
        report.append((name, previous, newest, int(stats.rows_added)))
    return lake.spark.createDataFrame(
        report, "table_name string, previous_mark bigint, new_mark bigint, rows_added bigint"
    )


# Bronze history ----------------------------------------------------------------
def newest_batch(history: DataFrame) -> DataFrame:
    """The rows of the greatest ``batch_id`` of a history table.

    The id is looked up first, so that a scan opens no other batch's files.
    """
    return history.where(F.col("batch_id") == F.lit(history.agg(F.max("batch_id")).first()[0]))


def read_current_bronze(lake: Lake, name: str) -> DataFrame:
    """The newest batch of a source's bronze history, without the batch column."""
    return newest_batch(lake.read(f"bronze_history_{name}")).drop("batch_id")


def bronze_history_ingest(
    lake: Lake, sources: dict[str, DataFrame], batch_id: str, ingest_ts: str | datetime
) -> DataFrame:
    """Append every source table as one batch of its history; the newest batch is current.

    History tables are partitioned by ``batch_id``; rerunning a batch id
    replaces that batch. The lake's ``bronze_<table>_current`` views show
    the newest batch. Returns (table_name, batch_id, row_count) for every batch held.
    """
    parts = []
    for name in S.SOURCE_TABLES:
        history = f"bronze_history_{name}"
        batch = silver.stamp_ingestion(sources[name], ingest_ts).withColumn("batch_id", F.lit(batch_id))
        lake.replace_partitions(batch, history, ["batch_id"])
        if batch_id in archived_batches(lake, name):
            _place_batches(lake, name, [batch_id], "history")
        stored = lake.read_or_empty(history, batch.schema)
        newest = stored.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            literal = newest.replace("\\", "\\\\").replace("'", "\\'")
            lake.replace_view(f"SELECT * FROM {lake.source(history)} WHERE batch_id = '{literal}'", f"bronze_{name}_current")
        parts.append(
            stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "batch_id", "row_count"
            )
        )
    return union_all(parts)


# Archived batches ---------------------------------------------------------------
BATCH_PLACES = "bronze_batch_places"
BATCH_PLACES_SCHEMA = "table_name string, batch_id string, place string"


def archived_batches(lake: Lake, name: str) -> set[str]:
    """Batches of a source table that count in the archive and no longer in history."""
    places = lake.read_or_empty(BATCH_PLACES, BATCH_PLACES_SCHEMA)
    moved = places.where((F.col("table_name") == name) & (F.col("place") == "archive"))
    return {r.batch_id for r in moved.select("batch_id").collect()}


def _place_batches(lake: Lake, name: str, batches: list[str], place: str) -> None:
    rows = lake.spark.createDataFrame([(name, batch, place) for batch in batches], BATCH_PLACES_SCHEMA)
    lake.replace_partitions(rows, BATCH_PLACES, ["table_name", "batch_id"])


def archive_table_batches(lake: Lake, name: str, cutoff: str) -> None:
    """Moves one table's batches before ``cutoff`` to its archive; the newest batch stays.

    A batch is copied, then recorded as archived, then taken out of history.
    The record alone decides where a batch counts. Before it, a copy in the
    archive is nothing yet, and a later run replaces or ignores it; after it,
    what history still holds is ignored and taken out by the next run.
    """
    history = lake.read(f"bronze_history_{name}")
    held = {r.batch_id for r in history.select("batch_id").distinct().collect()}
    moved = archived_batches(lake, name)
    current = sorted(held - moved)
    old = [batch for batch in current[:-1] if batch < cutoff]
    if old:
        lake.replace_partitions(history.where(F.col("batch_id").isin(old)), f"bronze_archive_{name}", ["batch_id"])
        _place_batches(lake, name, old, "archive")
    lake.empty_partitions(f"bronze_history_{name}", history.schema, "batch_id", old + sorted(held & moved))


def bronze_batch_archive(lake: Lake, cutoff: str) -> DataFrame:
    """Moves every source table's batches before ``cutoff`` into archives; reports where each batch is."""
    for name in _tables_with_history(lake):
        archive_table_batches(lake, name, cutoff)
    return batch_report(lake)


def _tables_with_history(lake: Lake) -> list[str]:
    """Source tables of which some batch had rows."""
    return [name for name in S.SOURCE_TABLES if lake.exists(f"bronze_history_{name}")]


def read_batches(lake: Lake, name: str) -> DataFrame:
    """All batches of a source table, each from where it counts, with its ``place``."""
    moved = F.col("batch_id").isin(sorted(archived_batches(lake, name)))
    history = lake.read(f"bronze_history_{name}")
    archive = lake.read_or_empty(f"bronze_archive_{name}", history.schema)
    return union_all(
        [history.where(~moved).withColumn("place", F.lit("history")), archive.where(moved).withColumn("place", F.lit("archive"))]
    )


def batch_report(lake: Lake) -> DataFrame:
    """Rows per source table and batch, and the place that holds them."""
    return union_all(
        [
            read_batches(lake, name)
            .groupBy("batch_id", "place")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "batch_id", "place", "row_count")
            for name in _tables_with_history(lake)
        ]
    )


# Date-partitioned gold -------------------------------------------------------------
GOLD_BY_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("PlantID", T.LongType()),
        T.StructField("PlantName", T.StringType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("total_actual_qty", T.LongType()),
        T.StructField("total_scrap_qty", T.LongType()),
    ]
)


def write_by_date(lake: Lake, daily: DataFrame, name: str) -> None:
    """Store a daily table divided by date, replacing it whole."""
    lake.overwrite(daily, name, partition_by=["date"])


def replace_dates(lake: Lake, daily: DataFrame, name: str, dates: list[str]) -> None:
    """Replace exactly the given dates of a date-partitioned table with ``daily``'s rows.

    Dates with rows are rewritten by a dynamic partition overwrite; dates in
    the list that now have no rows are emptied. Other dates and the NULL-date
    rows stay as they were.
    """
    staged = lake.overwrite(daily.where(on_dates("date", dates)), f"{name}_refresh")
    lake.replace_partitions(staged, name, ["date"])
    written = {r.date.isoformat() for r in staged.select("date").distinct().collect()}
    lake.empty_partitions(name, GOLD_BY_DATE_SCHEMA, "date", sorted(set(dates) - written))


def on_dates(column: str, dates: list[str]) -> Column:
    """Whether a date column has one of some ISO dates; typed, so scans can use it."""
    return F.col(column).isin([date.fromisoformat(day) for day in dates])


def read_by_date(lake: Lake, name: str) -> DataFrame:
    return lake.read(name, GOLD_BY_DATE_SCHEMA)


def date_range(from_date: str | date, to_date: str | date) -> list[str]:
    """ISO dates from ``from_date`` to ``to_date`` inclusive."""
    start = date.fromisoformat(str(from_date))
    end = date.fromisoformat(str(to_date))
    return [date.fromordinal(d).isoformat() for d in range(start.toordinal(), end.toordinal() + 1)]


def date_partitioned_write(
    lake: Lake, daily: DataFrame, from_date: str | date, to_date: str | date, name: str = "gold_production_by_date"
) -> DataFrame:
    """Full write of a daily table, then a rerun for one date range; returns the stored table."""
    write_by_date(lake, daily, name)
    replace_dates(lake, daily, name, date_range(from_date, to_date))
    return read_by_date(lake, name)


def touched_dates(runs: DataFrame, mark: int) -> list[str]:
    """Distinct non-NULL run dates of runs with an id above ``mark`` (one per calendar day)."""
    new = runs.where((F.col("ProductionRunID") > F.lit(mark)) & F.col("RunDate").isNotNull())
    return sorted(
        r.d for r in new.select(F.date_format("RunDate", "yyyy-MM-dd").alias("d")).distinct().collect()
    )


def refresh_touched_dates(
    lake: Lake, daily: DataFrame, runs: DataFrame, mark: int, name: str = "gold_production_by_date"
) -> DataFrame:
    """Recompute and replace only the dates that runs above ``mark`` touch.

    ``daily`` is the daily production over all runs, old and new; late-dated
    new runs touch old dates, which are replaced like any other. Returns the
    stored rows of the touched dates.
    """
    dates = touched_dates(runs, mark)
    replace_dates(lake, daily, name, dates)
    return read_by_date(lake, name).where(on_dates("date", dates))


# Retention ------------------------------------------------------------------------
KEPT_VERSIONS = "kept_versions"
KEPT_VERSIONS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("version", T.IntegerType())]
)


def kept_versions(lake: Lake) -> dict[str, int]:
    """Current version of each kept table (one small row per table)."""
    return {r.table_name: r.version for r in lake.read_or_empty(KEPT_VERSIONS, KEPT_VERSIONS_SCHEMA).collect()}


def _set_version(lake: Lake, name: str, version: int) -> None:
    row = lake.spark.createDataFrame([(name, version)], KEPT_VERSIONS_SCHEMA)
    lake.replace_partitions(row, KEPT_VERSIONS, ["table_name"])


def read_kept(lake: Lake, name: str, version: int | None = None) -> DataFrame:
    """The kept rows of an operational table, at its current version unless given."""
    if version is None:
        version = kept_versions(lake)[name]
    return lake.read(f"kept_{name}_v{version}", S.SOURCE_SCHEMAS[name])


def seed_retained(lake: Lake, sources: dict[str, DataFrame]) -> None:
    """Store each operational table as version 0 of its kept table, once."""
    versions = kept_versions(lake)
    for name in S.OPERATIONAL_TABLES:
        if name not in versions:
            lake.overwrite(sources[name], f"kept_{name}_v0")
            _set_version(lake, name, 0)


ARCHIVE_SCHEMAS = {
    name: T.StructType(
        schema.fields + [T.StructField("archived_before", T.StringType()), T.StructField("kept_version", T.IntegerType())]
    )
    for name, schema in S.SOURCE_SCHEMAS.items()
}


def retention_archive(lake: Lake, cutoff: str | date) -> DataFrame:
    """Move rows dated before ``cutoff`` from each kept table into its archive.

    Per table: (1) rows before the cutoff are written to the archive partition
    of the kept version they are taken from, (2) the remaining rows are written
    as the next version of the kept table, (3) the version pointer moves. Only
    archive partitions of versions before the current one count. A stop before
    (3) leaves the old version current, and the next run, with whatever cutoff,
    replaces the partition, so no row is lost or doubled. NULL dates are kept.
    Earlier versions stay on storage for the storage layer's own cleanup.
    """
    cutoff_text = str(cutoff)
    versions = kept_versions(lake)
    for name in S.OPERATIONAL_TABLES:
        col = S.BUSINESS_DATE[name]
        version = versions[name]
        kept = read_kept(lake, name, version)
        before = F.col(col) < date_lit(cutoff)
        old = kept.where(before)
        if old.limit(1).count() == 0:
            continue
        archived = old.withColumns({"archived_before": F.lit(cutoff_text), "kept_version": F.lit(version)})
        lake.replace_partitions(archived, f"archive_{name}", ["kept_version"])
        lake.overwrite(kept.where(~F.coalesce(before, F.lit(False))), f"kept_{name}_v{version + 1}")
        _set_version(lake, name, version + 1)
    return retention_report(lake)


def read_archive(lake: Lake, name: str, version: int) -> DataFrame:
    """Archived rows of an operational table whose kept table is at ``version``."""
    archive = lake.read_or_empty(f"archive_{name}", ARCHIVE_SCHEMAS[name])
    return archive.where(F.col("kept_version") < version)


def retention_report(lake: Lake) -> DataFrame:
    """(table_name, kept_rows, archived_rows) for each operational table."""
    versions = kept_versions(lake)
    parts = []
    for name in S.OPERATIONAL_TABLES:
        tagged = (
            read_kept(lake, name, versions[name]).select(F.lit(0).alias("t"))
            .unionByName(read_archive(lake, name, versions[name]).select(F.lit(1).alias("t")))
        )
        parts.append(
            tagged.agg(
                F.lit(name).alias("table_name"),
                F.count_if(F.col("t") == 0).alias("kept_rows"),
                F.count_if(F.col("t") == 1).alias("archived_rows"),
            )
        )
    return union_all(parts)


# Table metrics ------------------------------------------------------------------------
def record_table_metrics(
    lake: Lake, sources: dict[str, DataFrame], run_id: str, run_ts: str | datetime
) -> DataFrame:
    """Append one run's row and NULL counts per table and column; a rerun replaces its rows."""
    rows = profiling.table_metrics([(n, sources[n]) for n in S.SOURCE_TABLES], run_id, run_ts)
    lake.replace_partitions(rows, "table_metrics", ["run_id"])
    return lake.read("table_metrics", S.TABLE_METRICS_SCHEMA).where(F.col("run_id") == run_id)


# Column profiles ------------------------------------------------------------------------
PROFILES = "column_profiles"


def record_column_profiles(lake: Lake, tables: dict[str, DataFrame], batch_id: str) -> None:
    """Stores one small mergeable profile per column of a batch; a rerun replaces the batch's profiles."""
    rows = union_all([profiling.column_sketches(name, tables[name]) for name in S.SOURCE_TABLES])
    lake.replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)), PROFILES, ["batch_id"])


def column_profile_history(lake: Lake) -> DataFrame:
    """Every column's profile over all recorded batches together, from the stored profiles alone."""
    return profiling.merged_profiles(lake.read(PROFILES))
