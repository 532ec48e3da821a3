"""Profiles of the source tables: sizes, ids, duplicates, label conflicts, NULLs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline import schemas as S
from plantline.functions.calendar import timestamp_lit
from plantline.functions.labels import cut_label
from plantline.functions.frames import union_all



def source_table_census(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each table, repeats and NULL rows included."""
    return union_all(
        [df.agg(F.lit(name).alias("TableName"), F.count(F.lit(1)).alias("TotalRows")) for name, df in tables]
    )


def next_key_start(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Highest id (or the empty-table default) and the id new rows start at."""
    parts = []
    for name, df in tables:
        max_id = F.coalesce(F.max(S.ID_COLUMN[name]), F.lit(S.EMPTY_TABLE_MAX_ID[name])).cast("bigint")
        parts.append(
            df.agg(max_id.alias("max_id")).select(
                F.lit(name).alias("table_name"), "max_id", (F.col("max_id") + 1).alias("next_id")
            )
        )
    return union_all(parts)


def duplicate_key_report(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Ids in two or more rows, with their row count and number of distinct versions.

    Whole rows are counted per version first (NULLs grouped together), then
    per id: two map-side-combined aggregates, no per-id lists.
    """
    parts = []
    for name, df in tables:
        id_col = S.ID_COLUMN[name]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = (
            versions.groupBy(F.col(id_col).cast("bigint").alias("id"))
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("row_count") >= 2)
        )
        parts.append(per_id.select(F.lit(name).alias("table_name"), "id", "row_count", "distinct_versions"))
    return union_all(parts)


LABEL_COLUMNS = {S.PLANTS: ("PlantName", "Location"), S.PRODUCTS: ("ProductName", "Category")}


def dimension_label_conflicts(plants: DataFrame, products: DataFrame) -> DataFrame:
    """Plant and product ids with more than one distinct (cut) label pair."""
    parts = []
    for name, df in ((S.PLANTS, plants), (S.PRODUCTS, products)):
        a, b = LABEL_COLUMNS[name]
        pairs = df.select(
            F.col(S.ID_COLUMN[name]).alias("id"), cut_label(a).alias("a"), cut_label(b).alias("b")
        ).distinct()
        conflicts = (
            pairs.groupBy("id")
            .agg(F.count(F.lit(1)).alias("label_versions"))
            .where(F.col("label_versions") >= 2)
        )
        parts.append(conflicts.select(F.lit(name).alias("table_name"), "id", "label_versions"))
    return union_all(parts)


def table_metrics(tables: list[tuple[str, DataFrame]], run_id: str, run_ts: str | datetime) -> DataFrame:
    """Row count and NULL count of every column, one aggregate per table."""
    parts = []
    for name, df in tables:
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
        parts.append(
            agg.select(F.col("_rows").alias("row_count"), F.inline(rows)).select(
                F.lit(run_id).alias("run_id"),
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("null_count").cast("bigint").alias("null_count"),
                timestamp_lit(run_ts).alias("logged_at"),
            )
        )
    return union_all(parts)


def workorder_dimension_gaps(clean_workorders: DataFrame, plants: DataFrame, products: DataFrame) -> DataFrame:
    """Clean work orders whose plant or product is NULL or unknown."""
    orders = clean_workorders.select("WorkOrderID", "PlantID", "ProductID").distinct()
    plant_keys = plants.select(F.col("PlantID").alias("_plant")).distinct()
    product_keys = products.select(F.col("ProductID").alias("_product")).distinct()
    joined = orders.join(plant_keys, F.col("PlantID") == F.col("_plant"), "left").join(
        product_keys, F.col("ProductID") == F.col("_product"), "left"
    )
    plant_known = F.col("_plant").isNotNull()
    product_known = F.col("_product").isNotNull()
    return joined.where(~plant_known | ~product_known).select(
        "WorkOrderID", "PlantID", "ProductID", plant_known.alias("plant_known"), product_known.alias("product_known")
    )


def late_arrival_report(tables: list[tuple[str, DataFrame, str]], days: int = 7) -> DataFrame:
    """Rows per table and business date, and how many arrived late.

    Ids rise with arrival, so a row whose id is above the smallest id of the
    rows dated ``days`` or more days later arrived after one of those. ``tables``
    holds (name, frame, business date column). The smallest later id comes from
    a running minimum over one row per date, joined back by date; rows with a
    NULL date or id are left out.
    """
    parts = []
    for name, df, date_col in tables:
        id_col = S.ID_COLUMN[name]
        rows = df.where(F.col(date_col).isNotNull() & F.col(id_col).isNotNull()).select(
            F.col(date_col).alias("date"), F.col(id_col).alias("_id")
        )
        per_day = rows.groupBy("date").agg(F.min("_id").alias("_day_min"), F.count(F.lit(1)).alias("rows"))
        later = Window.orderBy(F.unix_date("date").desc()).rangeBetween(Window.unboundedPreceding, -days)
        bounds = per_day.select("date", "rows", F.min("_day_min").over(later).alias("_later_min"))
        late = (
            rows.join(bounds.select("date", "_later_min"), "date")
            .where(F.col("_id") > F.col("_later_min"))
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("late_rows"))
        )
        parts.append(
            bounds.join(late, "date", "left").select(
                F.lit(name).alias("table_name"),
                "date",
                "rows",
                F.coalesce(F.col("late_rows"), F.lit(0)).alias("late_rows"),
            )
        )
    return union_all(parts)


# Size parameters of the stored sketches: distinct counts within about 1%, ranks within about 0.3%.
DISTINCT_LG_K = 14
QUANTILE_K = 1000


def column_sketches(name: str, df: DataFrame) -> DataFrame:
    """Row and NULL counts of every column, with sketches of its values that can be merged later.

    Distinct values are counted by a sketch of numbers; text enters by its hash,
    since the sketch itself skips empty strings. Quantity columns (of type int)
    also get a sketch of their distribution. One pass over the table.
    """
    columns = S.SOURCE_SCHEMAS[name].fields
    numbers = {"string": F.xxhash64, "date": F.unix_date}
    no_sketch = F.lit(None).cast("binary")
    aggregates = [F.count(F.lit(1)).alias("row_count")]
    for i, field in enumerate(columns):
        value = F.col(field.name)
        # The hash of a NULL is a number as well.
        number = F.when(value.isNotNull(), numbers.get(field.dataType.simpleString(), lambda c: c)(value)).cast("bigint")
        is_quantity = field.dataType.simpleString() == "int"
        aggregates += [
            F.count_if(value.isNull()).alias(f"nulls_{i}"),
            F.hll_sketch_agg(number, DISTINCT_LG_K).alias(f"distinct_{i}"),
            (F.kll_sketch_agg_bigint(number, QUANTILE_K) if is_quantity else F.max(no_sketch)).alias(f"ranks_{i}"),
        ]
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col("row_count"),
            F.col(f"nulls_{i}").alias("null_count"),
            F.col(f"distinct_{i}").alias("values"),
            F.col(f"ranks_{i}").alias("ranks"),
        )
        for i, field in enumerate(columns)
    ]
    return df.agg(*aggregates).select(F.inline(F.array(*rows)))


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per table and column over any number of stored ones.

    Values found in several profiles count once in ``distinct_values``. The
    median and 90th percentile are values of the column, and NULL for columns
    that are no quantities or hold only NULL.
    """
    merged = profiles.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct_values"),
        F.kll_merge_agg_bigint("ranks").alias("ranks"),
        F.count("ranks").alias("quantity"),
    )
    filled = (F.col("quantity") > 0) & (F.col("row_count") > F.col("null_count"))
    quantile = lambda q: F.when(filled, F.kll_sketch_get_quantile_bigint("ranks", F.lit(q))).cast("int")
    return merged.select(
        "table_name", "column_name", "row_count", "null_count", "distinct_values", quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )
