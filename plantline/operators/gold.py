"""Gold layer: daily sums per plant and product, labelled from the reference tables.

Labels come from a left join to every reference row with the same id, as
given: a repeated reference row doubles a sum and an id with two names
splits into two groups; an unknown id keeps NULL labels. Sums are taken per
id first and labelled afterwards, which gives the same totals while the
label join only sees one row per date, plant and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline import schemas as S
from plantline.operators.changes import latest_changes, replace_rows

GOLD_PRODUCTION_COLUMNS = [
    "date",
    "PlantID",
    "PlantName",
    "ProductID",
    "ProductName",
    "Category",
    "total_actual_qty",
    "total_scrap_qty",
]
GOLD_QUALITY_COLUMNS = [
    "date",
    "PlantID",
    "PlantName",
    "ProductID",
    "ProductName",
    "DefectType",
    "total_defects",
]
GOLD_INVENTORY_COLUMNS = [
    "date",
    "PlantID",
    "PlantName",
    "ProductID",
    "ProductName",
    "Category",
    "qty_on_hand",
]


def enrich(df: DataFrame, plants: DataFrame, products: DataFrame, with_category: bool = True) -> DataFrame:
    """Add plant and product labels; unknown or NULL ids keep NULL labels."""
    plant_labels = plants.select("PlantID", "PlantName")
    product_cols = ["ProductID", "ProductName"] + (["Category"] if with_category else [])
    product_labels = products.select(*product_cols)
    return df.join(plant_labels, "PlantID", "left").join(product_labels, "ProductID", "left")


def _label_and_sum(
    by_id: DataFrame,
    plants: DataFrame,
    products: DataFrame,
    keys: list[str],
    sums: dict[str, str],
    with_category: bool = True,
) -> DataFrame:
    labelled = enrich(by_id, plants, products, with_category)
    return labelled.groupBy(*keys).agg(*[F.sum(src).alias(dst) for dst, src in sums.items()])


def gold_production_daily(daily_output: DataFrame, plants: DataFrame, products: DataFrame) -> DataFrame:
    """Actual and scrap per run date, plant and product, with labels.

    ``daily_output`` is :func:`plantline.operators.lineage.daily_work_order_output`.
    """
    by_id = daily_output.groupBy(F.col("RunDate").alias("date"), "PlantID", "ProductID").agg(
        F.sum("actual").alias("actual"), F.sum("scrap").alias("scrap")
    )
    keys = ["date", "PlantID", "PlantName", "ProductID", "ProductName", "Category"]
    out = _label_and_sum(
        by_id, plants, products, keys, {"total_actual_qty": "actual", "total_scrap_qty": "scrap"}
    )
    return out.select(*GOLD_PRODUCTION_COLUMNS)


def gold_quality_daily(daily_defects: DataFrame, plants: DataFrame, products: DataFrame) -> DataFrame:
    """Defects per inspection date, plant, product and exact defect type; no Category.

    ``daily_defects`` is :func:`plantline.operators.lineage.daily_work_order_defects`.
    """
    by_id = daily_defects.groupBy(
        F.col("InspectionDate").alias("date"), "PlantID", "ProductID", "DefectType"
    ).agg(F.sum("defects").alias("defects"))
    keys = ["date", "PlantID", "PlantName", "ProductID", "ProductName", "DefectType"]
    out = _label_and_sum(by_id, plants, products, keys, {"total_defects": "defects"}, with_category=False)
    return out.select(*GOLD_QUALITY_COLUMNS)


def gold_inventory_snapshot(clean_inventory: DataFrame, plants: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of every clean count of a day per plant and product.

    Counts are added, not replaced by the latest, and nothing is carried to
    days without counts.
    """
    by_id = clean_inventory.groupBy(F.col("LastUpdated").alias("date"), "PlantID", "ProductID").agg(
        F.sum("QuantityOnHand").alias("qty")
    )
    keys = ["date", "PlantID", "PlantName", "ProductID", "ProductName", "Category"]
    out = _label_and_sum(by_id, plants, products, keys, {"qty_on_hand": "qty"})
    return out.select(*GOLD_INVENTORY_COLUMNS)


def label_versions(table: DataFrame, changes: DataFrame, source: str) -> DataFrame:
    """The rows of a reference table with the dates on which each was valid.

    ``valid_from`` is included, ``valid_to`` isn't; NULL means without limit. A
    state holds to the end of a day: of an id's changes up to that day the one
    with the greatest ``ChangeID`` counts. Changes without a time belong to no
    day. The table as it is after all changes is added as ``undated`` rows, for
    facts that have no date.
    """
    id_col, columns = S.ID_COLUMN[source], table.columns
    timed = changes.where(F.col(id_col).isNotNull() & F.col("ChangedAt").isNotNull())
    daily = timed.groupBy(id_col, F.to_date("ChangedAt").alias("valid_from")).agg(
        F.max(F.struct("ChangeID", *[name for name in columns if name != id_col])).alias("row")
    )
    by_day = Window.partitionBy(id_col).orderBy("valid_from")
    changed = daily.select(
        id_col, "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), F.max("row").over(by_day).alias("row")
    ).select(*[F.col(id_col) if name == id_col else F.col(f"row.{name}") for name in columns], "valid_from", "valid_to")
    first = daily.groupBy(id_col).agg(F.min("valid_from").alias("valid_to"))
    no_date = F.lit(None).cast("date")
    given = table.join(first, id_col, "left").select(*columns, no_date.alias("valid_from"), "valid_to")
    current = replace_rows(table, latest_changes(changes, source), source)
    return (
        given.unionByName(changed)
        .withColumn("undated", F.lit(False))
        .unionByName(current.select("*", no_date.alias("valid_from"), no_date.alias("valid_to"), F.lit(True).alias("undated")))
    )


def _on_their_date(facts: DataFrame, versions: DataFrame, id_col: str, labels: list[str]) -> DataFrame:
    """Left join to the labels valid on each fact's date; a fact without a date takes the undated ones."""
    v = versions.withColumnRenamed(id_col, "_id")
    valid = ~v.undated & (v.valid_from.isNull() | (facts.date >= v.valid_from)) & (v.valid_to.isNull() | (facts.date < v.valid_to))
    matches = (facts[id_col] == v["_id"]) & F.when(facts.date.isNull(), v.undated).otherwise(valid)
    return facts.join(v, matches, "left").select(*facts.columns, *labels)


def gold_production_as_of(daily_output: DataFrame, plant_versions: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Daily production with the plant and product labels that were valid on each date.

    The versions come from :func:`label_versions`. As in
    :func:`gold_production_daily`, every matching label row counts.
    """
    by_id = daily_output.groupBy(F.col("RunDate").alias("date"), "PlantID", "ProductID").agg(
        F.sum("actual").alias("actual"), F.sum("scrap").alias("scrap")
    )
    with_plants = _on_their_date(by_id, plant_versions, "PlantID", ["PlantName"])
    labelled = _on_their_date(with_plants, product_versions, "ProductID", ["ProductName", "Category"])
    return labelled.groupBy(*GOLD_PRODUCTION_COLUMNS[:6]).agg(
        F.sum("actual").alias("total_actual_qty"), F.sum("scrap").alias("total_scrap_qty")
    )
