"""Warehouse star schema: dimensions, facts and the production KPI view.

Dimensions are rebuilt from silver and gold on natural keys; there are no
surrogate keys and no history. Labels are cut to 100 characters before
deduplication, so two labels that differ only after the cut become one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.calendar import weekday_num
from plantline.functions.labels import cut_label
from plantline.functions.measures import scrap_rate_sql

KPI_COLUMNS = [
    "date",
    "year",
    "month",
    "PlantID",
    "PlantName",
    "ProductID",
    "ProductName",
    "Category",
    "total_actual_qty",
    "total_scrap_qty",
    "scrap_rate",
]


def dim_plant(silver_plants: DataFrame) -> DataFrame:
    """Distinct (PlantID, PlantName, Location); an id with two label versions has two rows."""
    return silver_plants.select(
        "PlantID", cut_label("PlantName").alias("PlantName"), cut_label("Location").alias("Location")
    ).distinct()


def dim_product(silver_products: DataFrame) -> DataFrame:
    return silver_products.select(
        "ProductID",
        cut_label("ProductName").alias("ProductName"),
        cut_label("Category").alias("Category"),
    ).distinct()


def dim_date(*gold_tables: DataFrame) -> DataFrame:
    """Every date seen in any gold table (NULL included), with calendar parts.

    Dates are deduplicated per table before the union, so the union only
    carries a few rows per table whatever the size of gold.
    """
    dates = None
    for table in gold_tables:
        part = table.select("date").distinct()
        dates = part if dates is None else dates.unionByName(part)
    d = F.col("date")
    return dates.distinct().select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        weekday_num(d).alias("weekday_num"),
    )


def fact_production_daily(gold_production: DataFrame) -> DataFrame:
    """Gold production without labels; rows that differ only in labels repeat a key."""
    return gold_production.select("date", "PlantID", "ProductID", "total_actual_qty", "total_scrap_qty")


def fact_quality_daily(gold_quality: DataFrame) -> DataFrame:
    return gold_quality.select(
        "date", "PlantID", "ProductID", cut_label("DefectType").alias("DefectType"), "total_defects"
    )


def fact_inventory_snapshot(gold_inventory: DataFrame) -> DataFrame:
    return gold_inventory.select("date", "PlantID", "ProductID", "qty_on_hand")


# The KPI view over tables named {fact}, {dates}, {plants} and {products}. A view
# can be stored in a catalog only as text, so the text is the one definition.
KPI_QUERY = f"""
SELECT date, {", ".join(KPI_COLUMNS[1:-1])},
       {scrap_rate_sql("total_scrap_qty", "total_actual_qty")} AS scrap_rate
FROM {{fact}}
     LEFT JOIN {{dates}} USING (date)
     LEFT JOIN {{plants}} USING (PlantID)
     LEFT JOIN {{products}} USING (ProductID)
"""


def vw_production_kpi_daily(
    fact_production: DataFrame, dates: DataFrame, plants: DataFrame, products: DataFrame
) -> DataFrame:
    """Each fact row matched to its date, plant and product; no match gives NULL attributes.

    Every dimension match yields a row, so a plant with two label versions
    doubles its fact rows. A NULL key matches nothing.
    """
    spark = fact_production.sparkSession
    return spark.sql(KPI_QUERY, fact=fact_production, dates=dates, plants=plants, products=products)


def latest_kpis(kpi: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` KPI rows with the latest dates, ties broken by ids and labels."""
    order = [
        F.col("date").desc_nulls_last(),
        F.col("PlantID").asc_nulls_first(),
        F.col("ProductID").asc_nulls_first(),
        F.col("PlantName").asc_nulls_first(),
        F.col("ProductName").asc_nulls_first(),
        F.col("Category").asc_nulls_first(),
        F.col("total_actual_qty").asc_nulls_first(),
        F.col("total_scrap_qty").asc_nulls_first(),
    ]
    return kpi.orderBy(*order).limit(n)
