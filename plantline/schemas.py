"""Declared schemas of the source, silver and log tables."""

from __future__ import annotations

from pyspark.sql import types as T

PLANTS = "plants"
PRODUCTS = "products"
SUPPLIERS = "suppliers"
WORKORDERS = "workorders"
PRODUCTIONRUNS = "productionruns"
QUALITYINSPECTIONS = "qualityinspections"
INVENTORY = "inventory"

REFERENCE_TABLES = (PLANTS, PRODUCTS, SUPPLIERS)
OPERATIONAL_TABLES = (WORKORDERS, PRODUCTIONRUNS, QUALITYINSPECTIONS, INVENTORY)
SOURCE_TABLES = REFERENCE_TABLES + OPERATIONAL_TABLES

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    PLANTS: _schema(("PlantID", _L), ("PlantName", _S), ("Location", _S)),
    PRODUCTS: _schema(("ProductID", _L), ("ProductName", _S), ("Category", _S)),
    SUPPLIERS: _schema(("SupplierID", _L), ("SupplierName", _S), ("Region", _S)),
    WORKORDERS: _schema(
        ("WorkOrderID", _L),
        ("ProductID", _L),
        ("PlantID", _L),
        ("PlannedQuantity", _I),
        ("PlannedStartDate", _D),
        ("PlannedEndDate", _D),
    ),
    PRODUCTIONRUNS: _schema(
        ("ProductionRunID", _L),
        ("WorkOrderID", _L),
        ("ActualQuantity", _I),
        ("ScrapQuantity", _I),
        ("RunDate", _D),
    ),
    QUALITYINSPECTIONS: _schema(
        ("InspectionID", _L),
        ("ProductionRunID", _L),
        ("DefectType", _S),
        ("DefectCount", _I),
        ("InspectionDate", _D),
    ),
    INVENTORY: _schema(
        ("InventoryID", _L),
        ("ProductID", _L),
        ("PlantID", _L),
        ("QuantityOnHand", _I),
        ("LastUpdated", _D),
    ),
}

# Id column (the first column) of each source table.
ID_COLUMN = {name: schema.fieldNames()[0] for name, schema in SOURCE_SCHEMAS.items()}

# Business date of each operational table, used by retention and history jobs.
BUSINESS_DATE = {
    WORKORDERS: "PlannedStartDate",
    PRODUCTIONRUNS: "RunDate",
    QUALITYINSPECTIONS: "InspectionDate",
    INVENTORY: "LastUpdated",
}

# Highest id assumed for an empty operational table, so new ids start one above.
EMPTY_TABLE_MAX_ID = {WORKORDERS: 1000, PRODUCTIONRUNS: 5000, QUALITYINSPECTIONS: 9000, INVENTORY: 7000}

INGESTION_TS = "ingestion_ts"


def silver_name(source: str) -> str:
    return f"silver_{source}"


DQ_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _S, True),
        T.StructField("table_name", _S, True),
        T.StructField("rule_name", _S, True),
        T.StructField("issue_count", _L, True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

RUN_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _S, True),
        T.StructField("gold_production_rows", _L, True),
        T.StructField("gold_quality_rows", _L, True),
        T.StructField("gold_inventory_rows", _L, True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

TABLE_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _S, True),
        T.StructField("table_name", _S, True),
        T.StructField("column_name", _S, True),
        T.StructField("row_count", _L, True),
        T.StructField("null_count", _L, True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)
