"""Reading operational tables straight from the source database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    quote: str = '"',
) -> DataFrame:
    """Read a whole table with the schema the database reports.

    With ``partition_column`` (a numeric id) the read is split into
    ``num_partitions`` range queries that run in parallel; bounds default to
    the column's current minimum and maximum, fetched by one pushed-down
    query in which the column is quoted with ``quote`` (the database's
    identifier quote).
    """
    base = dict(options or {})
    base["url"] = url
    if partition_column is None:
        return spark.read.format("jdbc").options(**base).option("dbtable", table).load()
    if bounds is None:
        q = f"{quote}{partition_column}{quote}"
        probe = (
            spark.read.format("jdbc")
            .options(**base)
            .option(
                "query",
                f"SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {table}",
            )
            .load()
            .first()
        )
        lo, hi = probe[0], probe[1]
        if lo is None:
            return spark.read.format("jdbc").options(**base).option("dbtable", table).load()
        bounds = (int(lo), int(hi))
    return (
        spark.read.format("jdbc")
        .options(**base)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1] + 1))
        .option("numPartitions", str(max(1, num_partitions)))
        .load()
    )


def jdbc_sources(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    options: dict[str, str] | None = None,
    partition_columns: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> dict[str, DataFrame]:
    """Read several source tables; ``tables`` maps a source name to its database table."""
    partition_columns = partition_columns or {}
    return {
        name: jdbc_scan(spark, url, table, options, partition_columns.get(name), num_partitions)
        for name, table in tables.items()
    }
