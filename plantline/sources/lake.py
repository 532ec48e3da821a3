"""Tables kept by the jobs, stored as folders under one lake root.

Every write goes through Spark's writer, so a replaced table or partition is
removed by Spark's own overwrite commit and nothing else is deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _digest(path: str) -> str:
    """A short name for a path, usable in catalog names."""
    return hashlib.md5(path.encode()).hexdigest()[:16]


class Lake:
    """A folder of named tables in one file format (Parquet by default)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(self.path(name))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.format(self.fmt).load(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read_or_empty(self, name: str, schema: T.StructType | str) -> DataFrame:
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the whole table, then return it read back from storage.

        Never call this with a frame that reads the same table.
        """
        writer = df.write.mode("overwrite").format(self.fmt).option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        return self.read(name, df.schema)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Write ``df`` into a partitioned table, replacing only the partitions it holds.

        Used for append-only logs partitioned by run id: a new run adds its
        partition, a rerun of the same id replaces its own rows.
        """
        (
            df.write.mode("overwrite")
            .format(self.fmt)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(self.path(name))
        )

    def source(self, name: str) -> str:
        """A stored table as SQL names it."""
        return f"{self.fmt}.`{self.path(name)}`"

    def view(self, name: str) -> str:
        """Full name of one of this lake's views.

        The view belongs to the lake alone, and no temporary view can stand in
        for it, since it is named with catalog and schema.
        """
        schema = self.spark.catalog.currentDatabase()
        return f"spark_catalog.`{schema}`.`{name}_{_digest(self.root)}`"

    def replace_view(self, query: str, name: str) -> DataFrame:
        """Define (or redefine) a view in the catalog, which other sessions see too."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view(name)} AS {query}")
        return self.read_view(name)

    def read_view(self, name: str) -> DataFrame:
        return self.spark.table(self.view(name))

    def catalog_table(self, name: str, schema: T.StructType, partition_by: list[str]) -> str:
        """Register a partitioned lake table in the session catalog and return its name.

        The catalog entry lets Spark replace single partitions by value with
        ``INSERT OVERWRITE ... PARTITION``, including emptying one.
        """
        ident = f"plantline_{_digest(self.path(name))}"
        data_cols = [f for f in schema.fields if f.name not in partition_by]
        part_cols = [schema[c] for c in partition_by]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ident} ({ddl}) USING {self.fmt} "
            f"PARTITIONED BY ({parts}) LOCATION '{self.path(name)}'"
        )
        self.spark.sql(f"ALTER TABLE {ident} RECOVER PARTITIONS")
        return ident

    def empty_partitions(
        self, name: str, schema: T.StructType, column: str, values: list[str]
    ) -> None:
        """Replace the partitions ``column = value`` of a table with nothing.

        ``values`` are partition values as text (dates as ISO dates); the list
        is small, one entry per partition to clear.
        """
        if not values:
            return
        ident = self.catalog_table(name, schema, [column])
        data_cols = [f for f in schema.fields if f.name != column]
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for value in values:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {ident} PARTITION (`{column}` = '{value}') SELECT {nulls} WHERE false"
            )
