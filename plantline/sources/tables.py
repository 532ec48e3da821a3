"""Source tables of the factory operations database, as extracted files."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline import schemas as S


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, cast and order columns to a declared schema.

    ``try_cast`` turns a malformed value into NULL, so it meets the rules
    instead of failing the job. Unlisted columns are dropped; a missing column
    becomes a typed NULL.
    """
    current = [(f.name, f.dataType) for f in df.schema.fields]
    if current == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extracted source table ``<folder>/<name>.<fmt>`` unchanged."""
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def stored_bytes(spark: SparkSession, folder: str, names: Iterable[str], fmt: str = "parquet") -> int:
    """Size of some source tables' files, from the file listing alone."""
    paths = f"{folder.rstrip('/')}/{{{','.join(names)}}}.{fmt}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.agg(F.sum("length")).first()[0] or 0


class Sources:
    """The seven source tables, each read and conformed on first use.

    A query that needs two tables never touches the other five.
    """

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in S.SOURCE_TABLES]

    plants = property(lambda self: self.table(S.PLANTS))
    products = property(lambda self: self.table(S.PRODUCTS))
    suppliers = property(lambda self: self.table(S.SUPPLIERS))
    workorders = property(lambda self: self.table(S.WORKORDERS))
    productionruns = property(lambda self: self.table(S.PRODUCTIONRUNS))
    qualityinspections = property(lambda self: self.table(S.QUALITYINSPECTIONS))
    inventory = property(lambda self: self.table(S.INVENTORY))


def load_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> Sources:
    """Read and conform source tables from a folder, each on first use."""
    return Sources(lambda name: conform(read_source(spark, folder, name, fmt), S.SOURCE_SCHEMAS[name]))


def sources_from_frames(frames: dict[str, DataFrame]) -> Sources:
    """Wrap already loaded frames (bronze tables, stream batches, tests)."""
    return Sources(lambda name: frames[name])
