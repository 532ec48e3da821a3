"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.session import checkpoint_dir

#: Whether Spark removes a query's shuffle files when the query ends, or only once the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation of what came before. Nothing reads the
    shuffles that led to the table any more, so Spark removes their files at once.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fresh_folder(spark, label: str) -> str:
    """A new folder name in the shared checkpoint folder; writers create it."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds the results of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words in a text, as a long."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")
