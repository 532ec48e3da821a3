"""Byte-range access to files that Spark lists, from tasks on any executor."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def file_list(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``path`` and ``length`` of the files in a folder; their content isn't read."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return reader.load(folder).select("path", "length")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS), and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def task_count(spark: SparkSession, size: int, per_task: int) -> int:
    """Tasks for ``size`` bytes read outside of Spark's own scans, enough for every core."""
    return max(spark.sparkContext.defaultParallelism, -(-size // per_task))
