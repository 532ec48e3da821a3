"""Spark session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.plantline.lake.dir"

# Settings every job relies on: UTC business time, adaptive execution with
# skew splitting (a single work order may hold a large share of all runs),
# and partition-by-partition overwrite for date and run partitioned tables.
# Factory rows take about 20 times as much memory as they do compressed, so a
# task reads 8 MB of them from a shuffle and 32 MB from files: a few hundred
# MB once they are sorted. Shuffles have enough partitions for that only if
# their number follows the tables' size (``size_shuffles``). Tables divided by a
# few values are written without sorting a task's rows by them first.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

#: Bytes of source tables for which a shuffle gets one more partition.
TABLE_BYTES_PER_PARTITION = 4 << 20


def build_session(
    app_name: str = "plantline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session created elsewhere."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def size_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles start with a number of partitions that grows with the tables.

    Spark merges small partitions but never splits those of an aggregate or a
    sort, so with a fixed number a task's memory would grow with the tables.
    """
    partitions = table_bytes // TABLE_BYTES_PER_PARTITION
    if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL_PARTITIONS, partitions)
    else:
        spark.conf.unset(INITIAL_PARTITIONS)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from the session; only a local session with none set gets a fresh
    folder of its own, since a machine-local folder is useless on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder, and return it.

    Uses the context's folder if set, else ``spark.checkpoint.dir``; only a
    local session with neither gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
            )
        configured = tempfile.mkdtemp(prefix="plantline-ckpt-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Folder holding the bronze, silver, gold and warehouse tables.

    ``spark.plantline.lake.dir`` wins; otherwise a folder inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/plantline-lake"


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new folder name under the lake root for one self-contained run.

    Nothing is created here; Spark's writers create folders as they write.
    """
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
