"""Exact duplicates of whole texts, found by Grace hash partitioning."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.frames import stored

#: Bytes of text that one task may hold in its table.
BUCKET_BYTES = 64 << 20

#: Buckets into which a bucket that doesn't fit is parted again.
FAN_OUT = 16


class TextTable:
    """Texts met so far with their largest id and number of copies.

    A dict is an open-addressing hash table: texts whose hashes meet in one slot
    are told apart by comparing them in full.
    """

    def __init__(self):
        self.slots: dict[str, list] = {}
        self.size = 0

    def add(self, text: str, doc_id, copies: int) -> None:
        known = self.slots.get(text)
        if known is None:
            self.slots[text] = [doc_id, copies]
            self.size += len(text)
        else:
            known[0] = max((i for i in (known[0], doc_id) if i is not None), default=None)
            known[1] += copies

    def drain(self, bucket: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """The table's content in small batches; the table is empty afterwards."""
        rows, self.slots, self.size = self.slots, {}, 0
        texts = list(rows)
        for start in range(0, len(texts), 2000):
            part = texts[start : start + 2000]
            ids, copies = zip(*(rows[text] for text in part))
            yield pa.record_batch(
                [
                    pa.array([bucket] * len(part), pa.int64()),
                    pa.array(part, pa.string()),
                    pa.array(ids, id_type),
                    pa.array(copies, pa.int64()),
                ],
                names=["bucket", "text", "keep_id", "group_size"],
            )


def _merge(rows: DataFrame, bucket_bytes: int) -> DataFrame:
    """Merges rows of equal text that follow each other within one bucket.

    A bucket's table is passed on when the next bucket starts, or when it has
    outgrown its memory; then the text may come out more than once.
    """
    schema = f"bucket bigint, text string, keep_id {rows.schema['keep_id'].dataType.simpleString()}, group_size bigint"

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, current, id_type = TextTable(), 0, pa.int64()
        for batch in batches:
            id_type = batch.schema.field("keep_id").type
            for bucket, text, doc_id, copies in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != current or table.size > bucket_bytes:
                    yield from table.drain(current, id_type)
                    current = bucket
                table.add(text, doc_id, copies)
        yield from table.drain(current, id_type)

    return rows.select("bucket", "text", "keep_id", "group_size").mapInArrow(merged, schema)


def distinct_texts(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each different text once: ``text``, ``keep_id`` (largest doc_id) and ``group_size``.

    Every task first merges the copies among its own rows, so a text that a
    third of all rows share leaves each task about once. The rest is written to
    partition files under a hash of the text. Buckets that fit in memory are
    merged by one task each; the others are parted again with another hash,
    until all fit. A bucket that holds a single text always fits.
    """
    bucket = F.lit(0).cast("long").alias("bucket")
    rows = docs.select(
        bucket, F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    pending, results, level = _merge(rows, bucket_bytes), [], 0
    while pending is not None:
        spilled = stored(
            pending.withColumns({"hash": F.xxhash64(F.lit(level), "text"), "size": F.octet_length("text")}),
            f"text-buckets-{level}",
        )
        if level == 0:
            total = spilled.agg(F.sum("size")).first()[0] or 0
            fan_out = max(1, -(-2 * total // bucket_bytes))
        inner = F.col("bucket") * fan_out + F.pmod("hash", F.lit(fan_out))
        numbered = spilled.withColumn("bucket", inner.cast("long"))
        full = numbered.groupBy("bucket").agg(
            F.sum("size").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        ).filter((F.col("bytes") > bucket_bytes) & (F.col("low") < F.col("high")))
        more = not full.isEmpty()
        fitting = numbered.join(full, "bucket", "left_anti") if more else numbered
        results.append(_merge(fitting.repartition("bucket").sortWithinPartitions("bucket"), 1 << 62))
        pending = numbered.join(full, "bucket", "left_semi") if more else None
        level, fan_out = level + 1, FAN_OUT
    merged = results[0]
    for more_rows in results[1:]:
        merged = merged.unionAll(more_rows)
    return merged.select("text", "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For every document, the copy that stays and the number of copies.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest doc_id
    among the rows with an identical text), ``group_size``, ``kept`` and
    ``text_sha256`` (hex digest of the text in UTF-8). NULL texts count as
    empty; nothing else is changed before texts are compared. Groups are formed
    by comparing whole texts; the digest only carries the answer back to the
    rows. A group whose doc_ids are all NULL keeps NULL; rows that repeat the
    doc_id that stays are all marked as kept. Other columns are ignored.
    """
    groups = stored(
        distinct_texts(docs, bucket_bytes).select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-groups",
    )
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
