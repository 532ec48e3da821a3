"""Flat token files: ids of one width, documents parted by an end-of-document id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.files import file_list, open_store, task_count
from plantline.llm.frames import row_slices, stored

#: Bytes of a file that are searched at once.
BLOCK_BYTES = 8 << 20

#: Document ends that one row holds; a block of very short documents gives many rows.
SLICE_ENDS = 1 << 15


def write_token_files(encoded: DataFrame, folder: str, end_id: int, width: int = 2) -> None:
    """Writes the packed 32-bit ``ids`` of each row as unsigned integers of ``width`` bytes.

    The end-of-document id follows every row, in place of the line end that
    Spark's text writer puts behind a value. NULL ids count as none.
    """

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            ids = (np.frombuffer(data.as_py() or b"", "<u4").astype(f"<u{width}") for data in batch.column("ids"))
            yield pa.record_batch([pa.array([part.tobytes() for part in ids], pa.binary())], names=["ids"])

    end = end_id.to_bytes(width, "little").decode("latin-1")
    flat = encoded.select("ids").mapInArrow(narrowed, "ids binary").select(F.col("ids").cast("string"))
    flat.write.option("encoding", "ISO-8859-1").option("lineSep", end).text(folder)


def document_lengths(
    spark: SparkSession, folder: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Token count of every document in the flat token files of a folder.

    Files have no index, and may be of any size: blocks of them are searched for
    the end-of-document id side by side, each giving the places it found. A
    running maximum over a file's ends then tells where the document began that
    a block's first end belongs to.

    Returns ``path``, ``document`` (number within the file, from 0), ``start``
    (its first token), ``n_tokens`` without the end id, and ``finished``, false
    for tokens after a file's last end id. Two end ids in a row part an empty
    document; an empty file has none. Bytes after the last whole id are ignored.
    """
    block_bytes -= block_bytes % width
    files = file_list(spark, folder).filter(F.col("length") >= width)
    total = files.agg(F.sum("length")).first()[0] or 0
    last = F.floor((F.col("length") - 1) / block_bytes)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    tasks = task_count(spark, total, 8 * block_bytes)
    dealt = blocks.repartitionByRange(tasks, "path", "block")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                offset, n_ids = row["block"] * block_bytes, row["length"] // width
                with store.open_input_file(path) as file:
                    data = file.read_at(min(block_bytes, n_ids * width - offset), offset)
                ids = np.frombuffer(data, f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + offset // width
                if offset // width + len(ids) == n_ids and len(ids) and ids[-1] != end_id:
                    ends = np.append(ends, n_ids)
                for at in range(0, len(ends), SLICE_ENDS):
                    yield _slice_of_ends(row["path"], n_ids, ends[at : at + SLICE_ENDS])

    found = stored(dealt.mapInArrow(searched, SLICE_SCHEMA), "document-ends")
    # Only a slice's last end and number of ends pass through the window, so one file may be of any size.
    before = Window.partitionBy("path").orderBy("first_end").rowsBetween(Window.unboundedPreceding, -1)
    offsets = found.select("path", "first_end", "last_end", "n_ends").select(
        "path",
        "first_end",
        F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("first_start"),
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("first"),
    )
    stitched = found.join(offsets, ["path", "first_end"]).repartition(tasks, "path", "first_end")
    documents = stitched.select("path", "n_ids", "first", "first_start", F.posexplode("spans").alias("at", "span"))
    start = F.coalesce("span.start", "first_start")
    return documents.select(
        "path",
        (F.col("first") + F.col("at")).alias("document"),
        start.alias("start"),
        (F.col("span.end") - start).alias("n_tokens"),
        (F.col("span.end") < F.col("n_ids")).alias("finished"),
    )


SLICE_SCHEMA = "path string, n_ids bigint, first_end bigint, last_end bigint, n_ends bigint, spans array<struct<start: bigint, end: bigint>>"


def _slice_of_ends(path: str, n_ids: int, ends: np.ndarray) -> pa.RecordBatch:
    """One row for some ends that follow each other; where the first of these documents began is left open."""
    starts = pa.array(np.append(0, ends[:-1] + 1), mask=np.arange(len(ends)) == 0)
    spans = pa.StructArray.from_arrays([starts, pa.array(ends)], names=["start", "end"])
    single = lambda value: pa.array([int(value)], pa.int64())
    return pa.record_batch(
        {
            "path": pa.array([path]),
            "n_ids": single(n_ids),
            "first_end": single(ends[0]),
            "last_end": single(ends[-1]),
            "n_ends": single(len(ends)),
            "spans": pa.ListArray.from_arrays([0, len(ends)], spans),
        }
    )
