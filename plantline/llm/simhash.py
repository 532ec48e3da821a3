"""SimHash fingerprints, and near-duplicate documents by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.components import connected_components
from plantline.llm.frames import stored

#: Hashes whose bits are counted at once; bounds the memory for long texts.
BLOCK = 1 << 16


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = np.ascontiguousarray(hashes[start : start + BLOCK], dtype=">u8")
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def text_fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over the XXH64 values (seed 42) of a text's word shingles.

    A-Z are lower-cased; words are parted by ASCII white space and joined by
    single spaces. Repeated shingles count each time. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(joined[a:b], 42) for a, b in spans], dtype=np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row's whole text; NULL texts give zero."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(text.as_py() or "", shingle_words) for text in batch.column("text")]
            signed = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), signed], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` holds each ``fingerprint`` once. Multi-index hashing: the 64 bits
    are cut into two segments, of which one differs in at most half of the
    allowed bits. For each segment every fingerprint is entered in a table under
    the segment's value, and looked up under all values in the small Hamming
    ball around its own; what is found is compared over all 64 bits. Of two
    segments that differ, the values are reached from the fingerprint whose
    lowest differing bit is 0, so a ball only needs half of its values.

    Both sides are shuffled: Spark takes the looked-up values for as small as the
    fingerprints they come from, and would gather them in its driver to broadcast them.
    """
    radius = max_bits // 2
    halves = [F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))]
    segments = prints.select("fingerprint", F.posexplode(F.array(*halves)).alias("segment", "value"))
    table = segments.withColumnRenamed("fingerprint", "found")
    masks = F.array(*[F.lit(mask).cast("long") for mask in _ball_masks(radius)])
    lowest_bit = F.col("mask").bitwiseAND(-F.col("mask"))
    wanted = (
        segments.withColumn("mask", F.explode(masks))
        .filter(F.col("value").bitwiseAND(lowest_bit) == 0)
        .select("fingerprint", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found")))
    return (
        wanted.join(table.hint("merge"), ["segment", "value"])
        .filter((F.col("fingerprint") != F.col("found")) & (distance <= max_bits))
        .select(F.least("fingerprint", "found").alias("a"), F.greatest("fingerprint", "found").alias("b"))
        .distinct()
    )


def _ball_masks(radius: int) -> list[int]:
    """All 32-bit masks with at most ``radius`` bits set."""
    masks = {0}
    for _ in range(radius):
        masks |= {mask | 1 << bit for mask in masks for bit in range(32)}
    return sorted(masks)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by small bit distances.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed 64-bit)
    and ``component_id``, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.

    Documents with equal fingerprints meet only in a pre-aggregated minimum, so
    a third of all rows may be copies of one text. Empty and NULL texts have
    fingerprint zero and are linked like any other; a row with a NULL doc_id is
    grouped, but gives its group an id only if the group has no other. Columns
    other than doc_id and text are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    lowest = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    groups = connected_components(near_pairs(lowest.select("fingerprint"), max_bits))
    classes = lowest.join(groups, lowest.fingerprint == groups.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("root")
    )
    roots = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    named = classes.join(roots, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_hex(fingerprint: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: each group keeps the row with its smallest doc_id.

    A NULL doc_id comes last. Of a group's rows repeating that doc_id one stays,
    the first by its text; texts of other groups under the same doc_id stay as
    well. All columns stay as they are.
    """
    text_hash = F.xxhash64("text")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_hash.alias("text_hash"))
    groups = near_duplicates(docs.select(place.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = (
        groups.filter(F.col("doc_id.doc_id").eqNullSafe(F.col("component_id.doc_id")))
        .select(F.col("doc_id.doc_id").alias("kept_id"), F.col("doc_id.text_hash").alias("kept_hash"), "component_id")
        .distinct()
    )
    rows = docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(docs.text) == kept.kept_hash))
    row = F.struct(*[docs[name] for name in docs.columns])
    first = rows.groupBy(kept.component_id).agg(F.min_by(row, F.coalesce(docs.text, F.lit(""))).alias("row"))
    return first.select("row.*")
