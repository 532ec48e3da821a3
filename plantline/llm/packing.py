"""Packs documents into as few training sequences of one length as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.bpe import SPLIT_PATTERN, parse_ranks
from plantline.llm.frames import row_slices, stored

#: Pieces packed together by one task.
BLOCK_ROWS = 10_000

#: Rounding steps tried for the lower bound.
ROUNDINGS = 64


@lru_cache(maxsize=2)
def _tokenizer(rank_data: bytes) -> tiktoken.Encoding:
    """One tokenizer per worker process and rank file."""
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_data), special_tokens={})


def token_pieces(docs: DataFrame, rank_data: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every document, cut where a document is longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it) and ``ids`` (packed 32-bit little-endian). Every document ends with
    ``end_id``; a NULL text counts as empty. Of a cut document only the first
    piece may be shorter than ``capacity``, so one piece at most is left to be
    packed. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(rank_data).encode_to_numpy
        for batch in row_slices(batches, 64):
            rows, starts, parts = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or "", disallowed_special=()), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)] if len(ids) > capacity else [0]
                rows += [(row, piece) for piece in range(len(edges))]
                starts += edges
                parts += [ids[a:b].tobytes() for a, b in zip(edges, [*edges[1:], len(ids)])]
            places, pieces = zip(*rows)
            columns = [
                batch.column("doc_id").take(pa.array(places, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(parts, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "piece", "start", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, ids binary")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    Dual-feasible functions change lengths so that what fits into a sequence
    still does; the sum of the changed lengths, in sequences, is then a lower
    bound. One family takes long pieces as whole sequences and leaves out those
    that fit beside them; the other rounds lengths to a fraction of a sequence.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * sizes))
    short = np.arange(capacity // 2 + 1)
    middle = total[capacity - short + 1] - total[short]
    best = int((number[-1] - number[capacity - short + 1] - (-middle // capacity)).max())
    for k in range(1, ROUNDINGS + 1):
        parts, rest = np.divmod((k + 1) * sizes, capacity)
        changed = np.where(rest == 0, k * sizes, parts * capacity)
        best = max(best, int(-(-(counts @ changed) // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For lengths in descending order, the first piece of each one's sequence, and its offset there.

    Each piece goes where it leaves least room. Sequences are kept by the room
    they have, and the bits of one number tell which amounts of room exist.
    """
    first, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            sequence, room = i, capacity
        first[i], offsets[i] = sequence, capacity - room
        room -= length
        if room:
            with_room[room].append(sequence)
            rooms |= 1 << room
    return first, offsets


PACKED = "place long, length int, sequence_id long, offset long, open boolean"


def _packed_blocks(items: DataFrame, blocks: int, seed: int, capacity: int) -> DataFrame:
    """One round: packs blocks of pieces side by side, each checked against its own lower bound.

    ``open`` marks what the next round may still improve: all of a block that
    misses its bound, and the emptiest sequence of a block that meets it.
    """

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "place"], ascending=[False, True])
        lengths, places = rows["length"].to_numpy(np.int64), rows["place"].to_numpy()
        first, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(first, lengths, len(first))
        sequences = np.flatnonzero(used)
        emptiest = sequences[np.argmin(used[sequences])]
        missed = len(sequences) > fewest_sequences(lengths, capacity)
        return pd.DataFrame(
            {"place": places, "length": lengths, "sequence_id": places[first], "offset": offsets, "open": missed | (first == emptiest)}
        )

    # Sorted by length and dealt out in turn, every block gets its share of each length.
    dealt = items.select("place", "length")
    if blocks > 1:
        dealt = dealt.repartitionByRange("length", "place").sortWithinPartitions("length", "place")
    turn = F.monotonically_increasing_id() + F.pmod(F.xxhash64(F.lit(seed), "length"), F.lit(blocks))
    return dealt.withColumn("block", turn % blocks).groupBy("block").applyInPandas(pack, PACKED)


def packed_places(items: DataFrame, capacity: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``place``, ``sequence_id`` and ``offset`` of pieces given by ``place`` (a unique number) and ``length``.

    Blocks that miss their lower bound exchange their pieces, which are dealt out
    anew, and are packed again; so are the emptiest sequences of all blocks.
    Rounds go on for as long as they save sequences.
    """
    waiting, done, seed = items, [], 0
    rows, sequences = items.count(), None
    while rows:
        blocks = -(-rows // block_rows)
        packed = stored(_packed_blocks(waiting, blocks, seed, capacity), f"packed-{seed}")
        starts = F.col("offset") == 0
        count = packed.agg(
            F.count_if(starts).alias("all"), F.count_if("open").alias("rows"), F.count_if(starts & F.col("open")).alias("open")
        ).first()
        if sequences is not None and count["all"] >= sequences:
            break
        if done:
            done[-1] = done[-1].filter("not open")
        done.append(packed)
        if blocks == 1:
            break
        waiting, rows, sequences, seed = packed.filter("open"), count["rows"], count["open"], seed + 1
    result = done[0] if done else items.select("place", F.col("place").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    for part in done[1:]:
        result = result.unionAll(part)
    return result.select("place", "sequence_id", "offset")


def pack_sequences(pieces: DataFrame, capacity: int = 2048, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, using as few sequences of ``capacity`` tokens as it can.

    ``pieces`` has a ``length`` from 1 to ``capacity``, and any other columns.
    Offsets run from 0 without gaps. Pieces that fill a sequence have one of
    their own; only the others are packed. Every row gives one row, repeated rows
    included. Sequences are named by the number of their first piece.
    """
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = stored(
        pieces.select(
            F.struct(*names).alias("item"), F.col("length").cast("int").alias("length"), F.monotonically_increasing_id().alias("place")
        ),
        "pieces",
    )
    full = rows.filter(F.col("length") == capacity)
    parts = rows.filter(F.col("length") < capacity)
    packed = parts.join(packed_places(parts.select("place", "length"), capacity, block_rows), "place")
    alone = full.select("item.*", F.col("place").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.select("item.*", "sequence_id", "offset").unionAll(alone)
