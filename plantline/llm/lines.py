"""Removes lines that repeat, exactly or nearly, anywhere in a set of documents.

Near lines are found by SimHash. A line's fingerprint consists of blocks, each
made of some of its words only, so a changed word spoils one block or two and
leaves the others as they were. Lines that share a block and have similar
fingerprints as a whole are compared by edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, combinations
from os.path import commonprefix
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from plantline.llm.components import connected_components
from plantline.llm.frames import row_slices, stored

#: Words and lines that a worker remembers; beyond it they are worked out anew.
MEMORY_ENTRIES = 500_000

#: Words that a block needs to say something about its line.
BLOCK_WORDS = 3

#: Lines with fewer words can't be parted; their blocks leave out any one or two words.
SHORT_WORDS = 9

#: Lines with fewer words have blocks of both kinds, the latter without any one word.
MIDDLING_WORDS = 13

#: Bits of 64 by which the whole fingerprints of near lines may differ.
MOST_BITS = 12

#: Rows of a table that every task may get in full.
SMALL_ROWS = 1_000_000

PLACE = ["doc_id", "text_hash", "line_no"]


class _WordHashes(dict):
    """Hashes of words, without the punctuation around them unless they are nothing else."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY_ENTRIES:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest((word.strip(punctuation) or word).encode("utf-8"))
        return value


#: For each byte its eight bits as eight bytes, so that one addition counts eight bits.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as bytes 0 and 1, in eight numbers of eight bytes."""
    return SPREAD[hashes.astype(">u8").view(np.uint8)].reshape(-1, 8)


def _bit_counts(bits: np.ndarray, starts: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How often each bit is set in runs of hashes, given by where they start and how many they hold.

    A byte counts to 255, so longer runs are added up in parts.
    """
    parts = -(-held // 255)
    if parts.max() == 1:
        return np.add.reduceat(bits, starts, axis=0).view(np.uint8)
    first = np.cumsum(parts) - parts
    cuts = np.repeat(starts, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    return np.add.reduceat(np.add.reduceat(bits, cuts, axis=0).view(np.uint8), first, axis=0, dtype=np.int32)


def _majority(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Fingerprints whose bits are set in over half of the words, from each bit's count."""
    return np.packbits(counts > (words // 2)[..., None], axis=-1).view(">u8")[..., 0].astype(np.int64)


def _word_bits(lines: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all lines, their bits, where each line starts, and how many words it has."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    words = np.fromiter(chain.from_iterable(lines), np.uint64, sizes.sum())
    return words, _bits(words), np.append(0, np.cumsum(sizes)), sizes


def _layouts(most_words: int) -> Iterator[tuple[int, float, float]]:
    """Numbers of blocks that lines' words are dealt to, each with the fewest and most words of its lines.

    Few words make small blocks, as each changed word may spoil two of them.
    Long lines get more blocks, so that some have none of their changed words.
    """
    yield from ((n, 3.0 * n, 7.0 * n) for n in (2, 3, 4, 6))
    yield 7, 24.0, 66.0
    n = 12
    while 5 * n <= most_words:
        yield n, 5.0 * n, 11.0 * n
        n *= 2


def line_fingerprints(lines: Sequence[list[int]]) -> tuple[np.ndarray, list[list[int]]]:
    """The 64-bit SimHash of each line, and the blocks by which near lines find each other.

    Lines are given as the hashes of their words. Words are dealt to a number of
    blocks by hash, and each block with enough words is a SimHash of its own. A
    block counts a repeated word once: else a word like "the" would outvote the
    others, and most long lines would share a block.
    """
    prints = np.zeros(len(lines), np.int64)
    if not any(lines):
        return prints, [[] for _ in lines]
    _, bits, edges, sizes = _word_bits(lines)
    filled = np.flatnonzero(sizes)
    prints[filled] = _majority(_bit_counts(bits, edges[filled], sizes[filled]), sizes[filled])
    words, bits, edges, sizes = _word_bits([list(set(own)) for own in lines])
    line = np.repeat(np.arange(len(lines)), sizes)
    found, owners = [], []
    for n_blocks, fewest, most in _layouts(sizes.max()):
        fits = (sizes >= max(fewest, SHORT_WORDS)) & (sizes <= most)
        own = np.flatnonzero(fits)
        if len(own):
            dealt = np.flatnonzero(fits[line])
            place = np.repeat(np.arange(len(own)) * n_blocks, sizes[own]) + (words[dealt] >> np.uint64(40)).astype(np.int64) % n_blocks
            # Small numbers are sorted in linear time.
            place = place.astype(np.min_scalar_type(len(own) * n_blocks))
            order = np.argsort(place, kind="stable")
            place = place[order].astype(np.int64)
            starts = np.flatnonzero(np.diff(place, prepend=-1))
            held = np.diff(np.append(starts, len(order)))
            counts = _bit_counts(bits[dealt[order]], starts, held)
            enough = held >= BLOCK_WORDS
            found.append(_majority(counts[enough], held[enough]))
            owners.append(own[place[starts[enough]] // n_blocks])
    for size in range(1, MIDDLING_WORDS):
        short = np.flatnonzero(sizes == size)
        if len(short):
            own = bits[edges[short][:, None] + np.arange(size)]
            for left_out in range(min(2, (size - 1) // 2) + 1) if size < SHORT_WORDS else [1]:
                rest = np.array(list(combinations(range(size), size - left_out)))
                counts = own[:, rest].sum(axis=2).view(np.uint8)
                found.append(_majority(counts, np.full((1, 1), size - left_out)).ravel())
                owners.append(np.repeat(short, len(rest)))
    blocks, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(len(lines) + 1)).tolist()
    blocks = blocks[order].tolist()
    return prints, [list(set(blocks[a:b])) for a, b in zip(cuts, cuts[1:])]


def _line_marks(text: str, min_words: int) -> Iterator[tuple[int, bytes, int, list[str]]]:
    """Number, 128-bit key, length and words of each line that has enough words."""
    for number, line in enumerate(text.split("\n")):
        words = line.lower().split()
        if len(words) >= max(min_words, 1):
            joined = " ".join(words)
            yield number, xxhash.xxh3_128_digest(joined.encode("utf-8")), len(joined), words


def line_places(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line with at least ``min_words`` words: its place, key, length, fingerprint and blocks.

    A place is the row's ``doc_id`` and ``text_hash``, and the line's number in
    the text. Keys are equal when lines agree after lower-casing and reducing
    white space. A task gives the fingerprint and blocks of a line once; at further
    places they are NULL. Lines of few words have blocks only.
    """

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = _WordHashes(), set()
        for batch in row_slices(batches):
            rows, marks, new = [], [], []
            for row, text in enumerate(batch.column("text")):
                for mark in _line_marks(text.as_py(), min_words):
                    rows.append(row)
                    new.append(mark[1] not in seen)
                    seen.add(mark[1])
                    marks.append((*mark[:3], list(map(hashes.__getitem__, mark[3])) if new[-1] else None))
            if len(seen) > MEMORY_ENTRIES:
                seen.clear()
            numbers, keys, lengths, words = zip(*marks) if marks else ((), (), (), ())
            fresh = [own for own in words if own is not None]
            prints, blocks = line_fingerprints(fresh)
            # A changed word turns too many bits of a short line's fingerprint to compare it.
            prints = iter([bits if len(own) >= SHORT_WORDS else None for bits, own in zip(prints.tolist(), fresh)])
            blocks = iter(blocks)
            own = batch.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch(
                [
                    *own.columns,
                    pa.array(numbers, pa.int32()),
                    pa.array(keys, pa.binary()),
                    pa.array(lengths, pa.int32()),
                    pa.array([next(prints) if first else None for first in new], pa.int64()),
                    pa.array([next(blocks) if first else None for first in new], pa.list_(pa.int64())),
                ],
                names=[*PLACE, "line_key", "length", "fingerprint", "blocks"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.filter("text is not null")
        .select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .mapInArrow(
            marked,
            f"doc_id {kind}, text_hash bigint, line_no int, line_key binary, length int, fingerprint bigint, blocks array<bigint>",
        )
    )


def _sent_if_small(table: DataFrame, rows: int) -> DataFrame:
    """The table, sent to every task in joins if it has few rows; else Spark shuffles both sides."""
    return F.broadcast(table) if rows <= SMALL_ROWS else table


def _line_texts(docs: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and normalised ``content`` of the wanted lines, read at their first places."""
    places = stored(lines.join(wanted, "line").select("line", "first.*"), "wanted-lines")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    small = _sent_if_small(places, places.count())
    same_row = hashed.doc_id.eqNullSafe(small.doc_id) & (hashed.text_hash == small.text_hash)
    content = F.lower(F.regexp_replace(F.trim(F.get(F.split("text", "\n"), F.col("line_no"))), r"\s+", " "))
    return hashed.join(small, same_row).select("line", content.alias("content")).dropDuplicates(["line"])


def _least_in_column(column: int, up: int, down: int, rows: int) -> int:
    """The smallest distance in a column of the table, from the bits that say where it rises and falls."""
    steps = [np.unpackbits(np.frombuffer(bits.to_bytes(rows // 8 + 1, "little"), np.uint8), bitorder="little") for bits in (up, down)]
    return column + min(0, int(np.cumsum(steps[0].astype(np.int64) - steps[1])[:rows].min(initial=0)))


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Levenshtein distance, one column of the table at a time held as bits (Myers 1999, Hyyrö 2003).

    What both texts start and end with costs no edits and is cut off first.
    Distances above ``most`` may come out too small, but still above it: every
    way through the table passes each column, so none ends below its smallest distance.
    """
    for _ in range(2):
        shared = len(commonprefix([a, b]))
        a, b = a[shared:][::-1], b[shared:][::-1]
    places: dict[str, int] = {}
    for place, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << place
    every, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, distance = every, 0, len(a)
    for column, letter in enumerate(b):
        if most and column > most and column % (most // 3 + 1) == 0 and (least := _least_in_column(column, up, down, len(a))) > most:
            return least
        equal = places.get(letter, 0)
        diagonal = ((equal & up) + up ^ up | equal | down) & every
        right_up, right_down = down | every ^ (diagonal | up), diagonal & up
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1 | 1) & every, right_down << 1 & every
        up, down = right_down | every ^ (diagonal | right_up), diagonal & right_up
    return distance if a else len(b)


def edits_by_words(a: str, b: str) -> int:
    """Edits that surely turn one text into the other: whole words replaced, put in or left out."""
    a, b = a.split(" "), b.split(" ")
    i = j = edits = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j = i + 1, j + 1
        elif a[i + 1 : i + 2] == [b[j]]:
            i, edits = i + 1, edits + len(a[i]) + 1
        elif b[j + 1 : j + 2] == [a[i]]:
            j, edits = j + 1, edits + len(b[j]) + 1
        else:
            i, j, edits = i + 1, j + 1, edits + max(len(a[i]), len(b[j]))
    return edits + sum(len(word) + 1 for word in chain(a[i:], b[j:]))


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most so many edits part two texts.

    Two quick looks settle most pairs: word by word, near texts need few enough
    edits, and letters that only one text has show that others need too many.
    """
    if edits_by_words(a, b) <= most:
        return True
    in_a, in_b = Counter(a), Counter(b)
    return max((in_a - in_b).total(), (in_b - in_a).total()) <= most and edit_distance(a, b, most) <= most


@F.pandas_udf(BooleanType())
def _within_edits(a: pd.Series, b: pd.Series, most: pd.Series) -> pd.Series:
    return pd.Series([within_edits(*pair) for pair in zip(a, b, most)], dtype=bool)


def _edits(similarity: float, a: Column, b: Column) -> Column:
    """Edits allowed between texts of two lengths."""
    return F.floor((1 - F.lit(similarity)) * F.greatest(a, b) + 1e-9).cast("bigint")


def _similar(docs: DataFrame, lines: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of lines whose texts pass the edit check."""
    pairs = stored(pairs.distinct(), "line-pairs")
    wanted = pairs.select(F.col("a").alias("line")).unionAll(pairs.select(F.col("b").alias("line"))).distinct()
    texts = stored(_line_texts(docs, lines, wanted), "line-texts")
    compared = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    allowed = _edits(similarity, F.char_length("text_a"), F.char_length("text_b"))
    return compared.filter(_within_edits("text_a", "text_b", allowed)).select("a", "b")


def _alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether two lines' fingerprints and lengths are close enough for a comparison of their texts."""
    bits = F.bit_count(a["fingerprint"].bitwiseXOR(b["fingerprint"]))
    return b["line"].isNotNull() & F.coalesce(bits <= MOST_BITS, F.lit(True)) & (F.abs(a["length"] - b["length"]) <= _edits(similarity, a["length"], b["length"]))


def _similar_groups(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of lines that a chain of similar lines joins.

    Lines that share a block are put in order of length, and each is first
    compared with the two before it. That joins very large groups of near lines
    with few comparisons. Where more than three lines share a block, those that
    are not in one group by then are compared as well, however far apart they stand.
    """
    own = ["line", "length", "fingerprint"]
    shared = lines.select(F.explode("blocks").alias("block"), *own)
    ordered = Window.partitionBy("block").orderBy("length", "line")
    # Plain columns pass the shuffle, which has a row for every block of every line.
    before = [F.lag(name, n).over(ordered).alias(f"{name}_{n}") for n in (1, 2) for name in own]
    line = lambda *names: F.struct(*[F.col(name).alias(field) for name, field in zip(names, own)])
    others = F.array(*[line(*[f"{name}_{n}" for name in own]) for n in (1, 2)])
    near = F.filter(others, lambda other: _alike(line(*own), other, similarity))["line"]
    crowded = F.count("*").over(ordered.rowsBetween(-3, 3)) > 3
    placed = shared.select("block", *own, F.row_number().over(ordered).alias("place"), crowded.alias("crowded"), *before)
    placed = stored(placed.select("block", *own, "place", "crowded", near.alias("near")).filter("crowded or size(near) > 0"), "shared-blocks")
    ends = lambda a, b: [end(a, b).alias(name) for end, name in ((F.least, "a"), (F.greatest, "b"))]
    neighbours = placed.select("line", F.explode("near").alias("before")).select(*ends("line", "before"))
    links = stored(_similar(docs, lines, neighbours, similarity), "near-neighbours")
    groups = connected_components(links)
    grouped = placed.filter("crowded").join(groups, F.col("line") == F.col("node"), "left")
    grouped = stored(grouped.select("block", *own, "place", F.coalesce("component", "line").alias("group")), "crowded-blocks")
    a, b = grouped.alias("a"), grouped.alias("b")
    apart = (F.col("a.block") == F.col("b.block")) & (F.col("a.place") + 2 < F.col("b.place")) & (F.col("a.group") != F.col("b.group"))
    alike = _alike(*[line(*[f"{side}.{name}" for name in own]) for side in "ab"], similarity)
    rest = a.join(b, apart & alike).select(*ends("a.line", "b.line"))
    # The groups found so far need no further rounds; only what joins them does.
    return connected_components(groups.toDF("a", "b").unionAll(_similar(docs, lines, rest, similarity)))


def repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Numbers of the lines to remove from each text: ``doc_id``, ``text_hash``, ``removed``.

    Lines are one group if a chain of near lines joins them: an edit distance of
    at most 1 - ``similarity`` of the longer line, and a block of the fingerprint
    in common (see ``line_fingerprints``). Of each group the first occurrence
    stays, by doc_id, then by text, then by line number. Equal lines are counted
    before anything is joined, so one line may be a third of all lines.
    """
    places = stored(line_places(docs, min_words), "line-places")
    lines = stored(
        places.groupBy("line_key")
        .agg(
            F.max("length").alias("length"),
            F.max("fingerprint").alias("fingerprint"),
            F.any_value("blocks", F.lit(True)).alias("blocks"),
            F.min(F.struct(*PLACE)).alias("first"),
            F.count("*").alias("n"),
        )
        .withColumn("line", F.monotonically_increasing_id()),
        "distinct-lines",
    )
    groups = _similar_groups(docs, lines, similarity)
    members = groups.unionAll(groups.select(F.col("component").alias("node"), "component").distinct())
    rooted = (
        lines.join(members, lines.line == members.node, "left")
        .filter("n > 1 or component is not null")
        .select("line_key", "first", F.coalesce("component", "line").alias("root"))
    )
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    repeated = rooted.join(kept, "root").select("line_key", "kept")
    return (
        places.select(*PLACE, "line_key")
        .join(repeated, "line_key")
        .filter(~F.struct(*PLACE).eqNullSafe(F.col("kept")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("removed"))
    )


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def rest(text, numbers):
        if text is None or numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)

    return pd.Series([rest(text, numbers) for text, numbers in zip(texts, removed)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without lines that occur, exactly or nearly, in an earlier place.

    Every row stays, with all its columns, and ``lines_removed`` (int) is added
    or replaced. Lines with fewer than ``min_words`` words are never removed. A
    text whose lines all repeat becomes empty; NULL and empty texts stay as they
    are. Rows that repeat a doc_id with the same text are one document.
    """
    found = stored(repeated_lines(docs, min_words, similarity), "repeated-lines")
    found = _sent_if_small(found, found.agg(F.sum(F.size("removed") + 1)).first()[0] or 0)
    same_row = docs.doc_id.eqNullSafe(found.doc_id) & (F.xxhash64(docs.text) == found.text_hash)
    columns = [name for name in docs.columns if name != "lines_removed"]
    count = F.when(found.removed.isNull(), 0).otherwise(F.size(found.removed))
    return docs.join(found, same_row, "left").select(
        *[_without_lines(docs.text, found.removed).alias("text") if name == "text" else docs[name] for name in columns],
        count.alias("lines_removed"),
    )
