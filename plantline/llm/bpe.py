"""Byte-level BPE encoding and decoding by backtracking over longest matches.

A text is cut into pieces by a split pattern and every piece is encoded on its
own. Within a piece the encoder always tries the longest token that starts at
the current byte, and accepts it only if it can stand next to the token before
it: byte-pair merging of the two tokens' joined bytes must give back exactly
these two. A sequence whose neighbours all fit is the one that merging the
whole piece would produce, so the result equals the merge procedure without
ever running it over the piece. A byte offset that led nowhere is remembered
and not tried again, which keeps the work linear in the length of the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.frames import row_slices

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces and neighbour pairs remembered per worker; beyond it they are found anew.
MEMORY_ENTRIES = 300_000

#: Above every rank; marks two byte strings that don't join to a token.
NO_TOKEN = 1 << 32


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class _Pieces(dict):
    """Packed ids of the pieces met so far, worked out on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.encode(piece.encode("utf-8")), dtype="<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= MEMORY_ENTRIES:
                self.clear()
            self[piece] = packed
        return packed


class BytePairCodec:
    """Encoder and decoder for one table of byte-pair ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.lengths = [0] * (max(ranks.values()) + 1)
        #: For each token, the longest token that is a proper prefix of it, or -1.
        self.shorter = [-1] * len(self.lengths)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
            prefixes = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((ranks[prefix] for prefix in prefixes if prefix in ranks), -1)
        # Longest tokens by where they start: the automaton reads bytes from the
        # end, one Latin-1 character a byte, so matches end where a token starts.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.neighbours: dict[int, bool] = {}
        self.pieces = _Pieces(self.encode_piece)

    def merged(self, data: bytes) -> list[int]:
        """Plain byte-pair merging, lowest rank first; used on two tokens at a time."""
        ranks = self.ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [ranks.get(a + b, NO_TOKEN) for a, b in zip(parts, parts[1:])]
        while joined and (rank := min(joined)) != NO_TOKEN:
            i = joined.index(rank)
            parts[i : i + 2] = [self.tokens[rank]]
            del joined[i]
            if i:
                joined[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_TOKEN)
            if i < len(joined):
                joined[i] = ranks.get(parts[i] + parts[i + 1], NO_TOKEN)
        return [ranks[part] for part in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether merging keeps the two tokens apart and whole; -1 stands for no token before."""
        if len(self.neighbours) >= MEMORY_ENTRIES:
            self.neighbours.clear()
        pair = [token] if before < 0 else [before, token]
        known = self.merged(b"".join(self.tokens[t] for t in pair)) == pair
        self.neighbours[before << 32 | token] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, lengths, shorter, remembered = len(piece), self.lengths, self.shorter, self.neighbours.get
        longest = [-1] * size
        for end, token in self.automaton.iter(piece[::-1].decode("latin-1")):
            start = size - 1 - end
            if longest[start] < 0 or lengths[token] > lengths[longest[start]]:
                longest[start] = token
        longest.append(-1)
        dead = bytearray(size + 1)
        chosen: list[int] = []
        at, before, token = 0, -1, longest[0]
        while at < size:
            while token >= 0:
                end = at + lengths[token]
                if not dead[end]:
                    fits = remembered(before << 32 | token)
                    if fits or fits is None and self.fits(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                at, before, token = end, token, longest[end]
            elif chosen:
                dead[at] = 1
                last = chosen.pop()
                at -= lengths[last]
                before, token = chosen[-1] if chosen else -1, shorter[last]
            else:
                raise ValueError("the rank table lacks single bytes that the text needs")
        return chosen

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_data: bytes, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """One codec per worker process and rank file."""
    return BytePairCodec(parse_ranks(rank_data), pattern)


def encode_texts(docs: DataFrame, rank_data: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (packed 32-bit little-endian) of every row's whole text.

    ``rank_data`` is the content of a rank file (under a megabyte); it travels
    with the tasks, so executors need no copy of the file. A NULL text counts
    as empty and has no ids. Rows are encoded one by one: repeated rows give
    repeated results, and other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(rank_data, pattern).encode
        for batch in row_slices(batches):
            ids = pa.array([encode(text) for text in batch.column("text").to_pylist()], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, rank_data: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the packed ``ids`` stand for; NULL ids give NULL."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(rank_data).decode
        for batch in row_slices(batches):
            data = [None if ids is None else decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(data, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    rows = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(decoded, f"{fields}, decoded binary")


def round_trip(docs: DataFrame, rank_data: bytes) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256. The last equals the
    digest of the text's UTF-8 bytes when decoding restores the text.
    """
    return decode_ids(encode_texts(docs, rank_data), rank_data).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
