"""Packing of documents against the tokenizer's own library and exhaustive packings."""

import os
import zlib
from collections import defaultdict
from functools import lru_cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantline.llm import queries
from plantline.llm.packing import best_fit_decreasing, fewest_sequences, pack_sequences, token_pieces

TEXTS = [
    None, "", " ", "a", "It's  two   spaces \n\n and\ttabs ", "été — naïve 東京 \U0001f600", "<|endoftext|> is text here", "x" * 5_000,
    "word " * 2_047, "word " * 2_046, "word " * 9_000, "123 4567 89,0.12",
]


def test_ids_equal_those_of_the_tokenizer(table):
    own = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    own.encode_special_tokens = True
    docs = table([(i, text, "s") for i, text in enumerate(TEXTS)])
    pieces = defaultdict(list)
    for r in token_pieces(docs, queries.rank_data(name=queries.PACKING_RANK_FILE)).orderBy("doc_id", "piece").collect():
        assert r.piece == len(pieces[r.doc_id]) and r.start == sum(map(len, pieces[r.doc_id]))
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum(pieces[i], []) == ids
        assert all(len(piece) == 2048 for piece in pieces[i][1:]) and 1 <= len(pieces[i][0]) <= 2048
        assert len(pieces[i]) == -(-len(ids) // 2048)


def fewest(lengths, capacity):
    @lru_cache(None)
    def rest(left, rooms):
        if not left:
            return 0
        options = [1 + rest(left[1:], tuple(sorted((*rooms, capacity - left[0]))))]
        for i, room in enumerate(rooms):
            if room >= left[0]:
                options.append(rest(left[1:], tuple(sorted((*rooms[:i], room - left[0], *rooms[i + 1 :])))))
        return min(options)

    return rest(tuple(lengths), ())


def test_bound_is_never_above_the_best_packing():
    rng = np.random.default_rng(1)
    certified = 0
    for _ in range(300):
        capacity = int(rng.integers(6, 40))
        lengths = np.sort(rng.integers(1, capacity + 1, rng.integers(1, 9)))[::-1]
        best, bound = fewest(lengths.tolist(), capacity), fewest_sequences(lengths, capacity)
        first, _ = best_fit_decreasing(lengths, capacity)
        assert bound <= best <= len(set(first))
        certified += bound == len(set(first))
    assert certified > 250


@pytest.mark.parametrize("shape", ["mixed", "thirds", "halves", "equal"])
def test_sequences_are_gapless_and_few(spark, shape):
    rng = np.random.default_rng(2)
    lengths = {
        "mixed": rng.integers(1, 101, 5_000), "thirds": rng.choice([34, 35, 30, 29, 36], 5_000),
        "halves": rng.integers(51, 100, 3_000), "equal": np.full(3_000, 7),
    }[shape].tolist()
    rows = [(None if i % 3 else 7, n) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, length bigint").withColumns({n: F.lit("own") for n in ("place", "item", "open", "block")})
    packed = pack_sequences(pieces, 100, block_rows=400)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    sequences = defaultdict(list)
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(n for own in sequences.values() for _, n in own) == sorted(lengths)
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 100
    bound = fewest_sequences(np.array(lengths), 100)
    # Best fit does badly where only certain threes fill a sequence.
    assert len(sequences) <= bound * (1.15 if shape == "thirds" else 1.004) + 1


def test_no_documents(table):
    pieces = token_pieces(table([(1, "a", "s")]).limit(0), queries.rank_data(name=queries.PACKING_RANK_FILE))
    assert pack_sequences(pieces.withColumn("length", F.lit(1))).count() == 0


def test_packed_documents(spark, sf001):
    rows = queries.packed_sequences(spark, sf001).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in queries.documents(spark, sf001).collect()}
    total, sequences = sum(r.length for r in rows), {r.sequence_id for r in rows}
    assert len(sequences) <= -(-total // 2048) + 1
    empty = zlib.crc32(np.zeros(1, "<u4").tobytes())
    assert all(r.ids_crc32 == empty for r in rows if r.length == 1)
