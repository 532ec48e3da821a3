"""Encoding equals the public library's, and decoding restores every byte."""

import hashlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from plantline.llm.bpe import SPLIT_PATTERN, codec, decode_ids, encode_texts, round_trip
from plantline.llm.queries import rank_data

OWN = codec(rank_data())
PUBLIC = tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, mergeable_ranks=OWN.ranks, special_tokens={})


def ids(text):
    return np.frombuffer(OWN.encode(text), "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=80))
def test_any_text_is_encoded_as_by_merging(text):
    assert ids(text) == PUBLIC.encode_ordinary(text)
    assert OWN.decode(OWN.encode(text)) == text.encode()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="abeinrst zäé中'sl12\n\t ", max_size=80))
def test_texts_of_few_letters_are_encoded_as_by_merging(text):
    assert ids(text) == PUBLIC.encode_ordinary(text)


def test_long_pieces():
    for text in ("a" * 50_000, "ab" * 20_000, "中" * 10_000, " " * 20_000, "=-" * 10_000):
        assert ids(text) == PUBLIC.encode_ordinary(text)


def test_table_with_odd_rows(table):
    docs = table([(1, "Hello there", "a"), (1, "Hello there", "a"), (None, None, None), (3, "", None)])
    rows = round_trip(docs, rank_data()).collect()
    digest = {"Hello there": hashlib.sha256(b"Hello there").hexdigest(), None: hashlib.sha256(b"").hexdigest()}
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded_sha256) for r in rows) == [
        (0, 0, digest[None]),
        (1, len(ids("Hello there")), digest["Hello there"]),
        (1, len(ids("Hello there")), digest["Hello there"]),
        (3, 0, digest[None]),
    ]
    assert round_trip(docs.limit(0), rank_data()).count() == 0


def test_null_ids_stay_null(table):
    encoded = encode_texts(table([(1, "x", "a")]), rank_data()).selectExpr("doc_id", "nullif(ids, ids) ids")
    assert decode_ids(encoded, rank_data()).first().decoded is None
