"""Language-model scores, token files, web archives and the pipeline on small tables."""

import gzip
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantline.llm.frames import fresh_folder
from plantline.llm.lm import score_documents
from plantline.llm.token_files import document_lengths, write_token_files
from plantline.llm.warc import archive_records, normalise_archives, read_records, write_archives


def test_model_scores(table):
    rng = random.Random(1)
    follow = {i: rng.sample(range(200), 3) for i in range(200)}
    texts = [None, "", "Only once", "ONLY once"]
    for _ in range(300):
        words = [rng.randrange(200)]
        while len(words) < 50:
            words.append(rng.choice(follow[words[-1]]))
        texts.append(" ".join(f"w{w}" for w in words))
    docs = table([(i, text, "s") for i, text in enumerate(texts)])
    rows = score_documents(docs, F.col("doc_id") % 5 != 4).collect()
    tokens = [(text or "").lower().split() + [""] for text in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 5 != 4 for t in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.5 * sum(r.base_score for r in held_out)


def test_model_without_training_rows(table):
    docs = table([(1, "a b", "s"), (None, None, None)])
    assert {(r.doc_id, r.score) for r in score_documents(docs, F.lit(False)).collect()} == {(1, 0.0), (None, 0.0)}
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("block_bytes", [8 << 20, 64])
def test_documents_in_token_files(spark, block_bytes):
    rng = np.random.default_rng(2)
    lengths = [0, 0, 1, 2, 31, 32, 33, 1_000, *rng.integers(0, 100, 50).tolist()]
    rows = [(rng.integers(0, 50_000, n).astype("<u4").tobytes(),) for n in lengths] + [(None,)]
    folder = fresh_folder(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, "ids binary").coalesce(3), folder, 50_256)
    found = document_lengths(spark, folder, 50_256, block_bytes=block_bytes).collect()
    assert sorted(r.n_tokens for r in found) == sorted([*lengths, 0]) and all(r.finished for r in found)


def test_a_million_empty_documents_in_one_block(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(np.array([9] * 1_000_000 + [1, 9], "<u2").tobytes())
    found = document_lengths(spark, str(tmp_path), 9)
    totals = found.agg(F.count("*"), F.sum("n_tokens"), F.max("document"), F.max("start")).first()
    assert tuple(totals) == (1_000_001, 1, 1_000_000, 1_000_000)


def test_token_file_without_last_end(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(np.array([5, 9, 1, 2, 3], "<u2").tobytes() + b"x")
    (tmp_path / "b.bin").write_bytes(b"")
    found = document_lengths(spark, str(tmp_path), 9, block_bytes=4).orderBy("document").collect()
    assert [(r.start, r.n_tokens, r.finished) for r in found] == [(0, 1, True), (2, 3, False)]


def test_end_positions_stay_out_of_the_window(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(np.array([5, 9, 1, 9], "<u2").tobytes())

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    plan = document_lengths(spark, str(tmp_path), 9)._jdf.queryExecution().optimizedPlan()
    windows = [node for node in nodes(plan) if node.nodeName() == "Window"]
    assert windows and not any("array" in node.child().schema().simpleString() for node in windows)


def test_archives_come_back_whole(spark):
    long = "<p>line\r\n\r\nWARC/1.1\r\n</p>" * 10_000
    pages = [
        (3, "http://a/", long), (1, None, long), (2, "http://b/ c\n", "short"), (4, "http://d/", "short"),
        (5, "http://e/", None), (6, "http://f/", "ä" * 50), (7, "http://g/", "ä" * 50), (7, "http://g/", "ä" * 50),
    ]
    folder = fresh_folder(spark, "archive-test")
    records = archive_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    write_archives(records, f"{folder}/in")
    index = normalise_archives(spark, f"{folder}/in", f"{folder}/out")
    entry = index.filter("record_id = '<urn:page:2>'").first()
    with open(entry.archive.removeprefix("file:"), "rb") as file:
        file.seek(entry.offset)
        assert b"short" in gzip.decompress(file.read(entry.length))
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, other in pages if other == html)
        revisit = len(data) >= 100 and first != page_id
        digest = hashlib.sha256(data).hexdigest()
        expected.append((page_id, len(data), digest, "revisit" if revisit else "response", first if revisit else None))
    assert sorted(map(tuple, read_records(index).collect()), key=str) == sorted(expected, key=str)


def test_pages_without_an_id_are_archived(spark):
    long = "<p>same</p>" * 20
    pages = [(None, "http://a/", long), (None, None, "own" * 50), (4, "http://b/", long), (None, None, None)]
    folder = fresh_folder(spark, "archive-test")
    records = archive_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    write_archives(records, f"{folder}/in")
    found = read_records(normalise_archives(spark, f"{folder}/in", f"{folder}/out")).collect()
    assert sorted((r.payload_bytes, r.page_id or 0, r.record_type, r.refers_to) for r in found) == [
        (0, 0, "response", None), (150, 0, "response", None), (220, 0, "revisit", 4), (220, 4, "response", None)
    ]


def test_archives_of_no_pages(spark):
    folder = fresh_folder(spark, "archive-test")
    write_archives(archive_records(spark.createDataFrame([], "page_id bigint, url string, html string")), f"{folder}/in")
    assert read_records(normalise_archives(spark, f"{folder}/in", f"{folder}/out")).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == before, name
    result = corpus_pipeline.run(spark, sf001)
    assert result.count() == docs.count() > 0
    assert result.filter("n_tokens * 4 <> octet_length(ids)").isEmpty()
