"""Quality rules, address rules and source mixing against plain Python versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.llm.mixing import flight, mix_sources, mixed_documents, sampled_copies
from plantline.llm.quality import good_documents, judge, quality_rules
from plantline.llm.urls import judge_urls, rule_table
from tests.llm.conftest import INTERNAL

PROSE = " ".join(f"ordinary{chr(97 + i % 26)} words{chr(97 + i // 26)}" for i in range(60))


def plain_features(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_features_and_verdicts(table):
    rng = random.Random(1)
    texts = [None, "", "a", "a b", "a a a a", "x y z x y z", "é ü ñ\x1c\n\né ü ñ\x1c", PROSE, f"{PROSE} {PROSE}", "# " * 60 + PROSE]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))) + "\n" * rng.randint(0, 3) + "a b" for _ in range(60)]
    docs = table([(i, text, "s") for i, text in enumerate(texts)])
    rows = judge(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == plain_features(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    kept = {r.doc_id for r in rows if r.kept}
    assert texts.index(PROSE) in kept and len(texts) > 9 and 8 not in kept and 9 not in kept
    assert {r.doc_id for r in good_documents(docs).collect()} == kept
    assert good_documents(docs).columns == docs.columns
    assert judge(docs.limit(0)).count() == 0


def test_order_of_rules_does_not_change_verdicts(table):
    docs = table([(1, PROSE, "s"), (2, PROSE + " 123456789" * 60, "s"), (3, PROSE.replace("\n", " ") + " ###" * 90, "s")])
    verdicts = lambda rules: {(r.doc_id, r.kept) for r in judge(docs, rules).collect()}
    assert verdicts(quality_rules()) == verdicts(quality_rules()[::-1])


ADDRESSES = [
    None, "", "no address", "http://", "http://NET/", "https://a.net", "https://a.net/x?y", "http://www.EXAMPLE.net/en/1#t",
    "http://www.example.net/en", "http://badexample.com/de/1", "http://b.example.com/de/1", "http://example.com/de?/de/",
    "http://x.org/fr/", "http://x.org/french/", "ftp://org//fr/", "http://a.net/\nnew", "see http://x.org/fr/ and http://a.net/",
    "http://deep.a.b.c.example.com/de/" + "x/" * 500,
]


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
    fitting = [
        (len(h + p), len(h), v == "block", h + p, v)
        for v, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, *(max(fitting)[3:] if fitting else (None, "allow"))


@pytest.mark.parametrize(
    "rules",
    [
        [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")],
        [("block", "org", "/fr"), ("allow", "org", "/fr"), ("block", "net", ""), ("allow", "a.net", "/x")],
    ],
)
def test_address_rules(spark, rules):
    pages = spark.createDataFrame(list(enumerate(ADDRESSES * 2)), "page_id bigint, url string")
    pages = pages.withColumns({name: F.lit("own") for name in INTERNAL if name != "path"})
    rows = judge_urls(pages, rule_table(spark, rules)).collect()
    assert len(rows) == 2 * len(ADDRESSES)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, rules), r.url
    assert judge_urls(pages.limit(0), rule_table(spark, rules)).count() == 0


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Shares by weight; what exceeds a limit is shared again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def test_mix_comes_near_its_targets(table):
    rng = random.Random(4)
    sources = ["a", "b", "B", "é", None, "tiny", "empty"]
    rows = [(i, " w" * int(rng.lognormvariate(4, 1)), rng.choice(sources[:5])) for i in range(3_000)]
    rows += [(10_000 + i, "w w", "tiny") for i in range(5)] + [(20_000, None, "empty"), (20_001, "", "empty")]
    docs = table(rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    first = mix_sources(docs).collect()
    for r in first:
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert len(first) == len(rows)
    assert target == pytest.approx(plain_targets(size))
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.002, abs=4)
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, first))
    assert mixed_documents(docs).count() == sum(r.copies for r in first)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [range(1, 1_000), [900] + [7] * 99, [2, 3, 5, 400], [6]])
def test_flight_keeps_totals_and_leaves_two(sizes):
    rng = np.random.default_rng(0)
    size = np.sort(rng.choice(sizes, 500))[::-1].astype(float)
    chance = rng.random(500)
    moved = flight(chance, size, rng)
    assert np.count_nonzero((moved > 0) & (moved < 1)) <= 2
    assert moved.sum() == pytest.approx(chance.sum()) and moved @ size == pytest.approx(chance @ size)


def test_blocks_of_equal_sizes_keep_both_totals(spark):
    sizes = [5_000] * 3 + [40] * 500 + [9] * 700
    docs = spark.createDataFrame([(i, "a", size) for i, size in enumerate(sizes)], "doc_id bigint, source string, size bigint")
    target = 0.4 * sum(sizes)
    targets = spark.createDataFrame(
        [("a", sum(sizes), len(sizes), target)], "source string, source_size bigint, n_docs bigint, target double"
    )
    rows = sampled_copies(docs, targets, block_rows=100).collect()
    assert len(rows) == len(sizes)
    assert sum(r.copies for r in rows) == pytest.approx(0.4 * len(sizes), abs=2)
    assert sum(r.copies * r.size for r in rows) == pytest.approx(target, abs=5_000)
