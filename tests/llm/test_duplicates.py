"""Near, exact and line duplicates against brute force on small tables."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantline.llm.components import connected_components
from plantline.llm.exact import exact_duplicates
from plantline.llm.lines import MOST_BITS, drop_repeated_lines, edit_distance, edits_by_words, line_fingerprints, within_edits
from plantline.llm.simhash import keep_one_of_each, majority_bits, near_duplicates, near_pairs


def smallest_reachable(nodes, linked):
    """Component of each node by plain search over all pairs."""
    found = {}
    for node in sorted(nodes):
        if node in found:
            continue
        found[node], open_ = node, [node]
        while open_:
            at = open_.pop()
            for other in nodes:
                if other not in found and linked(at, other):
                    found[other] = node
                    open_.append(other)
    return found


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


@given(st.text("abé中", max_size=90), st.text("abé中", max_size=90))
def test_edit_distance_equals_the_full_table(a, b):
    assert edit_distance(a, b) == brute_edit_distance(a, b)
    assert edit_distance(a + b, a + "x" + b) == 1
    assert edits_by_words(a, b) >= edit_distance(a, b)
    assert all(within_edits(a, b, most) == (edit_distance(a, b) <= most) for most in range(0, 90, 7))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, None)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
    assert {r.node: r.component for r in rows} == expected


def test_looked_up_fingerprints_are_never_broadcast(spark, tmp_path):
    spark.range(100).select(F.col("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    pairs = near_pairs(spark.read.parquet(f"{tmp_path}/prints"), 2)
    pairs.write.format("noop").mode("overwrite").save()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_near_pairs_find_every_pair(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, -1, (1 << 63) - 1, -(1 << 63)}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(3):
            near = value
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                near ^= 1 << bit
            prints.add(near - (1 << 64) if near >> 63 else near)
    rows = near_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), max_bits).collect()
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    expected = {(a, b) for a in prints for b in prints if a < b and apart(a, b) <= max_bits}
    assert {(r.a, r.b) for r in rows} == expected and len(rows) == len(expected)


def test_near_duplicates_equal_brute_force(table):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n", "One", "one", "one two"]
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([5, 60, 400]))
        for _ in range(4):
            copy = list(text)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = near_duplicates(table([(i, text, "s") for i, text in enumerate(texts)])).collect()
    prints = [brute_fingerprint(text) for text in texts]
    expected = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_one_document_of_each_group_stays(table):
    docs = table([(4, "a b c d", "x"), (2, "A b c  d", "y"), (2, "A b c  d", "y"), (None, None, None), (9, "other words", "z")])
    rows = keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.source or "", r.node) for r in rows) == [(0, "", "own"), (2, "y", "own"), (9, "z", "own")]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(table):
    texts = [(None, "first words here"), (None, "quite another text"), (7, "a third one"), (7, "and the fourth text"), (8, "A third  one")]
    rows = keep_one_of_each(table([(i, text, None) for i, text in texts])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted((i or 0, text) for i, text in texts[:4])


@pytest.mark.parametrize("bucket_bytes", [64 << 20, 300])
def test_exact_duplicates_equal_brute_force(table, bucket_bytes):
    rng = random.Random(3)
    texts = [None, "", "a", "a ", "A", *(rng.choice("xyz") * rng.randint(1, 40) for _ in range(150)), "long " * 5_000]
    rows = exact_duplicates(table([(i, text, None) for i, text in enumerate(texts)]), bucket_bytes).collect()
    same = lambda i: [j for j, text in enumerate(texts) if (text or "") == (texts[i] or "")]
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.keep_id, r.group_size, r.kept) == (max(same(r.doc_id)), len(same(r.doc_id)), r.doc_id == max(same(r.doc_id)))


def test_exact_duplicates_of_empty_table_and_null_ids(table):
    docs = table([(None, "a", None), (None, "a", None), (5, "b", None), (5, "b", None)])
    assert {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()} == {(None, None, 2), (5, 5, 2)}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_go_and_first_places_stay(table):
    rng = np.random.default_rng(1)
    long_line = " ".join(f"word{n}" for n in rng.integers(0, 5_000, 400))
    bits = lambda line: majority_bits(np.array([xxhash.xxh64_intdigest(w) for w in set(line.split())], dtype=np.uint64))
    longer = (f"{long_line} end{n}" for n in range(1_000))
    near = next(line for line in longer if 0 < (bits(line) ^ bits(long_line)).bit_count() <= 2)
    docs = table(
        [
            (2, f"the same line stands here twice\nshort line\n{near}", "b"),
            (1, f"The same  line stands here twice\nshort line\n{long_line}\n\nthe same line stands here twice", "a"),
            (3, None, None),
            (None, "the same line stands here twice", None),
            (4, "", None),
        ]
    )
    rows = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert rows[None].text == "the same line stands here twice"
    assert rows[1].text == f"short line\n{long_line}\n" and rows[1].lines_removed == 2
    assert rows[2].text == "short line" and rows[2].lines_removed == 2
    assert rows[3].text is None and rows[4].text == "" and rows[1].node == "own"
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_different_lines_stay(table):
    rng = random.Random(2)
    lines = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(300)]
    docs = table([(i, "\n".join(lines[i * 30 : i * 30 + 30]), "s") for i in range(10)])
    assert drop_repeated_lines(docs).agg({"lines_removed": "sum"}).first()[0] == 0


def test_groups_of_near_lines_equal_brute_force(table):
    rng = random.Random(8)
    words = [f"{rng.randrange(16**3):x}" for _ in range(500)]
    lines = []
    for size, copies in ((150, 30), (60, 15), (20, 15), (8, 15), (5, 15)):
        line = rng.choices(words, k=size)
        for _ in range(copies):
            lines.append(" ".join(line))
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(size)] = rng.choice(words)

    def linked(i, j):
        a, b = lines[i], lines[j]
        return edit_distance(a, b) <= int((1 - 0.8) * max(len(a), len(b)) + 1e-9)

    expected = {i for i, first in smallest_reachable(range(len(lines)), linked).items() if i == first}
    rows = drop_repeated_lines(table([(i, line, None) for i, line in enumerate(lines)])).collect()
    assert {r.doc_id for r in rows if r.text} == expected and 3 <= len(expected) < len(set(lines))


def test_near_lines_meet_though_others_stand_between_them(table):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    line = [letters(6) for _ in range(20)]
    lines = [line, [letters(10), *line[1:]]]
    for n_blocks in (3, 4, 6):
        block = lambda word: (xxhash.xxh64_intdigest(word) >> 40) % n_blocks
        for kept in range(n_blocks):
            for longer in (1, 1, 2, 2, 3, 3):
                # Other lines with one block in common, of lengths between those of the two near lines.
                sizes = iter([6 + longer] + [6] * 20)
                other = lambda size: next(word for word in iter(lambda: letters(size), None) if block(word) != kept)
                lines.append([word if block(word) == kept else other(next(sizes)) for word in line])
    rows = drop_repeated_lines(table([(i, " ".join(words), None) for i, words in enumerate(lines)])).collect()
    assert [r.doc_id for r in rows if r.lines_removed] == [1]


def test_near_lines_share_blocks():
    rng = np.random.default_rng(4)
    word = lambda: int(rng.integers(0, 1 << 64, dtype=np.uint64))
    for size, changes in [(5, 1), (5, 2), (8, 2), (10, 1), (15, 1), (20, 2), (40, 3), (80, 6), (300, 15), (5_000, 250)]:
        lines = [[word() for _ in range(size)] for _ in range(200)]
        changed = [list(line) for line in lines]
        for line in changed:
            for place in rng.choice(size, changes, replace=False):
                line[place] = word()
        (prints, blocks), (changed_prints, changed_blocks) = line_fingerprints(lines), line_fingerprints(changed)
        assert np.mean([bool(set(a) & set(b)) for a, b in zip(blocks, changed_blocks)]) >= 0.9, size
        assert not any(set(a) & set(b) for a, b in zip(blocks, changed_blocks[1:]))
        assert prints.tolist() == [as_signed(majority_bits(np.array(line, np.uint64))) for line in lines]
        assert size < 40 or np.mean(np.bitwise_count((prints ^ changed_prints).view(np.uint64)) <= MOST_BITS) >= 0.9
    assert line_fingerprints([])[1] == [] and line_fingerprints([[1], [1, 2]])[1][0] != []


def test_a_frequent_word_gives_lines_no_block_in_common():
    rng = np.random.default_rng(6)
    word = lambda: int(rng.integers(0, 1 << 64, dtype=np.uint64))
    frequent = word()
    blocks = line_fingerprints([[own for _ in range(40) for own in (frequent, word())] for _ in range(100)])[1]
    assert all(blocks) and len(set().union(*blocks)) == sum(map(len, blocks))


def as_signed(value):
    return value - (1 << 64) * (value >> 63)
