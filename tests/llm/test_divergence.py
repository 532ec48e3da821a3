"""Source divergence against sums over all terms, one by one."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from plantline.llm.divergence import source_divergence, tree_corrections


def plain_divergence(rows, least_docs=3, most_terms=200):
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in [tuple(value or "" for value in row) for row in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in terms]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in in_docs[lang].items() if n >= least_docs]
        sources = [s for l, s in groups if l == lang]
        everything = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            size = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // size for term in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(everything)
        f = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_divergence_of_sources(table):
    rng = random.Random(6)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["École", "ÉCOLE", "Ab-cd", "don't", "x\x7fy", "東京", "\U0001f600"]
    rows = []
    for i in range(400):
        source = rng.choice(["a", "b", "B", "é", None, ""])
        own = words[ord((source or "a")[0]) % 50 :][: rng.choice([5, 100, 260])]
        rows.append((" ".join(rng.choices(own, k=rng.randint(0, 40))), rng.choice(["en", "de", None]), source))
    rows += [("only twice", "xx", "a"), ("only twice", "xx", "b"), (None, "xx", "c"), ("", "yy", "a"), ("lone " * 3, "zz", "a")]
    rows += [("lone", "zz", "a"), ("LONE", "zz", "a")]
    docs = table([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    for most in (200, 5):
        assert {tuple(r) for r in source_divergence(docs, most_terms=most).collect()} == plain_divergence(rows, most_terms=most)
    assert source_divergence(docs.limit(0)).count() == 0


def test_corrections_count_shared_paths_by_their_terms():
    rng = np.random.default_rng(3)
    table = np.unique(rng.choice([0, 0, 0, 1, 2, 900], (300, 6)), axis=0)[::-1]
    times = rng.integers(1, 50, len(table))
    sizes = rng.integers(1_000, 10**6, 6)
    share = lambda n, s: 1 + 10**9 * (int(n) + 1) // int(sizes[s])
    f = lambda p, q: (p - q) ** 2 // q
    added = tree_corrections(table, times, sizes)
    for x in range(6):
        for y in range(6):
            full = sum(int(m) * (f(share(row[x], x), share(row[y], y)) - f(share(0, x), share(0, y))) for row, m in zip(table, times))
            assert added[x, y] == (full if x != y else 0)
