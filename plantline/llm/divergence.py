"""Shows where the word use of one source departs from that of others in the same language.

Each source has smoothed shares of the language's terms, in billionths, and two
sources are as far apart as the sum of squared differences of these shares, each
divided by the other source's share. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.frames import row_slices, stored

#: Different terms that a task counts before it passes its counts on.
TABLE_ENTRIES = 400_000

#: Rows of a tree that are worked on at once.
TREE_ROWS = 20_000

#: Lower-cases A-Z and makes a space of every other ASCII character that isn't a letter.
TO_TERMS = bytes(
    c if c >= 0x80 or 0x61 <= c <= 0x7A else c + 0x20 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)


def term_counts(docs: DataFrame) -> DataFrame:
    """How often terms occur, counted in parts: ``lang``, ``source``, ``term``, ``n`` and ``n_docs``.

    Terms are runs of letters and of characters beyond ASCII, with A-Z
    lower-cased. ``docs`` has ``text``, ``lang`` and ``source``, none of them NULL.
    """

    def passed_on(tables: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, in_docs) in tables.items():
            terms = list(counts)
            for start in range(0, len(terms), 20_000):
                part = terms[start : start + 20_000]
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * len(part), pa.string()),
                        "source": pa.array([source] * len(part), pa.string()),
                        "term": pa.array(part, pa.binary()).cast(pa.string()),
                        "n": pa.array([counts[term] for term in part], pa.int64()),
                        "n_docs": pa.array([in_docs[term] for term in part], pa.int64()),
                    }
                )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in row_slices(batches):
            for text, *group in zip(*(batch.column(name).to_pylist() for name in ("text", "lang", "source"))):
                counts, in_docs = tables.setdefault(tuple(group), (Counter(), Counter()))
                terms = text.encode("utf-8").translate(TO_TERMS).split()
                counts.update(terms)
                in_docs.update(set(terms))
            if sum(len(counts) for counts, _ in tables.values()) > TABLE_ENTRIES:
                yield from passed_on(tables)
                tables = {}
        yield from passed_on(tables)

    return docs.select("text", "lang", "source").mapInArrow(counted, "lang string, source string, term string, n long, n_docs long")


def term_rows(counts: DataFrame, least_docs: int) -> DataFrame:
    """The terms found in enough documents of a language, with their counts by source.

    Returns ``lang``, ``term``, ``total`` and ``counts``, the sources that have
    the term with its count there, in order. Tasks have added their counts up
    before, so the most frequent term is a row per task and source.
    """
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )
    entries = F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts")
    rows = by_source.groupBy("lang", "term").agg(entries, F.sum("n").alias("total"), F.sum("n_docs").alias("n_docs"))
    return rows.filter(F.col("n_docs") >= least_docs).select("lang", "term", "total", "counts")


def share(count: Column, size: Column) -> Column:
    """1 + floor(10^9 (count + 1) / size), divided in three steps so that no product grows too large."""
    parts, rest = F.lit(1).cast("long"), count + 1
    for step in (1_000_000, 1_000, 1):
        parts, rest = parts + step * _div(rest * 1000, size), rest * 1000 % size
    return parts


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return _div((p - q) * (p - q), q)


def _shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    parts, rest = np.ones_like(counts), counts + 1
    for step in (1_000_000, 1_000, 1):
        whole, rest = np.divmod(rest * 1000, size)
        parts += step * whole
    return parts


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def tree_corrections(table: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What terms with a count add to each pair's distance beyond what terms without one would.

    ``table`` has a row per different series of counts and a column per source;
    ``times`` tells how many terms have that series, ``sizes`` what shares are
    divided by. Sorted rows are a prefix tree: a node is a run of rows that agree
    up to its source, and stands for the terms of all of them. A node corrects the
    pairs of its source with all sources without the term once, and with each
    source before it on its path once, however many terms pass through it.
    """
    n = table.shape[1]
    shares, absent = _shares(table, sizes), _shares(np.zeros(n, np.int64), sizes)
    base = _distances(absent[:, None], absent[None, :])
    added = np.zeros((n, n), np.int64)
    changes = np.ones(table.shape, bool)
    changes[1:] = np.logical_or.accumulate(table[1:] != table[:-1], axis=1)
    for b in range(n):
        starts = np.flatnonzero(changes[:, b])
        weights = np.add.reduceat(times, starts)
        present = table[starts, b] > 0
        starts, weights = starts[present], weights[present]
        if not len(starts):
            continue
        values, where = np.unique(shares[starts, b], return_inverse=True)
        terms = np.zeros(len(values), np.int64)
        np.add.at(terms, where, weights)
        added[b] += terms @ (_distances(values[:, None], absent) - base[b])
        added[:, b] += terms @ (_distances(absent, values[:, None]) - base[:, b])
        for a in range(b):
            both = np.flatnonzero(table[starts, a])
            if len(both):
                p, q, m = shares[starts[both], a], shares[starts[both], b], weights[both]
                for x, y, px, py in ((a, b, p, q), (b, a, q, p)):
                    apart = _distances(px, absent[y]) + _distances(absent[x], py) - base[x, y]
                    added[x, y] += m @ (_distances(px, py) - apart)
    np.fill_diagonal(added, 0)
    return added


def pair_corrections(terms: DataFrame, sizes: dict[str, dict[str, int]]) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``added``, in parts: each task's corrections for every pair of sources.

    ``sizes`` gives for each language the sources and what their shares are
    divided by. Terms with the same counts everywhere are one row from the start,
    and rows are sorted so that a task gets neighbouring paths of the tree.
    """
    series = terms.groupBy("lang", "counts").agg(F.count("*").alias("times"))
    dealt = series.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")

    def corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in row_slices(batches, TREE_ROWS):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                rows = batch.filter(pa.array(langs == lang))
                order = sorted(sizes[lang])
                lists = rows.column("counts")
                entries = lists.flatten()
                column = {source: i for i, source in enumerate(order)}
                table = np.zeros((rows.num_rows, len(order)), np.int64)
                at = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
                table[at, [column[source] for source in entries.field("source").to_pylist()]] = entries.field("n").to_numpy()
                added = tree_corrections(table, rows.column("times").to_numpy(), np.array([sizes[lang][source] for source in order]))
                totals[lang] = totals.get(lang, 0) + added
        for lang, added in totals.items():
            order = np.array(sorted(sizes[lang]), object)
            x, y = np.nonzero(added)
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * len(x), pa.string()),
                    "source": pa.array(order[x], pa.string()),
                    "item": pa.array(order[y], pa.string()),
                    "added": pa.array(added[x, y]),
                }
            )

    return dealt.mapInArrow(corrected, "lang string, source string, item string, added long")


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How far each source is from the others of its language, and by which terms it stands out.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language with its distance. Part
    ``term`` has the terms that the source uses more than the language as a whole,
    by what they add to that distance, at most ``most_terms`` of them. Ranks go
    from the largest value down, equal ones in the byte order of ``item``.

    NULL texts, languages and sources count as empty. Terms of fewer than
    ``least_docs`` documents of a language are left out. Sources without terms
    are compared as well. The numbers of languages and sources are small, since
    the result has a row for every pair; only their sizes reach the driver.
    """
    filled = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    terms = stored(term_rows(term_counts(filled), least_docs), "term-rows")
    kept = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_size"))
    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    groups = stored(
        filled.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left").select(
            "lang",
            "source",
            zero("n_terms").alias("n_terms"),
            (zero("size") + zero("n_terms")).alias("size"),
            (zero("lang_size") + zero("n_terms")).alias("lang_size"),
        ),
        "source-sizes",
    )
    sizes: dict[str, dict[str, int]] = {}
    for row in groups.collect():
        sizes.setdefault(row["lang"], {})[row["source"]] = row["size"]

    absent = F.when(F.col("n_terms") > 0, share(F.lit(0).cast("long"), F.greatest("size", F.lit(1))))
    first = groups.select("lang", "source", "n_terms", absent.alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), absent.alias("q"))
    added = pair_corrections(terms, sizes).groupBy("lang", "source", "item").agg(F.sum(F.col("added").cast("decimal(38,0)")).alias("added"))
    without = F.col("n_terms") * distance(F.col("p"), F.col("q"))
    pairs = (
        first.join(other, "lang")
        .filter("source <> item")
        .join(added, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (zero(without) + F.coalesce("added", F.lit(0))).cast("long").alias("value"))
    )
    counted = terms.select("lang", "term", "total", F.inline("counts")).join(groups, ["lang", "source"])
    shares = counted.select(
        "lang", "source", "term", share(F.col("n"), F.col("size")).alias("p"), share(F.col("total"), F.col("lang_size")).alias("q")
    )
    stand_out = shares.filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")
    )
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    return ranked(pairs).unionAll(ranked(stand_out).filter(F.col("rank") <= most_terms))
