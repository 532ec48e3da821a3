"""Quality rules as a short-circuit cascade, ordered by what a sample shows.

Everything is built from column expressions, so the rules run inside Spark's
generated code and no text leaves the JVM.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.frames import WORD, stored

#: Rows on which costs and rejection rates are estimated.
SAMPLE_ROWS = 2_000

FEATURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``rejects``, an expression over its features, is true."""

    name: str
    rejects: Column


def quality_rules() -> list[Rule]:
    """Rules against listings, markup, boilerplate and broken text.

    They read the columns of ``with_features``. Limits are loose enough for
    ordinary prose in any language written with spaces.
    """
    text, words = F.col("_text"), F.col("n_words")
    share = lambda part, whole, most: 100 * part > most * whole
    return [
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words)),
        Rule("symbols", share(F.col("n_symbols"), words, 10)),
        Rule("repeated_lines", share(F.col("n_dup_lines"), F.col("n_lines"), 30)),
        Rule("bullets", share(F.regexp_count(text, F.lit(r"(?m)^[ \t]*[-*•]")), F.col("n_lines"), 90)),
        Rule("ellipses", share(F.regexp_count(text, F.lit(r"(?m)(?:\.\.\.|…)[ \t]*$")), F.col("n_lines"), 30)),
        Rule("digits", share(F.regexp_count(text, F.lit("[0-9]")), F.col("word_chars"), 30)),
        Rule("letters", F.regexp_count(text, F.lit(r"\p{L}+")) * 2 < words),
    ]


def with_features(docs: DataFrame) -> DataFrame:
    """Adds the features that rules read; a NULL text counts as empty.

    n_words, word_chars (characters in words), n_symbols (characters of
    ``#*$%&|<>``), n_lines and n_dup_lines (lines with a word; those equal to an
    earlier one), n_repeat_words (words in three-word windows that occur twice
    or more in the text), and ``_text``. Windows are compared by 64-bit hash.

    All of it happens within the row: windows are sorted by hash, and those
    that have an equal neighbour are the repeated ones.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    size = lambda array: F.size(array).cast("long")
    split = docs.withColumn("_text", text).withColumns(
        {"_words": F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)), "_lines": lines}
    )
    windows = F.when(
        F.size("_words") >= 3,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(1), F.size("_words") - 2),
                lambda i: F.struct(
                    F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)).alias("hash"),
                    i.alias("at"),
                ),
            )
        ),
    )
    repeated = F.filter(
        "_windows",
        lambda window, i: (window.hash == F.get("_windows", i - 1).hash)
        | (window.hash == F.get("_windows", i + 1).hash),
    )
    covered = F.array_distinct(F.flatten(F.transform("_repeated", lambda w: F.array(w.at, w.at + 1, w.at + 2))))
    features = F.struct(
        size("_words").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        size("_lines").alias("n_lines"),
        (size("_lines") - size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.when(F.size("_words") >= 3, size(covered)).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
    )
    own = [name for name in docs.columns if name not in FEATURES]
    # A generator's output is computed once; a filter on plain columns would be
    # moved below them and compute them again.
    return (
        split.withColumn("_windows", windows)
        .withColumn("_repeated", repeated)
        .select(*own, "_text", F.inline(F.array(features)))
    )


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def by_rejection_per_cost(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS, seed: int = 0) -> list[Rule]:
    """The rules, those first that reject most documents for the time they take.

    Both are measured on about ``sample_rows`` random documents. The order only
    decides how much work the cascade saves, never what it rejects.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(with_features(docs.select("text").sample(fraction, seed)).filter(~base_failed()), "rule-sample")
    gains = {}
    for rule in rules:
        times = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.filter(rule.rejects).count()
            times.append(time.perf_counter() - began)
        gains[rule.name] = rejected / min(times)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Adds the features, ``base_failed`` and ``kept`` to every document.

    A document is kept if neither the base rule nor any of ``rules`` rejects it.
    A rule is only evaluated for documents that all rules before it let pass.
    Every row gives one row; columns named like a feature are replaced. NULL,
    empty and very short texts fail the base rule.
    """
    ordered = by_rejection_per_cost(docs, quality_rules() if rules is None else rules)
    rejected = base_failed()
    for rule in ordered:
        rejected = rejected | rule.rejects
    return with_features(docs).withColumns({"base_failed": base_failed(), "kept": ~rejected}).drop("_text")


def good_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The documents that the rules keep, with their own columns only."""
    own = F.struct(*docs.columns).alias("_own")
    return judge(docs.select("text", own), rules).filter("kept").select("_own.*")
