"""The text operators applied to whole tables, with the parameters used in production.

Every function takes a session and a folder of Parquet tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import bpe, divergence, exact, lines, lm, mixing, packing, quality, simhash, urls, warc

#: Verdict, host and path of the rules for page addresses.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The ranks of the vocabulary in byte_bpe_50k.json; both give the same ids.
PACKING_RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_data(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file in a folder, by default the one that TOKENIZER_DIR names."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return bpe.round_trip(documents(spark, folder), rank_data())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    judged = urls.judge_urls(pages(spark, folder).select("page_id", "url"), urls.rule_table(spark, URL_RULES))
    return judged.drop("url")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many were removed."""
    cleaned = lines.drop_repeated_lines(documents(spark, folder))
    return cleaned.select("doc_id", "lines_removed", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's size and target."""
    mixed = mixing.mix_sources(documents(spark, folder))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every document and whether the quality rules keep it."""
    return quality.judge(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents(spark, folder))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document's text stays."""
    return exact.exact_duplicates(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lm.score_documents(documents(spark, folder), ~held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages as read back from web archives."""
    return warc.archive_pages(pages(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, folder), rank_data(name=PACKING_RANK_FILE))
    length = (F.octet_length("ids") / 4).cast("long")
    spans = pieces.select("doc_id", "piece", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack_sequences(spans)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms by which each stands out."""
    return divergence.source_divergence(documents(spark, folder))
