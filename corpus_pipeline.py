"""Turns raw documents into a mixed, deduplicated and tokenised training corpus.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
each stage's result as Parquet and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import bpe, lines, mixing, quality, simhash
from plantline.llm.frames import stored
from plantline.llm.queries import documents, rank_data


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.good_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that an earlier document or place already has; all documents stay."""
    cleaned = lines.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and the packed 32-bit ``ids``."""
    encoded = bpe.encode_texts(docs, rank_data())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
