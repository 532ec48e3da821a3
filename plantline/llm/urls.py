"""Block and allow rules for web addresses, matched by hashed host and path expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table with these columns."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _count(text: Column, sign: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(sign), F.lit("")))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _expressions(urls: DataFrame, most_labels: int, most_slashes: int) -> DataFrame:
    """Each address under every ending of its host and every folder that its path starts with."""
    labels = F.least(_count(F.col("host"), ".") + 1, F.lit(most_labels))
    slashes = F.least(_count(F.col("path"), "/"), F.lit(most_slashes))
    return (
        urls.withColumn("n_labels", F.explode(F.sequence(F.lit(1), labels)))
        .withColumn("n_slashes", F.explode(F.sequence(F.lit(0), slashes)))
        .withColumn("end_of_host", F.expr("substring_index(host, '.', -n_labels)"))
        .withColumn(
            "folder", F.expr("if(n_slashes = 0, '', concat(substring_index(path, '/', n_slashes), '/'))")
        )
        .withColumn("digest", _digest(F.col("end_of_host"), F.col("folder")))
        .select("url", "path", "digest", F.substring("digest", 1, 8).alias("prefix"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule
    fits its host and all subdomains if the address's path starts with the
    rule's. The longest rule (host and path together) wins; of equally long ones
    that with the longer host; of equal ones, block. A page that no rule fits
    has a NULL rule and the verdict ``otherwise``; so have NULL addresses and
    those without ``://``, whose host and path are empty.

    Different addresses are expanded into host endings and path folders as deep
    as rules go, joined to the rules on the first 32 bits of a digest, and
    confirmed by the whole digest and the rest of the path. An address that many
    pages share is judged once.
    """
    wanted = rules.select(
        "verdict", F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path")
    ).dropna()
    folder = _folder(F.col("rule_path"))
    wanted = wanted.select(
        "*",
        F.concat("rule_host", "rule_path").alias("rule"),
        _digest(F.col("rule_host"), folder).alias("rule_digest"),
        (_count(F.col("rule_host"), ".") + 1).alias("labels"),
        _count(F.col("rule_path"), "/").alias("slashes"),
    ).withColumn("prefix", F.substring("rule_digest", 1, 8))
    deepest = wanted.agg(F.max("labels"), F.max("slashes")).first()
    urls = pages.filter("url is not null").select("url").distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    best = F.struct(
        F.char_length("rule").alias("size"),
        F.char_length("rule_host").alias("host_size"),
        (F.col("verdict") == "block").alias("blocks"),
        "rule",
        "verdict",
    )
    found = (
        _expressions(urls.filter("host <> ''"), deepest[0] or 0, deepest[1] or 0)
        .join(wanted, "prefix")
        .filter((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("url")
        .agg(F.max(best).alias("best"))
        .select(F.col("url").alias("judged_url"), "best")
    )
    columns = [pages[name] for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return pages.join(found, pages.url == found.judged_url, "left").select(
        *columns,
        url_host(pages.url).alias("host"),
        url_path(pages.url).alias("path"),
        found["best"]["rule"].alias("rule"),
        F.coalesce(found["best"]["verdict"], F.lit(otherwise)).alias("verdict"),
    )
