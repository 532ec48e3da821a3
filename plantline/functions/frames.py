"""Small frame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name; repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b), parts)
