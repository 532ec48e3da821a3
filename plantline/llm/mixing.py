"""Mixes sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.frames import stored, word_count, whole_text

#: Documents balanced together by one task.
BLOCK_ROWS = 10_000

#: Undecided documents among which one is decided at a time.
WINDOW = 32

ALMOST = 1e-9


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Gives the sources, in code point order with NULL last, the weights in turn.

    ``sources`` has one row per ``source``; a catalogue of collections, so one
    task numbers it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), turn % len(weights) + 1))


def target_sizes(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target``: each source's share by ``weight`` of the total ``source_size``.

    No target exceeds ``most`` times its source; what is over is shared among
    the others by weight until none is above. Sources are capped in order of
    size per weight: a source is capped if what remains, shared by the weights
    that remain, would give it more than its limit; the first one that stays
    below sets the level for all that follow.
    """
    limit = F.col("source_size") * F.lit(float(most))
    ordered = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = left / weights_left
    levels = sources.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    share = F.coalesce(F.max("level").over(everything) * F.col("weight"), limit)
    return levels.withColumn("target", F.least(limit, share)).drop("level")


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The cube method's flight phase: moves chances to 0 or 1 as far as totals allow.

    Documents come in descending order of size. The first undecided one that can
    move is moved as directly as possible, and the others of the window make up
    for it, so that neither the sum of chances nor the sum of chance times size
    changes. One larger document among equal ones can't move; it waits in the
    window until other sizes come or they are decided. The move goes
    up or down at random, so that every chance keeps its expectation, and ends
    when a document is decided. At most two remain, the smallest as a rule.
    """
    result = chance.astype(float).copy()
    waiting = iter(np.flatnonzero(_open(result)).tolist())
    window: list[int] = list(islice(waiting, WINDOW))
    while window:
        x = size[window] - np.mean(size[window])
        spread = x @ x
        pull = x / spread if spread else x
        movable = np.flatnonzero(1 - 1 / len(window) - x * pull > ALMOST)
        if not len(movable):
            break
        way = -x * pull[movable[0]] - 1 / len(window)
        way[movable[0]] += 1
        way[np.abs(way) < ALMOST] = 0.0
        _move(result, window, way, rng.random())
        window = [i for i in window if ALMOST < result[i] < 1 - ALMOST]
        window += islice(waiting, WINDOW - len(window))
    return np.where(_open(result), result, np.round(result))


def _open(chance: np.ndarray) -> np.ndarray:
    return (chance > ALMOST) & (chance < 1 - ALMOST)


def _move(chance: np.ndarray, units: list[int], way: np.ndarray, draw: float) -> None:
    """Moves the chances of some units along a direction, up or down at random, to the nearest wall."""
    moving = way != 0
    at, by = chance[units][moving], way[moving]
    up = np.min(np.where(by > 0, 1 - at, at) / np.abs(by))
    down = np.min(np.where(by > 0, at, 1 - at) / np.abs(by))
    chance[units] = np.clip(chance[units] + (up if draw * (up + down) < down else -down) * way, 0.0, 1.0)


def landing(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Decides what the flight left: first keeps the size total only, then draws the last document."""
    result = chance.copy()
    while len(units := np.flatnonzero(_open(result)).tolist()) > 1:
        a, b = np.maximum(size[units[:2]], ALMOST)
        _move(result, units[:2], np.array([min(a, b) / a, -min(a, b) / b]), rng.random())
    for i in units:
        result[i] = float(rng.random() < result[i])
    return np.round(result)


def _balance(pending: DataFrame, seed: int, last: bool) -> DataFrame:
    """One round over groups of undecided documents of a source and block."""

    def balanced(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "place"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng([seed, *rows["place"].head(8).to_numpy(np.int64).view(np.uint64)])
        size = rows["size"].to_numpy(float)
        chance = flight(rows["chance"].to_numpy(float), size, rng)
        rows["chance"] = landing(chance, size, rng) if last else chance
        return rows

    return pending.groupBy("source", "block").applyInPandas(balanced, pending.schema)


def sampled_copies(docs: DataFrame, targets: DataFrame, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``targets`` has for each
    source ``source_size``, ``n_docs`` and ``target``. A document is taken the
    whole number of times that its source is to be repeated, and the rest is
    decided by balanced sampling: blocks of a source are balanced side by side,
    each leaving at most two documents undecided, which meet in fewer blocks in
    the next round, until one block per source is left to be landed. The same
    input and seed give the same result.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``. Rows that repeat a doc_id are sampled on their own.
    """
    same_source = docs.source.eqNullSafe(targets.source)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.xxhash64(F.lit(seed), docs.doc_id, "size")
    rated = (
        docs.join(targets, same_source)
        .select("doc_id", docs.source, "size", "source_size", "target", "n_docs", rate.alias("rate"), place.alias("place"))
        .withColumn("whole", F.floor(F.col("rate") + ALMOST))
        .withColumn("chance", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
    )
    blocks, decided = F.ceil(F.col("n_docs") / block_rows), []
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    pending, level = rated, 0
    while pending is not None:
        last = largest <= block_rows
        block = F.pmod(F.xxhash64(F.lit(level), "place"), blocks)
        numbered = pending.withColumn("block", block)
        done = stored(_balance(numbered, seed + level, last), f"mix-{level}")
        if last:
            decided.append(done)
            break
        open_ends = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(done.filter(~open_ends))
        pending = done.filter(open_ends)
        # Each block leaves at most two documents.
        largest = 2 * -(-largest // block_rows)
        blocks = F.ceil(2 * blocks / block_rows)
        level += 1
    result = decided[0]
    for part in decided[1:]:
        result = result.unionAll(part)
    copies = (F.col("whole") + F.col("chance")).cast("long").alias("copies")
    return result.select("doc_id", "source", "size", "source_size", "target", copies)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0) -> DataFrame:
    """How often to take each document so that sources share the words of all by weight.

    A text's size is its number of words, 0 for NULL and empty ones. Targets add
    up to the size of all documents; none exceeds ``most`` times its source.
    Documents without a source form one. See ``sampled_copies`` for the result.
    """
    sized = stored(docs.select("doc_id", "source", word_count(whole_text()).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(target_sizes(rotating_weights(sources, weights), most), "targets")
    return sampled_copies(sized, targets, seed)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0) -> DataFrame:
    """The documents as the mix takes them: rows taken several times are repeated, others left out.

    Rows that share a doc_id are taken equally often. All columns stay as they are.
    """
    taken = mix_sources(docs, weights, most, seed).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = taken.withColumnRenamed("doc_id", "taken_id").filter("copies > 0")
    row = F.struct(*[docs[name] for name in docs.columns])
    rows = docs.join(taken, docs.doc_id.eqNullSafe(taken.taken_id))
    return rows.select(F.explode(F.array_repeat(row, taken.copies.cast("int"))).alias("row")).select("row.*")
