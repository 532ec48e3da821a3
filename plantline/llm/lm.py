"""Scores texts with a bigram model smoothed by deleted interpolation.

Counts grow with the corpus and fit no single machine, while texts need the
counts of nearly all their word pairs. So texts are encoded into chunks of about
250,000 tokens, and every chunk exchanges its different words and pairs with
the tasks that add up the counts: sorted 64-bit hashes go out by range, totals
come back in the same order. Both travel as packed arrays, a few bytes a pair.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.frames import stored

#: Tokens encoded together, and keys counted together by one task.
CHUNK_TOKENS = 250_000
RANGE_KEYS = 1_000_000

#: Hash of the end token, which also stands before the first word of a text.
END = np.uint64(xxhash.xxh64_intdigest(b"") & ~1)

#: Bins per doubling when the ratio of two estimates is tallied.
BINS = 64


def pack(numbers: np.ndarray) -> bytes:
    """Integers as planes of bytes, as many as the largest one needs, behind their number."""
    numbers = numbers.astype("<u8")
    planes = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([planes]) + numbers.view(np.uint8).reshape(-1, 8)[:, :planes].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : data[0]] = planes.T
    return numbers.view("<u8").ravel()


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """A batch's rows, converted one at a time since each holds a whole chunk."""
    for number in range(batch.num_rows):
        yield batch.slice(number, 1).to_pylist()[0]


def _encode(docs: DataFrame) -> DataFrame:
    """Chunks of texts as word numbers: one row with the chunk's texts and different words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def row(ids: pa.Array, trains: list, lengths: list, index: dict, tokens: list) -> pa.RecordBatch:
        words = np.fromiter((xxhash.xxh64_intdigest(word) & ~1 for word in index), np.uint64, len(index))
        seen = np.repeat(np.array(trains, dtype=bool), lengths)
        return pa.record_batch(
            {
                "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                "trains": pa.array([trains], pa.list_(pa.bool_())),
                "lengths": pa.array([pack(np.array(lengths))]),
                "words": pa.array([pack(words)]),
                "tokens": pa.array([pack(np.array(tokens))]),
                "n_tokens": pa.array([len(tokens)], pa.int64()),
                "n_training": pa.array([int(seen.sum())], pa.int64()),
            }
        )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, trains, lengths, index, tokens = [], [], [], {}, []
        id_kind = pa.int64()
        for batch in batches:
            id_kind = batch.schema.field("doc_id").type
            for doc_id, text, training in zip(*batch.columns):
                words = text.as_py().encode("utf-8").lower().split()
                words.append(b"")
                tokens += [index.setdefault(word, len(index)) for word in words]
                ids.append(doc_id.as_py())
                trains.append(training.as_py())
                lengths.append(len(words))
                if len(tokens) >= CHUNK_TOKENS:
                    yield row(pa.array(ids, id_kind), trains, lengths, index, tokens)
                    ids, trains, lengths, index, tokens = [], [], [], {}, []
        if ids:
            yield row(pa.array(ids, id_kind), trains, lengths, index, tokens)

    return docs.mapInArrow(
        encoded,
        f"chunk bigint, doc_ids array<{id_type}>, trains array<boolean>, lengths binary, words binary, "
        "tokens binary, n_tokens bigint, n_training bigint",
    )


def _keys(words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every token, even, and of every token with the one before it, odd."""
    single = unpack(words)[unpack(tokens)]
    before = np.roll(single, 1)
    before[0] = END  # every text ends with the end token, so texts after the first start with it too
    pair = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (single + (before >> np.uint64(29)))
    pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return single, (pair ^ (pair >> np.uint64(32))) | np.uint64(1)


def _asked(chunks: DataFrame, ranges: int) -> DataFrame:
    """The different keys of each chunk, with their training counts, cut by key range."""
    limits = np.array([(part << 64) // ranges for part in range(1, ranges)], dtype=np.uint64)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                keys = np.concatenate(_keys(row["words"], row["tokens"]))
                training = np.tile(np.repeat(np.array(row["trains"], bool), unpack(row["lengths"]).astype(int)), 2)
                keys, place = np.unique(keys, return_inverse=True)
                counts = np.bincount(place, training, len(keys)).astype(np.uint64)
                cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
                parts = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.record_batch(
                    {
                        "chunk": pa.array([row["chunk"]] * len(parts), pa.int64()),
                        "part": pa.array([part for part, _, _ in parts], pa.int64()),
                        "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts]),
                        "counts": pa.array([pack(counts[a:b]) for _, a, b in parts]),
                    }
                )

    return chunks.select("chunk", "trains", "lengths", "words", "tokens").mapInArrow(
        asked, "chunk bigint, part bigint, keys binary, counts binary"
    )


def _answered(asked: DataFrame) -> DataFrame:
    """Total training counts for what each chunk asked, and how many different words a range has."""

    def answered(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(data.as_py()), dtype=np.uint64) for data in table.column("keys")]
        counts = np.concatenate([unpack(data.as_py()) for data in table.column("counts")])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts, len(known)).astype(np.uint64)
        n_words = int(np.count_nonzero((known & np.uint64(1) == 0) & (totals > 0)))
        answers = np.split(totals[place], np.cumsum([len(part) for part in keys])[:-1])
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "part": table.column("part"),
                "totals": pa.array([pack(answer) for answer in answers]),
                "n_words": pa.array([n_words] + [0] * (len(keys) - 1), pa.int64()),
            }
        )

    return asked.groupBy("part").applyInArrow(answered, "chunk bigint, part bigint, totals binary, n_words bigint")


def _counted(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each chunk's texts with the training counts of every token and pair, in order."""

    def counted(chunk: pa.Table, answer: pa.Table) -> pa.Table:
        [row] = chunk.to_pylist()
        parts = sorted(answer.to_pylist(), key=lambda part: part["part"])
        totals = np.concatenate([unpack(part["totals"]) for part in parts])
        single, pair = _keys(row["words"], row["tokens"])
        place = np.unique(np.concatenate([single, pair]), return_inverse=True)[1]
        found = totals[place]
        return chunk.select(["doc_ids", "trains", "lengths"]).append_column(
            "singles", pa.array([pack(found[: len(single)])])
        ).append_column("pairs", pa.array([pack(found[len(single) :])]))

    id_type = chunks.schema["doc_ids"].dataType.simpleString()
    texts = chunks.select("chunk", "doc_ids", "trains", "lengths", "words", "tokens").groupBy("chunk")
    return texts.cogroup(answers.select("chunk", "part", "totals").groupBy("chunk")).applyInArrow(
        counted, f"doc_ids {id_type}, trains array<boolean>, lengths binary, singles binary, pairs binary"
    )


def _contexts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token: text number, count, count with the token before, count of the token before."""
    lengths = unpack(row["lengths"]).astype(int)
    text = np.repeat(np.arange(len(lengths)), lengths)
    single, pair = unpack(row["singles"]).astype(float), unpack(row["pairs"]).astype(float)
    before = np.roll(single, 1)  # a text's last token is the end token, which also starts the next text
    return text, single, pair, before


def _level(count: np.ndarray) -> np.ndarray:
    """Bucket of a context: 0 if unseen, then one for each doubling of its count."""
    return np.ceil(np.log2(count + 1)).astype(int)


def _held_out_counts(counted: DataFrame, training: int, words: int) -> DataFrame:
    """How often the pair estimate was how many times the word estimate, by context bucket.

    Each training token is held out in turn: its own occurrence is taken off the
    counts before the two estimates are compared. Ratios are tallied in bins of
    a 64th of a doubling, so the table has a bounded number of rows whatever
    the size of the corpus.
    """

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                text, single, pair, before = _contexts(row)
                own = np.array(row["trains"], bool)[text]
                single, pair, before = single[own], pair[own] - 1, before[own] - 1
                ratio = pair / np.maximum(before, 1) / (single / (training + words))
                bin_ = np.where(pair > 0, np.round(BINS * np.log2(np.maximum(ratio, 1e-300))), -1e6).astype(np.int64)
                cells, counts = np.unique(np.stack([_level(before), bin_]), axis=1, return_counts=True)
                yield pa.record_batch([*map(pa.array, cells), pa.array(counts)], names=["level", "bin", "n"])

    rows = counted.select("trains", "lengths", "singles", "pairs")
    tally = rows.mapInArrow(tallied, "level bigint, bin bigint, n bigint")
    return tally.groupBy("level", "bin").agg(F.sum("n").alias("n"))


def mixture_weights(level: np.ndarray, ratio: np.ndarray, n: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weight of the pair estimate in each context bucket, by expectation-maximisation."""
    weights = np.full(65, 0.5)
    weights[0] = 0.0
    total = np.bincount(level, n, 65)
    for _ in range(rounds):
        w = weights[level]
        share = w * ratio / (w * ratio + 1 - w)
        weights = np.where(total > 0, np.bincount(level, n * share, 65) / np.maximum(total, 1), weights)
        weights[0] = 0.0
        weights = np.minimum(weights, 1 - 1e-6)
    return weights


def score_documents(docs: DataFrame, trains: Column) -> DataFrame:
    """Log10 probability of every whole text under a model learned from some of them.

    ``trains`` says which rows the model learns from. Tokens are the words,
    parted by ASCII white space with A-Z lower-cased, and one end token a text;
    NULL texts count as empty. Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (add-one unigram estimates alone) and
    ``score``: for each token the maximum-likelihood estimate after the token
    before it is mixed with the unigram estimate, by a weight for the frequency
    of that context. With no training rows all estimates are equal.

    Words and pairs are told apart by 64-bit hash.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    chunks = stored(_encode(rows), "encoded-texts")
    tokens, training = chunks.agg(F.sum("n_tokens"), F.sum("n_training")).first()
    tokens, training = tokens or 0, training or 0
    answers = stored(_answered(_asked(chunks, max(1, -(-2 * tokens // RANGE_KEYS)))), "training-counts")
    words = answers.agg(F.sum("n_words")).first()[0] or 0
    counted = stored(_counted(chunks, answers), "counted-texts")
    tally = _held_out_counts(counted, training, words).toPandas()
    ratio = np.where(tally["bin"] == -1_000_000, 0.0, 2.0 ** (tally["bin"].clip(-60_000, 60_000) / BINS))
    weights = mixture_weights(tally["level"].to_numpy(int), ratio, tally["n"].to_numpy(float))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, row in enumerate(_rows(batch)):
                text, single, pair, before = _contexts(row)
                n = len(row["trains"])
                base = (single + 1) / (training + words + 1)
                weight = weights[_level(before)]
                mixed = weight * pair / np.maximum(before, 1) + (1 - weight) * base
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_ids")[number].values,
                        "held_out": pa.array([not training for training in row["trains"]], pa.bool_()),
                        "n_tokens": pa.array(np.bincount(text, minlength=n)),
                        "n_known": pa.array(np.bincount(text, single > 0, n).astype(np.int64)),
                        "train_tokens": pa.array([training] * n, pa.int64()),
                        "base_score": pa.array(np.bincount(text, np.log10(base), n)),
                        "score": pa.array(np.bincount(text, np.log10(mixed), n)),
                    }
                )

    return counted.mapInArrow(
        scored,
        f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )
