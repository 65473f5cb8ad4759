"""Quality classifier over random-indexing word vectors.

Every word has a fixed random index vector.  A word's own vector is the sum of the
index vectors of its neighbours throughout the corpus, so words used alike come to
lie near each other without any labels.  The vectors of a text are pooled, and a
two-layer network, learned from labelled texts, turns them into a probability.
A temperature, set on labelled texts that the network didn't learn from, makes
the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from prodgraph.llm import text as T

MAX_FIT_DOCS = 20_000
WORDS = 1 << 15  # words share this many vectors by their hashes
SIZE = 32
MARKS = 2  # entries of an index vector that aren't 0
REACH = 2  # neighbours on either side
HIDDEN = 24
STEPS = 400
STEP_SIZE = 0.01
DECAY = 1e-3


@dataclass
class Model:
    """Two layers over standardised features; ``temperature`` divides the log-odds."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh(((features - self.centre) / self.scale) @ self.inner[:-1] + self.inner[-1])
        return (hidden @ self.outer[:-1] + self.outer[-1]) / self.temperature


def tokens(offsets: np.ndarray, data: np.ndarray, hasher: T.RunHash) -> tuple[np.ndarray, np.ndarray]:
    """``(word numbers, first word of each text)``; words are runs of letters and runs of other visible characters."""
    kinds = np.full(256, 2, np.uint8)
    kinds[:33] = 0
    kinds[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    kind = kinds[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    seen = kind[starts] > 0
    starts, ends = starts[seen], ends[seen]
    return (hasher(data, starts, ends) % np.uint64(WORDS)).astype(np.int64), np.searchsorted(starts, offsets)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The vectors of all words of ``docs``, one column each: a ``SIZE`` by ``WORDS`` matrix.

    All texts count.  Each task adds up its texts' neighbours before they are
    shuffled, and only the finished matrix reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(WORDS * MARKS, dtype=np.uint64)
        drawn = T.mix(numbers * np.uint64(T.MIX[0]) + np.uint64(1)).reshape(MARKS, WORDS)
        place, sign = (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)
        total, hasher = np.zeros(WORDS * SIZE), T.RunHash()
        for batch in batches:
            for _, offsets, data in T.chunks(batch.column(0)):
                word, first = tokens(offsets, data, hasher)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in range(1, REACH + 1):
                    near = np.flatnonzero(owner[step:] == owner[:-step])
                    for one, other in ((word[near], word[near + step]), (word[near + step], word[near])):
                        for mark in range(MARKS):
                            total += np.bincount(one * SIZE + place[mark][other], sign[mark][other], WORDS * SIZE)
        table = total.reshape(WORDS, SIZE).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, i]) for i in range(SIZE))], ["word", *(f"v{i}" for i in range(SIZE))])

    names = [f"v{i}" for i in range(SIZE)]
    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(add, ", ".join(f"{c} long" for c in ["word", *names]))
    table = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    vectors = np.zeros((SIZE, WORDS))
    for i, name in enumerate(names):
        vectors[i, table["word"].to_numpy()] = table[name].to_numpy()
    vectors = np.sign(vectors) * np.log1p(np.abs(vectors))
    vectors /= np.maximum(np.sqrt((vectors**2).sum(axis=0)), 1e-9)
    return vectors.astype(np.float32)


def pooled(offsets: np.ndarray, data: np.ndarray, vectors: np.ndarray, hasher: T.RunHash) -> np.ndarray:
    """Per text the mean of its word vectors, their spread, and the mean change from word to word."""
    word, first = tokens(offsets, data, hasher)
    count = np.diff(first)
    inside = np.ones(len(word), bool)
    inside[first[:-1][first[:-1] < len(word)]] = False
    sums = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[first])
    found = np.zeros((len(count), 3 * SIZE))
    for i in range(SIZE):
        values = vectors[i][word]
        change = np.abs(np.diff(values, prepend=np.float32(0))) * inside
        mean = sums(values) / np.maximum(count, 1)
        spread = np.sqrt(np.maximum(sums(values * values) / np.maximum(count, 1) - mean**2, 0))
        found[:, [i, SIZE + i, 2 * SIZE + i]] = np.stack([mean, spread, sums(change) / np.maximum(count - 1, 1)], axis=1)
    return found


def features(docs: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(features, labels)`` of a bounded number of labelled texts, in an order that only they decide."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = T.RunHash()
        for batch in batches:
            for low, offsets, data in T.chunks(batch.column(1)):
                rows = pooled(offsets, data, vectors, hasher)
                rest = [batch.column(i).slice(low, len(rows)) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*rest, T.binaries(np.arange(len(rows) + 1) * 8 * rows.shape[1], rows)], ["place", "label", "row"])

    rows = docs.select(F.xxhash64("text").alias("place"), "text", F.col("label").cast("int").alias("label"))
    table = rows.mapInArrow(pool, "place long, label int, row binary").toArrow().sort_by([("place", "ascending"), ("label", "ascending")])
    return np.frombuffer(b"".join(table["row"].to_pylist())).reshape(-1, 3 * SIZE), table["label"].to_numpy().astype(float)


def fit(docs: DataFrame, vectors: np.ndarray) -> Model:
    """Learns from ``docs`` (``text``, ``label`` 0 or 1), which the caller keeps to a bounded number.

    Every fifth text is set aside for the temperature.  If all labels are equal,
    every text gets nearly that label as its score, and one half without any labels.
    """
    rows, labels = features(docs, vectors)
    if len(set(labels)) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        flat = np.zeros((3 * SIZE + 1, 1))
        return Model(np.zeros(3 * SIZE), np.ones(3 * SIZE), flat, np.array([0.0, np.log((share + 1e-3) / (1 - share + 1e-3))]))
    aside = np.arange(len(labels)) % 5 == 4
    learn, truth = rows[~aside], labels[~aside]
    rng = np.random.default_rng(11)
    model = Model(
        learn.mean(axis=0),
        learn.std(axis=0) + 1e-6,
        np.vstack([rng.normal(0, 1 / np.sqrt(3 * SIZE), (3 * SIZE, HIDDEN)), np.zeros(HIDDEN)]),
        np.append(rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.log((truth.mean() + 1e-3) / (1 - truth.mean() + 1e-3))),
    )
    scaled = np.hstack([(learn - model.centre) / model.scale, np.ones((len(learn), 1))])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.inner, model.outer)]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(scaled @ model.inner)
        wrong = (1 / (1 + np.exp(-(hidden @ model.outer[:-1] + model.outer[-1]))) - truth) / len(truth)
        back = wrong[:, None] * model.outer[:-1] * (1 - hidden**2)
        slopes = scaled.T @ back + DECAY * model.inner, np.append(hidden.T @ wrong, wrong.sum()) + DECAY * model.outer
        for weights, slope, (mean, square) in zip((model.inner, model.outer), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weights -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    odds, truth = model.log_odds(rows[aside]), labels[aside]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -odds, odds) / t).sum()
    model.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss)) if len(truth) else 1.0
    return model


def score(docs: DataFrame, model: Model, vectors: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` without ``text``, with the probability of label 1 in the column ``into``.

    A column of that name is replaced.  Null and empty texts get what a text
    without words gets.
    """
    names = [c for c in docs.columns if c not in (text, into)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = T.RunHash()
        for batch in batches:
            for low, offsets, data in T.chunks(batch.columns[-1]):
                odds = model.log_odds(pooled(offsets, data, vectors, hasher))
                rest = [c.slice(low, len(odds)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], [*names, into])

    schema = StructType([*(docs.schema[c] for c in names), StructField(into, DoubleType())])
    return docs.select(*(f"`{c}`" for c in names), f"`{text}`").mapInArrow(judge, schema)
