"""Toxicity by multiple-instance learning.

Only whole documents have labels, but toxicity lies in sentences.  Each sentence
gets a probability from its character n-grams, and a document is toxic unless
every sentence is harmless (noisy-or).  Fitting the documents' labels teaches the
sentences' weights, which then show the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from prodgraph.llm import text as T

MAX_FIT_DOCS = 20_000
WIDTH = 5
BUCKETS = 1 << 20
FEATURES = 2_000
STEPS = 300
STEP_SIZE = 0.1
DECAY = 1e-5
TOXIC = "score double, sentences array<struct<begin:int,end:int,score:double>>"


@dataclass
class Model:
    """Weight of each hashed n-gram, and the log-odds of a sentence without any."""

    weights: np.ndarray
    bias: float


def ngrams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all byte n-grams inside sentences, and where the sentences are.

    Returns ``(buckets, first n-gram of each sentence, starts, ends, first sentence of each text)``.
    """
    stops = np.ones(256, bool)
    stops[[*b".!?\n"]] = False
    starts, ends, first = T.runs(stops[data], offsets)
    codes = T.lower_ascii()[data].astype(np.uint64)
    count = max(len(data) - WIDTH + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(WIDTH):
        total = total * np.uint64(257) + codes[i : i + count]
    buckets = (T.mix(total) % np.uint64(BUCKETS)).astype(np.int32)
    widths = np.maximum(ends - starts - WIDTH + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(widths)])
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], widths)
    return buckets[at], bounds, starts, ends, first


def spread(docs: DataFrame) -> DataFrame:
    """In how many toxic and harmless texts of ``docs`` (``text``, ``label``) each bucket occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for low, offsets, data in T.chunks(batch.column(0)):
                buckets, bounds, _, _, first = ngrams(offsets, data)
                text = np.repeat(np.arange(len(first) - 1), np.diff(bounds[first]))
                once = np.unique(text * BUCKETS + buckets)
                for label in (0, 1):
                    chosen = once[labels[low + once // BUCKETS] == label] % BUCKETS
                    seen[label] += np.bincount(chosen, minlength=BUCKETS)
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": at, "harmless": seen[0, at], "toxic": seen[1, at]})

    counted = docs.select("text", "label").mapInArrow(count, "bucket long, harmless long, toxic long")
    return counted.groupBy("bucket").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))


def bags(docs: DataFrame, chosen: np.ndarray) -> DataFrame:
    """Per text of ``docs``: its label, its number of sentences, and the chosen n-grams by sentence."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(BUCKETS, -1, np.int32)
        number[chosen] = np.arange(len(chosen))
        for batch in batches:
            for low, offsets, data in T.chunks(batch.column(0)):
                buckets, bounds, _, _, first = ngrams(offsets, data)
                features = number[buckets]
                hit = np.flatnonzero(features >= 0)
                sentence = np.searchsorted(bounds, hit, "right") - 1
                text = np.searchsorted(first, sentence, "right") - 1
                cuts = pa.array(np.searchsorted(text, np.arange(len(first))).astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": batch.column(1).slice(low, len(first) - 1),
                        "sentences": pa.array(np.diff(first).astype(np.int32)),
                        "sentence": pa.ListArray.from_arrays(cuts, pa.array((sentence - first[text]).astype(np.int32))),
                        "feature": pa.ListArray.from_arrays(cuts, pa.array(features[hit])),
                    }
                )

    return docs.select("text", "label").mapInArrow(pick, "label int, sentences int, sentence array<int>, feature array<int>")


def fit(docs: DataFrame) -> Model:
    """Learns from ``docs`` (``text``, ``label`` 0 or 1), which the caller keeps to a bounded number.

    The ``FEATURES`` n-grams whose presence tells most about the label are
    weighted by gradient descent on the noisy-or likelihood.  Without any labelled
    text all scores are one half of a percent or less.
    """
    n = {r.label: r.n for r in docs.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not n.get(0) or not n.get(1):
        return Model(np.zeros(BUCKETS), -9.0)
    rates = (F.col("toxic") + 0.5) / (n[1] + 1), (F.col("harmless") + 0.5) / (n[0] + 1)
    told = F.abs(F.log(rates[0] / rates[1])) * F.abs(rates[0] - rates[1])
    chosen = np.array(sorted(r.bucket for r in spread(docs).orderBy(told.desc(), "bucket").limit(FEATURES).collect()), np.int64)

    table = bags(docs, chosen).toArrow().combine_chunks()
    labels = table["label"].to_numpy().astype(bool)
    firsts = np.concatenate([[0], np.cumsum(table["sentences"].to_numpy())])
    owners = np.repeat(np.arange(len(labels)), np.diff(firsts))
    lists = table["sentence"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    sentence = lists.flatten().to_numpy() + np.repeat(firsts[:-1], sizes)
    feature = table["feature"].combine_chunks().flatten().to_numpy()

    theta = np.zeros(len(chosen) + 1)
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        logits = np.bincount(sentence, theta[feature], firsts[-1]) + theta[-1]
        harm = np.maximum(np.bincount(owners, np.logaddexp(0, logits), len(labels)), 1e-9)  # -log of all being harmless
        pull = np.where(labels, -1 / np.expm1(np.minimum(harm, 500)), 1.0)
        slope = pull[owners] / (1 + np.exp(-np.clip(logits, -500, 500)))
        gradient = np.append(np.bincount(feature, slope[sentence], len(chosen)), slope.sum()) / len(labels) + DECAY * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[chosen] = theta[:-1]
    return Model(weights, float(theta[-1]))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with a struct column ``toxicity`` for each row.

    It holds the text's ``score`` (0 to 1) and the ``sentences`` more likely
    toxic than not, by their place in code points.  Null and empty texts have no
    sentences and score 0.
    """
    names = [c for c in docs.columns if c not in (text, "toxicity")]
    chosen = np.flatnonzero(model.weights)
    known, bias = model.weights[chosen], model.bias
    fields = [*(docs.schema[c] for c in names), StructField("toxicity", StructType.fromDDL(TOXIC))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS)
        weights[chosen] = known
        for batch in batches:
            for low, offsets, data in T.chunks(batch.columns[-1]):
                buckets, bounds, starts, ends, first = ngrams(offsets, data)
                logits = np.diff(np.concatenate([[0], np.cumsum(weights[buckets])])[bounds]) + bias
                harm = np.diff(np.concatenate([[0], np.cumsum(np.logaddexp(0, logits))])[first])
                bad = np.flatnonzero(logits > 0)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                origin = points[offsets[np.searchsorted(first, bad, "right") - 1]]
                places = [(points[x[bad]] - origin).astype(np.int32) for x in (starts, ends)]
                sentence = pa.StructArray.from_arrays([*map(pa.array, places), pa.array(1 / (1 + np.exp(-logits[bad])))], ["begin", "end", "score"])
                cuts = pa.array(np.searchsorted(bad, first).astype(np.int32))
                columns = [pa.array(-np.expm1(-np.maximum(harm, 0))), pa.ListArray.from_arrays(cuts, sentence)]
                found = pa.StructArray.from_arrays(columns, ["score", "sentences"])
                rest = [c.slice(low, len(first) - 1) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, found], [f.name for f in fields])

    return docs.select(*(f"`{c}`" for c in names), f"`{text}`").mapInArrow(judge, StructType(fields))
