"""Concept co-occurrence as a distributed sparse matrix product.

With ``X`` the 0/1 entity-by-concept incidence matrix, ``X^T X`` holds, for each
concept pair, the number of entities linked to both.  Rows of ``X`` (entities)
are hash-partitioned by Spark; each task counts the pairs that its own entities have
with numpy, and Spark sums these counts per pair.  Work follows the pairs that exist,
not the square of the number of concepts, and pairs are counted before they leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# The per-partition product runs in Python workers; shipping this module's code
# with the task means executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_COUNT_SCHEMA = StructType(
    [
        StructField("concept_a", LongType(), False),
        StructField("concept_b", LongType(), False),
        StructField("shared", LongType(), False),
    ]
)

# Rows gathered before their pairs are counted, and pairs held before they are summed:
# a task holds about that many of each, at most one entity's rows more.
CHUNK_ROWS = 500_000
MOST_PAIRS = 4_000_000


def _pair_counts(pdf: pd.DataFrame, most: int = MOST_PAIRS) -> Iterator[pd.DataFrame]:
    """Counts of the concept pairs in one chunk of whole entities, as partial sums.

    With the rows sorted by entity and concept, every row meets the one ``step`` places
    on, for growing steps, as long as that is of the same entity: all pairs that exist
    and no others.
    """
    entity, _ = pd.factorize(pdf["entity"])
    concept, concepts = pd.factorize(pdf["concept"], sort=True)
    order = np.lexsort((concept, entity))
    entity, concept = entity[order], concept[order].astype(np.int64)
    names = np.asarray(concepts, dtype=np.int64)

    def counted(pairs: list[np.ndarray]) -> pd.DataFrame:
        pair, shared = np.unique(np.concatenate(pairs), return_counts=True)
        return pd.DataFrame({"concept_a": names[pair // len(names)], "concept_b": names[pair % len(names)], "shared": shared})

    found, size = [], 0
    first = np.arange(len(entity))
    for step in range(1, len(entity)):
        first = first[: np.searchsorted(first, len(entity) - step)]
        first = first[entity[first] == entity[first + step]]
        if not len(first):
            break
        found.append(concept[first] * len(names) + concept[first + step])
        size += len(first)
        if size >= most:
            yield counted(found)
            found, size = [], 0
    if found:
        yield counted(found)


def _partial_products(batches: Iterator[pd.DataFrame], chunk_rows: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """Partial products over a partition sorted by entity, in chunks of whole entities.

    Rows arrive sorted by entity, so a chunk is closed before the first row of a
    new entity once it holds ``chunk_rows`` rows; the open entity's rows carry over.
    """
    pending: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        pending.append(batch)
        size += len(batch)
        if size < chunk_rows:
            continue
        chunk = pd.concat(pending, ignore_index=True)
        last = chunk["entity"].iloc[-1]
        tail = chunk["entity"] == last
        head = chunk[~tail]
        if len(head):
            yield from _pair_counts(head)
            pending, size = [chunk[tail]], int(tail.sum())
    if pending:
        chunk = pd.concat(pending, ignore_index=True)
        if len(chunk):
            yield from _pair_counts(chunk)


def concept_pair_counts(links: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``(concept_a, concept_b, shared)`` for every pair ``a < b`` sharing an entity.

    ``links`` holds ``(entity, concept)`` rows; repeats are removed first.  The
    distinct step already partitions by ``(entity, concept)``; the rows are then
    hash-partitioned by entity and sorted so each task can take whole entities.
    """
    distinct = links.select("entity", "concept").distinct()
    by_entity = distinct.repartition("entity").sortWithinPartitions("entity")
    products = by_entity.mapInPandas(partial(_partial_products, chunk_rows=chunk_rows), PAIR_COUNT_SCHEMA)
    return products.groupBy("concept_a", "concept_b").agg(F.sum("shared").cast("long").alias("shared"))


def concept_cooccurrence(concept_weight: DataFrame, min_shared: int = 2) -> DataFrame:
    """Concept pairs sharing at least ``min_shared`` entities, with their Jaccard similarity."""
    links = concept_weight.select("entity", "concept")
    sizes = links.distinct().groupBy("concept").agg(F.count(F.lit(1)).alias("size"))
    pairs = concept_pair_counts(links).where(F.col("shared") >= min_shared)
    sa = sizes.select(F.col("concept").alias("concept_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("concept").alias("concept_b"), F.col("size").alias("size_b"))
    return (
        pairs.join(sa, "concept_a")
        .join(sb, "concept_b")
        .select(
            "concept_a",
            "concept_b",
            "shared",
            (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
        )
    )


def similar_concepts(concept_weight: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Concept pairs whose entity sets overlap with Jaccard at least ``threshold``.

    Uses the exact pair counts of :func:`concept_pair_counts` (pairs sharing a
    single entity included), so every reported similarity is exact.
    """
    return (
        concept_cooccurrence(concept_weight, min_shared=1)
        .where(F.col("jaccard") >= threshold)
        .select("concept_a", "concept_b", "jaccard")
    )
