"""The block matrix product equals brute-force pair counting, chunk boundaries included."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from prodgraph.operators.cooccurrence import concept_pair_counts


@pytest.mark.parametrize("chunk_rows", [1, 3, 500_000])
def test_pair_counts_match_brute_force(spark, chunk_rows):
    rng = random.Random(7)
    rows = [("hot", c) for c in range(40)]  # one entity linked to every concept
    rows += [(f"e{rng.randrange(60)}", rng.randrange(40)) for _ in range(400)]
    rows += rows[:30]  # repeated links count once
    by_entity = {}
    for e, c in set(rows):
        by_entity.setdefault(e, set()).add(c)
    want = Counter()
    for cs in by_entity.values():
        for a, b in itertools.combinations(sorted(cs), 2):
            want[(a, b)] += 1
    df = spark.createDataFrame(rows, "entity string, concept bigint").repartition(3)
    got = {(r[0], r[1]): r[2] for r in concept_pair_counts(df, chunk_rows=chunk_rows).collect()}
    assert got == dict(want)
