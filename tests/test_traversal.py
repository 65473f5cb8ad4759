"""Graph traversal jobs against recursive DuckDB SQL and brute-force versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from prodgraph.operators import traversal as T


def test_reachability_on_cycles_and_self_links(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 4), (5, 1)], "a bigint, b bigint")
    got = {(r["start"], r["end"]): r["distance"] for r in T.reachability(links, "a", "b").collect()}
    assert got[(1, 1)] == 3 and got[(4, 4)] == 1 and got[(5, 3)] == 3 and (4, 1) not in got


def test_cycle_links_drop_what_leads_in_or_out(spark):
    links = [(0, 1), (1, 2), (2, 3), (3, 2), (3, 4), (4, 5), (6, 6), (7, 8), (2, 3), (None, 2)]
    got = T.cycle_links(spark.createDataFrame(links, "a int, b int"), "a", "b")
    assert sorted(map(tuple, got.collect())) == [(2, 3), (3, 2), (6, 6)]


def test_reachability_on_a_long_chain(spark):
    links = spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    got = T.reachability(links, "a", "b").collect()
    assert len(got) == 210 and all(r["distance"] == r["end"] - r["start"] for r in got)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")]
    ends = sorted({a for a, _ in chain} | {b for _, b in chain})
    nodes = spark.createDataFrame([(x,) for x in ends] + [("lone",)], "id string")
    edges = spark.createDataFrame(chain, "a string, b string")
    got = {r["id"]: r["component"] for r in T.connected_components(nodes, edges).collect()}
    assert got["n060"] == "n000" and got["y"] == "x" and got["lone"] == "lone" and len(got) == 64


def test_rounds_of_components_keep_numbers(spark, monkeypatch):
    kept, keep = [], T._materialize
    monkeypatch.setattr(T, "_materialize", lambda df: kept.append("string" in dict(df.dtypes).values()) or keep(df))
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)], "a string, b string")
    found = T.connected_components(edges.select(F.col("a").alias("id")), edges)
    assert [r[0] for r in found.select("component").distinct().collect()] == ["n000"]
    assert kept[:2] == [True, True] and kept[-1] and not any(kept[2:-1])


def test_depth_roots_and_unreachable(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "id bigint")
    links = spark.createDataFrame([(2, 1), (3, 2), (3, 6), (4, 5), (5, 4), (6, 6)], "son bigint, father bigint")
    got = {r["id"]: (r["depth"], r["root_id"]) for r in T.depth_from_roots(nodes, links, "son", "father").collect()}
    assert got[1] == (0, 1) and got[6] == (0, 6) and got[3] == (1, 6) and got[2] == (1, 1)
    assert got[4] == (None, None) and got[5] == (None, None)


def test_paths_are_kept_as_numbers(spark, monkeypatch):
    # Links made up for the test: a cycle, and one that goes on from it in another group.
    rows = [("g", "a", "b"), ("g", "b", "c"), ("g", "c", "a"), ("h", "a", "d")]
    links = spark.createDataFrame(rows, "kind string, above string, below string")
    kept, keep = [], T._materialize
    monkeypatch.setattr(T, "_materialize", lambda df: kept.append(df) or keep(df))
    found = {tuple(r) for r in T.reachability(links, "above", "below", ["kind"]).collect()}
    step = {"a": "b", "b": "c", "c": "a"}
    assert found == {("g", x, y, 1) for x, y in step.items()} | {("g", x, step[y], 2) for x, y in step.items()} | {("g", x, x, 3) for x in step} | {("h", "a", "d", 1)}
    assert all("string" not in dict(df.dtypes).values() for df in kept[2:])


def test_pagerank_takes_few_rounds_and_solves_leaves(spark, monkeypatch):
    # Links made up for the test: a ring with a shortcut, leaves that give, take or do both, a pair and a lone node.
    ring = [(f"r{i:02d}", f"r{(i + 1) % 12:02d}") for i in range(12)]
    pairs = [*ring, *((b, a) for a, b in ring), ("r00", "r05"), ("r01", "both"), ("both", "r01"), ("r02", "takes"), ("gives", "r03"), ("p", "q"), ("q", "p")]
    number = {name: i for i, name in enumerate(sorted({x for pair in pairs for x in pair} | {"lone"}))}
    n = len(number)
    step = np.zeros((n, n))
    for a, b in pairs:
        step[number[b], number[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))

    rounds, mixed = [], T._mixed
    monkeypatch.setattr(T, "_mixed", lambda gram: rounds.append(gram) or mixed(gram))
    nodes = spark.createDataFrame([(x,) for x in number], "id string")
    got = {r.id: r["rank"] for r in T.pagerank(nodes, spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert set(got) == set(number) and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[name] / rank[i] - 1) for name, i in number.items()) < 1e-4
    assert len(rounds) < 24  # plain power iteration takes 70


def test_links_stay_in_place_when_joined(spark, monkeypatch):
    monkeypatch.setattr(T, "LINKS_PER_PARTITION", 80)
    laid = T._laid_out(spark.range(1000).selectExpr("id % 50 AS src", "id AS dst"), "src")
    ranks = spark.range(50).selectExpr("id AS src", "id * 2 AS r").hint("merge")
    joined = laid.withColumn("laid", F.spark_partition_id()).join(ranks, "src").withColumn("joined", F.spark_partition_id())
    places = joined.select("laid", "joined").collect()
    laid.unpersist()
    assert len(places) == 1000 and all(a == b for a, b in places) and max(a for a, _ in places) > 7
