"""Approximate queries stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import bisect

from prodgraph.plans import analytics_jobs as aj
from prodgraph.plans import graph_jobs as gj
from prodgraph.plans import params as P
from tests.compare import duck, render


def test_distinct_entities_estimate_error(spark, sf001):
    got = {r["concept"]: r["entities"] for r in aj.approx_distinct_entities_per_concept(spark, sf001).collect()}
    exact = dict(
        duck(sf001).execute(
            f"SELECT concept, count(DISTINCT entity) FROM concept_weight WHERE dt = '{P.DT}' GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for concept, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[concept] - n) <= allowed, (concept, got[concept], n)


def test_weight_quantiles_rank_error(spark, sf001):
    got = {r["family"]: r for r in aj.approx_weight_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    edges = con.execute(
        "SELECT split_part(v1, '_', 1) || '_' || split_part(v2, '_', 1) AS family, w FROM ("
        + render(gj.GRAPH_EDGES_SQL, dt=P.DT) + ")"
    ).fetchall()
    by_family: dict[str, list[float]] = {}
    for family, w in edges:
        by_family.setdefault(family, []).append(w)
    assert set(got) == set(by_family)
    for family, ws in by_family.items():
        ws.sort()
        n = len(ws)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[family][col]
            lo, hi = bisect.bisect_left(ws, v), bisect.bisect_right(ws, v)
            assert hi > lo, (family, col, v)  # the answer is one of the family's weights
            target = q * n
            # Equal weights occupy ranks lo .. hi-1; the exact rank must lie within 1% of n of them.
            distance = max(lo - target, target - (hi - 1), 0)
            assert distance <= 0.01 * n + 1, (family, col)
