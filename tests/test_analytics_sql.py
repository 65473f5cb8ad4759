"""Analytics jobs agree with their DuckDB SQL on the sf0.01 sample and the odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from prodgraph.operators import analytics as A
from prodgraph.plans import analytics_jobs as aj
from prodgraph.plans import params as P
from tests.compare import assert_same

CASES = {
    "vertex_degrees": (aj.vertex_degrees, aj.VERTEX_DEGREES_SQL, {"dt": P.DT}),
    "edge_family_summary": (aj.edge_family_summary, aj.EDGE_FAMILY_SUMMARY_SQL, {"dt": P.DT}),
    "top_concepts_per_entity": (aj.top_concepts_per_entity, aj.TOP_CONCEPTS_PER_ENTITY_SQL, {"dt": P.DT}),
    "top_entities_per_concept": (aj.top_entities_per_concept, aj.TOP_ENTITIES_PER_CONCEPT_SQL, {"dt": P.DT}),
    "sku_concept_scores": (aj.sku_concept_scores, aj.SKU_CONCEPT_SCORES_SQL, {"dt": P.DT}),
    "concept_cooccurrence": (aj.concept_cooccurrence, aj.CONCEPT_COOCCURRENCE_SQL, {"dt": P.DT}),
    "concept_similarity": (aj.concept_similarity, aj.CONCEPT_SIMILARITY_SQL, {"dt": P.DT}),
    "sku_words_resolved": (aj.sku_words_resolved, aj.SKU_WORDS_RESOLVED_SQL, {"dt": P.DT}),
    "category_rollup": (aj.category_rollup, aj.CATEGORY_ROLLUP_SQL, {"dt": P.DT}),
    "snapshot_diff_vertices": (
        aj.snapshot_diff_vertices, aj.SNAPSHOT_DIFF_VERTICES_SQL, {"old_dt": P.PREVIOUS_DT, "new_dt": P.DT}
    ),
    "snapshot_diff_edges": (
        aj.snapshot_diff_edges, aj.SNAPSHOT_DIFF_EDGES_SQL, {"old_dt": P.PREVIOUS_DT, "new_dt": P.DT}
    ),
    "edge_weight_drift": (aj.edge_weight_drift, aj.EDGE_WEIGHT_DRIFT_SQL, {"old_dt": P.PREVIOUS_DT, "new_dt": P.DT}),
    "dedup_source_rows": (aj.dedup_source_rows, aj.DEDUP_SOURCE_ROWS_SQL, {"dt": P.DT}),
    "latest_sku_attributes": (aj.latest_sku_attributes, aj.LATEST_SKU_ATTRIBUTES_SQL, {"as_of": P.DT}),
    "sku_attribute_history": (aj.sku_attribute_history, aj.SKU_ATTRIBUTE_HISTORY_SQL, {}),
    "dangling_edges": (aj.dangling_edges, aj.DANGLING_EDGES_SQL, {"dt": P.DT}),
    "duplicate_vertex_ids": (aj.duplicate_vertex_ids, aj.DUPLICATE_VERTEX_IDS_SQL, {"dt": P.DT}),
    "word_id_conflicts": (aj.word_id_conflicts, aj.WORD_ID_CONFLICTS_SQL, {"date": P.DT}),
    "sku_word_unknown_ids": (aj.sku_word_unknown_ids, aj.SKU_WORD_UNKNOWN_IDS_SQL, {"dt": P.DT}),
    "snapshot_row_counts": (aj.snapshot_row_counts, aj.SNAPSHOT_ROW_COUNTS_SQL, {}),
    "source_freshness": (aj.source_freshness, aj.SOURCE_FRESHNESS_SQL, {"as_of": P.AS_OF}),
    "similar_word_pairs": (aj.similar_word_pairs, aj.SIMILAR_WORD_PAIRS_SQL, {"date": P.WEEK}),
    "incremental_feed_files": (
        aj.incremental_feed_files, aj.INCREMENTAL_FEED_FILES_SQL, {"watermark": P.WATERMARK}
    ),
    "heavy_hitter_narrower_words": (
        aj.heavy_hitter_narrower_words, aj.HEAVY_HITTER_NARROWER_WORDS_SQL, {"version": P.VERSION}
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_analytics_match_sql(spark, sf001, name):
    job, sql, params = CASES[name]
    assert_same(job(spark, sf001, **params), sf001, sql, **params)


@pytest.mark.parametrize("name", sorted(CASES))
def test_analytics_on_odd_rows(spark, odd, name):
    job, sql, params = CASES[name]
    assert_same(job(spark, odd, **params), odd, sql, **params)


OWN_CASES = {
    "word_relation_diff": (
        aj.word_relation_diff, aj.WORD_RELATION_DIFF_SQL, {"old_version": "2026-12-07", "new_version": P.VERSION}
    ),
    "vertex_attribute_changes": (
        aj.vertex_attribute_changes, aj.VERTEX_ATTRIBUTE_CHANGES_SQL, {"old_dt": P.PREVIOUS_DT, "new_dt": P.DT}
    ),
}


@pytest.mark.parametrize("name", sorted(OWN_CASES))
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_change_reports_match_sql(spark, request, name, root_name):
    root = request.getfixturevalue(root_name)
    job, sql, params = OWN_CASES[name]
    assert_same(job(spark, root), root, sql, **params)


def test_edges_are_mirrored_after_aggregation(spark):
    """Loops, links between the same ends in both directions and labelled links, against plain counting."""
    links = [
        ("a_1", "a_1", 1.0, "", True), ("a_1", "b_1", 0.5, "", True), ("b_1", "a_1", 0.5, "", True), ("a_1", "b_1", 0.0, "", False),
        ("b_2", "a_2", 2.0, "is_blc", True), ("a_2", "b_2", 2.0, "", True), ("c", "c", 0.0, "", False),
    ]
    rest = {"dir": 1, "display": "", "is_attr": "{}", "fs_attr": "{}", "ss_attr": "{}", "bs_attr": "{}"}
    frame = lambda rows: spark.createDataFrame(rows, "v1 string, v2 string, w float, type string, two_way boolean").withColumns({k: F.lit(v) for k, v in rest.items()})
    edges = lambda rows: Counter(e for a, b, w, t, both in rows for e in [(a, b, w, t), *([(b, a, w, "")] if both else [])])
    every = edges(links)

    degrees = {r.id: (r.out_edges, r.in_edges, r.out_weight) for r in A.vertex_degrees(frame(links)).collect()}
    total = lambda end, node, value: sum(n * value(e) for e, n in every.items() if e[end] == node)
    assert degrees == {v: (total(0, v, lambda e: 1), total(1, v, lambda e: 1), total(0, v, lambda e: e[2])) for v in {e[0] for e in every} | {e[1] for e in every}}

    summary = {r.family: (r.edges, r.pairs, r.zero_w) for r in A.edge_family_summary(frame(links)).collect()}
    family = lambda e: f"{e[0].split('_')[0]}_{e[1].split('_')[0]}"
    assert summary == {
        f: (sum(n for e, n in every.items() if family(e) == f), len({e[:2] for e in every if family(e) == f}), sum(n for e, n in every.items() if family(e) == f and e[2] == 0))
        for f in map(family, every)
    }

    other = edges(links[2:] + links[4:5])
    changed = {(r.v1, r.v2, r.w, r.type): (r.n_old, r.n_new) for r in A.snapshot_diff_edges(frame(links), frame(links[2:] + links[4:5])).collect()}
    assert changed == {e: (every[e], other[e]) for e in every | other if every[e] != other[e]}
