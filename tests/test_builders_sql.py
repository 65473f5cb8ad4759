"""Graph and dictionary builders agree with their DuckDB SQL on the sf0.01 sample."""

from __future__ import annotations

import pytest

from prodgraph.plans import dictionary_jobs as dj
from prodgraph.plans import graph_jobs as gj
from prodgraph.plans import params as P
from tests.compare import assert_same

GRAPH_CASES = {
    "vertex_sku": (gj.vertex_sku, gj.VERTEX_SKU_SQL),
    "vertex_entity": (gj.vertex_entity, gj.VERTEX_ENTITY_SQL),
    "vertex_concept": (gj.vertex_concept, gj.VERTEX_CONCEPT_SQL),
    "graph_vertices": (gj.graph_vertices, gj.GRAPH_VERTICES_SQL),
    "sku_concepts": (gj.sku_concepts, gj.SKU_CONCEPTS_SQL),
    "sku_pos_tags": (gj.sku_pos_tags, gj.SKU_POS_TAGS_SQL),
    "sku_segments": (gj.sku_segments, gj.SKU_SEGMENTS_SQL),
    "edge_concept_concept": (gj.edge_concept_concept, gj.EDGE_CONCEPT_CONCEPT_SQL),
    "edge_entity_concept": (gj.edge_entity_concept, gj.EDGE_ENTITY_CONCEPT_SQL),
    "edge_concept_entity": (gj.edge_concept_entity, gj.EDGE_CONCEPT_ENTITY_SQL),
    "edge_entity_concept_scored": (gj.edge_entity_concept_scored, gj.EDGE_ENTITY_CONCEPT_SCORED_SQL),
    "edge_concept_entity_scored": (gj.edge_concept_entity_scored, gj.EDGE_CONCEPT_ENTITY_SCORED_SQL),
    "edge_sku_entity": (gj.edge_sku_entity, gj.EDGE_SKU_ENTITY_SQL),
    "edge_entity_sku": (gj.edge_entity_sku, gj.EDGE_ENTITY_SKU_SQL),
    "graph_edges": (gj.graph_edges, gj.GRAPH_EDGES_SQL),
    "entity_sku_rejects": (gj.entity_sku_rejects, gj.ENTITY_SKU_REJECTS_SQL),
    "sku_words": (dj.sku_words, dj.SKU_WORDS_SQL),
}

FEED_CASES = {
    "word_ids": (dj.word_ids, dj.WORD_IDS_SQL, {"date": P.DT}),
    "similar_words": (dj.similar_words, dj.SIMILAR_WORDS_SQL, {"date": P.WEEK}),
    "lower_words": (dj.lower_words, dj.LOWER_WORDS_SQL, {"version": P.VERSION}),
    "upper_words": (dj.upper_words, dj.UPPER_WORDS_SQL, {"version": P.VERSION}),
    "word_relations": (dj.word_relations, dj.WORD_RELATIONS_SQL, {"version": P.VERSION}),
    "feed_rejects": (
        dj.feed_rejects,
        dj.FEED_REJECTS_SQL,
        {"word_date": P.DT, "similar_date": P.WEEK, "relation_version": P.VERSION},
    ),
}


@pytest.mark.parametrize("name", sorted(GRAPH_CASES))
@pytest.mark.parametrize("dt", [P.DT, P.PREVIOUS_DT])
def test_graph_builder_matches_sql(spark, sf001, name, dt):
    job, sql = GRAPH_CASES[name]
    assert_same(job(spark, sf001, dt=dt), sf001, sql, dt=dt)


@pytest.mark.parametrize("name", sorted(FEED_CASES))
def test_feed_parser_matches_sql(spark, sf001, name):
    job, sql, params = FEED_CASES[name]
    assert_same(job(spark, sf001, **params), sf001, sql, **params)


@pytest.mark.parametrize("name", ["graph_vertices", "graph_edges", "entity_sku_rejects"])
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = GRAPH_CASES[name]
    assert_same(job(spark, odd, dt=P.DT), odd, sql, dt=P.DT)


@pytest.mark.parametrize("name", ["word_ids", "lower_words", "upper_words", "feed_rejects"])
def test_odd_feed_lines_match_sql(spark, odd, name):
    job, sql, params = FEED_CASES[name]
    assert_same(job(spark, odd, **params), odd, sql, **params)
