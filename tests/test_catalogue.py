"""Clean graph, SKU documents and taxonomy coverage against their SQL and on small hand-made rows."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from prodgraph.operators import catalogue as C
from prodgraph.plans import catalogue_jobs as cj
from prodgraph.plans import params as P
from tests.compare import assert_same

CASES = {
    "export_clean_graph": (cj.export_clean_graph, cj.EXPORT_CLEAN_GRAPH_SQL),
    "sku_documents": (cj.sku_documents, cj.SKU_DOCUMENTS_SQL),
    "concept_subtree_coverage": (cj.concept_subtree_coverage, cj.CONCEPT_SUBTREE_COVERAGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_match_sql(spark, request, name, folder):
    root, (job, sql) = request.getfixturevalue(folder), CASES[name]
    assert_same(job(spark, root), root, sql, dt=P.DT)


def test_published_edges_have_their_vertices(spark, odd):
    db = f"clean_{uuid.uuid4().hex[:8]}"
    first, again = (cj.export_clean_graph(spark, odd, target=db).count() for _ in range(2))
    ids = spark.table(f"{db}.clean_vertices").select("id")
    assert first == again and ids.count() == ids.distinct().count()
    known = {r.id for r in ids.collect()}
    assert all(r.v1 in known and r.v2 in known for r in spark.table(f"{db}.clean_edges").select("v1", "v2").collect())
    rejects = spark.table(f"{db}.clean_edge_rejects").select("v1", "v2", "missing").collect()
    named = {(True, True): "both", (True, False): "v1", (False, True): "v2"}
    assert rejects and all(r.missing == named[r.v1 not in known, r.v2 not in known] for r in rejects)


def test_documents_ignore_repeats_and_order(spark, odd):
    table = lambda name: cj.scan_snapshot(spark, odd, name, P.DT)
    words = cj.D.word_ids(cj.read_table(spark, odd, "feed_lines"), P.DT)[0]
    sources = [table("sku_attribute"), table("sku_entity"), table("concept_weight"), cj.D.sku_words(table("sku_word")), words]
    rows = lambda frames: sorted(map(str, C.sku_documents(*frames).collect()))
    once = rows(sources)
    assert rows([s.unionByName(s).orderBy(F.rand(3)) for s in sources]) == once
    assert all(p == "NULL" or json.loads(p) for p in (r.properties for r in C.sku_documents(*sources).collect()))


def test_documents_take_few_concepts_of_an_entity(spark, odd, monkeypatch):
    table = lambda name: cj.scan_snapshot(spark, odd, name, P.DT)
    handed, scores = [], C.sku_concept_scores
    monkeypatch.setattr(C, "sku_concept_scores", lambda links, weights: handed.append(weights) or scores(links, weights))
    C.sku_documents(table("sku_attribute"), table("sku_entity"), table("concept_weight"), cj.D.sku_words(table("sku_word")), cj.D.word_ids(cj.read_table(spark, odd, "feed_lines"), P.DT)[0])
    assert handed[0].groupBy("entity").count().agg(F.max("count")).first()[0] == 5


def test_coverage_with_cycles_and_shared_children(spark):
    links = spark.createDataFrame([(3, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 7), (4, 3)], "son long, father long")
    weights = spark.createDataFrame([("a", 4), ("a", 3), ("b", 4), ("c", 5), ("a", 6), ("a", 6)], "entity string, concept long")
    skus = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, "unknown"), (1, "a")], "item_sku_id long, entity_id string")
    concepts = spark.createDataFrame([(1,), (9,)], "concept_id long")
    found = {r.concept_id: tuple(r)[1:] for r in C.subtree_coverage(concepts, links, weights, skus).collect()}
    both = (2, 2)
    assert found == {1: (0, *both), 2: (0, *both), 3: (1, *both), 4: (2, *both), 5: (1, *both), 6: (1, *both), 7: (0, 0, 0), 9: (0, 0, 0)}
