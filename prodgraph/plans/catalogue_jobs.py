"""Jobs for the catalogue's consumers: clean graph export, SKU documents, taxonomy coverage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from prodgraph.operators import catalogue as C
from prodgraph.operators import dictionaries as D
from prodgraph.operators import graph as G
from prodgraph.plans import loads
from prodgraph.plans.analytics_jobs import SKU_CONCEPT_SCORES_SQL, SKU_WORDS_RESOLVED_SQL
from prodgraph.plans.graph_jobs import GRAPH_EDGES_SQL, GRAPH_VERTICES_SQL, VERTEX_SKU_SQL
from prodgraph.plans.params import DT
from prodgraph.plans.traversal_jobs import CONCEPT_ANCESTORS_SQL
from prodgraph.sources.snapshots import read_table, scan_snapshot


def export_clean_graph(spark: SparkSession, root: str, dt: str = DT, target: str | None = None) -> DataFrame:
    """Publish one date's graph with unique vertices and no loose edges, into ``target`` or a new database."""
    db = target or f"clean_graph_{uuid.uuid4().hex[:10]}"
    return loads.export_clean_graph(spark, G.GraphSources.scan(spark, root, dt), db, dt)


def sku_documents(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """One search document per SKU from the graph's sources and the dictionaries."""
    table = lambda name: scan_snapshot(spark, root, name, dt)
    words = D.word_ids(read_table(spark, root, "feed_lines"), dt)[0]
    return C.sku_documents(table("sku_attribute"), table("sku_entity"), table("concept_weight"), D.sku_words(table("sku_word")), words)


def concept_subtree_coverage(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Distinct entities and SKUs at or below each concept of the taxonomy."""
    table = lambda name: scan_snapshot(spark, root, name, dt)
    return C.subtree_coverage(table("concept_info"), table("concept_parent").select("son", "father"), table("concept_weight"), table("sku_entity"))


# ---------------------------------------------------------------- reference SQL

EXPORT_CLEAN_GRAPH_SQL = f"""
WITH all_v AS ({GRAPH_VERTICES_SQL}), all_e AS ({GRAPH_EDGES_SQL}),
v AS (SELECT * FROM all_v QUALIFY row_number() OVER (PARTITION BY id ORDER BY display DESC, is_attr DESC, ss_attr DESC, type DESC) = 1),
e AS (SELECT v1, v2, max(w) AS w, dir, type, display, is_attr, fs_attr, ss_attr, bs_attr FROM all_e
      WHERE v1 IN (SELECT id FROM v) AND v2 IN (SELECT id FROM v) GROUP BY ALL)
SELECT 'vertex' AS record, id, NULL AS target, NULL AS w, NULL AS dir, type, display, is_attr, fs_attr, ss_attr, bs_attr FROM v
UNION ALL
SELECT 'edge', v1, v2, w, dir, type, display, is_attr, fs_attr, ss_attr, bs_attr FROM e
"""

CONCEPT_SUBTREE_COVERAGE_SQL = f"""
WITH up AS ({CONCEPT_ANCESTORS_SQL}),
c AS (SELECT concept_id FROM concept_info WHERE dt = '${{dt}}' UNION SELECT son FROM concept_parent WHERE dt = '${{dt}}'
      UNION SELECT father FROM concept_parent WHERE dt = '${{dt}}' UNION SELECT concept FROM concept_weight WHERE dt = '${{dt}}'),
sub AS (SELECT concept_id AS top, concept_id AS below FROM c UNION SELECT ancestor_id, concept_id FROM up),
own AS (SELECT DISTINCT entity, concept FROM concept_weight WHERE dt = '${{dt}}'),
e AS (SELECT DISTINCT top, entity FROM sub JOIN own ON concept = below),
s AS (SELECT top, count(DISTINCT item_sku_id) AS n FROM e JOIN sku_entity ON entity_id = e.entity WHERE dt = '${{dt}}' GROUP BY top)
SELECT concept_id, (SELECT count(*) FROM own WHERE concept = concept_id) AS own_entities,
       (SELECT count(*) FROM e WHERE top = concept_id) AS entities, coalesce((SELECT n FROM s WHERE top = concept_id), 0) AS skus
FROM c
"""

SKU_DOCUMENTS_SQL = f"""
WITH vs AS ({VERTEX_SKU_SQL}), scores AS ({SKU_CONCEPT_SCORES_SQL}), resolved AS ({SKU_WORDS_RESOLVED_SQL}),
v AS (SELECT * FROM vs QUALIFY row_number() OVER (PARTITION BY id ORDER BY display DESC, is_attr DESC, ss_attr DESC) = 1),
top AS (SELECT item_sku_id, concept, row_number() OVER (PARTITION BY item_sku_id ORDER BY weight DESC, concept) AS k FROM scores),
e AS (SELECT item_sku_id, list(DISTINCT entity_id ORDER BY entity_id) AS entities FROM sku_entity WHERE dt = '${{dt}}' GROUP BY 1),
c AS (SELECT item_sku_id, list(concept ORDER BY k) AS concepts FROM top WHERE k <= 5 GROUP BY 1),
w AS (SELECT sku_id, list(DISTINCT word ORDER BY word) AS words FROM resolved WHERE word IS NOT NULL GROUP BY 1),
d AS (SELECT *, CAST(substr(id, 5) AS BIGINT) AS item_sku_id,
             concat_ws(',', nullif(is_attr[2:-2], ''), nullif(ss_attr[2:-2], '')) AS inside FROM v)
SELECT item_sku_id, display AS name, CASE WHEN inside = '' THEN 'NULL' ELSE '{{' || inside || '}}' END AS properties,
       coalesce(entities, []) AS entities, coalesce(concepts, []) AS concepts, coalesce(words, []) AS words
FROM d LEFT JOIN e USING (item_sku_id) LEFT JOIN c USING (item_sku_id) LEFT JOIN w ON sku_id = CAST(item_sku_id AS VARCHAR)
"""
