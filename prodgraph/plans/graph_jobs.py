"""Graph jobs: one date's vertices, edges and SKU attribute tables from a warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodgraph.operators import graph
from prodgraph.plans.params import DT
from prodgraph.sources.snapshots import scan_snapshot


def vertex_sku(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU vertices of one date."""
    return graph.vertex_sku(scan_snapshot(spark, root, "sku_attribute", dt))


def vertex_entity(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Entity vertices of one date (representative rows only)."""
    return graph.vertex_entity(scan_snapshot(spark, root, "sku_entity", dt))


def vertex_concept(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Concept vertices of one date."""
    return graph.vertex_concept(scan_snapshot(spark, root, "concept_info", dt))


def graph_vertices(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """All vertices of one date."""
    return graph.graph_vertices(graph.GraphSources.scan(spark, root, dt))


def sku_concepts(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU concept attribute table of one date."""
    return graph.sku_concepts(scan_snapshot(spark, root, "sku_concept", dt))


def sku_pos_tags(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU part-of-speech attribute table of one date."""
    return graph.sku_pos_tags(scan_snapshot(spark, root, "sku_pos_tag", dt))


def sku_segments(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU segment attribute table of one date."""
    return graph.sku_segments(scan_snapshot(spark, root, "sku_segment", dt))


def edge_concept_concept(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Child-to-parent concept edges of one date."""
    return graph.edge_concept_concept(scan_snapshot(spark, root, "concept_parent", dt))


def edge_entity_concept(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Weighted entity-to-concept edges of one date."""
    return graph.edge_entity_concept(scan_snapshot(spark, root, "concept_weight", dt))


def edge_concept_entity(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Weighted concept-to-entity edges of one date."""
    return graph.edge_concept_entity(scan_snapshot(spark, root, "concept_weight", dt))


def edge_entity_concept_scored(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Scored, labelled entity-to-concept edges of one date."""
    return graph.edge_entity_concept_scored(scan_snapshot(spark, root, "concept_score", dt))


def edge_concept_entity_scored(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Scored concept-to-entity edges of one date, unlabelled."""
    return graph.edge_concept_entity_scored(scan_snapshot(spark, root, "concept_score", dt))


def edge_sku_entity(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU-to-entity edges of one date."""
    return graph.edge_sku_entity(scan_snapshot(spark, root, "sku_entity", dt))


def edge_entity_sku(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Entity-to-SKU edges of one date."""
    return graph.edge_entity_sku(scan_snapshot(spark, root, "sku_entity", dt))


def graph_edges(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """All edges of one date."""
    return graph.graph_edges(graph.GraphSources.scan(spark, root, dt))


def entity_sku_rejects(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU-entity rows of one date that entity-vertex building drops, with the reason."""
    return graph.entity_sku_rejects(scan_snapshot(spark, root, "sku_entity", dt))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL that states what each job returns, over the source tables registered
# as views under their own names.  ``${dt}`` is the job's date parameter.

_SKU_IS_ATTR = """'{' || concat_ws(',',
      '"brand_code":' || brand_code, '"shop_id":' || shop_id,
      '"cid1":' || item_first_cate_cd, '"cid2":' || item_second_cate_cd,
      '"cid3":' || item_third_cate_cd, '"main_sku_id":' || main_sku_id) || '}'"""

_SKU_SS_ATTR = """'{' || concat_ws(',',
      '"category":' || to_json(category)::VARCHAR, '"item_type":' || to_json(item_type)::VARCHAR,
      '"colour":' || to_json(colour)::VARCHAR, '"size":' || to_json(size)::VARCHAR,
      '"product_words_list":' || to_json(product_words_list)::VARCHAR,
      '"best_product":' || to_json(best_product)::VARCHAR, '"shop_name":' || to_json(shop_name)::VARCHAR,
      '"brandname_full":' || to_json(brandname_full)::VARCHAR,
      '"brandname_cn":' || to_json(brandname_cn)::VARCHAR, '"brandname_en":' || to_json(brandname_en)::VARCHAR,
      '"cid1_name":' || to_json(item_first_cate_name)::VARCHAR,
      '"cid2_name":' || to_json(item_second_cate_name)::VARCHAR,
      '"cid3_name":' || to_json(item_third_cate_name)::VARCHAR,
      '"itemtype_title":' || to_json(itemtype_title)::VARCHAR) || '}'"""

VERTEX_SKU_SQL = f"""
SELECT 'sku_' || CAST(item_sku_id AS VARCHAR) AS id, 'sku' AS type, coalesce(sku_name, '') AS display,
       {_SKU_IS_ATTR} AS is_attr, '{{}}' AS fs_attr,
       {_SKU_SS_ATTR} AS ss_attr, '{{}}' AS bs_attr
FROM sku_attribute WHERE dt = '${{dt}}'
"""

_REPRESENTATIVE = """(regexp_full_match(coalesce(split_part(entity_id, '_', 2), ''), '[+-]?[0-9]+')
       AND array_length(string_split(entity_id, '_')) >= 2
       AND try_cast(split_part(entity_id, '_', 2) AS BIGINT) = item_sku_id)"""

VERTEX_ENTITY_SQL = f"""
SELECT entity_id AS id, 'entity' AS type, coalesce(entity, '') AS display,
       '{{}}' AS is_attr, '{{}}' AS fs_attr, '{{}}' AS ss_attr, '{{}}' AS bs_attr
FROM sku_entity WHERE dt = '${{dt}}' AND {_REPRESENTATIVE}
"""

ENTITY_SKU_REJECTS_SQL = f"""
SELECT item_sku_id, entity_id,
       CASE WHEN array_length(string_split(entity_id, '_')) >= 2
                 AND regexp_full_match(split_part(entity_id, '_', 2), '[+-]?[0-9]+')
                 AND try_cast(split_part(entity_id, '_', 2) AS BIGINT) IS NOT NULL
            THEN 'other_sku' ELSE 'no_number' END AS reason
FROM sku_entity WHERE dt = '${{dt}}' AND NOT coalesce({_REPRESENTATIVE}, false)
"""

VERTEX_CONCEPT_SQL = """
SELECT 'concept_' || CAST(concept_id AS VARCHAR) AS id, 'concept' AS type, coalesce(concept_name, '') AS display,
       '{' || coalesce('"concept_level":' || concept_level, '') || '}' AS is_attr, '{}' AS fs_attr,
       '{' || coalesce('"concept_attribute":' || to_json(concept_attribute)::VARCHAR, '') || '}' AS ss_attr,
       '{}' AS bs_attr
FROM concept_info WHERE dt = '${dt}'
"""

GRAPH_VERTICES_SQL = f"""
{VERTEX_SKU_SQL} UNION ALL {VERTEX_ENTITY_SQL} UNION ALL {VERTEX_CONCEPT_SQL}
"""

SKU_CONCEPTS_SQL = """
SELECT item_sku_id AS id, coalesce(sku_name, '') AS sku_name, coalesce(concept_from_title, '') AS concept_from_title,
       coalesce(concept_from_attribute, '') AS concept_from_attribute,
       coalesce(main_product_name, '') AS main_product_name
FROM sku_concept WHERE dt = '${dt}'
"""

SKU_POS_TAGS_SQL = """
SELECT skuid AS id, coalesce(skuname, '') AS sku_name, coalesce(pos_tag, '') AS pos_tag
FROM sku_pos_tag WHERE dt = '${dt}'
"""

SKU_SEGMENTS_SQL = """
SELECT sku_id AS id, coalesce(sku_name, '') AS sku_name, coalesce(sku_segment, '') AS sku_segment
FROM sku_segment WHERE dt = '${dt}'
"""


def _edge_sql(v1: str, v2: str, w: str, dir_: int, type_: str, ss_attr: str, table: str) -> str:
    return f"""
SELECT {v1} AS v1, {v2} AS v2, CAST({w} AS FLOAT) AS w, CAST({dir_} AS TINYINT) AS dir,
       '{type_}' AS type, '' AS display, '{{}}' AS is_attr, '{{}}' AS fs_attr, {ss_attr} AS ss_attr,
       '{{}}' AS bs_attr
FROM {table} WHERE dt = '${{dt}}'
"""


_WEIGHT = "CASE WHEN weight IS NULL OR isnan(weight) THEN 0 ELSE weight END"
_SCORE = "CASE WHEN score IS NULL OR isnan(score) THEN 0 ELSE score END"
_ALGORITHM_BAG = "'{' || coalesce('\"algorithm\":' || algorithm, '') || '}'"
_CONCEPT = "'concept_' || CAST(concept AS VARCHAR)"
_CONCEPT_ID = "'concept_' || CAST(concept_id AS VARCHAR)"
_SKU = "'sku_' || CAST(item_sku_id AS VARCHAR)"

EDGE_CONCEPT_CONCEPT_SQL = _edge_sql(
    "'concept_' || CAST(son AS VARCHAR)", "'concept_' || CAST(father AS VARCHAR)", "0", 1, "", "'{}'",
    "concept_parent",
)
EDGE_ENTITY_CONCEPT_SQL = _edge_sql("entity", _CONCEPT, _WEIGHT, 1, "", "'{}'", "concept_weight")
EDGE_CONCEPT_ENTITY_SQL = _edge_sql(_CONCEPT, "entity", _WEIGHT, 1, "", "'{}'", "concept_weight")
EDGE_ENTITY_CONCEPT_SCORED_SQL = _edge_sql(
    "entity_id", _CONCEPT_ID, _SCORE, 1, "is_blc", _ALGORITHM_BAG, "concept_score"
)
EDGE_CONCEPT_ENTITY_SCORED_SQL = _edge_sql(
    _CONCEPT_ID, "entity_id", _SCORE, 1, "", _ALGORITHM_BAG, "concept_score"
)
EDGE_SKU_ENTITY_SQL = _edge_sql(_SKU, "entity_id", "0", 0, "", "'{}'", "sku_entity")
EDGE_ENTITY_SKU_SQL = _edge_sql("entity_id", _SKU, "0", 0, "", "'{}'", "sku_entity")

GRAPH_EDGES_SQL = " UNION ALL ".join(
    [
        EDGE_CONCEPT_CONCEPT_SQL,
        EDGE_ENTITY_CONCEPT_SQL,
        EDGE_CONCEPT_ENTITY_SQL,
        EDGE_ENTITY_CONCEPT_SCORED_SQL,
        EDGE_CONCEPT_ENTITY_SCORED_SQL,
        EDGE_SKU_ENTITY_SQL,
        EDGE_ENTITY_SKU_SQL,
    ]
)
