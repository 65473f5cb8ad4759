"""Analytics jobs over one date's graph and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodgraph.operators import analytics as A
from prodgraph.operators import cooccurrence as C
from prodgraph.operators import dictionaries as D
from prodgraph.operators import graph as G
from prodgraph.operators import monitoring as M
from prodgraph.plans.dictionary_jobs import RELATION_LINES_SQL, SIMILAR_WORDS_SQL, WORD_IDS_SQL
from prodgraph.plans.graph_jobs import GRAPH_EDGES_SQL, GRAPH_VERTICES_SQL
from prodgraph.plans.params import AS_OF, DT, PREVIOUS_DT, VERSION, WATERMARK, WEEK
from prodgraph.sources.snapshots import read_table, scan_snapshot

DATED_SOURCES = (
    "sku_attribute",
    "sku_entity",
    "concept_info",
    "concept_parent",
    "concept_weight",
    "concept_score",
    "sku_concept",
    "sku_pos_tag",
    "sku_segment",
    "sku_word",
)


def _links(spark: SparkSession, root: str, dt: str) -> DataFrame:
    return G.graph_links(G.GraphSources.scan(spark, root, dt))


def _vertices(spark: SparkSession, root: str, dt: str) -> DataFrame:
    return G.graph_vertices(G.GraphSources.scan(spark, root, dt))


def _word_ids(spark: SparkSession, root: str, dt: str) -> DataFrame:
    return D.word_ids(read_table(spark, root, "feed_lines"), dt)[0]


def _sku_words(spark: SparkSession, root: str, dt: str) -> DataFrame:
    return D.sku_words(scan_snapshot(spark, root, "sku_word", dt))


def vertex_degrees(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Out- and in-degree and outgoing weight per vertex id."""
    return A.vertex_degrees(_links(spark, root, dt))


def edge_family_summary(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Edge counts, distinct pairs and weight statistics per endpoint family."""
    return A.edge_family_summary(_links(spark, root, dt))


def top_concepts_per_entity(spark: SparkSession, root: str, dt: str = DT, k: int = 5) -> DataFrame:
    """Each entity's highest-weighted concepts."""
    return A.top_concepts_per_entity(scan_snapshot(spark, root, "concept_weight", dt), k)


def top_entities_per_concept(spark: SparkSession, root: str, dt: str = DT, k: int = 10) -> DataFrame:
    """Each concept's highest-scored entities."""
    return A.top_entities_per_concept(scan_snapshot(spark, root, "concept_score", dt), k)


def sku_concept_scores(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Concept weights carried to SKUs through their entities."""
    return A.sku_concept_scores(
        scan_snapshot(spark, root, "sku_entity", dt), scan_snapshot(spark, root, "concept_weight", dt)
    )


def concept_cooccurrence(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Concept pairs sharing at least two entities, with Jaccard similarity."""
    return C.concept_cooccurrence(scan_snapshot(spark, root, "concept_weight", dt), min_shared=2)


def concept_similarity(spark: SparkSession, root: str, dt: str = DT, threshold: float = 0.5) -> DataFrame:
    """Concept pairs with highly overlapping entity sets."""
    return C.similar_concepts(scan_snapshot(spark, root, "concept_weight", dt), threshold)


def sku_words_resolved(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU word-id lists resolved into words, position by position."""
    return A.sku_words_resolved(_sku_words(spark, root, dt), _word_ids(spark, root, dt))


def category_rollup(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Distinct SKUs and brands per category level with subtotals."""
    return A.category_rollup(scan_snapshot(spark, root, "sku_attribute", dt))


def snapshot_diff_vertices(
    spark: SparkSession, root: str, old_dt: str = PREVIOUS_DT, new_dt: str = DT
) -> DataFrame:
    """Vertex ids added, removed or changed between two dates."""
    return A.snapshot_diff_vertices(_vertices(spark, root, old_dt), _vertices(spark, root, new_dt))


def snapshot_diff_edges(
    spark: SparkSession, root: str, old_dt: str = PREVIOUS_DT, new_dt: str = DT
) -> DataFrame:
    """Edge rows whose multiplicity changed between two dates."""
    return A.snapshot_diff_edges(_links(spark, root, old_dt), _links(spark, root, new_dt))


def edge_weight_drift(
    spark: SparkSession, root: str, old_dt: str = PREVIOUS_DT, new_dt: str = DT, threshold: float = 0.1
) -> DataFrame:
    """Entity-concept pairs whose weight moved by more than the threshold between two dates."""
    old, new = (scan_snapshot(spark, root, "concept_weight", dt) for dt in (old_dt, new_dt))
    return A.weight_drift(old, new, threshold)


def dedup_source_rows(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Distinct rows of one date's SKU attribute snapshot with their copy counts."""
    return A.dedup_rows(scan_snapshot(spark, root, "sku_attribute", dt))


def latest_sku_attributes(spark: SparkSession, root: str, as_of: str = DT) -> DataFrame:
    """Each SKU's rows from its latest snapshot on or before ``as_of``."""
    return A.latest_rows(read_table(spark, root, "sku_attribute"), "item_sku_id", as_of)


def sku_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity-dated history of each SKU's name and shop."""
    return M.attribute_history(read_table(spark, root, "sku_attribute"), "item_sku_id", ["sku_name", "shop_name"])


def dangling_edges(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Edges of one date with an endpoint that is no vertex of that date."""
    sources = G.GraphSources.scan(spark, root, dt)
    return A.dangling_edges(G.graph_links(sources), G.graph_vertices(sources))


def duplicate_vertex_ids(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Vertex ids occurring more than once on one date."""
    return A.duplicate_vertex_ids(_vertices(spark, root, dt))


def word_id_conflicts(spark: SparkSession, root: str, date: str = DT) -> DataFrame:
    """Words with several ids and ids with several words."""
    return A.word_id_conflicts(_word_ids(spark, root, date))


def sku_word_unknown_ids(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU word ids missing from the same date's dictionary."""
    return A.sku_word_unknown_ids(_sku_words(spark, root, dt), _word_ids(spark, root, dt))


def _dated_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in DATED_SOURCES}


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows per source table and date."""
    return M.snapshot_row_counts(_dated_tables(spark, root))


def source_freshness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Newest snapshot date and lag of each source table."""
    return M.source_freshness(
        {name: df.select("dt") for name, df in _dated_tables(spark, root).items()}, as_of
    )


def similar_word_pairs(spark: SparkSession, root: str, date: str = WEEK) -> DataFrame:
    """One week's similar-word pairs, flagged when listed both ways."""
    similar = D.similar_words(read_table(spark, root, "feed_lines"), date)[0]
    return A.similar_word_pairs(D.similar_pairs(similar))


def incremental_feed_files(spark: SparkSession, root: str, watermark=WATERMARK) -> DataFrame:
    """Feed files modified after the watermark, with their line counts."""
    return A.incremental_feed_files(read_table(spark, root, "feed_lines"), watermark)


def approx_distinct_entities_per_concept(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Estimated distinct entities per concept."""
    return A.approx_distinct_per_group(
        scan_snapshot(spark, root, "concept_weight", dt), "concept", "entity", "entities"
    )


def approx_weight_quantiles(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Approximate weight percentiles per endpoint family."""
    return A.approx_weight_quantiles(_links(spark, root, dt))


def heavy_hitter_narrower_words(spark: SparkSession, root: str, version: str = VERSION) -> DataFrame:
    """Narrower words making up at least one percent of all listed items."""
    good, _ = D.relation_good_lines(read_table(spark, root, "feed_lines"), version)
    items = D.relation_pairs(good).select(F.col("item").alias("word"))
    return A.heavy_hitters(items, "word", 0.01)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the source tables registered as views under their own names.


_FAMILY = "split_part(v1, '_', 1) || '_' || split_part(v2, '_', 1)"


def _on(sql: str, param: str) -> str:
    return sql.replace("${dt}", "${" + param + "}")


VERTEX_DEGREES_SQL = f"""
WITH e AS ({GRAPH_EDGES_SQL}),
ends AS (SELECT v1 AS id, 1 AS o, 0 AS i, CAST(w AS DOUBLE) AS ow FROM e
         UNION ALL SELECT v2, 0, 1, CAST(0 AS DOUBLE) FROM e)
SELECT id, CAST(sum(o) AS BIGINT) AS out_edges, CAST(sum(i) AS BIGINT) AS in_edges, sum(ow) AS out_weight
FROM ends GROUP BY id
"""

EDGE_FAMILY_SUMMARY_SQL = f"""
WITH e AS ({GRAPH_EDGES_SQL})
SELECT {_FAMILY} AS family, count(*) AS edges, count(DISTINCT (v1, v2)) AS pairs,
       count(*) FILTER (WHERE w = 0) AS zero_w, CAST(min(w) AS DOUBLE) AS min_w,
       CAST(max(w) AS DOUBLE) AS max_w, avg(CAST(w AS DOUBLE)) AS avg_w
FROM e GROUP BY 1
"""

TOP_CONCEPTS_PER_ENTITY_SQL = """
WITH p AS (SELECT entity, concept, max(weight) AS weight FROM concept_weight
           WHERE dt = '${dt}' AND weight IS NOT NULL AND NOT isnan(weight) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY weight DESC, concept ASC) AS rk FROM p)
SELECT entity, CAST(rk AS INT) AS rank, concept, weight FROM r WHERE rk <= 5
"""

TOP_ENTITIES_PER_CONCEPT_SQL = """
WITH p AS (SELECT concept_id, entity_id, max(score) AS score FROM concept_score
           WHERE dt = '${dt}' AND score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY concept_id ORDER BY score DESC, entity_id ASC) AS rk FROM p)
SELECT concept_id, CAST(rk AS INT) AS rank, entity_id, score FROM r WHERE rk <= 10
"""

SKU_CONCEPT_SCORES_SQL = """
WITH l AS (SELECT DISTINCT item_sku_id, entity_id FROM sku_entity WHERE dt = '${dt}'),
p AS (SELECT entity, concept, max(weight) AS weight FROM concept_weight
      WHERE dt = '${dt}' AND weight IS NOT NULL AND NOT isnan(weight) GROUP BY 1, 2)
SELECT item_sku_id, concept, max(weight) AS weight, count(*) AS entities
FROM l JOIN p ON l.entity_id = p.entity GROUP BY 1, 2
"""

_PAIR_COUNTS = """
l AS (SELECT DISTINCT entity, concept FROM concept_weight WHERE dt = '${dt}'),
s AS (SELECT concept, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.concept AS ca, b.concept AS cb, count(*) AS shared
      FROM l a JOIN l b ON a.entity = b.entity AND a.concept < b.concept GROUP BY 1, 2),
j AS (SELECT ca AS concept_a, cb AS concept_b, shared,
             shared / (sa.n + sb.n - shared) AS jaccard
      FROM p JOIN s sa ON sa.concept = ca JOIN s sb ON sb.concept = cb)
"""

CONCEPT_COOCCURRENCE_SQL = f"""
WITH {_PAIR_COUNTS}
SELECT concept_a, concept_b, shared, jaccard FROM j WHERE shared >= 2
"""

CONCEPT_SIMILARITY_SQL = f"""
WITH {_PAIR_COUNTS}
SELECT concept_a, concept_b, jaccard FROM j WHERE jaccard >= 0.5
"""

SKU_WORDS_RESOLVED_SQL = f"""
WITH s AS (SELECT DISTINCT sku_id, coalesce(product_id, '') AS ids FROM sku_word WHERE dt = '${{dt}}'),
t0 AS (SELECT sku_id, string_split(ids, ',') AS l FROM s),
t1 AS (SELECT sku_id, l, unnest(generate_series(1, len(l))) AS i FROM t0),
t AS (SELECT sku_id, CAST(i - 1 AS INT) AS pos,
             CASE WHEN regexp_full_match(l[i], '[0-9]+') THEN try_cast(l[i] AS BIGINT) END AS word_id
      FROM t1 WHERE l[i] <> ''),
w AS (SELECT DISTINCT id, product_word FROM ({_on(WORD_IDS_SQL, "dt").replace("${date}", "${dt}")}))
SELECT sku_id, pos, word_id, w.product_word AS word FROM t LEFT JOIN w ON w.id = t.word_id
"""

CATEGORY_ROLLUP_SQL = """
SELECT CAST(3 - (grouping(cid1) + grouping(cid2) + grouping(cid3)) AS INT) AS level, cid1, cid2, cid3,
       count(DISTINCT item_sku_id) AS skus, count(DISTINCT brand_code) AS brands
FROM (SELECT item_first_cate_cd AS cid1, item_second_cate_cd AS cid2, item_third_cate_cd AS cid3,
             item_sku_id, brand_code FROM sku_attribute WHERE dt = '${dt}')
GROUP BY ROLLUP (cid1, cid2, cid3)
"""

SNAPSHOT_DIFF_VERTICES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM ({_on(GRAPH_VERTICES_SQL, "old_dt")})),
n AS (SELECT DISTINCT * FROM ({_on(GRAPH_VERTICES_SQL, "new_dt")})),
d AS (SELECT id FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
      UNION SELECT id FROM (SELECT * FROM n EXCEPT SELECT * FROM o))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM o) THEN 'added'
                WHEN id NOT IN (SELECT id FROM n) THEN 'removed' ELSE 'changed' END AS status
FROM d
"""

SNAPSHOT_DIFF_EDGES_SQL = f"""
WITH t AS (SELECT *, 1 AS o_, 0 AS n_ FROM ({_on(GRAPH_EDGES_SQL, "old_dt")})
           UNION ALL SELECT *, 0, 1 FROM ({_on(GRAPH_EDGES_SQL, "new_dt")}))
SELECT v1, v2, w, dir, type, display, is_attr, fs_attr, ss_attr, bs_attr,
       CAST(sum(o_) AS BIGINT) AS n_old, CAST(sum(n_) AS BIGINT) AS n_new
FROM t GROUP BY v1, v2, w, dir, type, display, is_attr, fs_attr, ss_attr, bs_attr HAVING sum(o_) <> sum(n_)
"""

EDGE_WEIGHT_DRIFT_SQL = """
WITH w AS (SELECT entity, concept, dt, max(weight) AS weight FROM concept_weight WHERE isfinite(weight) GROUP BY ALL)
SELECT entity, concept, o.weight AS old_weight, n.weight AS new_weight
FROM w o JOIN w n USING (entity, concept)
WHERE o.dt = '${old_dt}' AND n.dt = '${new_dt}' AND abs(o.weight - n.weight) > 0.1
"""

DEDUP_SOURCE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM sku_attribute WHERE dt = '${dt}' GROUP BY ALL
"""

LATEST_SKU_ATTRIBUTES_SQL = """
WITH e AS (SELECT * FROM sku_attribute WHERE dt <= '${as_of}'),
m AS (SELECT item_sku_id, max(dt) AS md FROM e GROUP BY 1)
SELECT DISTINCT e.* FROM e JOIN m ON e.item_sku_id = m.item_sku_id AND e.dt = m.md
"""

SKU_ATTRIBUTE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT item_sku_id, dt, sku_name, shop_name FROM sku_attribute),
st AS (SELECT item_sku_id, dt, list_sort(list({'n': sku_name, 's': shop_name})) AS state FROM s GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN lag(state) OVER (PARTITION BY item_sku_id ORDER BY dt) IS NOT DISTINCT FROM state
                     THEN 0 ELSE 1 END AS nw FROM st),
g AS (SELECT *, sum(nw) OVER (PARTITION BY item_sku_id ORDER BY dt ROWS UNBOUNDED PRECEDING) AS run FROM r),
v AS (SELECT item_sku_id, run, min(dt) AS vf, first(state) AS state FROM g GROUP BY 1, 2),
v2 AS (SELECT *, lead(vf) OVER (PARTITION BY item_sku_id ORDER BY run) AS vt FROM v),
u AS (SELECT item_sku_id, unnest(state) AS x, vf, vt FROM v2)
SELECT item_sku_id, x.n AS sku_name, x.s AS shop_name, CAST(vf AS DATE) AS valid_from,
       CAST(vt AS DATE) AS valid_to, vt IS NULL AS is_current
FROM u
"""

DANGLING_EDGES_SQL = f"""
WITH e AS ({GRAPH_EDGES_SQL}),
v AS (SELECT DISTINCT id FROM ({GRAPH_VERTICES_SQL})),
p AS (SELECT v1, v2, count(*) AS edges FROM e GROUP BY 1, 2),
f AS (SELECT *, v1 IN (SELECT id FROM v) AS k1, v2 IN (SELECT id FROM v) AS k2 FROM p)
SELECT v1, v2, {_FAMILY} AS family,
       CASE WHEN NOT k1 AND NOT k2 THEN 'both' WHEN NOT k1 THEN 'v1' ELSE 'v2' END AS missing, edges
FROM f WHERE NOT k1 OR NOT k2
"""

DUPLICATE_VERTEX_IDS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL})
SELECT id, count(*) AS rows, count(DISTINCT (id, type, display, is_attr, fs_attr, ss_attr, bs_attr)) AS variants
FROM v GROUP BY id HAVING count(*) > 1
"""

WORD_ID_CONFLICTS_SQL = f"""
WITH w AS (SELECT DISTINCT id, product_word FROM ({WORD_IDS_SQL}))
SELECT 'word' AS kind, product_word AS value, count(*) AS n FROM w GROUP BY product_word HAVING count(*) > 1
UNION ALL
SELECT 'id', CAST(id AS VARCHAR), count(*) FROM w GROUP BY id HAVING count(*) > 1
"""

SKU_WORD_UNKNOWN_IDS_SQL = f"""
WITH s AS (SELECT sku_id, unnest(string_split(coalesce(product_id, ''), ',')) AS token
           FROM sku_word WHERE dt = '${{dt}}'),
ids AS (SELECT DISTINCT id FROM ({WORD_IDS_SQL.replace("${date}", "${dt}")}))
SELECT sku_id, token, count(*) AS n FROM s
WHERE token <> '' AND NOT coalesce(regexp_full_match(token, '[0-9]+')
                                   AND try_cast(token AS BIGINT) IN (SELECT id FROM ids), false)
GROUP BY 1, 2
"""

SNAPSHOT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", dt, CAST(sum(c_) AS BIGINT) AS rows, count(*) AS distinct_rows
        FROM (SELECT *, count(*) AS c_ FROM {t} GROUP BY ALL) GROUP BY dt"""
    for t in DATED_SOURCES
)

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", CAST(max(dt) AS DATE) AS latest_dt,
               CAST(date_diff('day', CAST(max(dt) AS DATE), DATE '${{as_of}}') AS INT) AS lag_days,
               date_diff('day', CAST(max(dt) AS DATE), DATE '${{as_of}}') > 2 AS stale FROM {t}"""
    for t in DATED_SOURCES
)

SIMILAR_WORD_PAIRS_SQL = f"""
WITH s AS ({SIMILAR_WORDS_SQL}),
i0 AS (SELECT word, unnest(string_split(similar_words, ',')) AS item FROM s),
i AS (SELECT word, split_part(item, ':', 1) AS "similar" FROM i0),
p AS (SELECT DISTINCT word, "similar" FROM i WHERE "similar" <> '' AND word <> "similar")
SELECT word, "similar", EXISTS (SELECT 1 FROM p q WHERE q.word = p."similar" AND q."similar" = p.word) AS mutual FROM p
"""

INCREMENTAL_FEED_FILES_SQL = """
SELECT path, split_part(path, '/', 1) AS feed,
       try_cast(CASE WHEN split_part(path, '/', 1) = 'relation'
                     THEN regexp_extract(split_part(path, '/', 2), 'version=(.*)$', 1)
                     ELSE split_part(path, '/', 2) END AS DATE) AS data_date,
       max(modified_ts) AS modified_ts, count(*) AS lines
FROM feed_lines WHERE modified_ts > TIMESTAMPTZ '${watermark}+00' GROUP BY path
"""

HEAVY_HITTER_NARROWER_WORDS_SQL = f"""
WITH {RELATION_LINES_SQL},
it AS (SELECT unnest(items) AS word FROM good),
c AS (SELECT word, count(*) AS approx_count FROM it WHERE word <> '' GROUP BY 1)
SELECT word, approx_count FROM c WHERE approx_count >= 0.01 * (SELECT sum(approx_count) FROM c)
"""


def word_relation_diff(
    spark: SparkSession, root: str, old_version: str = "2026-12-07", new_version: str = VERSION
) -> DataFrame:
    """Narrower-word links added or removed between two relation versions, per category."""
    lines = read_table(spark, root, "feed_lines")

    def pairs(version: str) -> DataFrame:
        good, _ = D.relation_good_lines(lines, version)
        return D.relation_pairs(good).where(F.col("word") != "").select(
            "category", "word", F.col("item").alias("narrower")
        )

    return A.relation_pair_diff(pairs(old_version), pairs(new_version))


def vertex_attribute_changes(
    spark: SparkSession, root: str, old_dt: str = PREVIOUS_DT, new_dt: str = DT
) -> DataFrame:
    """Attribute-bag keys of SKU vertices whose values changed between two dates."""
    return A.bag_key_changes(
        G.vertex_sku(scan_snapshot(spark, root, "sku_attribute", old_dt)),
        G.vertex_sku(scan_snapshot(spark, root, "sku_attribute", new_dt)),
    )


WORD_RELATION_DIFF_SQL = f"""
WITH o AS (WITH {RELATION_LINES_SQL.replace("${version}", "${old_version}")}
           SELECT DISTINCT category, word, unnest(items) AS narrower FROM good),
n AS (WITH {RELATION_LINES_SQL.replace("${version}", "${new_version}")}
      SELECT DISTINCT category, word, unnest(items) AS narrower FROM good),
o2 AS (SELECT DISTINCT * FROM o WHERE narrower <> '' AND word <> ''),
n2 AS (SELECT DISTINCT * FROM n WHERE narrower <> '' AND word <> '')
SELECT *, 'added' AS status FROM (SELECT * FROM n2 EXCEPT SELECT * FROM o2)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM o2 EXCEPT SELECT * FROM n2)
"""

VERTEX_ATTRIBUTE_CHANGES_SQL = f"""
WITH o AS ({GRAPH_VERTICES_SQL.split(" UNION ALL ")[0].replace("${dt}", "${old_dt}")}),
n AS ({GRAPH_VERTICES_SQL.split(" UNION ALL ")[0].replace("${dt}", "${new_dt}")}),
ids AS (SELECT DISTINCT id FROM o INTERSECT SELECT DISTINCT id FROM n),
e AS (
  SELECT 'old' AS side, id, 'is_attr' AS bag, unnest(json_keys(is_attr)) AS key, is_attr AS j FROM o
  UNION ALL SELECT 'old', id, 'ss_attr', unnest(json_keys(ss_attr)), ss_attr FROM o
  UNION ALL SELECT 'new', id, 'is_attr', unnest(json_keys(is_attr)), is_attr FROM n
  UNION ALL SELECT 'new', id, 'ss_attr', unnest(json_keys(ss_attr)), ss_attr FROM n),
v AS (SELECT side, id, bag, key, json_extract_string(j, '$."' || key || '"') AS value FROM e WHERE id IN (SELECT id FROM ids)),
g AS (SELECT id, bag, key,
             list_sort(list(DISTINCT value) FILTER (WHERE side = 'old')) AS old_values,
             list_sort(list(DISTINCT value) FILTER (WHERE side = 'new')) AS new_values
      FROM v GROUP BY 1, 2, 3)
SELECT id, bag, key,
       CASE WHEN len(coalesce(old_values, [])) = 0 THEN 'added'
            WHEN len(coalesce(new_values, [])) = 0 THEN 'removed' ELSE 'changed' END AS status,
       coalesce(old_values, []) AS old_values, coalesce(new_values, []) AS new_values
FROM g WHERE coalesce(old_values, []) <> coalesce(new_values, [])
"""
