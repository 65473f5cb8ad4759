"""Jobs on the product-word dictionary and the SKU names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodgraph.operators import analytics as A
from prodgraph.operators import dictionaries as D
from prodgraph.operators import vocabulary as V
from prodgraph.plans.analytics_jobs import SKU_CONCEPT_SCORES_SQL, SKU_WORDS_RESOLVED_SQL
from prodgraph.plans.dictionary_jobs import WORD_IDS_SQL
from prodgraph.plans.params import DT
from prodgraph.sources.snapshots import read_table, scan_snapshot


def _word_ids(spark: SparkSession, root: str, dt: str) -> DataFrame:
    return D.word_ids(read_table(spark, root, "feed_lines"), dt)[0]


def tag_sku_words(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """The SKU-to-word-ids table of one date, rebuilt from the SKU names."""
    return V.tag_names(scan_snapshot(spark, root, "sku_attribute", dt), _word_ids(spark, root, dt))


def discover_product_words(spark: SparkSession, root: str, dt: str = DT, min_skus: int = 5, min_cohesion: int = 10) -> DataFrame:
    """Phrases of the segmented SKU names to propose as new product words."""
    return V.discover_words(scan_snapshot(spark, root, "sku_segment", dt), _word_ids(spark, root, dt), min_skus, min_cohesion)


def word_concepts(spark: SparkSession, root: str, dt: str = DT, k: int = 5) -> DataFrame:
    """The concepts whose SKUs overlap most with each product word's."""
    table = lambda name: scan_snapshot(spark, root, name, dt)
    words = A.sku_words_resolved(D.sku_words(table("sku_word")), _word_ids(spark, root, dt))
    listed, common, of_common = V.concepts_of_skus(table("sku_entity"), table("concept_weight"))
    return V.word_concepts(words, listed, k, common, of_common)


# ---------------------------------------------------------------- reference SQL

_WORDS = WORD_IDS_SQL.replace("${date}", "${dt}")


def _lower(text: str) -> str:
    return f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


TAG_SKU_WORDS_SQL = f"""
WITH w AS (SELECT {_lower("product_word")} AS word, min(id) AS id FROM ({_WORDS}) WHERE product_word <> '' GROUP BY 1),
p AS (SELECT id, word, CASE WHEN regexp_matches(word, '^[0-9a-z]') THEN '(^|[^0-9a-z])' ELSE '' END || regexp_escape(word)
             || CASE WHEN regexp_matches(word, '[0-9a-z]$') THEN '($|[^0-9a-z])' ELSE '' END AS pattern FROM w),
n AS (SELECT DISTINCT item_sku_id, {_lower("sku_name")} AS name FROM sku_attribute WHERE dt = '${{dt}}'),
t AS (SELECT DISTINCT item_sku_id, id FROM n JOIN p ON contains(name, word)
      WHERE CASE WHEN contains(name, word) THEN regexp_matches(name, pattern) END)
SELECT CAST(item_sku_id AS VARCHAR) AS sku_id, coalesce(string_agg(id, ',' ORDER BY id), '') AS product_word_ids
FROM (SELECT DISTINCT item_sku_id FROM n) LEFT JOIN t USING (item_sku_id) GROUP BY item_sku_id
"""

DISCOVER_PRODUCT_WORDS_SQL = f"""
WITH s AS (SELECT DISTINCT sku_id, string_split(sku_segment, ',') AS t FROM sku_segment WHERE dt = '${{dt}}'),
i AS (SELECT sku_id, t, unnest(range(1, len(t) + 1)) AS i FROM s),
r AS (SELECT DISTINCT sku_id, t[i:i + n - 1] AS p FROM i CROSS JOIN range(1, 5) AS l(n)
      WHERE i + n - 1 <= len(t) AND NOT list_contains(t[i:i + n - 1], '')),
c AS (SELECT p, count(*) AS skus FROM r GROUP BY 1),
b AS (SELECT c.p, c.skus, max(a.skus * z.skus) AS parts, (SELECT count(DISTINCT sku_id) FROM r) AS total
      FROM c CROSS JOIN range(1, 4) AS l(k) JOIN c a ON a.p = c.p[1:k] JOIN c z ON z.p = c.p[k + 1:len(c.p)]
      WHERE k < len(c.p) AND c.skus >= 5 GROUP BY 1, 2)
SELECT array_to_string(p, ',') AS phrase, skus, skus * total / parts AS cohesion FROM b
WHERE skus * total >= 10 * parts AND {_lower("replace(array_to_string(p, ''), ' ', '')")} NOT IN
      (SELECT {_lower("replace(product_word, ' ', '')")} FROM ({_WORDS}))
"""

WORD_CONCEPTS_SQL = f"""
WITH r AS ({SKU_WORDS_RESOLVED_SQL}), s AS ({SKU_CONCEPT_SCORES_SQL}),
w AS (SELECT DISTINCT sku_id, word FROM r WHERE word IS NOT NULL),
c AS (SELECT DISTINCT CAST(item_sku_id AS VARCHAR) AS sku_id, concept FROM s),
p AS (SELECT word, concept, count(*) AS shared FROM w JOIN c USING (sku_id) GROUP BY 1, 2),
j AS (SELECT *, shared / ((SELECT count(*) FROM w WHERE w.word = p.word) + (SELECT count(*) FROM c WHERE c.concept = p.concept) - shared) AS jaccard FROM p)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY jaccard DESC, concept) AS INT) AS rank, concept, shared, jaccard
FROM j QUALIFY rank <= 5
"""
