"""Dictionary jobs: SKU word lists, word ids, similar words and word relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodgraph.operators import dictionaries as d
from prodgraph.plans.params import DT, VERSION, WEEK
from prodgraph.session import staged, work_dir
from prodgraph.sources.snapshots import read_table, scan_snapshot


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The feed lines table (path, modified_ts, line) under a warehouse root."""
    return read_table(spark, root, "feed_lines")


def sku_words(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """SKU to product-word-id lists of one date."""
    return d.sku_words(scan_snapshot(spark, root, "sku_word", dt))


def _good(parsed: DataFrame, name: str, quarantine: str | None) -> DataFrame:
    """The good rows of a feed parsed once; the rejected lines are written to the folder ``quarantine``."""
    good, rejects = d.good_and_rejects(staged(parsed, name))
    rejects.write.mode("overwrite").parquet(quarantine or work_dir(parsed.sparkSession, f"{name}-rejects"))
    return good


def word_ids(spark: SparkSession, root: str, date: str = DT, quarantine: str | None = None) -> DataFrame:
    """Word-id dictionary parsed from one date's feed; rejected lines go to ``quarantine`` with a reason."""
    return _good(d.parsed_word_ids(feed_lines(spark, root), date), "word-ids", quarantine)


def similar_words(spark: SparkSession, root: str, date: str = WEEK, quarantine: str | None = None) -> DataFrame:
    """Similar-word dictionary parsed from one week's feed; rejected lines go to ``quarantine`` with a reason."""
    return _good(d.parsed_similar_words(feed_lines(spark, root), date), "similar-words", quarantine)


def lower_words(spark: SparkSession, root: str, version: str = VERSION, quarantine: str | None = None) -> DataFrame:
    """Narrower-word rows of one relation version; rejected lines go to ``quarantine`` with a reason."""
    return d.lower_rows(_good(d.parsed_relations(feed_lines(spark, root), version), "relations", quarantine))


def upper_words(spark: SparkSession, root: str, version: str = VERSION) -> DataFrame:
    """Broader-word rows (the inverted relation) of one version."""
    return d.upper_words(feed_lines(spark, root), version)[0]


def word_relations(spark: SparkSession, root: str, version: str = VERSION) -> DataFrame:
    """Narrower and broader word relations of one version."""
    return d.word_relations(staged(d.parsed_relations(feed_lines(spark, root), version), "relations"))[0]


def feed_rejects(
    spark: SparkSession,
    root: str,
    word_date: str = DT,
    similar_date: str = WEEK,
    relation_version: str = VERSION,
) -> DataFrame:
    """Rejected lines of the three feed parsers, with reasons."""
    return d.feed_rejects(feed_lines(spark, root), word_date, similar_date, relation_version)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the source tables registered as views under their own names.

SKU_WORDS_SQL = """
SELECT sku_id, coalesce(product_id, '') AS product_word_ids FROM sku_word WHERE dt = '${dt}'
"""

_FIELDS = "string_split(regexp_replace(line, '\\t+$', ''), chr(9))"

WORD_IDS_SQL = f"""
WITH l AS (SELECT path, line, {_FIELDS} AS f FROM feed_lines
           WHERE starts_with(path, 'wordfeed/${{date}}/word2id/'))
SELECT CAST(f[2] AS BIGINT) AS id, f[1] AS product_word FROM l
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
"""

SIMILAR_WORDS_SQL = f"""
WITH l AS (SELECT path, line, {_FIELDS} AS f FROM feed_lines WHERE starts_with(path, 'similar/${{date}}/'))
SELECT f[1] AS word, f[2] AS similar_words FROM l WHERE len(f) >= 2
"""

RELATION_LINES_SQL = f"""
rel AS (
  SELECT path, line, {_FIELDS} AS f,
         regexp_extract(split_part(path, '/', 2), '^[^=]*=(.*)$', 1) AS product_version,
         regexp_extract(split_part(path, '/', 3), '^[^=]*=(.*)$', 1) AS category
  FROM feed_lines WHERE starts_with(path, 'relation/')),
ver AS (SELECT *, string_split(regexp_replace(f[2], ',+$', ''), ',') AS raw_items
        FROM rel WHERE product_version = '${{version}}'),
good AS (
  SELECT product_version, category, f[1] AS word, list_transform(raw_items, lambda x: split_part(x, ':', 1)) AS items
  FROM ver
  WHERE len(f) >= 2 AND NOT regexp_full_match(f[2], ',+')
    AND NOT list_bool_or(list_transform(raw_items, lambda x: regexp_full_match(x, ':+'))))
"""

LOWER_WORDS_SQL = f"""
WITH {RELATION_LINES_SQL}
SELECT product_version, category, word, 'lower' AS relation, array_to_string(items, ',') AS word_list FROM good
"""

UPPER_WORDS_SQL = f"""
WITH {RELATION_LINES_SQL},
pairs AS (SELECT product_version, category, word, unnest(items) AS item FROM good)
SELECT product_version, category, item AS word, 'upper' AS relation,
       array_to_string(list_sort(list(word)), ',') AS word_list
FROM pairs WHERE item <> '' GROUP BY product_version, category, item
"""

WORD_RELATIONS_SQL = f"""
WITH {RELATION_LINES_SQL},
pairs AS (SELECT product_version, category, word, unnest(items) AS item FROM good)
SELECT product_version, category, word, 'lower' AS relation, array_to_string(items, ',') AS word_list FROM good
UNION ALL
SELECT product_version, category, item AS word, 'upper' AS relation,
       array_to_string(list_sort(list(word)), ',') AS word_list
FROM pairs WHERE item <> '' GROUP BY product_version, category, item
"""

FEED_REJECTS_SQL = f"""
WITH w AS (SELECT path, line, {_FIELDS} AS f FROM feed_lines
           WHERE starts_with(path, 'wordfeed/${{word_date}}/word2id/')),
s AS (SELECT path, line, {_FIELDS} AS f FROM feed_lines WHERE starts_with(path, 'similar/${{similar_date}}/')),
rel AS (
  SELECT path, line, {_FIELDS} AS f,
         regexp_extract(split_part(path, '/', 2), '^[^=]*=(.*)$', 1) AS product_version
  FROM feed_lines WHERE starts_with(path, 'relation/')),
r AS (SELECT *, string_split(regexp_replace(f[2], ',+$', ''), ',') AS raw_items
      FROM rel WHERE product_version = '${{relation_version}}')
SELECT 'word_ids' AS feed, path, line,
       CASE WHEN len(f) < 2 THEN 'fields' ELSE 'id' END AS reason
FROM w WHERE len(f) < 2 OR NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR try_cast(f[2] AS BIGINT) IS NULL
UNION ALL
SELECT 'similar_words', path, line, 'fields' FROM s WHERE len(f) < 2
UNION ALL
SELECT 'word_relations', path, line,
       CASE WHEN len(f) < 2 THEN 'fields' WHEN regexp_full_match(f[2], ',+') THEN 'list' ELSE 'item' END
FROM r WHERE len(f) < 2 OR regexp_full_match(f[2], ',+')
   OR list_bool_or(list_transform(raw_items, lambda x: regexp_full_match(x, ':+')))
"""
