"""Publishing jobs: loads, refresh cycles and snapshot maintenance over a warehouse root.

Each job writes into a fresh target database under the session's shared work
folder and returns what it wrote or what the target holds afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodgraph.operators import graph as G
from prodgraph.plans import dictionary_jobs as DJ
from prodgraph.plans import graph_jobs as GJ
from prodgraph.plans import loads as L
from prodgraph.plans.params import DT, OLDEST_DT, PREVIOUS_DT, VERSION, WEEK
from prodgraph.schemas import EDGE_COLUMNS, LAYOUTS, VERTEX_COLUMNS
from prodgraph.sinks.tables import expire_snapshots as expire
from prodgraph.sinks.tables import replace_snapshot as replace
from prodgraph.sinks.tables import write_clustered as clustered
from prodgraph.sinks.upsert import current_rows, upsert_by_key
from prodgraph.sources.snapshots import read_table, scan_snapshot

# Refresh scenarios: ready dates of the graph track (a stale one last), run dates
# of the daily track (the ready date is two days earlier) and weekly markers.
GRAPH_READY_DATES = (OLDEST_DT, PREVIOUS_DT, DT, PREVIOUS_DT)
DAILY_RUN_DATES = ("2026-12-15", "2026-12-22", "2026-12-22", "2026-12-23")
WEEKLY_MARKER_DATES = ("2026-12-07", WEEK, "2026-12-07")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def _database(spark: SparkSession, name: str, target: str | None) -> str:
    """The named target database, created if missing, or a fresh one when none is named."""
    if target is None:
        return L.create_target_database(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}")
    return target


def load_graph(spark: SparkSession, root: str, dt: str = DT, target: str | None = None) -> DataFrame:
    """Publish one date's graph; one row per target table with the rows written."""
    db = _database(spark, "graph", target)
    return L.load_graph(spark, G.GraphSources.scan(spark, root, dt), db, dt)


def load_daily_dictionaries(spark: SparkSession, root: str, dt: str = DT, target: str | None = None) -> DataFrame:
    """Publish one date's SKU word lists and word ids."""
    db = _database(spark, "daily", target)
    return L.load_daily_dictionaries(spark, scan_snapshot(spark, root, "sku_word", dt), _lines(spark, root), db, dt)


def load_weekly_dictionaries(spark: SparkSession, root: str, date: str = WEEK, target: str | None = None) -> DataFrame:
    """Publish one week's similar words."""
    db = _database(spark, "weekly", target)
    return L.load_weekly_dictionaries(spark, _lines(spark, root), db, date)


def load_word_relations(spark: SparkSession, root: str, version: str = VERSION, target: str | None = None) -> DataFrame:
    """Publish one version's word relations; one row per relation with the rows written."""
    db = _database(spark, "relations", target)
    return L.load_word_relations(spark, _lines(spark, root), db, version)


def refresh_graph_snapshot(
    spark: SparkSession, root: str, ready_dates: Sequence[str] = GRAPH_READY_DATES, target: str | None = None
) -> DataFrame:
    """The graph refresh cycle over a list of ready dates, from empty targets and log."""
    db = _database(spark, "graph_refresh", target)
    return L.refresh_graph_snapshots(spark, root, db, ready_dates, keep_days=14)


def refresh_daily_dictionaries(
    spark: SparkSession, root: str, run_dates: Sequence[str] = DAILY_RUN_DATES, target: str | None = None
) -> DataFrame:
    """The daily dictionary track over a list of run dates."""
    db = _database(spark, "daily_refresh", target)
    return L.refresh_daily(
        spark, lambda d: scan_snapshot(spark, root, "sku_word", d), _lines(spark, root), db, run_dates
    )


def refresh_weekly_dictionaries(
    spark: SparkSession, root: str, marker_dates: Sequence[str] = WEEKLY_MARKER_DATES, target: str | None = None
) -> DataFrame:
    """The weekly dictionary track over a list of marker dates."""
    db = _database(spark, "weekly_refresh", target)
    return L.refresh_weekly(spark, _lines(spark, root), db, marker_dates)


def replace_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite a date of an edges target and show that only that date changed.

    Writes the edges of the previous and the current date, then rewrites the
    previous date with its SKU-entity kinds only; returns the whole target.
    """
    db = L.create_target_database(spark, "replace")
    table = f"{db}.edges"
    layout = LAYOUTS["edges"]
    for dt in (PREVIOUS_DT, DT):
        edges = G.with_edge_family(G.graph_edges(G.GraphSources.scan(spark, root, dt)))
        replace(spark, edges, table, dt, layout.partition_by, layout.sort_by)
    links = scan_snapshot(spark, root, "sku_entity", PREVIOUS_DT)
    partial = G.with_edge_family(G.edge_sku_entity(links).unionByName(G.edge_entity_sku(links)))
    replace(spark, partial, table, PREVIOUS_DT, layout.partition_by, layout.sort_by)
    return spark.table(table).select(*EDGE_COLUMNS, "snapshot_date")


def expire_snapshots(spark: SparkSession, root: str, as_of: str = DT, days: int = 14) -> DataFrame:
    """Load three dates of vertices, expire those at or before ``as_of - days``, return the rest."""
    db = L.create_target_database(spark, "expire")
    table = f"{db}.vertices"
    layout = LAYOUTS["vertices"]
    for dt in (OLDEST_DT, PREVIOUS_DT, DT):
        replace(spark, G.graph_vertices(G.GraphSources.scan(spark, root, dt)), table, dt, layout.partition_by, layout.sort_by)
    return expire(spark, table, as_of, days).select(*VERTEX_COLUMNS, "snapshot_date")


def write_clustered(spark: SparkSession, root: str, dt: str = DT) -> DataFrame:
    """Write one date's edges partitioned by endpoint family and sorted by ``v1``; read them back."""
    db = L.create_target_database(spark, "clustered")
    table = f"{db}.edges_by_family"
    edges = G.graph_edges(G.GraphSources.scan(spark, root, dt))
    family = F.concat(F.substring_index("v1", "_", 1), F.lit("_"), F.substring_index("v2", "_", 1))
    clustered(spark, edges, table, {"family": family}, ("v1", "v2"))
    return spark.table(table).select(*EDGE_COLUMNS, "family")


def upsert_current_vertices(
    spark: SparkSession, root: str, dates: Sequence[str] = (OLDEST_DT, PREVIOUS_DT, DT)
) -> DataFrame:
    """Merge each date's vertices into a current table keyed by id; the newest date wins."""
    db = L.create_target_database(spark, "current")
    table = f"{db}.current_vertices"
    for dt in dates:
        vertices = G.graph_vertices(G.GraphSources.scan(spark, root, dt))
        upsert_by_key(spark, vertices, table, "id", dt, ("display", "is_attr", "ss_attr"))
    return current_rows(spark, table, "id").select(*VERTEX_COLUMNS, "updated_dt")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the source tables registered as views under their own names.


def _at(sql: str, dt: str) -> str:
    return sql.replace("${dt}", dt)


def _count_sql(name: str, sql: str) -> str:
    return f"""SELECT '{name}' AS "table", count(*) AS rows FROM ({sql})"""


LOAD_GRAPH_SQL = " UNION ALL ".join(
    _count_sql(n, s)
    for n, s in (
        ("vertices", GJ.GRAPH_VERTICES_SQL),
        ("edges", GJ.GRAPH_EDGES_SQL),
        ("sku_concepts", GJ.SKU_CONCEPTS_SQL),
        ("sku_pos_tags", GJ.SKU_POS_TAGS_SQL),
        ("sku_segments", GJ.SKU_SEGMENTS_SQL),
    )
)

LOAD_DAILY_DICTIONARIES_SQL = " UNION ALL ".join(
    [_count_sql("sku_words", DJ.SKU_WORDS_SQL), _count_sql("word_ids", DJ.WORD_IDS_SQL.replace("${date}", "${dt}"))]
)

LOAD_WEEKLY_DICTIONARIES_SQL = _count_sql("similar_words", DJ.SIMILAR_WORDS_SQL)

LOAD_WORD_RELATIONS_SQL = f"""
SELECT relation AS "table", count(*) AS rows FROM ({DJ.WORD_RELATIONS_SQL}) GROUP BY relation
"""


def _snapshot_counts_sql(tables: dict[str, str], dates: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS "table", DATE '{d}' AS snapshot_date, count(*) AS rows FROM ({_at(sql, d)})"""
        for name, sql in tables.items()
        for d in dates
    )


_GRAPH_TABLE_SQL = {
    "vertices": GJ.GRAPH_VERTICES_SQL,
    "edges": GJ.GRAPH_EDGES_SQL,
    "sku_concepts": GJ.SKU_CONCEPTS_SQL,
    "sku_pos_tags": GJ.SKU_POS_TAGS_SQL,
    "sku_segments": GJ.SKU_SEGMENTS_SQL,
}

REFRESH_GRAPH_SNAPSHOT_SQL = _snapshot_counts_sql(_GRAPH_TABLE_SQL, (PREVIOUS_DT, DT))
REFRESH_DAILY_DICTIONARIES_SQL = _snapshot_counts_sql(
    {"sku_words": DJ.SKU_WORDS_SQL, "word_ids": DJ.WORD_IDS_SQL.replace("${date}", "${dt}")},
    ("2026-12-20", "2026-12-21"),
)
REFRESH_WEEKLY_DICTIONARIES_SQL = _snapshot_counts_sql(
    {"similar_words": DJ.SIMILAR_WORDS_SQL.replace("${date}", "${dt}")}, ("2026-12-07", WEEK)
)

REPLACE_SNAPSHOT_SQL = f"""
SELECT *, DATE '{DT}' AS snapshot_date FROM ({_at(GJ.GRAPH_EDGES_SQL, DT)})
UNION ALL
SELECT *, DATE '{PREVIOUS_DT}' FROM ({_at(GJ.EDGE_SKU_ENTITY_SQL, PREVIOUS_DT)}
                                      UNION ALL {_at(GJ.EDGE_ENTITY_SKU_SQL, PREVIOUS_DT)})
"""

EXPIRE_SNAPSHOTS_SQL = f"""
SELECT *, DATE '{PREVIOUS_DT}' AS snapshot_date FROM ({_at(GJ.GRAPH_VERTICES_SQL, PREVIOUS_DT)})
UNION ALL SELECT *, DATE '{DT}' FROM ({_at(GJ.GRAPH_VERTICES_SQL, DT)})
"""

WRITE_CLUSTERED_SQL = f"""
SELECT *, split_part(v1, '_', 1) || '_' || split_part(v2, '_', 1) AS family FROM ({GJ.GRAPH_EDGES_SQL})
"""

UPSERT_CURRENT_VERTICES_SQL = f"""
WITH v AS (SELECT *, DATE '{OLDEST_DT}' AS d FROM ({_at(GJ.GRAPH_VERTICES_SQL, OLDEST_DT)})
           UNION ALL SELECT *, DATE '{PREVIOUS_DT}' FROM ({_at(GJ.GRAPH_VERTICES_SQL, PREVIOUS_DT)})
           UNION ALL SELECT *, DATE '{DT}' FROM ({_at(GJ.GRAPH_VERTICES_SQL, DT)})),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d DESC, display DESC, is_attr DESC, ss_attr DESC,
                                   type DESC, fs_attr DESC, bs_attr DESC) AS rk FROM v)
SELECT id, type, display, is_attr, fs_attr, ss_attr, bs_attr, d AS updated_dt FROM r WHERE rk = 1
"""
