"""End-to-end loads and the incremental refresh cycle.

A load publishes one date of a dataset into snapshot targets (catalog tables in
one database) and returns ``(table, rows)`` counted while writing.  A refresh
loads a ready date only if it is newer than the last logged one, logs it after
every table succeeded, and only then expires old snapshots; a failed load raises
and leaves both the log and the old snapshots as they were.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from prodgraph.functions.dates import expiry_cutoff, ready_date
from prodgraph.operators import catalogue as C
from prodgraph.operators import dictionaries as D
from prodgraph.operators import graph as G
from prodgraph.schemas import LAYOUTS
from prodgraph.session import staged, work_dir
from prodgraph.sinks import loadlog
from prodgraph.sinks.tables import expire_snapshots, replace_snapshot
from prodgraph.sources.feeds import read_text_feed

COUNTS_SCHEMA = StructType([StructField("table", StringType(), False), StructField("rows", LongType(), False)])
SNAPSHOT_COUNTS_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField("snapshot_date", DateType(), False),
        StructField("rows", LongType(), False),
    ]
)

GRAPH_TABLES = ("vertices", "edges", "sku_concepts", "sku_pos_tags", "sku_segments")
DAILY_TABLES = ("sku_words", "word_ids")
WEEKLY_TABLES = ("similar_words",)


def create_target_database(spark: SparkSession, name: str = "prodgraph", location: str | None = None) -> str:
    """A fresh database for a run's targets, under the shared work folder by default."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    where = location or work_dir(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{where}'")
    return db


def _publish(spark: SparkSession, db: str, name: str, df: DataFrame, dt: str) -> int:
    layout = LAYOUTS[name]
    return replace_snapshot(spark, df, f"{db}.{name}", dt, layout.partition_by, layout.sort_by)["rows"]


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA)


def _publish_all(spark: SparkSession, db: str, frames: dict[str, DataFrame], dt: str) -> dict[str, int]:
    """Write several targets of one date as concurrent Spark jobs; raise if any write failed.

    The tables are independent, so their jobs share the cluster instead of
    queueing behind each other.  All writes finish (or fail) before this returns.
    """
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(_publish, spark, db, name, df, dt) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def load_graph(spark: SparkSession, sources: G.GraphSources, db: str, dt: str) -> DataFrame:
    """Publish one date's vertices, edges and three SKU attribute tables as snapshot ``dt``."""
    frames = {
        "vertices": G.graph_vertices(sources),
        "edges": G.with_edge_family(G.graph_edges(sources)),
        "sku_concepts": G.sku_concepts(sources["sku_concept"]),
        "sku_pos_tags": G.sku_pos_tags(sources["sku_pos_tag"]),
        "sku_segments": G.sku_segments(sources["sku_segment"]),
    }
    return _counts(spark, _publish_all(spark, db, frames, dt))


def export_clean_graph(spark: SparkSession, sources: G.GraphSources, db: str, dt: str) -> DataFrame:
    """Publish one date's graph for a graph engine: ``clean_vertices``, ``clean_edges``, ``clean_edge_rejects``.

    Ids are unique, edges don't repeat, and both ends of each are vertices of the same
    date.  To hold to that, edges are checked against the vertices as published; those
    that lack an end are set aside with the end's name.  Returns both tables as one:
    ``record`` is ``vertex`` or ``edge``, ``id`` a vertex or an edge's ``v1``, ``target``
    its ``v2``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")

    def published(table: str, rows: DataFrame, layout: str | None) -> DataFrame:
        parts, order = (LAYOUTS[layout].partition_by, LAYOUTS[layout].sort_by) if layout else ((), ("v1", "v2"))
        replace_snapshot(spark, rows, f"{db}.{table}", dt, parts, order)
        return spark.table(f"{db}.{table}").where(F.col("snapshot_date") == F.lit(dt).cast("date"))

    vertices = published("clean_vertices", C.distinct_vertices(G.graph_vertices(sources)), "vertices")
    edges = staged(C.checked_edges(G.graph_edges(sources), vertices), "checked-edges")
    published("clean_edge_rejects", edges.where("missing IS NOT NULL"), None)
    edges = published("clean_edges", G.with_edge_family(edges.where("missing IS NULL").drop("missing")), "edges")
    shared = ["type", "display", "is_attr", "fs_attr", "ss_attr", "bs_attr"]
    nothing = F.lit(None).cast("string").alias("target"), F.lit(None).cast("float").alias("w"), F.lit(None).cast("tinyint").alias("dir")
    return vertices.select(F.lit("vertex").alias("record"), "id", *nothing, *shared).unionByName(
        edges.select(F.lit("edge").alias("record"), F.col("v1").alias("id"), F.col("v2").alias("target"), "w", "dir", *shared)
    )


def _quarantine(spark: SparkSession, db: str, table: str, rejects: DataFrame, dt: str) -> int:
    return replace_snapshot(spark, rejects, f"{db}.{table}", dt, (), ("path", "line"))["rows"]


def _publish_word_ids(spark: SparkSession, lines: DataFrame, db: str, date: str) -> int:
    words, rejects = D.good_and_rejects(staged(D.parsed_word_ids(lines, date), "word-ids"))
    _quarantine(spark, db, "word_id_rejects", rejects, date)
    return _publish(spark, db, "word_ids", words, date)


def load_daily_dictionaries(
    spark: SparkSession, sku_word: DataFrame, lines: DataFrame, db: str, dt: str
) -> DataFrame:
    """Publish one date's SKU word lists and word-id dictionary; bad word-id lines are quarantined."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        skus = pool.submit(_publish, spark, db, "sku_words", D.sku_words(sku_word), dt)
        words = pool.submit(_publish_word_ids, spark, lines, db, dt)
        return _counts(spark, {"sku_words": skus.result(), "word_ids": words.result()})


def load_weekly_dictionaries(spark: SparkSession, lines: DataFrame, db: str, date: str) -> DataFrame:
    """Publish one week's similar words from every sub folder of that date."""
    similar, rejects = D.good_and_rejects(staged(D.parsed_similar_words(lines, date), "similar-words"))
    counts = {"similar_words": _publish(spark, db, "similar_words", similar, date)}
    _quarantine(spark, db, "similar_word_rejects", rejects, date)
    return _counts(spark, counts)


def load_word_relations(spark: SparkSession, lines: DataFrame, db: str, version: str) -> DataFrame:
    """Publish one version's narrower and broader relations, partitioned by relation.

    Earlier rows of the same version are replaced; other versions stay.
    """
    relations, rejects = D.word_relations(staged(D.parsed_relations(lines, version), "relations"))
    measured = replace_snapshot(
        spark,
        relations,
        f"{db}.word_relations",
        version,
        ("relation",),
        ("word",),
        date_column="product_version",
        date_is_text=True,
        count_when={"lower": F.col("relation") == "lower", "upper": F.col("relation") == "upper"},
    )
    replace_snapshot(
        spark, rejects, f"{db}.relation_rejects", version, (), ("path", "line"),
        date_column="product_version", date_is_text=True,
    )
    return _counts(spark, {"lower": measured["lower"], "upper": measured["upper"]})


def import_dictionary_files(
    spark: SparkSession, feeds: str, db: str, word_date: str, similar_date: str, version: str
) -> DataFrame:
    """Import the three text feeds from files under ``feeds`` into dictionary tables of ``db``.

    Only files of the dates and the version asked for are read: word ids from
    ``wordfeed/<date>/word2id/``, similar words from all folders of
    ``similar/<date>/``, relations from ``relation/version=<version>/``.  A feed
    without such files fails the import.  Each table has that date or version
    replaced, so a rerun leaves the same rows; rejected lines go to the tables
    ``*_rejects``.  Returns the tables' rows of these dates: ``table``, ``version``,
    ``category``, ``relation``, ``word`` and ``value``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    _publish_word_ids(spark, read_text_feed(spark, feeds, f"wordfeed/{word_date}/word2id/*"), db, word_date)
    load_weekly_dictionaries(spark, read_text_feed(spark, feeds, f"similar/{similar_date}/*/*"), db, similar_date)
    load_word_relations(spark, read_text_feed(spark, feeds, f"relation/version={version}/*/*"), db, version)

    def rows(table: str, date: str, word: str, value: str) -> DataFrame:
        found = spark.table(f"{db}.{table}").where(F.col("snapshot_date") == F.lit(date).cast("date"))
        labels = [F.lit(v).alias(c) for c, v in (("table", table), ("version", date), ("category", ""), ("relation", ""))]
        return found.select(*labels, F.col(word).alias("word"), F.col(value).cast("string").alias("value"))

    relations = spark.table(f"{db}.word_relations").where(F.col("product_version") == version)
    labels = F.lit("word_relations").alias("table"), F.col("product_version").alias("version"), "category", "relation"
    return (
        rows("word_ids", word_date, "product_word", "id")
        .unionByName(rows("similar_words", similar_date, "word", "similar_words"))
        .unionByName(relations.select(*labels, "word", F.col("word_list").alias("value")))
    )


# ---------------------------------------------------------------- refresh cycle


def refresh(
    spark: SparkSession,
    db: str,
    dataset: str,
    ready: str,
    load: Callable[[str], object],
    tables: Sequence[str],
    keep_days: int,
) -> bool:
    """Load ``ready`` if newer than the last logged date, log it, then expire old snapshots.

    Returns whether a load ran.  Exceptions from ``load`` propagate before the log
    entry is written and before anything expires, so a restart reloads the date.
    """
    log = f"{db}.load_log"
    last = loadlog.last_loaded(spark, log, dataset)
    if last is not None and _dt.date.fromisoformat(ready) <= last:
        return False
    load(ready)
    loadlog.record_load(spark, log, dataset, ready)
    for t in tables:
        if spark.catalog.tableExists(f"{db}.{t}"):
            expire_snapshots(spark, f"{db}.{t}", ready, keep_days)
    return True


def remaining_snapshots(
    spark: SparkSession, db: str, dataset: str, tables: Sequence[str], keep_days: int
) -> DataFrame:
    """Rows per table and snapshot date that any table holds; a live logged date with no rows reports 0."""
    log = f"{db}.load_log"
    dates = loadlog.logged_dates(spark, log, dataset)
    if not dates:
        return spark.createDataFrame([], SNAPSHOT_COUNTS_SCHEMA)
    cutoff = _dt.date.fromisoformat(expiry_cutoff(dates[-1], keep_days))
    found: dict[tuple[str, _dt.date], int] = {}
    for t in tables:
        if not spark.catalog.tableExists(f"{db}.{t}"):
            continue
        for r in spark.table(f"{db}.{t}").groupBy("snapshot_date").count().collect():
            found[(t, r[0])] = int(r[1])
    live = sorted({d for d in dates if d > cutoff} | {d for _, d in found})
    rows = [(t, d, found.get((t, d), 0)) for t in tables for d in live]
    return spark.createDataFrame(rows, SNAPSHOT_COUNTS_SCHEMA)


def refresh_graph_snapshots(
    spark: SparkSession, root: str | None, db: str, ready_dates: Sequence[str], keep_days: int = 14
) -> DataFrame:
    """Run the graph refresh for each ready date in order; report the remaining snapshots."""
    for r in ready_dates:
        refresh(
            spark, db, "graph", r,
            lambda d: load_graph(spark, G.GraphSources.scan(spark, root, d), db, d),
            GRAPH_TABLES, keep_days,
        )
    return remaining_snapshots(spark, db, "graph", GRAPH_TABLES, keep_days)


def refresh_daily(
    spark: SparkSession,
    sku_word_of: Callable[[str], DataFrame],
    lines: DataFrame,
    db: str,
    run_dates: Sequence[str],
    lag_days: int = 2,
    keep_days: int = 2,
) -> DataFrame:
    """Daily track: each run loads the date ``lag_days`` before it if new, then expires."""
    for run in run_dates:
        refresh(
            spark, db, "daily", ready_date(run, lag_days),
            lambda d: load_daily_dictionaries(spark, sku_word_of(d), lines, db, d),
            DAILY_TABLES, keep_days,
        )
    return remaining_snapshots(spark, db, "daily", DAILY_TABLES, keep_days)


def refresh_weekly(
    spark: SparkSession, lines: DataFrame, db: str, marker_dates: Sequence[str], keep_days: int = 14
) -> DataFrame:
    """Weekly track: each marker date is loaded if new, then old weekly snapshots expire."""
    for marker in marker_dates:
        refresh(
            spark, db, "weekly", marker,
            lambda d: load_weekly_dictionaries(spark, lines, db, d),
            WEEKLY_TABLES, keep_days,
        )
    return remaining_snapshots(spark, db, "weekly", WEEKLY_TABLES, keep_days)
