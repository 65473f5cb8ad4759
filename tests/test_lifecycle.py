"""Publishing: loads, refresh cycles, replace, expire, clustered writes, upserts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from prodgraph.operators import graph as G
from prodgraph.plans import lifecycle_jobs as lj
from prodgraph.plans import loads as L
from prodgraph.plans import params as P
from prodgraph.sinks import loadlog
from prodgraph.sinks.tables import expire_snapshots, replace_snapshot
from tests.compare import assert_same

CASES = {
    "load_graph": (lj.load_graph, lj.LOAD_GRAPH_SQL, {"dt": P.DT}),
    "load_daily_dictionaries": (lj.load_daily_dictionaries, lj.LOAD_DAILY_DICTIONARIES_SQL, {"dt": P.DT}),
    "load_weekly_dictionaries": (lj.load_weekly_dictionaries, lj.LOAD_WEEKLY_DICTIONARIES_SQL, {"date": P.WEEK}),
    "load_word_relations": (lj.load_word_relations, lj.LOAD_WORD_RELATIONS_SQL, {"version": P.VERSION}),
    "refresh_graph_snapshot": (lj.refresh_graph_snapshot, lj.REFRESH_GRAPH_SNAPSHOT_SQL, {}),
    "refresh_daily_dictionaries": (lj.refresh_daily_dictionaries, lj.REFRESH_DAILY_DICTIONARIES_SQL, {}),
    "refresh_weekly_dictionaries": (lj.refresh_weekly_dictionaries, lj.REFRESH_WEEKLY_DICTIONARIES_SQL, {}),
    "replace_snapshot": (lj.replace_snapshot, lj.REPLACE_SNAPSHOT_SQL, {}),
    "expire_snapshots": (lj.expire_snapshots, lj.EXPIRE_SNAPSHOTS_SQL, {}),
    "write_clustered": (lj.write_clustered, lj.WRITE_CLUSTERED_SQL, {"dt": P.DT}),
    "upsert_current_vertices": (lj.upsert_current_vertices, lj.UPSERT_CURRENT_VERTICES_SQL, {}),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_publishing_matches_sql(spark, sf0001, name):
    job, sql, params = CASES[name]
    assert_same(job(spark, sf0001), sf0001, sql, **params)


def test_rerun_is_idempotent_and_other_dates_untouched(spark, sf0001):
    db = L.create_target_database(spark, "rerun")
    for dt in (P.PREVIOUS_DT, P.DT, P.DT):
        L.load_graph(spark, G.GraphSources.scan(spark, sf0001, dt), db, dt)
    counts = {r[0]: r[1] for r in spark.table(f"{db}.edges").groupBy("snapshot_date").count().collect()}
    assert len(counts) == 2
    direct = G.graph_edges(G.GraphSources.scan(spark, sf0001, P.DT)).count()
    assert counts[max(counts)] == direct


def test_stale_date_is_a_noop_and_failure_logs_nothing(spark, sf0001):
    db = L.create_target_database(spark, "fail")
    log = f"{db}.load_log"

    def good(d):
        replace_snapshot(spark, spark.range(3).select(F.col("id").cast("string").alias("id")), f"{db}.t", d)

    def bad(d):
        raise RuntimeError("injected failure")

    assert L.refresh(spark, db, "x", "2026-12-13", good, ["t"], 14)
    assert not L.refresh(spark, db, "x", "2026-12-13", good, ["t"], 14)
    assert not L.refresh(spark, db, "x", "2026-12-06", good, ["t"], 14)
    with pytest.raises(RuntimeError):
        L.refresh(spark, db, "x", "2026-12-28", bad, ["t"], 14)
    assert str(loadlog.last_loaded(spark, log, "x")) == "2026-12-13"
    assert spark.table(f"{db}.t").count() == 3
    # A restart after the failure loads the same date, then expires 12-13.
    assert L.refresh(spark, db, "x", "2026-12-28", good, ["t"], 14)
    dates = {str(r[0]) for r in spark.table(f"{db}.t").select("snapshot_date").distinct().collect()}
    assert dates == {"2026-12-28"}


def test_expiry_removes_every_date_at_or_before_cutoff(spark):
    db = L.create_target_database(spark, "exp")
    df = spark.range(2).select(F.col("id").cast("string").alias("id"))
    for d in ("2026-12-25", "2027-01-01", "2027-01-08", "2027-01-15"):
        replace_snapshot(spark, df, f"{db}.v", d)
    left = expire_snapshots(spark, f"{db}.v", "2027-01-15", 14)
    assert {str(r[0]) for r in left.select("snapshot_date").distinct().collect()} == {"2027-01-08", "2027-01-15"}


def test_clustered_files_are_sorted_and_split_by_family(spark, sf0001):
    df = lj.write_clustered(spark, sf0001)
    files = [f.replace("file:", "") for f in df.inputFiles()]
    families = {os.path.basename(os.path.dirname(f)) for f in files}
    assert families == {f"family={r[0]}" for r in df.select("family").distinct().collect()}
    for f in files:
        v1 = pq.read_table(f, columns=["v1"]).column("v1").to_pylist()
        assert v1 == sorted(v1)


def test_upsert_reapply_changes_nothing(spark, sf0001):
    first = lj.upsert_current_vertices(spark, sf0001)
    again = lj.upsert_current_vertices(spark, sf0001, (P.OLDEST_DT, P.PREVIOUS_DT, P.DT, P.PREVIOUS_DT))
    assert sorted(first.collect()) == sorted(again.collect())


def test_failed_table_write_fails_the_load_and_logs_nothing(spark, sf0001):
    db = L.create_target_database(spark, "broken")
    sources = G.GraphSources.scan(spark, sf0001, P.DT)
    # A parent link with a NULL child, made up for the test, makes the edge build fail.
    bad_links = spark.createDataFrame([(None, 1, P.DT)], "son bigint, father bigint, dt string")
    broken = G.GraphSources({**sources.frames, "concept_parent": bad_links})
    with pytest.raises(Exception, match="NULL"):
        L.refresh(spark, db, "graph", P.DT, lambda d: L.load_graph(spark, broken, db, d), L.GRAPH_TABLES, 14)
    assert loadlog.last_loaded(spark, f"{db}.load_log", "graph") is None
