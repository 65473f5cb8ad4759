"""Publishing under session settings, into named targets, and from any store."""

from __future__ import annotations

import re

import uuid

import pytest
from pyspark.sql import functions as F

from prodgraph.functions.columns import map_to_json
from prodgraph.operators import learning, traversal
from prodgraph.plans import lifecycle_jobs, loads
from prodgraph.sinks.tables import replace_snapshot
from prodgraph.sources.feeds import relative_path


def test_replacing_a_date_drops_stale_parts_in_dynamic_mode(spark):
    db = loads.create_target_database(spark, "dynamic")
    rows = spark.createDataFrame([("x", 1), ("y", 2)], "family string, n int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for part in (rows, rows.where("family = 'x'")):
            replace_snapshot(spark, part, f"{db}.t", "2026-01-01", ["family"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.family for r in spark.table(f"{db}.t").collect()] == ["x"]


def test_rerun_into_a_named_target_leaves_the_same_tables(spark, sf0001):
    target = f"dictionaries_{uuid.uuid4().hex[:8]}"
    first = {tuple(r) for r in lifecycle_jobs.load_weekly_dictionaries(spark, sf0001, target=target).collect()}
    counts = {t.name: spark.table(f"{target}.{t.name}").count() for t in spark.catalog.listTables(target)}
    assert {tuple(r) for r in lifecycle_jobs.load_weekly_dictionaries(spark, sf0001, target=target).collect()} == first
    assert counts == {t.name: spark.table(f"{target}.{t.name}").count() for t in spark.catalog.listTables(target)}


def test_report_shows_snapshots_that_were_not_expired(spark, sf0001, monkeypatch):
    monkeypatch.setattr(loads, "expire_snapshots", lambda *a, **k: None)
    kept = lifecycle_jobs.refresh_weekly_dictionaries(spark, sf0001, ["2026-12-07", "2026-12-14", "2027-02-01"])
    assert {str(r.snapshot_date) for r in kept.collect()} >= {"2026-12-07", "2026-12-14"}


@pytest.mark.parametrize(
    "file, base",
    [
        ("s3a://bucket/feeds/a/b%2B.txt", "s3a://bucket/feeds"),
        ("hdfs://host:8020/feeds/a/b%2B.txt", "/feeds/"),
        ("file:///feeds/a/b+.txt", "file:/feeds"),
        ("file:/feeds/a/b+.txt", "/feeds"),
    ],
)
def test_relative_path_from_any_store(spark, file, base):
    row = spark.range(1).select(relative_path(F.lit(file), base.rstrip("/"))).first()
    assert row[0] == "a/b+.txt"


def test_map_to_json_takes_repeated_keys_and_large_numbers(spark):
    parsed = F.from_json(F.lit('{"b":3000000000,"a":1,"a":2}'), "map<string,bigint>")
    assert spark.range(1).select(map_to_json(parsed)).first()[0] == '{"a":2,"b":3000000000}'
    mixed = F.from_json(F.lit('{"b":"x","a":{"c":1}}'), "map<string,variant>")
    assert spark.range(1).select(map_to_json(mixed)).first()[0] == '{"a":{"c":1},"b":"x"}'


def test_held_out_rows_with_unseen_labels_are_predicted(spark):
    rows = [(f"{i}1", "red apple" if i % 2 else "blue boat", "apple" if i % 2 else "boat") for i in range(20)]
    rows += [("10", "red apple", "unseen"), ("20", "blue boat", "boat")]
    found = learning.main_product_classifier(spark.createDataFrame(rows, "item_sku_id string, sku_name string, main_product_name string"))
    assert {tuple(r) for r in found.collect()} == {("10", "apple"), ("20", "boat")}


def test_entity_with_all_top_concepts_still_gets_suggestions(spark):
    skus = spark.createDataFrame([(i, f"e{i}") for i in range(30)], "item_sku_id long, entity_id string")
    kinds = spark.createDataFrame([(i, 1) for i in range(30)], "item_sku_id long, item_third_cate_cd long")
    links = [(f"e{i}", c) for i in range(30) for c in range(40)] + [(f"e{i}", 100) for i in range(1, 4)]
    found = learning.suggest_entity_concepts(skus, kinds, spark.createDataFrame(links, "entity string, concept long"))
    assert {(r.entity, r.concept) for r in found.collect()} == {(f"e{i}", 100) for i in range(30) if not 1 <= i < 4}


def test_candidate_links_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(learning, "ROWS_PER_TASK", 10)
    skus = spark.createDataFrame([(i, f"e{i}") for i in range(30)], "item_sku_id long, entity_id string")
    kinds = spark.createDataFrame([(i, 1) for i in range(30)], "item_sku_id long, item_third_cate_cd long")
    links = spark.createDataFrame([(f"e{i}", i + c) for i in range(30) for c in range(5)], "entity string, concept long")
    plan = learning.suggest_entity_concepts(skus, kinds, links)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(entity#\d+, concept#\d+L, 30\), REPARTITION_BY_NUM", plan)


def test_components_of_a_long_chain(spark):
    edges = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = traversal.connected_components(spark.range(401), edges)
    assert [tuple(r) for r in found.select("component").distinct().collect()] == [(0,)]
