"""Hand-derived edge cases for feed parsing, ids, bags and path labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prodgraph.operators import dictionaries as D
from prodgraph.operators import graph as G
from prodgraph.sources.feeds import with_path_labels

TS = dt.datetime(2026, 12, 20, 1, 2, 3)


def _lines(spark, path, lines):
    return spark.createDataFrame([(path, TS, x) for x in lines], "path string, modified_ts timestamp, line string")


# (line, similar_words result or None when rejected, lower word_list or None when rejected)
TEXT_CASES = [
    ("a\tb:1,c:2", "b:1,c:2", "b,c"),
    ("a\tb,b\textra", "b,b", "b,b"),
    ("a\tb:1,c:2,", "b:1,c:2,", "b,c"),
    ("a\tb:1,,c:2", "b:1,,c:2", "b,,c"),
    ("a\tb:1:2", "b:1:2", "b"),
    ("a\t:5", ":5", ""),
    ("a\t\tx", "", ""),
    ("\tb:1", "b:1", "b"),
    ('"a\t手机:1', "手机:1", "手机"),
    ("a\t,", ",", None),
    ("a\tb:1,:,c:2", "b:1,:,c:2", None),
    ("a\t", None, None),
    ("a", None, None),
]


@pytest.mark.parametrize("line,similar,lower", TEXT_CASES)
def test_similar_and_lower_lines(spark, line, similar, lower):
    sim_good, sim_bad = D.similar_words(_lines(spark, "similar/2026-12-14/b/part", [line]), "2026-12-14")
    got = [r["similar_words"] for r in sim_good.collect()]
    assert got == ([] if similar is None else [similar])
    assert sim_bad.count() == (1 if similar is None else 0)
    low_good, low_bad = D.lower_words(_lines(spark, "relation/version=2024-01-08/c=007/part-0", [line]), "2024-01-08")
    rows = low_good.collect()
    assert [r["word_list"] for r in rows] == ([] if lower is None else [lower])
    assert low_bad.count() == (1 if lower is None else 0)


def test_reject_reasons_in_order(spark):
    lines = _lines(spark, "relation/version=V/category=c/f", ["a", "a\t,,", "a\tb,::", "a\tb"])
    _, rejects = D.relation_good_lines(lines, "V")
    assert sorted(r["reason"] for r in rejects.collect()) == ["fields", "item", "list"]


@pytest.mark.parametrize(
    "value,expected",
    [("12", 12), ("+12", 12), ("012", 12), ("-3", -3), ("9223372036854775807", 9223372036854775807)],
)
def test_word_ids_accept(spark, value, expected):
    good, bad = D.word_ids(_lines(spark, "wordfeed/D/word2id/f", [f"w\t{value}"]), "D")
    assert [r["id"] for r in good.collect()] == [expected] and bad.count() == 0


@pytest.mark.parametrize("value", ["12.0", "1e3", "x", "9223372036854775808", " 12", "12 ", "１２"])
def test_word_ids_reject(spark, value):
    good, bad = D.word_ids(_lines(spark, "wordfeed/D/word2id/f", [f"w\t{value}"]), "D")
    assert good.count() == 0 and [r["reason"] for r in bad.collect()] == ["id"]


def test_upper_words_inverts_and_sorts(spark):
    lines = _lines(spark, "relation/version=V/category=c/f", ["fruit\tapple:1,pear:1", "brand\tapple:2"])
    upper, _ = D.upper_words(lines, "V")
    assert sorted((r["word"], r["word_list"]) for r in upper.collect()) == [
        ("apple", "brand,fruit"),
        ("pear", "fruit"),
    ]


def test_upper_pairs_are_lower_pairs_inverted(spark, sf001):
    from prodgraph.plans import dictionary_jobs as dj

    lower = dj.lower_words(spark, sf001)
    upper = dj.upper_words(spark, sf001)
    fwd = (
        lower.select("product_version", "category", "word", F.explode(F.split("word_list", ",")).alias("item"))
        .where("item != ''")
        .groupBy("product_version", "category", "word", "item")
        .count()
    )
    inv = (
        upper.select("product_version", "category", F.col("word").alias("item"),
                     F.explode(F.split("word_list", ",")).alias("word"))
        .groupBy("product_version", "category", "word", "item")
        .count()
    )
    assert fwd.exceptAll(inv).count() == 0 and inv.exceptAll(fwd).count() == 0


def test_path_labels_keep_text(spark):
    df = with_path_labels(_lines(spark, "relation/dt=2024-01-08/c=007/part-0", ["x"]))
    row = df.collect()[0]
    assert (row["product_version"], row["category"]) == ("2024-01-08", "007")


def test_entity_representative_rule(spark):
    rows = [(12, "entity_12", "a"), (12, "entity_012", "b"), (12, "entity_12_x", "c"), (13, "entity_12", "d"),
            (12, "entity_x", "e"), (12, "entity", "f"), (9007199254740992, "entity_9007199254740993", "g")]
    src = spark.createDataFrame(rows, "item_sku_id bigint, entity_id string, entity string")
    kept = sorted(r["display"] for r in G.vertex_entity(src).collect())
    assert kept == ["a", "b", "c"]
    reasons = sorted((r["entity_id"], r["reason"]) for r in G.entity_sku_rejects(src).collect())
    assert reasons == [("entity", "no_number"), ("entity_12", "other_sku"),
                       ("entity_9007199254740993", "other_sku"), ("entity_x", "no_number")]


def test_concept_bags(spark):
    src = spark.createDataFrame(
        [(1, "n", 2, "leaf"), (2, None, None, '5"'), (3, "手", None, None)],
        "concept_id bigint, concept_name string, concept_level int, concept_attribute string",
    )
    rows = {r["id"]: r for r in G.vertex_concept(src).collect()}
    assert rows["concept_1"]["is_attr"] == '{"concept_level":2}'
    assert rows["concept_2"]["is_attr"] == "{}" and rows["concept_2"]["ss_attr"] == '{"concept_attribute":"5\\""}'
    assert rows["concept_2"]["display"] == "" and rows["concept_3"]["ss_attr"] == "{}"


def test_edge_weights_and_mirror(spark):
    src = spark.createDataFrame(
        [("entity_1", 5, None), ("entity_1", 5, float("nan")), ("entity_2", 6, 0.25)],
        "entity string, concept bigint, weight double",
    )
    fwd = G.edge_entity_concept(src)
    rev = G.edge_concept_entity(src)
    assert sorted(r["w"] for r in fwd.collect()) == [0.0, 0.0, 0.25]
    swapped = rev.select(F.col("v2").alias("v1"), F.col("v1").alias("v2"), *[c for c in fwd.columns[2:]])
    assert fwd.exceptAll(swapped).count() == 0


def test_null_graph_key_fails(spark):
    src = spark.createDataFrame([(None, 1)], "son bigint, father bigint")
    with pytest.raises(Exception, match="NULL"):
        G.edge_concept_concept(src).collect()


def test_scan_delimited_takes_fields_by_position(spark, tmp_path):
    from prodgraph.sources.feeds import scan_delimited

    feed = tmp_path / "wordfeed" / "2026-12-20" / "word2id"
    feed.mkdir(parents=True)
    (feed / "part-0").write_text('tea\t12\textra\nmug\t\t\n"q\n', encoding="utf-8")
    df = scan_delimited(spark, f"{tmp_path}/wordfeed/*/word2id/*", ["word", "id"], root=str(tmp_path))
    rows = sorted((r["word"], r["id"], r["_n"]) for r in df.collect())
    assert rows == [('"q', None, 1), ("mug", None, 1), ("tea", "12", 3)]
    assert {r["path"] for r in df.collect()} == {"wordfeed/2026-12-20/word2id/part-0"}


def test_split_malformed_keeps_every_row(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    good, bad = D.split_malformed(df, F.when(F.col("x") == 2, F.lit("two")))
    assert [r["x"] for r in good.collect()] == [1, 3]
    assert [(r["x"], r["reason"]) for r in bad.collect()] == [(2, "two")]
