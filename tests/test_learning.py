"""Main-product classifier accuracy on held-out SKUs and link-suggestion invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from prodgraph.plans import learning_jobs as lj
from prodgraph.plans import params as P
from prodgraph.sources.snapshots import scan_snapshot


def test_classifier_held_out_accuracy(spark, sf001):
    pred = lj.main_product_classifier(spark, sf001)
    rows = scan_snapshot(spark, sf001, "sku_concept", P.DT).where(
        F.col("sku_name").isNotNull() & F.col("main_product_name").isNotNull()
    )
    held = rows.where(F.trim("item_sku_id").endswith("0"))
    assert pred.count() == held.count()
    train_labels = {r[0] for r in rows.where(~F.trim("item_sku_id").endswith("0")).select("main_product_name").distinct().collect()}
    got = pred.collect()
    assert {r["predicted"] for r in got} <= train_labels
    truth = held.select("item_sku_id", "main_product_name").collect()
    labels = {}
    for r in truth:
        labels.setdefault(r[0], []).append(r[1])
    # Repeated ids are paired with their own rows in order of appearance.
    hits = sum(1 for r in got if r["predicted"] in labels[r["item_sku_id"]])
    assert hits / len(got) >= 0.9


def test_link_suggestions_are_new_and_ranked(spark, sf001):
    sugg = lj.entity_concept_link_prediction(spark, sf001)
    existing = scan_snapshot(spark, sf001, "concept_weight", P.DT).select("entity", "concept").distinct()
    assert sugg.join(existing, ["entity", "concept"]).count() == 0
    per_entity = sugg.groupBy("entity").agg(F.max("rank").alias("k"), F.count(F.lit(1)).alias("n"))
    assert per_entity.where("k > 5 OR n != k").count() == 0
    assert sugg.where("score <= 0 OR score > 1").count() == 0
