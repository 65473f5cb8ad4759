"""Tagging SKU names, proposing words and tying words to concepts: against SQL and on small hand-made rows."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from prodgraph.operators import vocabulary as V
from prodgraph.plans import params as P
from prodgraph.plans import vocabulary_jobs as vj
from tests.compare import assert_same

CASES = {
    "tag_sku_words": (vj.tag_sku_words, vj.TAG_SKU_WORDS_SQL),
    "discover_product_words": (vj.discover_product_words, vj.DISCOVER_PRODUCT_WORDS_SQL),
    "word_concepts": (vj.word_concepts, vj.WORD_CONCEPTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_match_sql(spark, request, name, folder):
    root, (job, sql) = request.getfixturevalue(folder), CASES[name]
    assert_same(job(spark, root), root, sql, dt=P.DT)


def test_words_in_names(spark):
    words = [(5, "Pen"), (3, "pen"), (10, "pen-holder"), (2, "holder"), (7, "笔"), (8, "笔筒"), (9, "-"), (1, ""), (4, "é"), (6, "x\ny")]
    names = [
        (1, "PEN-holder"), (2, "opener"), (3, "红笔筒a"), (4, None), (5, ""), (6, "pens pen"), (7, "pén"), (8, "a"), (8, "pen2 holder"), (9, "x\ny"),
        (1, "PEN-holder"), (10, "pen" * 3000),
    ]
    table = spark.createDataFrame(names, "item_sku_id long, sku_name string")
    found = V.tag_names(table, spark.createDataFrame(words, "id long, product_word string"))
    assert {r.sku_id: r.product_word_ids for r in found.collect()} == {
        "1": "2,3,9,10", "2": "", "3": "7,8", "4": "", "5": "", "6": "3", "7": "4", "8": "2", "9": "6", "10": "",
    }
    nothing = V.tag_names(table, spark.createDataFrame([], "id long, product_word string"))
    assert {r.product_word_ids for r in nothing.collect()} == {""} and nothing.count() == 10


def test_only_parts_that_begin_like_words_are_listed(spark):
    names = spark.createDataFrame([(1, "red pen-holder, 红笔 open")], "sku long, name string")
    heads = spark.createDataFrame([("p", [3, 10, 40]), ("笔", [1, 2])], "head string, lengths array<int>")
    assert sorted(r.part for r in V.name_parts(names, heads).collect()) == ["pen", "pen-holder", "笔", "笔 "]


def test_a_small_dictionary_goes_to_the_names(spark, sf001):
    plan = vj.tag_sku_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"s{rng.randrange(60)}", ",".join(rng.choice(["a", "b", "C", "", "d e", "红", "f"]) for _ in range(rng.randrange(1, 7)))) for _ in range(150)]
    rows += [(f"t{i}", "neon,sign") for i in range(5)] + [(f"u{i}", "old,word") for i in range(5)] + [("s1", None), ("v", ",,")]
    skus: dict[tuple, set] = {}
    for sku, text in rows:
        tokens = (text or "").split(",")
        for i, j in itertools.combinations(range(len(tokens) + 1), 2):
            if j - i <= 4 and "" not in tokens[i:j]:
                skus.setdefault(tuple(tokens[i:j]), set()).add(sku)
    n = {p: len(s) for p, s in skus.items()}
    total = len(set().union(*skus.values()))
    cohesion = lambda p: min(Fraction(n[p] * total, n[p[:i]] * n[p[i:]]) for i in range(1, len(p)))
    want = {",".join(p): (n[p], float(cohesion(p))) for p in n if len(p) > 1 and n[p] >= 3 and p != ("old", "word")}
    table = spark.createDataFrame(rows + rows[:20], "sku_id string, sku_segment string")
    got = V.discover_words(table, spark.createDataFrame([(1, "OLD word")], "id long, product_word string"), 3, 0)
    assert {r.phrase: (r.skus, r.cohesion) for r in got.collect()} == want and len(want) > 5


def test_concepts_of_words(spark):
    words = spark.createDataFrame([("1", "pen"), ("2", "pen"), ("2", "pen"), (" 3", "pen"), ("3", "ink"), ("4", None)], "sku_id string, word string")
    concepts = spark.createDataFrame([("1", 9), ("2", 9), ("1", 8), ("2", 8), ("3", 8), ("1", 7), ("4", 7), ("2", 6)], "sku_id string, concept long")
    found = [tuple(r) for r in V.word_concepts(words, concepts, 3).orderBy("word", "rank").collect()]
    assert found == [("ink", 1, 8, 1, 1 / 3), ("pen", 1, 9, 2, 2 / 3), ("pen", 2, 8, 2, 0.5), ("pen", 3, 6, 1, 1 / 3)]


def test_concepts_of_words_with_common_entities(spark):
    # Rows made up for the test: three entities that most SKUs and concepts belong to, and some small ones.
    rng = random.Random(8)
    links = [(sku, rng.choice("abcdefghi" + "XYZ" * 6)) for sku in range(60) for _ in range(rng.choice([1, 1, 2, 3]))]
    weights = [(e, c, 1.0) for e in "XYZ" for c in range(40) if rng.random() < 0.7] + [(rng.choice("abcdefgh"), rng.randrange(45), 0.5) for _ in range(40)]
    weights.append(("X", 99, float("nan")))
    words = spark.createDataFrame([(str(rng.randrange(65)), f"w{rng.randrange(12)}") for _ in range(150)], "sku_id string, word string")
    sku_entity = spark.createDataFrame(links, "item_sku_id long, entity_id string")
    concept_weight = spark.createDataFrame(weights, "entity string, concept long, weight double")
    every = V.concepts_of_skus(sku_entity, concept_weight, 10**9)
    few = V.concepts_of_skus(sku_entity, concept_weight, 200)
    assert every[1].isEmpty() and few[2].select("entity_id").distinct().count() == 3
    assert few[0].count() < every[0].count() / 4
    rows = lambda listed, common, of_common: sorted(map(tuple, V.word_concepts(words, listed, 3, common, of_common).collect()))
    plain = sorted(map(tuple, V.word_concepts(words, every[0], 3).collect()))
    assert rows(*few) == rows(*every) == plain and len(plain) > 30
