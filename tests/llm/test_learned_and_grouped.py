"""Quality classifier, prefix tree and spelling variants against held-out labels and plain restatements."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from prodgraph.llm import joins, prefix_tree, quality_classifier, queries, spelling

ODD = [None, "", " \n\t ", "one", "é.b, Öü ß\n", "x" * 5000, "same text", "same text"]


def test_quality_scores_on_held_out_texts(spark):
    # Texts made up for the test: sentences of common words, and the same with marks or stutters.
    rng = random.Random(4)
    common = [f"{a}{b}" for a in ("ba", "ti", "mo", "re", "lu") for b in ("n", "ss", "ra", "ck", "d")]

    def text(good: bool, kind: int) -> str:
        words = [rng.choice(common) for _ in range(60)]
        if good:
            return " ".join(words) + "."
        return " ".join(f"{w}###" for w in words) if kind else " ".join(w for w in words[:8] for _ in range(8))

    rows = [(i, text(i % 4 > 0, i // 4 % 2), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("score", quality_classifier.F.lit("clash"))
    vectors = quality_classifier.word_vectors(docs)
    model = quality_classifier.fit(docs.where("doc_id < 300"), vectors)
    found = quality_classifier.score(docs.where("doc_id >= 300"), model, vectors)
    assert found.columns == ["doc_id", "label", "score"]
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in found.collect()]) > 0.97
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(odd, model, vectors).collect())


def test_quality_without_labels_or_texts(spark):
    none = spark.createDataFrame([], "text string, label int")
    vectors = quality_classifier.word_vectors(none)
    docs = spark.createDataFrame([("a b", 1), (None, 1)], "text string, label int")
    scores = lambda model: [r.score for r in quality_classifier.score(docs, model, vectors).collect()]
    assert scores(quality_classifier.fit(none, vectors)) == [0.5, 0.5]
    assert min(scores(quality_classifier.fit(docs, vectors))) > 0.99
    assert quality_classifier.score(none, quality_classifier.fit(none, vectors), vectors).count() == 0


TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(chat)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode() if node else "") + sum(saved[c] for c in children[node])
    parent = lambda node: min(members[node[:-1]]) if node else -1
    return sorted((min(m), len(node), parent(node), len(m), len(children[node]), leaves[node], saved[node]) for node, m in members.items())


@pytest.mark.parametrize("common", [joins.COMMON, 2])
def test_prefix_tree(spark, monkeypatch, common):
    # Conversations made up for the test: few different turns, so that many begin alike.
    monkeypatch.setattr(joins, "COMMON", common)
    rng = random.Random(common)
    chats = {i: [(rng.choice(["user", ""]), rng.choice(["", "é", "long text"])) for _ in range(rng.choice([0, 1, 3, 4, 5, 9]))] for i in range(80)}
    chats |= {100 + i: [("user", "same")] * 10 + [("user", "end")] * (i % 3) for i in range(30)}
    rows = [(c, i, r or None, t or None) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    others = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    tree, ends = prefix_tree.prefix_tree(spark.createDataFrame([*rows, (None, 0, "user", "x")], TURNS), others)
    found = tree.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_tree(chats)
    depths = {r.conv_id: r.depth for r in ends.join(tree.drop("conv_id"), "node").collect()}
    assert depths == {c: len(turns) for c, turns in chats.items()}


def test_prefix_tree_of_nothing(spark):
    tree, ends = prefix_tree.prefix_tree(spark.createDataFrame([], TURNS))
    assert tree.count() == ends.count() == 0


def test_digests_join_ids_in_order(spark):
    import hashlib

    ids = [3, 40, 7, 100, 21, 5]
    ends = spark.createDataFrame([(b"a", i) for i in ids] + [(b"b", 1)], "node binary, conv_id long")
    found = {bytes(r.node): r.ends_sha256 for r in queries.id_digests(ends, size=10).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {b"a": digest("3,5,7,21,40,100"), b"b": digest("1")}


def plain_variants(texts: list[str | None]) -> list[tuple]:
    lower = str.maketrans({i: i + 32 for i in range(65, 91)})
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w, ""), root(w), n, len(around[w]), counts[form[w]] if w in form else -1) for w, n in counts.items())


@pytest.mark.parametrize("shard_words, at_once", [(spelling.SHARD_WORDS, spelling.QUERIES), (5, 3)])
def test_spelling_variants(spark, monkeypatch, shard_words, at_once):
    # Misspelt words made up for the test.
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(spelling, "QUERIES", at_once)
    rng, words = random.Random(9), []
    for _ in range(60):
        word = "".join(rng.choice("abéc") for _ in range(rng.randint(6, 10)))
        words += [word] * rng.choice([2, 30, 900])
        for _ in range(3):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "a", word[at] * 2, "É"]) + word[at + 1 :]] * rng.choice([1, 2, 20])
    rng.shuffle(words)
    texts = [*ODD, *(" ".join(words[i::10]) for i in range(10)), "ABCdefgh1Abcdefgh", "abcdefgh", "y" * 600 + " " + "y" * 600 + "." + "y" * 599, "y" * 599]
    found = spelling.variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, -1 if r.form_n is None else r.form_n) for r in found) == plain_variants(texts)


def test_spelling_without_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
