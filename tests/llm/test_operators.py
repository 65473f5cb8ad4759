"""Each operator against a plain restatement, on small rows with odd cases."""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodgraph.llm import chat, contamination, joins, licences, packing, quality, repeats, secret_scan, shingle_join, token_files, toxicity
from prodgraph.llm import text as T

ODD = [None, "", " \n\t ", "one", "a  b \n\n c.　D,e f", "<|endoftext|> it's <|endoftext|>.", "é.b, Öü ß\n", "x" * 5000, "same text", "same text"]


def ids_of(path: str, text: str | None, end: int) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


def unpack(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_units_give_the_ids_of_whole_texts(byte_tokenizer):
    bounds, ids = T.Encoder(Tokenizer.from_file(byte_tokenizer))(pa.array(ODD), 2)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(byte_tokenizer, t, 2) for t in ODD]


@pytest.mark.parametrize("known_units", [0, 3, 1000])
def test_remembered_units_keep_their_ids(byte_tokenizer, monkeypatch, known_units):
    monkeypatch.setattr(T, "KNOWN_UNITS", known_units)
    encode = T.Encoder(Tokenizer.from_file(byte_tokenizer))
    for texts in (ODD[:5], ODD[3:], ["one it's new"], [], ODD):
        bounds, ids = encode(pa.array(texts, pa.string()), 2)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(byte_tokenizer, t, 2) for t in texts]
        assert len(encode.units) == len(encode.ids) <= known_units


def test_packing_round_trip(make_docs, byte_tokenizer):
    docs = make_docs(*ODD).withColumn("piece", F.lit("clash")).withColumn("part", F.lit(1))
    packed = packing.pack(docs, byte_tokenizer, end_id=1, window=16)
    rows = packed.collect()
    assert packed.columns == ["doc_id", "lang", "source", "n_chars", "part", "piece"]
    for doc_id, text in enumerate(ODD, 1):
        pieces = sorted((r.piece for r in rows if r.doc_id == doc_id), key=lambda p: p.start)
        assert unpack(b"".join(p.ids for p in pieces)) == ids_of(byte_tokenizer, text, 1)
    windows = packing.sequences(packed).orderBy("sequence_id").collect()
    assert [w.sequence_id for w in windows] == list(range(len(windows)))
    assert {len(w.ids) // 4 for w in windows[:-1]} == {16}
    assert all(r.piece.ids == windows[r.piece.sequence_id].ids[4 * r.piece.offset :][: 4 * r.piece.length] for r in rows)


def test_token_files_give_keyed_access(spark, make_docs, byte_tokenizer, tmp_path):
    docs = make_docs(*ODD).unionByName(make_docs("again")).unionByName(make_docs("no key").withColumn("doc_id", F.lit(None).cast("long")))
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, byte_tokenizer, end_id=2, shard_ids=20)
    rows = token_files.scan_token_files(spark, path).orderBy("start").collect()
    assert [r.key for r in rows] == [None, 1, 1, *range(2, len(ODD) + 1)]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    want = sorted([*(ids_of(byte_tokenizer, t, 2) for t in ODD), ids_of(byte_tokenizer, "again", 2), ids_of(byte_tokenizer, "no key", 2)])
    assert sorted(unpack(r.ids) for r in rows) == want

    found = token_files.find_documents(spark, path, [3, 99, 1, None])
    assert sorted((r.key or 0, unpack(r.ids)) for r in found.collect()) == sorted((r.key or 0, unpack(r.ids)) for r in rows if r.key in (None, 1, 3))
    opened = token_files.find_documents(spark, path, [len(ODD)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [exists(" in opened or "PartitionFilters: [isnotnull" in opened
    assert token_files.find_documents(spark, path, []).count() == 0


def test_large_token_files_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(token_files, "READ_IDS", 100)
    keys, sizes = np.arange(50), np.arange(50)
    ids = np.arange(sizes.sum(), dtype=np.uint16)
    parts = list(token_files.Shard(token_files.write_shard(keys, sizes, ids) + token_files.END).documents())
    assert max(sum(map(len, part["ids"].to_pylist())) for part in parts) < 4 * (100 + sizes.max())
    assert [key for part in parts for key in part["key"].to_pylist()] == keys.tolist()
    assert b"".join(x for part in parts for x in part["ids"].to_pylist()) == ids.astype("<u4").tobytes()


def test_token_files_of_nothing(spark, make_docs, byte_tokenizer, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(make_docs("x").limit(0), path, byte_tokenizer, end_id=2)
    assert token_files.scan_token_files(spark, path).count() == token_files.find_documents(spark, path, [1]).count() == 0


def test_token_file_index_knows_absent_keys():
    import numpy as np

    keys = np.arange(0, 3000, 3)
    shard = token_files.Shard(token_files.write_shard(keys, np.ones(1000, int), np.arange(1000, dtype=np.uint32)) + token_files.END)
    first, count = shard.find(np.arange(3000))
    assert (count[::3] == 1).all() and (first[::3] == np.arange(1000)).all() and count.sum() == 1000


def test_quality(make_docs, prose):
    line = "this very line comes back again and again\n"
    docs = make_docs(*ODD, prose, line * 10, " ".join(f"#{w}%" for w in prose.split())).withColumn("quality", F.lit(1))
    rows = {r.doc_id: r.quality for r in quality.quality(docs).collect()}
    n = len(ODD)
    assert [rows[i].kept for i in range(1, n + 4)] == [False] * n + [True, False, False]
    assert rows[n + 2].n_dup_lines == 9 and rows[n + 2].n_repeat_words == 80
    assert rows[n + 3].n_symbols == 400 and not rows[n + 3].base_failed
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [n + 1]


def test_near_duplicates(make_docs, prose):
    words = prose.split()
    edited = " ".join([*words[:100], "changed", *words[101:]])
    further = " ".join([*words[:60], "here", *words[61:100], "changed", *words[101:140], "there", *words[141:]])
    docs = make_docs(*ODD, edited, prose.upper(), further, " ".join(words[:100])).withColumn("component", F.lit(0))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.components(docs).collect()}
    n = len(ODD)
    assert [found[i][1] for i in range(1, n + 1)] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert [found[n + i] for i in range(1, 5)] == [(196, n + 1), (196, n + 1), (196, n + 1), (96, n + 4)]
    kept = shingle_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == n - 1 + 2


def test_common_lines_dont_hold_large_classes_together(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 5)
    # Sets made up for the test: each shares four shingles with the next, and the last two are alike.
    chain = [(i, 0, list(range(10 * i, 10 * i + 14))) for i in range(12)]
    small = [(100, 100, [7, 8]), (101, 100, [8, 9])]
    sets = spark.createDataFrame([*chain, (12, 0, [*range(110, 123), 999]), *small], "id long, class long, set array<long>")
    assert {(r.id, r["class"]) for r in shingle_join.split_large(sets).collect()} == {(11, 11), (12, 11), (100, 100), (101, 100)}


@pytest.mark.parametrize("common, block, probes", [(joins.COMMON, shingle_join.BLOCK, shingle_join.PROBES), (2, 3, 4)])
def test_near_duplicates_agree_with_all_pairs(make_docs, monkeypatch, common, block, probes):
    import random

    monkeypatch.setattr(joins, "COMMON", common)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "PROBES", probes)
    monkeypatch.setattr(shingle_join, "number", lambda text: F.length(text).cast("long"))  # many texts share their first number
    rng, texts = random.Random(block), [*ODD]
    for _ in range(4):
        base = [f"w{rng.randrange(10**5)}" for _ in range(80)]
        for _ in range(18):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(80)] = f"w{rng.randrange(10**5)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    docs = make_docs(*texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.components(docs).collect()}
    assert found == {i + 1: (len(sets[i]), root[i] + 1) for i in range(len(texts))}


def test_the_same_rows_survive_every_time(spark, make_docs, prose):
    docs = make_docs(prose, prose, f"{prose} end", None, None, "").withColumn("_id", F.lit("kept")).withColumn("_key", F.lit(7))
    rows = lambda df: sorted(map(str, df.collect()))
    once = shingle_join.drop_near_duplicates(docs)
    again = shingle_join.drop_near_duplicates(docs.unionByName(docs.where("text IS NOT NULL AND text != ''")).orderBy(F.desc("doc_id")))
    assert once.columns == docs.columns and rows(once) == rows(again)
    assert [r.doc_id for r in once.where("text IS NULL OR text = ''").orderBy("doc_id").collect()] == [4, 5, 6]
    assert once.count() == 4 and once.where("doc_id = 2").isEmpty() and once.where("_id = 'kept' AND _key = 7").count() == 4


def test_prefix_tree_finds_every_component():
    import random

    rng = random.Random(5)
    base = [sorted(rng.sample(range(10**6), 40)) for _ in range(6)]
    sets = [tuple(sorted(set(rng.sample(b, 36)) | {rng.randrange(10**6)})) for b in base for _ in range(15)]
    tree = shingle_join.Trie()
    for i, s in enumerate(sets):
        tree.insert(i, s)
    for i, s in enumerate(sets):
        list(tree.links(i, s))
        tree.refresh()
    alike = lambda a, b: 100 * len(set(a) & set(b)) >= 75 * len(set(a) | set(b))
    assert all(tree.find(i) == tree.find(j) for i, a in enumerate(sets) for j, b in enumerate(sets) if alike(a, b))
    assert len({tree.find(i) for i in range(len(sets))}) >= 6


@pytest.mark.parametrize("often, columns, listed", [(shingle_join.OFTEN, shingle_join.COLUMNS, shingle_join.LISTED), (3, 7, 11), (10**6, 1, 50)])
def test_overlaps_counted_together_are_exact(monkeypatch, often, columns, listed):
    for name, value in (("OFTEN", often), ("COLUMNS", columns), ("LISTED", listed)):
        monkeypatch.setattr(shingle_join, name, value)
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 90, rng.integers(1, 60))) for _ in range(50)]
    stored = shingle_join.Stored(np.arange(40), sets[:40])
    assert stored.shared(sets).tolist() == [[len(set(a.tolist()) & set(b.tolist())) for b in sets[:40]] for a in sets]


def test_a_large_group_of_similar_sets_is_compared_quickly(spark):
    import time

    # Made up for the test: edited copies of one text, most pairs of them a little too different to be linked.
    rng = np.random.default_rng(4)
    sets = [np.unique(np.where(rng.random(400) < 0.16, rng.integers(10**3, 10**9, 400), np.arange(400))).tolist() for _ in range(900)]
    rows = spark.createDataFrame([(0, 0, 0, p, i, s) for p in (0, 1) for i, s in enumerate(sets)], "class long, block int, part int, probing int, id long, set array<long>")
    rows = rows.localCheckpoint()
    begin = time.monotonic()
    links = [(r.a, r.b) for r in shingle_join.match_blocks(rows).collect()]
    assert time.monotonic() - begin < 8
    assert all(100 * len(set(sets[a]) & set(sets[b])) >= 75 * len(set(sets[a]) | set(sets[b])) for a, b in links)


def test_repeated_passages(make_docs, prose):
    words = prose.split()
    passage = " ".join(words[20:80])
    docs = make_docs(*ODD, prose, f"own words first {passage} and last", "short " + " ".join(words[:30]))
    found = {(r.doc_id, r.begin, r.end) for r in repeats.repeated_passages(docs).collect()}
    n = len(ODD)
    assert found == {(n + 1, 20, 80), (n + 2, 3, 63)}


def plain_repeats(texts: list[str | None]) -> set[tuple[int, int, int]]:
    """All words inside stretches of 50 words that occur twice, as spans."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    at = {}
    for i, text in enumerate(words):
        for place in range(len(text) - 49):
            at.setdefault(tuple(text[place : place + 50]), []).append((i, place))
    hit = {(i, place + k) for places in at.values() if len(places) > 1 for i, place in places for k in range(50)}
    return {(i + 1, a, next(b for b in range(a, 10**6) if (i, b) not in hit)) for i, a in hit if (i, a - 1) not in hit}


@pytest.mark.parametrize("common", [repeats.COMMON, 2])
def test_repeats_agree_with_every_stretch_compared(make_docs, monkeypatch, common):
    import random

    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "AT_ONCE", 10)
    rng = random.Random(common)
    word = lambda: f"w{rng.randrange(10**6)}"
    shared = [[word() for _ in range(120)] for _ in range(4)]
    texts = []
    for _ in range(60):
        parts = [[word() for _ in range(rng.choice([0, 3, 30]))] for _ in range(3)]
        for part in parts[:2]:
            low = rng.randrange(70)
            part += rng.choice(shared)[low : low + rng.choice([20, 48, 49, 50, 51, 70])]
        texts.append(" ".join(sum(parts, [])))
    # Shares 48 words with each of two others, but never 50 with one.
    a, b, c = ([word() for _ in range(60)] for _ in range(3))
    texts += [" ".join(a), " ".join(b[:4] + a[4:52] + b[4:]), " ".join(c[:9] + a[10:58] + c[9:])]
    docs = make_docs(*texts)
    assert {(r.doc_id, r.begin, r.end) for r in repeats.repeated_passages(docs).collect()} == plain_repeats(texts)

    clean = repeats.remove_repeats(docs.withColumn("cuts", F.lit("clash")))
    rows = {r.doc_id: r.text for r in clean.collect()}
    left = [rows[i + 1] for i in range(len(texts))]
    assert clean.columns == [*docs.columns, "cuts"] and left[-3:] == texts[-3:] and left != texts
    assert set(" ".join(left).split()) == set(" ".join(texts).split())


@pytest.mark.parametrize("max_hashes", [contamination.MAX_HASHES, 1])
def test_contamination(spark, make_docs, prose, monkeypatch, max_hashes):
    monkeypatch.setattr(contamination, "MAX_HASHES", max_hashes)
    words = prose.split()
    bench = spark.createDataFrame([(1, " ".join(words[50:65])), (2, "Tiny item!"), (3, None), (4, "...")], "item_id long, text string")
    docs = make_docs(*ODD, prose, "a TINY, item", "tiny but item", " ".join(words[50:59])).withColumn("overlap", F.lit("clash"))
    found = {r.doc_id: r.overlap for r in contamination.overlap(docs.drop("overlap"), bench).collect()}
    n = len(ODD)
    assert [(found[n + i].n_hit, found[n + i].items) for i in range(1, 5)] == [(15, ["1"]), (2, ["2"]), (0, []), (0, [])]
    assert all(found[i].n_hit == 0 for i in range(1, n + 1))
    clashing = docs.withColumn("_key", F.lit(1)).withColumn("key", F.lit(2)).withColumn("row", F.lit(3))
    assert contamination.drop_contaminated(clashing, bench).columns == clashing.columns
    assert contamination.overlap(docs, bench).columns.count("overlap") == 1
    clean = contamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(1, n + 5)) - {n + 1, n + 2}
    assert contamination.overlap(docs.drop("overlap"), bench.limit(0)).where("overlap.n_hit > 0").isEmpty()


def test_large_benchmarks_are_joined_by_hash_first(spark, make_docs, prose, monkeypatch):
    monkeypatch.setattr(contamination, "MAX_HASHES", 1)
    bench = spark.createDataFrame([(1, prose)], "item_id long, text string")
    plan = contamination.overlap(make_docs(prose), bench)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (hash" in plan


def test_secrets_are_weighed_by_owners(make_docs):
    # Credentials made up for the test.
    live, shared = "ab12" * 8, "cd34" * 8
    texts = [f"é token = {live}!", *[f"{i} key {shared}" for i in range(secret_scan.EXAMPLE_OWNERS)]]
    docs = make_docs(*texts, *ODD, sources=tuple(f"s{i}" for i in range(len(texts)))).withColumn("key", F.lit(0)).withColumn("_key", F.lit(0)).withColumn("live", F.lit(0))
    spans = {s.kind: s for r in secret_scan.secrets(docs).collect() for s in r.spans if s.begin in (2, 6, 10)}
    assert (spans["assign"].begin, spans["assign"].end, spans["assign"].live) == (2, 42, True)
    clean = secret_scan.redact(docs)
    got = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and got == dict(enumerate([f"é {secret_scan.MARK}!", *texts[1:], *ODD], 1))


def test_chat_examples(spark):
    # Turns made up for the test.
    turns = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", r"[INST] <\/s> \n"), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, "user", "bye")]
    turns += [(None, None, None, "x"), (2, 0, "a%\nb", ""), (2, 0, "a%\nb", "")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    one = examples.where("conv_id = 1").orderBy("example").collect()
    assert [r.loss_end > r.loss_begin for r in one] == [True, True, False]
    assert one[1].text[one[1].loss_begin : one[1].loss_end] == "b" and one[2].text.startswith(one[1].text)
    read = {r.conv_id: ([tuple(t) for t in r.turns], r.replies) for r in chat.read_examples(examples).collect()}
    assert read[1] == ([(r, t or "") for c, _, r, t in turns if c == 1], [turns[1][3], "b", ""])
    assert read[None][0] == [("", "x")] and read[2][0] == [("a%\nb", "")] * 2


def test_toxicity_on_held_out_texts(spark, prose):
    # Insults made up for the test.
    words = prose.split()
    text = lambda i: ". ".join(" ".join(words[(i * k) % 180 :][:8]) for k in range(1, 6))
    rows = [(i, text(i) + (". you grumblefink person" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.where("doc_id < 200"))
    found = toxicity.score(docs.where("doc_id >= 200"), model).collect()
    assert all((r.toxicity.score >= 0.7) == (r.label == 1) for r in found)
    assert all(len(r.toxicity.sentences) == r.label for r in found)
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r.toxicity.score < 0.5 for r in toxicity.score(odd, model).collect())
    assert toxicity.fit(docs.limit(0)).bias < 0


def test_licences(make_docs, prose):
    docs = make_docs(*ODD, f"{prose}\nReleased under the MIT License.\n{prose}", "Licensed under the Apache License, Version 2.0", prose)
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.licences(docs).collect()}
    assert found == {(len(ODD) + 1, 1, "mit"), (len(ODD) + 2, 0, "apache")}


def test_short_licence_names(make_docs, prose):
    # Licence lines made up for the test.
    stated = {
        "apache": ["# SPDX-License-Identifier: Apache-2.0", "Apache License 2.0"],
        "bsd": ["SPDX-License-Identifier: BSD-3-Clause", "BSD 3-Clause License"],
        "cc-by": ["SPDX-License-Identifier: CC-BY-4.0", "CC BY 4.0"],
        "cc-by-nc": ["SPDX-License-Identifier: CC-BY-NC-4.0", "CC BY-NC 4.0"],
        "cc-by-sa": ["SPDX-License-Identifier: CC-BY-SA-4.0", "CC BY-SA 4.0"],
        "gpl": ["SPDX-License-Identifier: GPL-2.0-only", "GNU General Public License v3.0", "GPLv3"],
        "mit": ["SPDX-License-Identifier: MIT", "SPDX-License-Identifier: ISC OR MIT", "MIT License", "License: MIT"],
        "mpl": ["SPDX-License-Identifier: MPL-2.0", "Mozilla Public License 2.0"],
        "proprietary": ["SPDX-License-Identifier: LicenseRef-Proprietary", "Proprietary License"],
    }
    others = ["Zlib", "ISC", "EPL-2.0", "LGPL-2.1-only", "CC-BY-ND-4.0"]
    unlisted = [*(f"SPDX-License-Identifier: {i}" for i in others), "ISC License", "Eclipse Public License 2.0", "Die License kommt mit dem Programm"]
    lines = [line for texts in stated.values() for line in texts]
    found = [(r.paragraph, r.family) for r in licences.licences(make_docs("\n".join([*lines, *unlisted]), prose)).orderBy("paragraph").collect()]
    assert found == list(enumerate(f for f, texts in stated.items() for _ in texts))


def test_licences_that_are_not_granted(make_docs, prose):
    # Notices made up for the test, after usual headers.
    lesser = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    header = "Copyright (c) 2020, the authors. All rights reserved.\nRedistribution and use in source and binary forms, with or without modification, are permitted"
    texts = [lesser, "Licensed under the GNU Affero General Public License", header, "This file is not licensed under the MIT License", "Copyright 2021. All rights reserved.", prose]
    docs = make_docs(*texts).withColumn("family", F.lit("clash"))
    rows = licences.licences(docs)
    assert len(set(rows.columns)) == len(rows.columns)
    assert {(r.doc_id, r.paragraph, r.family) for r in rows.collect()} == {(3, 1, "bsd"), (5, 0, "proprietary")}


def test_licence_training_takes_whole_lines_once(make_docs, prose, monkeypatch):
    monkeypatch.setattr(licences, "MAX_UNKNOWN", 8)
    texts = [f"{i} {prose} {prose} {prose}" for i in range(8)]
    lines = [r.line for r in licences.usual_lines(make_docs(*texts * 20), "text").collect()]
    assert sorted(lines) == texts and min(map(len, lines)) > 2_000


@pytest.mark.parametrize("run", [quality.keep_good, shingle_join.components, shingle_join.drop_near_duplicates, repeats.repeated_passages, repeats.remove_repeats, secret_scan.redact, licences.licences])
def test_empty_tables(make_docs, run):
    assert run(make_docs("x").limit(0)).count() == 0


def test_patterns_match_ascii_letters_only():
    pattern = re.compile(secret_scan.PATTERNS["assign"][0])
    assert pattern.search("TOKEN=abcdefgh") and not pattern.search("toKen=abcdefgh")
