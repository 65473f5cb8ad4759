"""Feeds imported from files, their quarantines, and how often a feed is read."""

from __future__ import annotations

import uuid

import pytest

from prodgraph.operators import dictionaries as D
from prodgraph.plans import dictionary_jobs, loads
from prodgraph.session import staged


def write_feeds(spark, folder: str) -> None:
    """A few feed files made up for the test, good and bad lines in each."""
    files = {
        "wordfeed/2026-12-20/word2id": ["tea\t12", "mug\t+7\tmore", "pot\t1e3", "alone"],
        "wordfeed/2026-12-13/word2id": ["old\t1"],
        "similar/2026-12-14/a b": ["tea\tmate:2,", "none\t"],
        "similar/2026-12-14/c": ["\"q\t\tx"],
        "relation/version=2026-12-14/category=007": ["drink\ttea:1,mate:2", "bad\t,,"],
        "relation/version=2026-12-14/category=tea+cup & 手": ["set\ttea", "set\ttea"],
        "relation/version=2026-12-07/category=007": ["drink\told"],
    }
    for path, lines in files.items():
        spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(f"{folder}/{path}")


WANTED = [
    ("similar_words", "2026-12-14", "", "", '"q', ""),
    ("similar_words", "2026-12-14", "", "", "tea", "mate:2,"),
    ("word_ids", "2026-12-20", "", "", "mug", "7"),
    ("word_ids", "2026-12-20", "", "", "tea", "12"),
    ("word_relations", "2026-12-14", "007", "lower", "drink", "tea,mate"),
    ("word_relations", "2026-12-14", "007", "upper", "mate", "drink"),
    ("word_relations", "2026-12-14", "007", "upper", "tea", "drink"),
    ("word_relations", "2026-12-14", "tea+cup & 手", "lower", "set", "tea"),
    ("word_relations", "2026-12-14", "tea+cup & 手", "lower", "set", "tea"),
    ("word_relations", "2026-12-14", "tea+cup & 手", "upper", "tea", "set,set"),
]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_import_replaces_only_what_it_loads(spark, tmp_path, scheme):
    write_feeds(spark, str(tmp_path))
    db = f"imported_{uuid.uuid4().hex[:8]}"
    load = lambda word_date, version: loads.import_dictionary_files(spark, f"{scheme}{tmp_path}", db, word_date, "2026-12-14", version)
    load("2026-12-13", "2026-12-07")
    for _ in range(2):
        assert sorted(tuple(r) for r in load("2026-12-20", "2026-12-14").collect()) == WANTED
    assert [r.product_word for r in spark.table(f"{db}.word_ids").where("snapshot_date = '2026-12-13'").collect()] == ["old"]
    rejects = lambda table: sorted((r.path.rsplit("/", 1)[0], r.line, r.reason) for r in spark.table(f"{db}.{table}").collect())
    assert rejects("word_id_rejects") == [("wordfeed/2026-12-20/word2id", "alone", "fields"), ("wordfeed/2026-12-20/word2id", "pot\t1e3", "id")]
    assert rejects("similar_word_rejects") == [("similar/2026-12-14/a b", "none\t", "fields")]
    assert rejects("relation_rejects") == [("relation/version=2026-12-14/category=007", "bad\t,,", "list")]


@pytest.mark.parametrize("job, feed", [("word_ids", "word_ids"), ("similar_words", "similar_words"), ("lower_words", "word_relations")])
def test_rejected_lines_are_quarantined(spark, sf001, tmp_path, job, feed):
    getattr(dictionary_jobs, job)(spark, sf001, quarantine=str(tmp_path / "rejects"))
    rows = lambda df: sorted(tuple(r) for r in df.select("path", "line", "reason").collect())
    kept = spark.read.parquet(str(tmp_path / "rejects"))
    assert rows(kept) == rows(dictionary_jobs.feed_rejects(spark, sf001).where(f"feed = '{feed}'")) and kept.count()


def test_relations_come_from_one_parse(spark, sf001):
    parsed = staged(D.parsed_relations(dictionary_jobs.feed_lines(spark, sf001), "2026-12-14"), "parsed")
    relations, rejects = D.word_relations(parsed)
    assert not any("feed_lines" in path for path in relations.inputFiles() + rejects.inputFiles())
    assert not any("feed_lines" in path for path in dictionary_jobs.word_relations(spark, sf001).inputFiles())


def test_other_version_folders_are_left_alone(spark):
    from prodgraph.streaming.feeds import lower_word_outcomes

    rows = [("relation/version=V/category=c/f", "a\tb"), ("relation/v=V/c=c/f", "a\tb")]
    lines = spark.createDataFrame(rows, "path string, line string")
    assert D.lower_words(lines)[0].count() == lower_word_outcomes(lines).count() == 1
