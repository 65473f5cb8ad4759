"""Streaming ingestion: exact results, restart without loss or repeats, order independence."""

from __future__ import annotations

import os
import tempfile

from prodgraph.operators import dictionaries as D
from prodgraph.streaming import feeds as SF
from prodgraph.streaming import weights as SW

# Feed files made up for the test: two dates, the older one arriving last.
FILES = {
    "wordfeed/2026-12-20/word2id/part-0": (["tea\t1", "mug\t+2", "bad\t1e3", "cup"], 2_000_000_000),
    "wordfeed/2026-12-20/word2id/part-1": (["pot\t3", "pot\t3"], 2_000_000_100),
    "wordfeed/2026-12-13/word2id/part-0": (["old\t012", "x\t9223372036854775808"], 2_000_000_200),
}


def _write_files(root):
    for rel, (lines, mtime) in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(f"{x}\n" for x in lines))
        os.utime(path, (mtime, mtime))


def _expected():
    out = []
    for rel, (lines, _) in FILES.items():
        date = rel.split("/")[1]
        for line in lines:
            f = line.rstrip("\t").split("\t")
            if len(f) >= 2 and f[1].lstrip("+-").isdigit() and f[1][:1] in "+-0123456789":
                v = int(f[1])
                if -(2**63) <= v < 2**63:
                    out.append((date, v, f[0]))
    return sorted(out)


def _rows(spark, out):
    df = SF.committed(spark, out).select("dt", "id", "product_word")
    return sorted((str(r[0]), r[1], r[2]) for r in df.collect())


def test_word_id_stream_restarts_without_loss_or_repeats(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    _write_files(f"{run}/feeds")
    args = (spark, f"{run}/feeds", f"{run}/out", f"{run}/ck")
    first = SF.ingest_word_ids(*args, max_batches=1, files_per_batch=1)
    assert first >= 1
    SF.ingest_word_ids(*args, files_per_batch=1)
    assert _rows(spark, f"{run}/out") == _expected()
    rejects = SF.committed(spark, f"{run}/out", "rejected")
    assert sorted(r["reason"] for r in rejects.collect()) == ["fields", "id", "id"]
    # A third run finds nothing new and changes nothing.
    assert SF.ingest_word_ids(*args, files_per_batch=1) == 0
    assert _rows(spark, f"{run}/out") == _expected()


def test_read_text_feed_gives_relative_paths(spark):
    from prodgraph.sources.feeds import read_text_feed

    run = tempfile.mkdtemp(prefix="feed-")
    path = os.path.join(run, "relation", "version=2026-12-14", "category=tea+coffee & 家", "part-0")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a\tb:1\n")
    other = os.path.join(run, "wordfeed", "2026-12-20", "word2id", "part-0")
    os.makedirs(os.path.dirname(other))
    with open(other, "w", encoding="utf-8") as fh:
        fh.write("tea\t1\n")
    df = read_text_feed(spark, run)
    assert sorted(r["path"] for r in df.collect()) == [
        "relation/version=2026-12-14/category=tea+coffee & 家/part-0",
        "wordfeed/2026-12-20/word2id/part-0",
    ]
    lower, _ = D.lower_words(df, "2026-12-14")
    assert [r["category"] for r in lower.collect()] == ["tea+coffee & 家"]


def test_latest_weights_ignore_arrival_order(spark):
    rows = [
        ("e1", 1, 0.5, "2026-12-13"),
        ("e1", 1, 0.7, "2026-12-20"),
        ("e1", 1, 0.9, "2026-12-20"),
        ("e1", 1, float("nan"), "2026-12-21"),
        ("e2", 2, None, "2026-12-20"),
        ("e2", 2, 0.1, "2026-12-06"),
    ]
    results = []
    for order in (rows, list(reversed(rows))):
        run = tempfile.mkdtemp(prefix="weights-")
        for i, r in enumerate(order):
            spark.createDataFrame([r], SW.WEIGHT_ROW_SCHEMA).write.parquet(f"{run}/src/p{i}")
            for name in os.listdir(f"{run}/src/p{i}"):
                os.utime(f"{run}/src/p{i}/{name}", (1_900_000_000 + i, 1_900_000_000 + i))
        SW.maintain_latest_weights(spark, f"{run}/src/*", f"{run}/out", f"{run}/ck", max_batches=2)
        SW.maintain_latest_weights(spark, f"{run}/src/*", f"{run}/out", f"{run}/ck")
        results.append(sorted(tuple(r) for r in SW.current_weights(spark, f"{run}/out").collect()))
    assert results[0] == results[1] == [("e1", 1, "2026-12-20", 0.9), ("e2", 2, "2026-12-06", 0.1)]
