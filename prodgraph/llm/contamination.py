"""Benchmark decontamination: finds test items' word sequences in training texts.

Everything runs in Spark's own expressions.  Hashes of the benchmark's word
windows form a set that ships with the plan, or a table to join with if there are
many; it picks the windows of a text that may match, and a join on their words
confirms them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 10
MAX_HASHES = 200_000


def words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    plain = F.length(text) == F.octet_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array().cast("array<string>"))


def starts(tokens: Column, width: Column) -> Column:
    """The first places, from 1, of all windows of ``width`` words."""
    return F.when(F.size(tokens) >= width, F.sequence(F.lit(1), F.size(tokens) - width + 1)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``(window, width, item)`` of every window; an item of fewer than ``WIDTH`` words is one window."""
    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), words(F.col(f"`{text}`")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(WIDTH)))
    at = F.explode(starts(F.col("words"), F.col("width"))).alias("at")
    return items.select("*", at).select(F.slice("words", F.col("at"), F.col("width")).alias("window"), "width", "item").distinct()


def likely_places(docs: DataFrame, windows: DataFrame, sizes: list[int], text: str) -> DataFrame:
    """``(text_hash, places)``: where a text has windows with the hash of a benchmark window.

    Only hashes are joined.  Should two texts share a hash, each gets the places of
    both, which is harmless as the words there are compared later.
    """

    def hashed(width: int) -> Column:
        window = lambda at: F.xxhash64(F.slice("_words", at, width))
        return F.transform(starts(F.col("_words"), F.lit(width)), lambda at: F.struct(at.alias("at"), F.lit(width).alias("width"), window(at).alias("hash")))

    texts = docs.select(F.xxhash64(F.col(f"`{text}`")).alias("text_hash"), words(F.col(f"`{text}`")).alias("_words"))
    dealt = texts.select("text_hash", F.explode(F.concat(*map(hashed, sizes))).alias("place")).select("text_hash", "place.*")
    found = dealt.join(windows.select(F.xxhash64("window").alias("hash")).distinct(), "hash", "left_semi")
    return found.groupBy("text_hash").agg(F.collect_set(F.struct("at", "width")).alias("places"))


def overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with a struct column ``overlap`` for each row.

    It holds ``n_words``, ``n_hit`` (words inside a benchmark window that
    occurs in the text) and ``items``, the sorted ids of the items concerned.
    Null and empty texts have no words.  Repeated rows are reported one by one;
    a benchmark without words matches nothing.  A column named ``overlap`` is replaced.
    """
    windows = benchmark_windows(benchmark)
    sizes = [r.width for r in windows.select("width").distinct().collect()]
    hashes = windows.select(F.xxhash64("window").alias("hash")).distinct().limit(MAX_HASHES + 1).collect()
    known = {r.hash for r in hashes}

    def matches(width: int) -> Column:
        cut = lambda at: F.slice("_words", at, width)
        picked = F.filter(starts(F.col("_words"), F.lit(width)), lambda at: F.xxhash64(cut(at)).isin(known))
        return F.transform(picked, lambda at: F.struct(at.alias("at"), cut(at).alias("window")))

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "overlap")]
    rest = F.struct(*others) if others else F.struct(F.lit(0).alias("_"))
    none = F.array().cast("array<struct<at:int,window:array<string>>>")
    split = docs.select(F.monotonically_increasing_id().alias("row"), rest.alias("rest"), words(F.col(f"`{text}`")).alias("_words"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
    if len(known) > MAX_HASHES:
        split = split.join(likely_places(docs, windows, sizes, text), "text_hash", "left")
        cut = F.transform("places", lambda p: F.struct(p["at"].alias("at"), F.slice("_words", p["at"], p["width"]).alias("window")))
        found = F.coalesce(cut, none)
    else:
        found = F.concat(none, *map(matches, sizes))
    picked = split.select("row", "rest", F.size("_words").alias("n_words"), found.alias("picked"))
    hits = picked.select("row", "rest", "n_words", F.explode_outer("picked").alias("hit")).select("*", "hit.window").join(windows, "window", "left")
    spans = F.collect_set(F.when(F.col("item").isNotNull(), F.struct("hit.at", "width")))
    places = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1))))
    found = hits.groupBy("row").agg(
        F.first("rest").alias("rest"), F.first("n_words").alias("n_words"), spans.alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    )
    summary = F.struct(F.col("n_words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_hit"), "items")
    return found.select(*(["rest.*"] if others else []), summary.alias("overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, all columns unchanged."""
    whole = F.col(f"`{text}`")
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.md5(whole).alias("key"))
    leaked = overlap(docs.select(F.md5(whole).alias("key"), whole.alias("text")), benchmark).where("overlap.n_hit > 0").select("key").distinct()
    return marked.join(leaked, "key", "left_anti").select("row.*")
