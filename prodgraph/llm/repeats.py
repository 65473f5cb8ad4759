"""Passages that occur more than once in the corpus, by a sparse suffix array.

Only suffixes that begin at minimisers are kept: places that their own words
select, so equal passages keep equal places.  Sorting the suffixes puts those that
begin alike next to each other.  These are then compared further to the left and to
the right, until enough words agree with one of the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodgraph.llm import text as T
from prodgraph.session import staged

LEAST_WORDS = 50
GRAM = 5
SPAN = 16  # every so many neighbouring grams hold a minimiser
HEAD = 30  # words of a suffix that must be equal: at most LEAST_WORDS - GRAM - SPAN + 1
SIDE = LEAST_WORDS - HEAD  # words compared on either side of them
COMMON = 100_000  # places of a head that a task compares at most
AT_ONCE = 20_000


def minimisers(grams: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Word places of the lowest gram of every ``SPAN`` neighbours inside a text."""
    if len(grams) < SPAN:
        return np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, SPAN).argmin(axis=1) + np.arange(len(grams) - SPAN + 1)
    inside = at[SPAN - 1 :] - at[: len(at) - SPAN + 1] == SPAN - 1
    text = np.searchsorted(first, at, "right")
    return at[np.unique(lowest[inside & (text[SPAN - 1 :] == text[: len(at) - SPAN + 1])])]


def suffixes(offsets: np.ndarray, data: np.ndarray, hasher: T.RunHash) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(word hashes, first word of each text, places of kept suffixes, hashes of their heads)``."""
    data = T.lower_ascii()[data]
    starts, ends, first = T.runs(T.white_space_words()[data], offsets)
    words = hasher(data, starts, ends)
    at, grams = T.windows(words, first, GRAM)
    chosen = minimisers(grams, at, first)
    heads_at, heads = T.windows(words, first, HEAD)
    chosen = chosen[np.isin(chosen, heads_at)]
    return words, first, chosen, heads[np.searchsorted(heads_at, chosen)].view(np.int64)


def heads(texts: DataFrame) -> DataFrame:
    """``(id, place, head)`` of every kept suffix."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = T.RunHash()
        for batch in batches:
            for low, offsets, data in T.chunks(batch.column(1)):
                _, first, chosen, found = suffixes(offsets, data, hasher)
                text = np.searchsorted(first, chosen, "right") - 1
                ids = batch.column(0).take(pa.array(low + text))
                yield pa.RecordBatch.from_pydict({"id": ids, "place": (chosen - first[text]).astype(np.int32), "head": found})

    return texts.mapInArrow(cut, "id binary, place int, head long")


def contexts(texts: DataFrame) -> DataFrame:
    """``(id, place, head, left, right)`` of the ``places`` of each ``(id, text, places)``.

    ``left`` and ``right`` are the words before the suffix, nearest first, and
    those after its head, as 32-bit hashes; 0 stands for none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = T.RunHash()
        for batch in batches:
            for low, offsets, data in T.chunks(batch.column(1)):
                words, first, chosen, found = suffixes(offsets, data, hasher)
                text = np.searchsorted(first, chosen, "right") - 1
                wanted = batch.column(2).slice(low, len(first) - 1)
                places = wanted.flatten().to_numpy() + np.repeat(first[:-1], wanted.value_lengths().to_numpy())
                kept = np.isin(chosen, places)
                chosen, text, found = chosen[kept], text[kept], found[kept]
                short = (words.astype(np.uint32) | np.uint32(1)) if len(words) else np.ones(1, np.uint32)
                step = np.arange(SIDE)
                near = {}
                for side, at in (("left", chosen[:, None] - 1 - step), ("right", chosen[:, None] + HEAD + step)):
                    inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
                    values = np.where(inside, short[np.clip(at, 0, len(short) - 1)], 0).astype(">u4")
                    near[side] = T.binaries(np.arange(len(chosen) + 1) * 4 * SIDE, values)
                ids = batch.column(0).take(pa.array(low + text))
                yield pa.RecordBatch.from_pydict({"id": ids, "place": (chosen - first[text]).astype(np.int32), "head": found} | near)

    return texts.select("id", "text", "places").mapInArrow(cut, "id binary, place int, head long, left binary, right binary")


def keys(head: np.ndarray, near: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``LEAST_WORDS`` words that hold a head, and which exist: one column for each number of words before it."""
    hashes, sizes = {}, {}
    for side, words in near.items():
        hashes[side] = np.zeros((len(head), SIDE + 1), np.uint64)
        for i in range(SIDE):
            hashes[side][:, i + 1] = T.mix(hashes[side][:, i] + words[:, i].astype(np.uint64) * np.uint64(T.MIX[0]) + np.uint64(1))
        sizes[side] = np.cumprod(words != 0, axis=1).sum(axis=1)
    before = np.arange(SIDE + 1)
    exist = (before <= sizes["left"][:, None]) & (SIDE - before <= sizes["right"][:, None])
    both = T.mix(hashes["left"] + before.astype(np.uint64)) + np.uint64(3) * hashes["right"][:, ::-1]
    return T.mix(both ^ head.view(np.uint64)[:, None]), exist


def sides(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {side: np.frombuffer(b"".join(table[side].to_pylist()), ">u4").reshape(-1, SIDE) for side in ("left", "right")}


def reach(place: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(begin, end)`` of all the words that the columns of ``fits`` stand for; they overlap in the head."""
    most, least = SIDE - fits[:, ::-1].argmax(axis=1), fits.argmax(axis=1)
    return place - most, place + LEAST_WORDS - least


def matches(suffix: DataFrame) -> DataFrame:
    """``(id, begin, end, first)``: how far each suffix agrees with others to the left and right, ``LEAST_WORDS`` words at least.

    Each stretch of that length agrees with one other place as a whole.  The rows with
    ``first`` cover only those that have occurred before, in order of id and place.
    """
    found = "id binary, begin long, end long, first boolean"

    def judge(table: pa.Table) -> Iterator[pa.RecordBatch]:
        head, place = table["head"].to_numpy(), table["place"].to_numpy().astype(np.int64)
        hashes, exist = keys(head, sides(table))
        again, later = np.zeros_like(exist), np.zeros_like(exist)
        for i in range(SIDE + 1):  # the rows come in order of id and place
            rows = np.flatnonzero(exist[:, i])
            _, first, number, count = np.unique(hashes[rows, i], return_index=True, return_inverse=True, return_counts=True)
            again[rows, i] = count[number] > 1
            later[rows, i] = first[number] != np.arange(len(rows))
        for fits, all_places in ((again, True), (later, False)):
            rows = np.flatnonzero(fits.any(axis=1))
            begin, end = reach(place[rows], fits[rows])
            ids = table["id"].combine_chunks().take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array(begin), pa.array(end), pa.array(np.full(len(rows), not all_places))], ["id", "begin", "end", "first"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            head = batch["head"].to_numpy()
            if len(head) and held and sum(map(len, held)) >= AT_ONCE:
                cut = int(np.argmax(np.append(head, head[-1] + 1) != held[-1]["head"][-1].as_py()))
                held.append(batch.slice(0, cut))
                if cut < len(head):
                    yield from judge(pa.Table.from_batches(held))
                    held = [batch.slice(cut)]
            elif len(head):
                held.append(batch)
        if held:
            yield from judge(pa.Table.from_batches(held))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, exist = keys(batch["head"].to_numpy(), sides(batch))
            row, before = np.nonzero(exist)
            columns = {"id": batch["id"].take(pa.array(row)), "place": batch["place"].take(pa.array(row)), "before": before, "key": hashes[row, before].view(np.int64)}
            yield pa.RecordBatch.from_pydict(columns)

    # A head that very many places share is too much for one task.  Its places are compared
    # by their keys instead, which are counted before they are shuffled.
    common = staged(suffix.groupBy("head").count().where(F.col("count") > COMMON).select("head"), "common-heads")
    few = suffix.join(common, "head", "left_anti").repartition("head").sortWithinPartitions("head", "id", "place")
    near = few.select("id", "place", "head", "left", "right").mapInArrow(compare, found)
    if common.isEmpty():
        return near
    many = suffix.join(common, "head", "left_semi").select("id", "place", "head", "left", "right")
    many = many.mapInArrow(spread, "id binary, place int, before long, key long")
    place = F.struct("id", F.col("place") - F.col("before"))
    shared = many.groupBy("key").agg(F.min(place).alias("least"), F.max(place).alias("most")).where("least != most").select("key", "least")
    begin = F.col("place") - F.col("before")
    kept = many.join(shared, "key").select("id", begin.alias("begin"), (begin + LEAST_WORDS).alias("end"), F.explode(F.array(F.lit(False), place != F.col("least"))).alias("first"), (place != F.col("least")).alias("later"))
    return near.unionByName(kept.where("later OR NOT first").select("id", "begin", "end", "first").distinct())


def merged(spans: DataFrame) -> DataFrame:
    """``(id, begin, end)``: spans that touch or overlap as one."""
    order = Window.partitionBy("id").orderBy("begin", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new", F.coalesce((F.col("begin") > before).cast("int"), F.lit(1))).withColumn("run", F.sum("new").over(order))
    return runs.groupBy("id", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("run")


def text_id(text: str) -> Column:
    return F.unhex(F.md5(F.col(f"`{text}`")))


def text_matches(docs: DataFrame, text: str) -> DataFrame:
    """The ``matches`` among the different texts of ``docs``."""
    texts = docs.select(text_id(text).alias("id"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    shared = heads(texts).repartition("head").dropDuplicates(["head", "id", "place"])
    shared = shared.withColumn("n", F.count("*").over(Window.partitionBy("head"))).where("n > 1")
    places = shared.groupBy("id").agg(F.collect_list("place").alias("places"))
    return matches(staged(contexts(texts.join(places, "id").dropDuplicates(["id"])), "suffixes"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, begin, end)``: passages of at least ``LEAST_WORDS`` words that occur elsewhere too.

    Places are numbers of words parted by ASCII white space, from 0, end
    exclusive.  Elsewhere is another row or another place of the same text; upper
    and lower case in ASCII are the same.  Passages that touch or overlap come as
    one.  A text that several rows share is a passage as a whole.  Null and shorter
    texts have none.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), text_id(text).alias("id"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    copied = rows.groupBy("id").agg(F.count("*").alias("n"), F.first("text").alias("text")).where("n > 1")
    whole = copied.select("id", F.lit(0).cast("long").alias("begin"), words.cast("long").alias("end")).where(F.col("end") >= LEAST_WORDS)
    found = merged(text_matches(docs, text).where("NOT first").drop("first").unionByName(whole))
    return rows.select("key", "id").join(found, "id").select(F.col("key").alias(key), "begin", "end")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without passages that occur elsewhere before; all rows and columns stay.

    Before means in order of the texts' digests, then of place, so one copy of every
    passage remains.  Rows with equal texts stay equal: leave repeats of whole texts to
    a search for duplicates.  White space after a passage goes with it.
    """
    spans = merged(text_matches(docs, text).where("first").drop("first"))
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")).select(F.struct("id", "spans").alias("cuts"))
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    joined = docs.select(rest, text_id(text).alias("id")).join(spans, F.col("id") == F.col("cuts.id"), "left")
    schema = joined.select("row").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts = batch.column(0), []
            for whole, spans in zip(row.field(text), batch.column(1)):
                whole = whole.as_py()
                if whole is not None and spans.is_valid:
                    places = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", whole)] + [len(whole)]
                    for span in reversed(spans.as_py()):
                        whole = whole[: places[span["begin"]]] + whole[places[span["end"]] :]
                texts.append(whole)
            fields = [pa.array(texts, field.type) if field.name == text else row.field(i) for i, field in enumerate(row.type)]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(row.type))], ["row"])

    return joined.select("row", "cuts.spans").mapInArrow(cut, schema).select("row.*")
