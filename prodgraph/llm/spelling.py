"""Groups spelling variants: words one letter apart, led by the most frequent one.

Two words one error apart agree in full on one half of either word.  So each word
is sought twice: its first half matches exactly and the error may lie in the
second, then the other way round.  Words that could match this way share their
first or their last few letters, which sends them to the same task.  There an
FM-index over the delimited words keeps all places that continue a pattern as one
interval of suffix ranks, and every letter read narrows it.

An FM-index extends a match to one side only.  Going forwards, the words are
therefore indexed back to front.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodgraph.llm import text as T
from prodgraph.session import work_dir

LEAST_LETTERS = 7
LEAST_COUNT = 2
LEAD = 10  # a form is so many times as frequent as its variant
FIRST, LAST = LEAST_LETTERS // 2, LEAST_LETTERS - LEAST_LETTERS // 2  # letters that near words share at one end
SHARD_WORDS = 50_000
QUERIES = 20_000


def letters() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are ASCII letters, and which may end a letter from U+00C0 to U+00FF that begins with C3."""
    ascii_letters = np.zeros(256, bool)
    ascii_letters[[*range(65, 91), *range(97, 123)]] = True
    return ascii_letters, np.arange(256) // 64 == 2


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: the words of all texts and how often they occur.

    A word is a whole run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case.  Words of fewer than ``LEAST_LETTERS`` letters or ``LEAST_COUNT``
    occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, second = letters()
        lower = T.lower_ascii()
        for batch in batches:
            for _, offsets, data in T.chunks(batch.column(0), T.SLICE_BYTES):
                data = lower[data]
                pair = np.zeros(len(data) + 1, bool)
                pair[1:-1] = (data[:-1] == 0xC3) & second[data[1:]]
                member = plain[data] | pair[:-1] | pair[1:]
                starts, ends, _ = T.runs(member, offsets)
                points = np.concatenate([[0], np.cumsum(~second[data])])
                long = points[ends] - points[starts] >= LEAST_LETTERS
                starts, ends = starts[long], ends[long]
                edge = np.zeros(len(data) + 1, np.int8)
                edge[starts] += 1
                edge[ends] -= 1
                bounds = np.concatenate([[0], np.cumsum(ends - starts)])
                kept = data[np.cumsum(edge[:-1]).astype(bool)]
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(kept))
                found = pc.value_counts(words)
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class SuffixIndex:
    """An FM-index over words, each followed by a delimiter.

    A pattern's occurrences are the suffixes that begin with it: an interval of
    ranks in sorted order.  Sorted by letter and rank, the letters before the
    suffixes tell where an interval goes when a letter is put in front.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        """``codes`` holds all words' letters in a row, numbered from 1."""
        n_words, n = len(sizes), len(codes) + len(sizes)
        self.ends = np.cumsum(sizes + 1) - 1
        letter = np.zeros(n, np.int64)
        inner = np.ones(n, bool)
        inner[self.ends] = False
        letter[inner] = codes
        rank = letter + n_words - 1
        rank[self.ends] = np.arange(n_words)  # delimiters differ, so that no two suffixes are equal
        width = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - width] = rank[width:] + 1
            key = rank * (max(n, rank.max() + 1) + 1) + after
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            if rank[order[-1]] == n - 1:
                break
            width *= 2
        self.n, self.n_words, self.places = n, n_words, order
        self.before = letter[order - 1]
        self.steps = np.sort(self.before * n + np.arange(n))
        self.whole = np.flatnonzero(self.before == 0)  # ranks of suffixes that are whole words
        self.alphabet = np.unique(codes)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals once ``letter`` is put before their patterns."""
        return np.searchsorted(self.steps, letter * self.n + low), np.searchsorted(self.steps, letter * self.n + high)

    def branch(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(interval, letter)`` for every letter found before an interval, each once."""
        few = high - low <= len(self.alphabet)
        size = np.where(few, high - low, 0)
        row = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + low[row]
        base = self.alphabet[-1] + 1
        found = np.unique(row * base + self.before[at])
        found = found[found % base > 0]
        many = np.flatnonzero(~few)
        row = np.concatenate([found // base, np.repeat(many, len(self.alphabet))])
        return row, np.concatenate([found % base, np.tile(self.alphabet, len(many))])

    def words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of the word that an interval's pattern is as a whole; -1 if there is none."""
        at = np.searchsorted(self.whole, low)
        rank = np.append(self.whole, self.n)[at]
        return np.where(rank < high, np.searchsorted(self.ends, self.places[np.minimum(rank, self.n - 1)]), -1)


def near_words(index: SuffixIndex, codes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, word)``: indexed words one error away from a query, which agree on its last ``exact`` letters.

    Query ``i`` is ``codes[begins[i]:begins[i] + sizes[i]]``.
    """
    low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), index.n_words)
    for step in range(1, int(exact.max(initial=0)) + 1):
        go = np.flatnonzero((exact >= step) & (low < high))
        low[go], high[go] = index.extend(codes[begins[go] + sizes[go] - step], low[go], high[go])

    clean = np.flatnonzero(low < high)
    clean = clean, sizes[clean] - exact[clean], low[clean], high[clean]  # query, letters left, interval
    wrong = tuple(np.zeros(0, np.int64) for _ in range(4))
    pairs = []
    while len(clean[0]) or len(wrong[0]):
        query, left, low, high = clean
        next_letter = np.where(left > 0, codes[begins[query] + np.maximum(left, 1) - 1], 0)
        row, letter = index.branch(low, high)
        inside = index.extend(letter, low[row], high[row])
        alive = inside[0] < inside[1]
        row, letter, inside = row[alive], letter[alive], (inside[0][alive], inside[1][alive])
        same = letter == next_letter[row]
        replaced = ~same & (left[row] > 0)

        query2, left2, low2, high2 = wrong
        done = left2 == 0
        word = index.words(low2[done], high2[done])
        pairs.append((query2[done][word >= 0], word[word >= 0]))
        query2, left2, low2, high2 = (x[~done] for x in wrong)
        low2, high2 = index.extend(codes[begins[query2] + left2 - 1], low2, high2)
        alive = low2 < high2

        dropped = left > 0
        wrong = tuple(
            np.concatenate(parts)
            for parts in (
                (query2[alive], query[row], query[row[replaced]], query[dropped]),
                (left2[alive] - 1, left[row], left[row[replaced]] - 1, left[dropped] - 1),
                (low2[alive], inside[0], inside[0][replaced], low[dropped]),
                (high2[alive], inside[1], inside[1][replaced], high[dropped]),
            )
        )
        clean = query[row[same]], left[row[same]] - 1, inside[0][same], inside[1][same]
    found = np.unique(np.concatenate([q * index.n_words + w for q, w in pairs])) if pairs else np.zeros(0, np.int64)
    return found // index.n_words, found % index.n_words


def same_start(a: np.ndarray, b: np.ndarray, at: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` letters of ``a`` from ``at`` on equal those of ``b`` from ``other`` on."""
    same, open_ = np.ones(len(at), bool), np.arange(len(at))
    for i in range(int(size.max(initial=0))):
        open_ = open_[size[open_] > i]
        equal = a[at[open_] + i] == b[other[open_] + i]
        same[open_[~equal]] = False
        open_ = open_[equal]
    return same


def spelt(words: pa.Array, forwards: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(letters in a row, first letter of each word, sizes)``; ``forwards`` turns every word back to front."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    if forwards:
        codes = codes[np.repeat(2 * begins + sizes - 1, sizes) - np.arange(len(codes))]
    return codes, begins, sizes


class Shard:
    """Stored words with their counts, searched in one direction."""

    def __init__(self, words: pa.Array, n: np.ndarray, forwards: bool):
        self.words, self.n, self.forwards = words, n, forwards
        self.codes, self.begins, self.sizes = spelt(words, forwards)
        self.index = SuffixIndex(self.codes, self.sizes)
        self.order = pc.rank(words).to_numpy().astype(np.int64)

    def pairs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(query, stored word)`` of all that are one error apart.

        Going forwards they agree on the query's first half, otherwise on the second but
        not on the first, so no pair is found both ways.
        """
        codes, begins, sizes = spelt(words, self.forwards)
        first = sizes // 2
        query, word = near_words(self.index, codes, begins, sizes, first if self.forwards else sizes - first)
        if not self.forwards:
            size = first[query]
            apart = self.sizes[word] < size
            apart |= ~same_start(codes, self.codes, begins[query], self.begins[word], np.where(apart, 0, size))
            query, word = query[apart], word[apart]
        return query, word

    def summary(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        """For each of ``words`` with near ones how many there are, and the most frequent."""
        for low in range(0, len(words), QUERIES):
            part = words[low : low + QUERIES]
            query, near = self.pairs(part)
            order = np.lexsort((self.order[near], -self.n[near], query))
            at, first, count = np.unique(query[order], return_index=True, return_counts=True)
            best = near[order][first]
            columns = [part.take(pa.array(at)), pa.array(count), pa.array(self.n[best]), self.words.take(pa.array(best))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near_n", "near"])


def deal(words: DataFrame) -> DataFrame:
    """``(shard, stored, word, n)``: near words meet in a shard that stores one of them.

    A shard takes words with the same few letters at one end: even shards at the
    first, odd ones at the last.  Where very many words share these letters, several
    shards store a part of them each, and all are sought in every part.
    """
    shards = max(1, -(-words.count() // SHARD_WORDS))
    ends = F.array(F.struct(F.lit(0).alias("side"), F.substring("word", 1, FIRST).alias("key")), F.struct(F.lit(1).alias("side"), F.substring("word", -LAST, LAST).alias("key")))
    keyed = words.select("word", "n", F.explode(ends).alias("end")).select("word", "n", "end.*")
    common = keyed.groupBy("side", "key").count().where(F.col("count") > SHARD_WORDS)
    common = common.select("side", "key", F.ceil(F.col("count") / SHARD_WORDS).cast("int").alias("parts"))
    parts = keyed.join(common, ["side", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    shard = 2 * F.pmod(F.pmod(F.xxhash64("key"), F.lit(shards)) + F.col("part"), F.lit(shards)) + F.col("side")
    return dealt.select(shard.alias("shard"), (F.col("part") == F.pmod(F.xxhash64("word"), "parts")).alias("stored"), "word", "n")


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)``: how many near words there are, and the most frequent one."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, shard = None, [], None

        def build() -> Shard:
            rows = pa.Table.from_batches(held)
            return Shard(rows["word"].combine_chunks(), rows["n"].to_numpy(), number % 2 == 0)

        for batch in batches:
            names, stored = batch.column("shard").to_numpy(), batch.column("stored").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((names[1:] != names[:-1]) | (stored[1:] != stored[:-1])) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(names)]):
                if low == high:
                    continue
                if names[low] != number:
                    if held:
                        shard = build()
                        yield from shard.summary(shard.words)
                    number, held, shard = names[low], [], None
                rows = batch.slice(low, high - low)
                if stored[low]:
                    held.append(rows)
                    continue
                if held:
                    shard, held = build(), []
                    yield from shard.summary(shard.words)
                if shard:
                    yield from shard.summary(rows.column("word"))
        if held:
            shard = build()
            yield from shard.summary(shard.words)

    rows = deal(words).repartition("shard").sortWithinPartitions("shard", F.desc("stored"))
    found = rows.mapInArrow(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of ``docs`` with the form and the root of each: ``word, form, root, n, n_near, form_n``.

    Words are near if they differ by exactly one inserted, deleted or replaced
    letter.  A word's form is its most frequent near word (of several the first in
    code-point order) if that is ``LEAD`` times as frequent as the word itself.
    The root is where following the forms ends.  Words without a form have a null
    ``form`` and ``form_n`` and are their own root.  Null and empty texts have no
    words; repeated rows count each time.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "words")
    word_counts(docs, text).write.parquet(f"{path}/counts")
    words = spark.read.parquet(f"{path}/counts")
    led = F.col("near_n") >= LEAD * F.col("n")
    formed = words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("near")).alias("form"), F.when(led, F.col("near_n")).alias("form_n")
    )
    formed.write.parquet(f"{path}/forms")
    formed = spark.read.parquet(f"{path}/forms")

    # Each round doubles how many forms a root lies away.  Counts grow at least LEAD-fold
    # from form to form, so few rounds reach every end.
    roots, rounds = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer.write.parquet(f"{path}/roots-{rounds}")
        roots = spark.read.parquet(f"{path}/roots-{rounds}")
        if roots.where("moved").isEmpty():
            break
        roots, rounds = roots.drop("moved"), rounds + 1
    found = formed.join(roots.drop("moved"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
