"""N-gram Jaccard join: links texts whose sets of word shingles are alike.

A text's shingles are hashed, which also puts them in one global order.  Two alike
sets must share several of their lowest hashes, and a shared one must be among
the rarest of those.  That rule leaves few texts with a possible partner and
splits these into classes.  Within a class most texts are linked to its first one
directly.  The rest is stored in blocks that the class is matched against, many
pairs of sets at a time, since groups of similar texts grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodgraph.llm import text as T
from prodgraph.llm.joins import look_up
from prodgraph.operators.traversal import connected_components
from prodgraph.session import staged

WIDTH = 5
PERCENT = 75
SPARE = 8  # one in so many shingles is added to the prefix, and as many must be shared
BLOCK = 1_000  # stored sets that are searched together
PROBES = 10_000  # sets that search them in one task
FEW = 4  # stored sets from which on counting many overlaps at once is quicker than a tree
TOGETHER = 250  # probing sets whose overlaps are counted at once
OFTEN = 32  # stored sets with a shingle that is counted by matrices
COLUMNS = 4_096  # shingles in a matrix
LISTED = 100_000  # shingles of probing sets whose lists are followed at once


def least_partner(size: int) -> int:
    """The smallest set that can be alike to one of ``size``."""
    return -(-PERCENT * size // 100)


def must_share(size):
    """How many prefix shingles two sets share at least, if the smaller one has ``size``."""
    return np.maximum(size // SPARE, 1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingle hashes in ascending order: ``(offsets, int64 hashes)``.

    A text with fewer than ``WIDTH`` words has its whole word sequence as one shingle.
    """
    lower, space, hasher = T.lower_ascii(), T.white_space_words(), T.RunHash()
    sizes, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for _, offsets, data in T.chunks(texts):
        data = lower[data]
        starts, ends, first = T.runs(space[data], offsets)
        hashes = hasher(data, starts, ends)
        at, values = T.windows(hashes, first, WIDTH)
        text = np.searchsorted(first, at, "right") - 1
        for width in range(1, WIDTH):
            short = np.flatnonzero(np.diff(first) == width)
            ends_at, more = T.windows(hashes, first, width)
            values = np.concatenate([values, more[np.isin(ends_at, first[short])]])
            text = np.concatenate([text, short])
        values = (values >> np.uint64(1)).view(np.int64)
        order = np.argsort(values)
        order = order[np.argsort(text[order].astype(np.min_scalar_type(len(first))), kind="stable")]
        text, values = text[order], values[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
        sizes.append(np.bincount(text[new], minlength=len(first) - 1))
        found.append(values[new])
    return np.cumsum(np.concatenate(sizes)), np.concatenate(found)


class Trie:
    """A prefix tree of ascending sets, with runs of shingles that no set leaves kept as one edge."""

    def __init__(self):
        self.parent: dict[int, int] = {}
        self.root = Node((), 0)

    def find(self, x: int) -> int:
        parent = self.parent
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    def insert(self, name: int, items: tuple[int, ...]) -> None:
        node, at, size = self.root, 0, len(items)
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if at == size:
                node.names.append(name)
                return
            child = node.children.get(items[at])
            if child is None:
                child = node.children[items[at]] = Node(items[at:], size)
                at = size
            else:
                edge = child.edge
                same = next((i for i, (a, b) in enumerate(zip(edge, items[at:])) if a != b), min(len(edge), size - at))
                if same < len(edge):
                    upper = Node(edge[:same], child.depth - len(edge) + same)
                    upper.least, upper.most = child.least, child.most
                    upper.children[edge[same]] = child
                    child.edge = edge[same:]
                    node.children[items[at]] = child = upper
                at += same
            node = child

    def refresh(self) -> None:
        """Marks the subtrees whose sets are all in one component."""
        order, stack = [], [self.root]
        while stack:
            order.append(node := stack.pop())
            stack.extend(node.children.values())
        for node in reversed(order):
            inside = {self.find(x) for x in node.names} | {c.whole if c.whole is None else self.find(c.whole) for c in node.children.values()}
            node.whole = inside.pop() if len(inside) == 1 else None

    def links(self, name: int, items: tuple[int, ...]) -> Iterator[int]:
        """Alike sets, one for each component that ``name`` wasn't in."""
        own, size, find = set(items), len(items), self.find
        low, high = least_partner(size), 100 * size // PERCENT
        stack = [(self.root, 0)]
        while stack:
            node, shared = stack.pop()
            if node.whole is not None and find(node.whole) == find(name):
                continue
            for other in node.names:
                if 100 * shared >= PERCENT * (size + node.depth - shared) and find(other) != find(name):
                    self.parent[find(other)] = find(name)
                    yield other
            for child in node.children.values():
                if child.most < low or child.least > high:
                    continue
                overlap = shared + len(own.intersection(child.edge))
                left = min(size - bisect_right(items, child.edge[-1]), child.most - child.depth)
                if (100 + PERCENT) * (overlap + left) >= PERCENT * (size + max(child.least, low)):
                    stack.append((child, overlap))


class Node:
    __slots__ = ("edge", "depth", "children", "names", "least", "most", "whole")

    def __init__(self, edge: tuple[int, ...], depth: int):
        self.edge, self.depth, self.children, self.names = edge, depth, {}, []
        self.least, self.most, self.whole = 1 << 62, 0, None


class Stored:
    """Sets that others are compared with: ``names`` and ``sets`` of int64 hashes, all different within a set.

    Overlaps are counted for many pairs at once: over shingles that many of the sets
    have by a product of 0/1 matrices, over the others along the lists of their sets.
    """

    def __init__(self, names: np.ndarray, sets: list[np.ndarray]):
        self.names, self.sizes = names, np.array([len(s) for s in sets])
        self.label = np.arange(len(names))  # equal for sets that links found so far connect
        self.shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
        self.owners = np.repeat(np.arange(len(names)), self.sizes)[np.argsort(column, kind="stable")]
        self.counts = np.bincount(column, minlength=len(self.shingles))
        self.starts = np.cumsum(self.counts) - self.counts

    def shared(self, sets: list[np.ndarray]) -> np.ndarray:
        """How many shingles each of ``sets`` has in common with each stored one."""
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.minimum(np.searchsorted(self.shingles, values), len(self.shingles) - 1)
        known = self.shingles[column] == values
        row, column = row[known], column[known]
        total = np.zeros((len(sets), len(self.names)), np.float32)
        often = self.counts[column] >= OFTEN
        for at in range(0, np.count_nonzero(~often), LISTED):
            mine, theirs = row[~often][at : at + LISTED], column[~often][at : at + LISTED]
            n = self.counts[theirs]
            entry = np.arange(n.sum()) + np.repeat(self.starts[theirs] - np.cumsum(n) + n, n)
            pairs = np.repeat(mine, n) * len(self.names) + self.owners[entry]
            total += np.bincount(pairs, minlength=total.size).reshape(total.shape)
        row, column = row[often], column[often]
        common = np.unique(column)
        for at in range(0, len(common), COLUMNS):
            part = common[at : at + COLUMNS]
            inside = (column >= part[0]) & (column <= part[-1])
            left, right = np.zeros((len(sets), len(part)), np.float32), np.zeros((len(part), len(self.names)), np.float32)
            left[row[inside], np.searchsorted(part, column[inside])] = 1
            n = self.counts[part]
            entry = np.arange(n.sum()) + np.repeat(self.starts[part] - np.cumsum(n) + n, n)
            right[np.repeat(np.arange(len(part)), n), self.owners[entry]] = 1
            total += left @ right
        return total.astype(np.int64)

    def links(self, names: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Links ``(name, stored name)`` that connect each of ``sets`` with all stored ones alike to it."""
        shared = self.shared(sets)
        sizes = np.array([len(s) for s in sets])[:, None] + self.sizes
        for name, close in zip(names.tolist(), 100 * shared >= PERCENT * (sizes - shared)):
            found = np.flatnonzero(close)
            labels, first = np.unique(self.label[found], return_index=True)
            yield from ((name, other) for other in self.names[found[first]].tolist() if other != name)
            if len(labels) > 1:
                self.label[np.isin(self.label, labels)] = labels[0]


def few_stored(names: np.ndarray, sets: list[np.ndarray]) -> Callable[[np.ndarray, list[np.ndarray]], Iterator[tuple[int, int]]]:
    """Does as ``Stored.links``, with a prefix tree."""
    tree = Trie()
    for name, items in zip(names.tolist(), sets):
        tree.insert(name, tuple(items.tolist()))

    def links(names: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        tree.refresh()
        for name, items in zip(names.tolist(), sets):
            yield from ((name, other) for other in tree.links(name, tuple(items.tolist())))

    return links


def prefixes(texts: DataFrame) -> DataFrame:
    """``(id, size, shingle)`` of the lowest hashes of each ``(id, text)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, hashes = shingles(batch.column(1))
            sizes = np.diff(bounds)
            taken = np.minimum(sizes - least_partner(sizes) + must_share(sizes), sizes)
            row = np.repeat(np.arange(len(sizes)), taken)
            at = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken) + bounds[row]
            yield pa.RecordBatch.from_pydict({"id": batch.column(0).take(pa.array(row)), "size": sizes[row], "shingle": hashes[at]})

    return texts.mapInArrow(cut, "id long, size long, shingle long")


def connected_by_rare(rows: DataFrame, least: Column) -> DataFrame:
    """``(id, class)`` of the sets that may have a partner, from their ``(id, size, shingle)``.

    A set shares ``least`` of its shingles with each partner, so one of these is among
    the rarest of those that it shares with any set.
    """
    by_shingle = Window.partitionBy("shingle")
    shared = rows.withColumn("n", F.count("*").over(by_shingle)).where("n > 1")
    sets = shared.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    rarest = F.slice("shared", F.lit(1), F.size("shared") - least + 1)
    keys = sets.where(F.size("shared") >= least).select("id", F.explode(rarest).alias("key")).select("id", "key.shingle")
    edges = keys.withColumn("first", F.min("id").over(by_shingle)).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    edges = staged(edges.distinct(), "candidates")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id"))
    return connected_components(nodes, edges).withColumnRenamed("component", "class")


def classes(texts: DataFrame) -> DataFrame:
    """``(id, class)`` of the texts that may have a partner; alike texts are in the same class."""
    rows = prefixes(texts).repartition("shingle").dropDuplicates(["shingle", "id"])
    return connected_by_rare(rows, F.greatest(F.floor(F.ceil(F.col("size") * PERCENT / 100) / SPARE), F.lit(1)).cast("int"))


def split_large(sets: DataFrame) -> DataFrame:
    """``(id, class, set)`` with the classes of more than ``BLOCK`` sets taken apart.

    Short texts with a common line chain unlike ones together, the more the larger the
    corpus.  Whole sets instead of their lowest hashes tell these apart, as partners
    share most of their shingles.  Sets without a possible partner are left out.
    """
    large = staged(sets.groupBy("class").count().where(F.col("count") > BLOCK).select("class"), "large-classes")
    chained = sets.join(large, "class", "left_semi")
    rows = chained.select("id", F.size("set").alias("size"), F.explode("set").alias("shingle")).repartition("shingle")
    finer = connected_by_rare(rows, F.ceil(F.col("size") * PERCENT / 100).cast("int"))
    apart = staged(chained.drop("class").join(finer, "id").select("id", "class", "set"), "split-classes")
    return sets.join(large, "class", "left_anti").select("id", "class", "set").unionByName(apart)


def with_shingles(texts: DataFrame) -> DataFrame:
    """``(id, class, set)``: ``texts`` with their shingles in ascending order."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, hashes = shingles(batch.column(2))
            sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sets], ["id", "class", "set"])

    return texts.select("id", "class", "text").mapInArrow(add, "id long, class long, set array<long>")


def alike(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= PERCENT * (F.size(a) + F.size(b) - shared)


def match_blocks(rows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the stored and the probing sets of each ``(class, block, part)``."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, names, sets, search = None, [], [], None
        for batch in batches:
            links: list[tuple[int, int]] = []
            keys = np.stack([c.to_numpy() for c in batch.columns[:4]], axis=1)
            bounds = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            ids, bag = batch.column(4).to_numpy(), batch.column(5)
            for start, end in zip([0, *bounds], [*bounds, len(keys)]):
                *group, probing = keys[start].tolist()
                if group != at:
                    at, names, sets, search = group, [], [], None
                for low in range(start, end, TOGETHER):
                    high = min(low + TOGETHER, end)
                    some = [bag[i].values.to_numpy() for i in range(low, high)]
                    if not probing:
                        names.append(ids[low:high])
                        sets += some
                    elif sets:
                        if search is None:
                            stored = np.concatenate(names)
                            search = few_stored(stored, sets) if len(sets) < FEW else Stored(stored, sets).links
                        links += search(ids[low:high], some)
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    group = ["class", "block", "part"]
    ordered = rows.repartition(*group).sortWithinPartitions(*group, "probing", "id")
    return ordered.select(*group, "probing", "id", "set").mapInArrow(match, "a long, b long")


def text_links(texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all alike texts of ``texts`` (``id``, ``text``; equal ids have equal texts)."""
    found = texts.join(classes(texts), "id").dropDuplicates(["id"])
    sets = split_large(staged(with_shingles(found), "shingles"))

    first = sets.where(F.col("id") == F.col("class")).select("class", F.col("set").alias("first"))
    judged = staged(look_up(sets, first, "class").select("id", "class", alike("set", "first").alias("linked")), "compared")
    direct = judged.where("linked AND id != class").select(F.col("id").alias("a"), F.col("class").alias("b"))

    # Each block of the sets that are left meets the whole class, in parts of bounded size.
    apart = judged.where("NOT linked").select("id")
    count = lambda n, size: F.ceil(n / size).cast("int")
    sizes = judged.groupBy("class").agg(count(F.count_if(~F.col("linked")), BLOCK).alias("blocks"), count(F.count("*"), PROBES).alias("parts"))
    sizes = staged(sizes.where("blocks > 0"), "blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = sets.join(sizes, "class")
    block, part = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int")
    stored = dealt.join(apart, "id", "left_semi").select("id", "class", block.alias("block"), every("parts").alias("part"), F.lit(0).alias("probing"), "set")
    probing = dealt.select("id", "class", every("blocks").alias("block"), part.alias("part"), F.lit(1).alias("probing"), "set")
    return direct.unionByName(match_blocks(stored.unionByName(probing)))


def number(text: Column) -> Column:
    return F.xxhash64(text)


def with_ids(docs: DataFrame, text: str) -> DataFrame:
    """``(row, text, id)`` of ``docs``: all columns as one, and a number for each different text; null without words.

    A 64-bit hash numbers the texts.  In a very large corpus a few share theirs by
    chance; all but one of these get another, so that 128 bits tell texts apart.
    """
    whole = F.col(f"`{text}`")
    numbered = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), whole.alias("text"), number(whole).alias("hash"), F.md5(whole).alias("digest"))
    seen = numbered.where("digest IS NOT NULL").groupBy("hash").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    unclear = staged(seen.where("least != most").select("hash", "least"), "shared-hashes")
    joined = numbered.join(unclear, "hash", "left")
    own = F.when(F.col("digest") != F.col("least"), F.xxhash64("digest", F.lit(1))).otherwise(F.col("hash"))
    return joined.select("row", "text", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), own).alias("id"))


def groups(marked: DataFrame) -> DataFrame:
    """``(id, component)`` of every text of ``with_ids`` that is linked with another one."""
    links = staged(text_links(marked.where("id IS NOT NULL").select("id", "text")), "links")
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("id")), links)


def components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs`` its ``key``, ``n_shingles`` and ``component_id``.

    Texts are linked when their sets of ``WIDTH``-word shingles have a Jaccard
    similarity of ``PERCENT`` percent or more.  ``component_id`` is the smallest
    key that links of links reach.  Words are lower-cased in ASCII.  Null texts
    and texts without words are linked with nothing and keep their own key.  Rows
    with the same text are compared once.  Null keys take no part in the minimum.
    """
    marked = with_ids(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), "text")
    rows = shingle_counts(marked.select("row.key", "id", "text"))
    named = rows.join(groups(marked), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("component_id"))
    found = named.join(smallest, "component", "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each component of alike texts, all columns unchanged.

    The text with the smallest number stays.  Of rows with that text it is the one with
    the smallest ``key``, nulls first, and of these the one whose columns have the
    smallest hash, so every run keeps the same rows.  Rows whose text is null or has no
    words all stay.
    """
    marked = with_ids(docs, text)
    later = groups(marked).where("id != component").select("id")
    order = F.struct(F.col("row").getField(key), F.xxhash64("row"))
    single = marked.where("id IS NOT NULL").join(later, "id", "left_anti").groupBy("id").agg(F.min_by("row", order).alias("row"))
    return single.select("row.*").unionByName(marked.where("id IS NULL").select("row.*"))


def shingle_counts(texts: DataFrame) -> DataFrame:
    """``texts`` with ``n_shingles``, the size of its last column's set, in place of that column."""
    names = [*texts.columns[:-1], "n_shingles"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.diff(shingles(batch.columns[-1])[0]))], names)

    return texts.mapInArrow(count, texts.drop(texts.columns[-1]).schema.add("n_shingles", "long"))
