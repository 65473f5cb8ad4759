"""Prefix tree of conversations: which of them begin alike, how far, and what sharing saves.

A conversation is cut into blocks of several turns.  Equal blocks after equal
beginnings have equal digests, so one grouping by block finds most of what
conversations share.  Only where different blocks follow the same beginning is it
necessary to look inside them, turn by turn, for the place where they part.

Copies of a conversation are one path with a weight, and of a turn only hashes and
size are kept, so neither a common beginning nor a long text gathers in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodgraph.llm import text as T
from prodgraph.llm.joins import look_up
from prodgraph.session import work_dir

BLOCK = 4
WIDTH = 16  # bytes of a node's digest
ROOT = bytes(WIDTH)


def conversations(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """``(conv_id, items)``: hashes and text size of every turn in order; ``others`` adds ids that may lack turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    item = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", item.alias("item"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id", F.lit(None).cast(rows.schema["item"].dataType).alias("item")))
    chats = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return chats.select("conv_id", F.transform("items", lambda i: i.dropFields("turn")).alias("items"))


def prefixes(items: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bounds, digests, sizes)``: for every turn the digest of its conversation up to it, and its size.

    The digest joins hashes of each turn with its place.
    """
    bounds = np.concatenate([[0], np.cumsum(items.value_lengths().to_numpy())]).astype(np.int64)
    flat = items.flatten()
    place = np.arange(len(flat)) - np.repeat(bounds[:-1], np.diff(bounds)) + 1
    digests = np.zeros((len(flat) + 1, 2), np.uint64)
    for i, name in enumerate("ab"):
        hashes = flat.field(name).to_numpy().view(np.uint64) + place.astype(np.uint64) * np.uint64(T.MIX[0])
        digests[1:, i] = np.bitwise_xor.accumulate(T.mix(hashes)) if len(flat) else 0
    own = digests[1:] ^ np.repeat(digests[bounds[:-1]], np.diff(bounds), axis=0)
    return bounds, own, flat.field("size").to_numpy().astype(np.int64)


def binaries(digests: np.ndarray) -> pa.Array:
    return T.binaries(np.arange(len(digests) + 1) * WIDTH, digests)


def last_nodes(chats: DataFrame) -> DataFrame:
    """``(conv_id, node)``: where each conversation ends."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, digests, _ = prefixes(batch.column(1))
            last = np.vstack([np.zeros((1, 2), np.uint64), digests])[np.where(np.diff(bounds) > 0, bounds[1:], 0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), binaries(last)], ["conv_id", "node"])

    return chats.mapInArrow(find, "conv_id long, node binary")


def blocks(paths: DataFrame) -> DataFrame:
    """``(above, depth, nodes, sizes, conv_id, n_convs)`` of every different block.

    ``above`` is the node it follows, ``depth`` how many turns lie before it,
    ``nodes`` the digests of its turns in a row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, digests, sizes = prefixes(batch.column(0))
            count = -(-np.diff(bounds) // BLOCK)
            path = np.repeat(np.arange(len(count)), count)
            depth = (np.arange(len(path)) - np.repeat(np.cumsum(count) - count, count)) * BLOCK
            starts = bounds[path] + depth
            above = np.where((depth > 0)[:, None], digests[starts - 1], np.uint64(0)) if len(path) else digests
            cuts = np.append(starts, len(digests))
            columns = {
                "above": binaries(above),
                "depth": depth,
                "nodes": T.binaries(cuts * WIDTH, digests),
                "sizes": pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(sizes)),
                "conv_id": batch.column(1).take(pa.array(path)),
                "n_convs": batch.column(2).take(pa.array(path)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    found = paths.select("items", "conv_id", "n_convs").mapInArrow(cut, "above binary, depth long, nodes binary, sizes array<long>, conv_id long, n_convs long")
    return found.groupBy("above", "depth", "nodes", "sizes").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))


def inside(found: DataFrame) -> DataFrame:
    """Every turn of the blocks ``found`` as a node: ``(node, parent, depth, size, conv_id, n_convs)``."""
    node = lambda at: F.substring("nodes", at * WIDTH + 1, F.lit(WIDTH))
    rows = found.select("*", F.posexplode("sizes").alias("at", "size"))
    parent: Column = F.when(F.col("at") == 0, F.col("above")).otherwise(node(F.col("at") - 1))
    return rows.select(node(F.col("at")).alias("node"), parent.alias("parent"), (F.col("depth") + F.col("at") + 1).alias("depth"), "size", "conv_id", "n_convs")


def sums_below(paths: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved_bytes)`` for every node of every path, to be added up by node.

    ``paths`` tells from which depth on (``owned``) the path's nodes are counted with
    it, so each node's text is counted once, and whether the path ends at a leaf.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, digests, sizes = prefixes(batch.column(0))
            copies, owned, leaf = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
            length = np.diff(bounds)
            path = np.repeat(np.arange(len(length)), length)
            place = np.arange(len(path)) - bounds[path] + 1
            after = lambda values: (total := np.concatenate([[0], np.cumsum(values)]))[bounds[1:]][path] - total[:-1]
            whole = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
            own = sizes * (place >= owned[path])
            saved = np.concatenate([copies * whole(sizes) - whole(own), copies[path] * after(sizes) - after(own)])
            node = binaries(np.vstack([np.zeros((len(length), 2), np.uint64), digests]))
            yield pa.RecordBatch.from_arrays([node, pa.array(np.concatenate([leaf, leaf[path]]).astype(np.int64)), pa.array(saved)], ["node", "n_leaves", "saved_bytes"])

    return paths.select("items", "n_convs", "owned", "leaf").mapInArrow(add, "node binary, n_leaves long, saved_bytes long")


def prefix_tree(turns: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and where conversations end in it.

    Each different beginning of conversations is a node, from the root without turns
    on.  The first table has a row for each: ``node`` (a digest), ``parent``, ``depth``
    in turns, ``conv_id`` (the smallest that begins so), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` below or at it, and ``saved_bytes``: how
    much text the nodes from here on hold once instead of in each conversation.  The
    second table is ``(conv_id, node)``.

    Turns are ordered by ``turn``, nulls first; equal ones in an order that their role
    and text decide.  Null roles and texts count as empty, repeated rows as turns of
    their own.  Rows with a null ``conv_id`` are left out.  ``others`` (``conv_id``)
    names conversations that count even without turns.  Without any conversation both
    tables are empty.
    """
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "prefix-tree")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    chats = stored(conversations(turns, others), "conversations")
    paths = stored(chats.groupBy("items").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "paths")
    found = stored(blocks(paths), "blocks")
    follow = look_up(found, found.groupBy("above").agg((F.count("*") > 1).alias("parts")), "above")
    apart = inside(follow.where("parts")).groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    total = paths.agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).where("n_convs > 0")
    root = total.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), "conv_id", "n_convs")
    nodes = stored(inside(follow.where("NOT parts")).unionByName(apart).unionByName(root), "nodes")

    # Along a path the smallest id can only change to the path's own, and stays so from there on.
    owner = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max("depth").alias("last"), F.min("n_convs").alias("least"))
    named = paths.join(owner, "conv_id", "left")
    leaf = (F.col("last") == F.size("items")) & (F.col("least") == F.col("n_convs"))
    below = sums_below(named.select("items", "n_convs", F.coalesce("owned", F.lit(2**62)).alias("owned"), F.coalesce(leaf, F.lit(False)).alias("leaf")))

    none = F.lit(0).cast("long")
    own = F.struct("parent", "depth", "conv_id", "n_convs")
    nothing = F.lit(None).cast(nodes.select(own.alias("own")).schema["own"].dataType)
    facts = (
        below.select("node", "n_leaves", "saved_bytes", none.alias("n_children"), nothing.alias("own"))
        .unionByName(nodes.select("node", none.alias("n_leaves"), none.alias("saved_bytes"), none.alias("n_children"), own.alias("own")))
        .unionByName(nodes.where("parent IS NOT NULL").select(F.col("parent").alias("node"), none.alias("n_leaves"), none.alias("saved_bytes"), F.lit(1).cast("long").alias("n_children"), nothing.alias("own")))
    )
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")]
    summed = stored(facts.groupBy("node").agg(F.max("own").alias("own"), *sums).select("node", "own.*", "n_children", "n_leaves", "saved_bytes"), "sums")
    tree = look_up(summed, nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return tree, last_nodes(chats)
