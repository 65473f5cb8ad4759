"""Iterative graph algorithms as DataFrame loops.

Each round is a few joins and aggregations over edge lists; the driver only
decides whether to run another round from one small aggregate.  Every round's
result is checkpointed to the session's shared checkpoint folder, which cuts the
lineage (a lost executor recomputes one round, not the whole loop) and keeps
query plans from growing with the number of rounds.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from prodgraph.session import checkpoint_dir


MERGE_ROUNDS = 16


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reachability(
    links: DataFrame, src: str, dst: str, groups: Sequence[str] = ()
) -> DataFrame:
    """All ``(groups, start, end, distance)`` with a path of one or more links, shortest distance.

    Breadth-first from every node at once: each round extends only the paths
    found in the previous round by one link and keeps those reaching a pair not
    seen before, so cycles terminate and distances are minimal.  Nodes are numbered
    first, so rounds keep and compare pairs of numbers instead of texts and groups.
    """
    g = list(groups)
    pairs = _materialize(links.select(*g, F.col(src).alias("_a"), F.col(dst).alias("_b")).distinct())
    nodes = pairs.select(*g, F.explode(F.array("_a", "_b")).alias("_node")).distinct()
    nodes = _materialize(nodes.withColumn("_number", F.monotonically_increasing_id()))

    edges = pairs
    for node, number in (("_a", "start"), ("_b", "end")):
        names = nodes.select(*[F.col(c).alias(f"{node}_{c}") for c in (*g, "_node")], F.col("_number").alias(number))
        same = F.col(node).eqNullSafe(F.col(f"{node}__node"))  # links with a null are paths of their own
        for c in g:
            same = same & F.col(c).eqNullSafe(F.col(f"{node}_{c}"))
        edges = edges.join(names, same)
    passable = F.lit(True)  # no path goes on from a null
    for c in (*g, "_a"):
        passable = passable & F.col(c).isNotNull()
    edges = _materialize(edges.select("start", "end", passable.alias("_on")))
    reach = edges.select("start", "end", F.lit(1).alias("distance"))
    frontier = reach
    hop = edges.where("_on").select(F.col("start").alias("_a"), F.col("end").alias("_b"))
    for depth in itertools.count(2):
        step = frontier.join(hop, F.col("end") == F.col("_a")).select("start", F.col("_b").alias("end")).distinct()
        fresh = _materialize(step.join(reach, ["start", "end"], "left_anti").withColumn("distance", F.lit(depth)))
        if fresh.isEmpty():
            break
        reach = reach.unionByName(fresh)
        if depth % MERGE_ROUNDS == 0:  # keeps plans short on long chains
            reach = _materialize(reach)
        frontier = fresh
    start = nodes.select(*g, F.col("_node").alias("_start"), F.col("_number").alias("start"))
    end = nodes.select(F.col("_node").alias("_end"), F.col("_number").alias("end"))
    return reach.join(start, "start").join(end, "end").select(*g, F.col("_start").alias("start"), F.col("_end").alias("end"), "distance")


def cycle_links(links: DataFrame, src: str, dst: str) -> DataFrame:
    """The distinct ``(src, dst)`` links that may lie on a cycle.

    Links from a node that none leads to, and links to a node that none leaves,
    go round by round until all that remain lie on cycles or between them.
    """
    kept = _materialize(links.select(src, dst).distinct())
    before = kept.count()
    while before:
        entered = kept.select(F.col(dst).alias(src)).distinct()
        left = kept.select(F.col(src).alias(dst)).distinct()
        kept = _materialize(kept.join(entered, src, "left_semi").join(left, dst, "left_semi").select(src, dst))
        after = kept.count()
        if after == before:
            break
        before = after
    return kept


def depth_from_roots(nodes: DataFrame, links: DataFrame, child: str, parent: str) -> DataFrame:
    """Fewest links from each node up to a root, and that root (ties to the smaller root id).

    A root is a node without a link to a parent other than itself.  The search
    runs downward from all roots at once; unreached nodes get NULL depth and root.
    """
    edges = _materialize(
        links.where(F.col(child) != F.col(parent)).select(F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct()
    )
    ids = nodes.select(F.col("id")).distinct()
    roots = ids.join(edges.select(F.col("_c").alias("id")).distinct(), "id", "left_anti")
    seen = _materialize(roots.select("id", F.lit(0).alias("depth"), F.col("id").alias("root_id")))
    frontier = seen
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.join(edges, frontier["id"] == edges["_p"])
            .groupBy(edges["_c"].alias("id"))
            .agg(F.min(frontier["root_id"]).alias("root_id"))
        )
        fresh = _materialize(step.join(seen, "id", "left_anti").select("id", F.lit(depth).alias("depth"), "root_id"))
        if fresh.isEmpty():
            break
        seen = _materialize(seen.unionByName(fresh))
        frontier = fresh
    return ids.join(seen, "id", "left")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected connected component.

    Ids that are texts are numbered first, so rounds compare and shuffle numbers.
    """
    ids = nodes.select("id").distinct()
    if isinstance(edges.schema["a"].dataType, StringType):
        parent = _named_components(edges)
    else:
        parent = _stars(edges)
    return ids.join(parent, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _named_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of the ends of ``edges`` between texts."""
    links = _materialize(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    names = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    names = _materialize(names.withColumn("number", F.monotonically_increasing_id()))
    numbered = links
    for end in ("a", "b"):
        numbered = numbered.join(names.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number")), end)
    leaves = _stars(numbered.select(F.col("a_number").alias("a"), F.col("b_number").alias("b")))
    members = names.join(leaves.withColumnRenamed("id", "number"), "number", "left")
    members = _materialize(members.select("id", F.coalesce("component", "number").alias("centre")))
    smallest = members.groupBy("centre").agg(F.min("id").alias("component"))
    return members.join(smallest, "centre").select("id", "component")


def _stars(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every node of ``edges`` but the smallest of each component, which is its name.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) contract the graph into stars
    centred on each component's minimum in O(log^2 n) rounds, and run until they
    have.  Every step is a per-node ``min`` aggregate joined back to the node's
    edges, so a node with millions of neighbours is one partially aggregated
    group, never a list of neighbour pairs.
    """

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("u"), F.greatest(a, b).alias("v")]

    def both_ways(x: DataFrame) -> DataFrame:
        return x.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")

    e = _materialize(edges.where(F.col("a") != F.col("b")).select(*ordered("a", "b")).distinct())
    while not e.isEmpty():
        # Large star: every strictly larger neighbour of u is linked to the min of u's neighbourhood.
        sym = both_ways(e)
        mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = sym.where(F.col("v") > F.col("u")).join(mins, "u").select(*ordered("v", "m")).distinct()
        # Small star: u and its smaller neighbours are linked to the smallest of them.
        mins = large.groupBy("v").agg(F.min("u").alias("m"))
        lower = large.join(mins, "v").select(F.col("u").alias("x"), "m")
        linked = lower.unionByName(mins.select(F.col("v").alias("x"), "m")).where(F.col("x") != F.col("m"))
        e = _materialize(linked.select(*ordered("x", "m")).distinct())
        # Done once the edges form stars: no node has two centres, or both a centre and leaves.
        ends = both_ways(e).groupBy("u").agg(
            F.count_if(F.col("v") < F.col("u")).alias("centres"), F.count_if(F.col("v") > F.col("u")).alias("leaves")
        )
        if ends.where((F.col("centres") > 1) | ((F.col("centres") == 1) & (F.col("leaves") > 0))).isEmpty():
            break
    return e.select(F.col("v").alias("id"), F.col("u").alias("component"))


LINKS_PER_PARTITION = 250_000
LINKS_PER_CHUNK = 10_000  # links of one node that are kept together
KEPT = 5  # rounds of ranks that the next one starts from


def _laid_out(links: DataFrame, *keys: str) -> DataFrame:
    """``links`` dealt and sorted by ``keys`` and cached, to stay in place while rounds of joins go over them.

    A cached table keeps its layout, a checkpoint loses it.  With fewer partitions than
    the session's shuffles have, Spark would deal the links anew for every join.
    """
    links = _materialize(links)
    conf = links.sparkSession.conf
    shuffles = conf.get("spark.sql.shuffle.partitions")
    first = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or shuffles
    parts = max(int(shuffles), int(first), -(-links.count() // LINKS_PER_PARTITION))
    laid = links.repartition(parts, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    laid.count()
    return laid


def _mixed(gram: np.ndarray) -> np.ndarray:
    """Weights with sum 1 that make the weighted sum of vectors shortest, from their inner products."""
    size = np.sqrt(np.diag(gram))
    weights = np.linalg.pinv(gram / np.outer(size, size), rcond=1e-12, hermitian=True) @ (1 / size) / size
    return weights / weights.sum()


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    checkpoint_every: int = 2,
) -> DataFrame:
    """PageRank of every node; dangling nodes spread their rank evenly.

    ``links`` holds distinct ``(src, dst)`` pairs with nodes of ``nodes`` at both ends,
    and with ``w`` a weight above 0 by which a node divides its rank among them.
    Up to a factor, ranks solve ``y = 1 + damping * (shares of y over the links)``, which
    leaves the dangling nodes' spread to the final scaling to a sum of 1.

    Nodes are numbered first, so rounds compare numbers instead of ids.  A node with a
    single neighbour follows from that one, so such leaves take no part in the rounds.
    The links of a node are split into chunks by how many it has, and stay where they
    are from round to round: only ranks and partially aggregated contributions are
    shuffled, and no task holds a very common node's links alone.

    Each round starts from the mix of the last ``KEPT`` rounds' results whose changes
    cancel out best (Anderson acceleration), so there are far fewer rounds than in
    power iteration.  It ends when no rank changes by ``tolerance`` of itself in a round
    (the remaining error is then a few times ``tolerance``).

    A round's statistics are observed while its ranks are computed, so a round
    is a single pass.  Ranks are cached, and checkpointed (keeping their
    partitioning) every ``checkpoint_every`` rounds, which bounds both the plan
    (each round reads the previous ranks twice) and the work a lost executor
    causes to a few rounds.
    """
    names = _materialize(nodes.select("id").distinct().withColumn("number", F.monotonically_increasing_id()))
    weight = F.col("w") if "w" in links.columns else F.lit(1.0)
    numbered = links.select("src", "dst", weight.cast("double").alias("w"))
    for end in ("src", "dst"):
        numbered = numbered.join(names.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number")), end).drop(end)
    numbered = _materialize(numbered.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst"), "w"))
    laid, leaves = _without_leaves(numbered)
    returned = F.sum(F.col("given") * F.col("share")).alias("returned")
    hubs = leaves.groupBy(F.col("hub").alias("id")).agg(F.sum("given").alias("given"), returned)
    chunks = laid.groupBy(F.col("src").alias("id")).agg(F.ceil(F.count("*") / LINKS_PER_CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("dst"), "chunks").cast("int")
    weighted = laid.join(chunks.withColumnRenamed("id", "src"), "src").select("src", chunk.alias("chunk"), "dst", "share")
    weighted = _laid_out(weighted, "src", "chunk")
    # What leaves return to their neighbour of its own rank is solved for at once.
    own = 1 - damping**2 * F.coalesce("returned", F.lit(0.0))
    state = names.select(F.col("number").alias("id")).join(leaves.select("id"), "id", "left_anti").join(chunks, "id", "left").join(hubs, "id", "left")
    state = state.select(
        "id",
        F.coalesce("chunks", F.lit(0)).alias("chunks"),
        ((1 + damping * F.coalesce("given", F.lit(0.0))) / own).alias("base"),
        (damping / own).alias("factor"),
    )
    fixed = state.columns
    state = _materialize(state)
    start, kept = F.col("base"), 0
    cached: list[DataFrame] = []
    for round_no in itertools.count(1):
        every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
        ranks = state.where("chunks > 0").select(F.col("id").alias("src"), every, start.alias("r"))
        contrib = weighted.join(ranks, ["src", "chunk"]).groupBy("dst").agg(F.sum(F.col("r") * F.col("share")).alias("c"))
        fresh = F.col("base") + F.col("factor") * F.coalesce("c", F.lit(0.0))
        older = [F.col(f"{c}{i}").alias(f"{c}{i + 1}") for i in range(min(kept, KEPT - 1)) for c in ("rank", "change")]
        new = state.join(contrib, state["id"] == contrib["dst"], "left").select(
            *fixed, fresh.alias("rank0"), (fresh - start).alias("change0"), *older
        )
        kept = min(kept + 1, KEPT)
        relative = [F.col(f"change{i}") / F.greatest(F.abs("rank0"), "base") for i in range(kept)]
        products = {(i, j): F.sum(relative[i] * relative[j]) for i in range(kept) for j in range(i + 1)}
        obs = Observation(f"pagerank_{uuid.uuid4().hex[:8]}")
        new = new.observe(
            obs, F.max(F.abs(relative[0])).alias("change"), *(x.alias(f"p{i}_{j}") for (i, j), x in products.items())
        ).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(new)
        if round_no % checkpoint_every == 0:
            state = _materialize(new)
            for frame in cached:
                frame.unpersist()
            cached = []
        else:
            new.count()
            state = new
        stats = obs.get
        if stats["change"] is None or stats["change"] < tolerance:
            break
        gram = np.array([[stats[f"p{max(i, j)}_{min(i, j)}"] for j in range(kept)] for i in range(kept)])
        start = sum((F.lit(float(x)) * F.col(f"rank{i}") for i, x in enumerate(_mixed(gram))), F.lit(0.0))
    solved = state.select(F.col("id").alias("number"), F.col("rank0").alias("rank"))
    alone = leaves.join(solved.withColumnRenamed("number", "hub"), "hub")
    solved = solved.unionByName(alone.select(F.col("id").alias("number"), (1 + damping * F.col("share") * F.col("rank")).alias("rank")))
    result = _materialize(names.join(solved, "number").select("id", "rank"))
    for frame in (*cached, weighted):
        frame.unpersist()
    total = result.agg(F.sum("rank")).first()[0] or 1.0
    return result.select("id", (F.col("rank") / total).alias("rank"))


def _without_leaves(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(src, dst, share)`` of the links between nodes with several neighbours, and the other nodes.

    ``share`` is a link's part of the weight ``w`` that leaves ``src``.  The others are
    ``(id, hub, share, given)``: their only neighbour, the share of its rank that they get,
    and 1 if they give theirs back, or 0.  Of two nodes that have only each other, the
    one with the smaller number stays with the links' nodes.
    """
    ends = links.select("src", "dst", "w").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(0.0).alias("w")))
    about = ends.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out"), F.min("dst").alias("hub"), F.max("dst").alias("last"))
    about = _materialize(about.select("id", "out", F.when(F.col("hub") == F.col("last"), F.col("hub")).alias("hub")))
    single = about.where("hub IS NOT NULL").select("id", "hub")
    mutual = single.select(F.col("id").alias("hub"), F.lit(True).alias("mutual"))
    single = single.join(mutual, "hub", "left").where("mutual IS NULL OR hub < id").select("id", "hub")
    shared = links.join(about.select(F.col("id").alias("src"), "out"), "src").select("src", "dst", (F.col("w") / F.col("out")).alias("share"))
    for end in ("src", "dst"):
        shared = shared.join(single.select(F.col("id").alias(end), F.col("hub").alias(f"{end}_hub")), end, "left")
    shared = _materialize(shared)
    got = shared.where("dst_hub IS NOT NULL").select(F.col("dst").alias("id"), F.col("dst_hub").alias("hub"), "share", F.lit(0.0).alias("given"))
    gave = shared.where("src_hub IS NOT NULL").select(F.col("src").alias("id"), F.col("src_hub").alias("hub"), F.lit(0.0).alias("share"), F.lit(1.0).alias("given"))
    leaves = got.unionByName(gave).groupBy("id", "hub").agg(F.sum("share").alias("share"), F.sum("given").alias("given"))
    return shared.where("src_hub IS NULL AND dst_hub IS NULL").select("src", "dst", "share"), _materialize(leaves)
