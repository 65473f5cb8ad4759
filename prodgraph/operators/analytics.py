"""Analytics over the graph and its sources: degrees, summaries, rankings, roll-ups.

All of them are aggregations that Spark partially combines on the map side
before the shuffle, so a hot key (a very common entity or concept) costs one
partial row per map task rather than a skewed reduce partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodgraph.functions.columns import edge_family, strict_digits_long
from prodgraph.schemas import EDGE_COLUMNS


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def vertex_degrees(links: DataFrame) -> DataFrame:
    """Per endpoint id: outgoing and incoming edge rows and the summed outgoing weight.

    Each of the ``graph_links`` gives one row per end, which also counts the mirrored
    edge, and the rows are aggregated once.
    """
    both, weight = F.col("two_way"), F.col("w").cast("double")
    end = lambda end, out, into, out_weight: F.struct(end.alias("id"), out.alias("o"), into.alias("i"), out_weight.alias("ow"))
    ends = links.select(
        F.inline(
            F.array(
                end(F.col("v1"), F.lit(1), both.cast("int"), weight),
                end(F.col("v2"), both.cast("int"), F.lit(1), F.when(both, weight).otherwise(0.0)),
            )
        )
    )
    return ends.groupBy("id").agg(
        F.sum("o").cast("long").alias("out_edges"),
        F.sum("i").cast("long").alias("in_edges"),
        F.sum("ow").alias("out_weight"),
    )


def linked_pairs(links: DataFrame, measure: Callable[[Column], Column], *keys: str) -> DataFrame:
    """The edges of ``links`` aggregated by unordered pair and ``keys``: ``a, b, *keys, there, back``.

    ``there`` measures the edges from ``a`` to ``b`` and ``back`` the others.  ``measure``
    makes a struct of aggregates from the number of edges that a link has in a direction.
    A link is shuffled once, not once for each of its edges.
    """
    ahead, both, loop = F.col("v1") <= F.col("v2"), F.col("two_way"), F.col("v1") == F.col("v2")
    there = F.when(loop, 1 + both.cast("int")).otherwise((ahead | both).cast("int"))
    back = F.when(loop, 0).otherwise((~ahead | both).cast("int"))
    pair = F.least("v1", "v2").alias("a"), F.greatest("v1", "v2").alias("b")
    return links.groupBy(*pair, *keys).agg(measure(there).alias("there"), measure(back).alias("back"))


def pair_edges(pairs: DataFrame, *keys: str) -> DataFrame:
    """``linked_pairs`` by direction: ``v1, v2, *keys`` and the measures."""
    way = lambda v1, v2, found: F.struct(F.col(v1).alias("v1"), F.col(v2).alias("v2"), *keys, F.col(found).alias("found"))
    return pairs.select(F.inline(F.array(way("a", "b", "there"), way("b", "a", "back")))).select("v1", "v2", *keys, "found.*")


def edge_family_summary(links: DataFrame) -> DataFrame:
    """Per endpoint family: edge rows, distinct pairs, zero weights and weight statistics.

    Pairs are counted with a two-level aggregation (first per pair, then per
    family) so no single task holds a family's distinct set.
    """

    def statistics(edges: Column) -> Column:
        w = F.when(edges > 0, F.col("w"))
        return F.struct(
            F.sum(edges).alias("n"),
            F.sum(F.when(w == 0, edges).otherwise(0)).alias("z"),
            F.min(w).alias("mn"),
            F.max(w).alias("mx"),
            F.sum(edges * w.cast("double")).alias("s"),
        )

    per_pair = pair_edges(linked_pairs(links, statistics)).where("n > 0")
    return per_pair.groupBy(edge_family("v1", "v2").alias("family")).agg(
        F.sum("n").cast("long").alias("edges"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum("z").cast("long").alias("zero_w"),
        F.min("mn").cast("double").alias("min_w"),
        F.max("mx").cast("double").alias("max_w"),
        (F.sum("s") / F.sum("n")).alias("avg_w"),
    )


def top_k(
    df: DataFrame, group: str, item: str, value: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` items of greatest value per group, ranked from 1; ties to the smaller item.

    Pairs are first reduced to their largest value; ``row_number() <= k`` lets
    Spark insert a partial per-group limit before the shuffle, so a hot group
    sends at most ``k`` rows per map task.
    """
    best = df.where(_usable(F.col(value))).groupBy(group, item).agg(F.max(value).alias(value))
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(item).asc())
    return (
        best.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
        .select(group, F.col(rank_col).cast("int").alias(rank_col), item, F.col(value).cast("double"))
    )


def top_concepts_per_entity(concept_weight: DataFrame, k: int = 5) -> DataFrame:
    """Each entity's ``k`` highest-weighted concepts (NULL and NaN weights ignored)."""
    return top_k(concept_weight, "entity", "concept", "weight", k)


def top_entities_per_concept(concept_score: DataFrame, k: int = 10) -> DataFrame:
    """Each concept's ``k`` highest-scored entities over all algorithms."""
    return top_k(concept_score, "concept_id", "entity_id", "score", k)


def usable_weights(concept_weight: DataFrame) -> DataFrame:
    """The rows whose weight is a number."""
    return concept_weight.where(_usable(F.col("weight")))


def sku_concept_scores(sku_entity: DataFrame, concept_weight: DataFrame) -> DataFrame:
    """Entity-to-concept weights carried down to SKUs through the SKU-entity links.

    Both sides are reduced before the join (distinct links, one best weight per
    entity and concept); adaptive execution splits a hot entity's partition.
    """
    links = sku_entity.select("item_sku_id", "entity_id").distinct()
    pair = (
        usable_weights(concept_weight)
        .groupBy("entity", "concept")
        .agg(F.max("weight").alias("weight"))
    )
    joined = links.join(pair, links["entity_id"] == pair["entity"], "inner")
    return joined.groupBy("item_sku_id", "concept").agg(
        F.max("weight").alias("weight"), F.count(F.lit(1)).alias("entities")
    )


def sku_words_resolved(sku_words: DataFrame, word_ids: DataFrame) -> DataFrame:
    """Each SKU's word-id list resolved position by position against the dictionary.

    Empty tokens keep their position but give no row; a token that is not ASCII
    digits (or does not fit 64 bits) gets a NULL id; an id without a word gives
    one row with a NULL word.
    """
    tokens = (
        sku_words.select("sku_id", "product_word_ids")
        .distinct()
        .select("sku_id", F.posexplode(F.split(F.col("product_word_ids"), ",", -1)).alias("pos", "token"))
        .where(F.col("token") != "")
        .select("sku_id", F.col("pos").cast("int"), strict_digits_long(F.col("token")).alias("word_id"))
    )
    words = word_ids.select(F.col("id").alias("word_id"), F.col("product_word").alias("word")).distinct()
    return tokens.join(words, "word_id", "left").select("sku_id", "pos", "word_id", "word")


def category_rollup(sku_attribute: DataFrame) -> DataFrame:
    """Distinct SKUs and brands per category level with subtotals and a grand total."""
    codes = sku_attribute.select(
        F.col("item_first_cate_cd").alias("cid1"),
        F.col("item_second_cate_cd").alias("cid2"),
        F.col("item_third_cate_cd").alias("cid3"),
        "item_sku_id",
        "brand_code",
    )
    rolled = codes.rollup("cid1", "cid2", "cid3").agg(
        F.grouping_id().alias("gid"),
        F.countDistinct("item_sku_id").alias("skus"),
        F.countDistinct("brand_code").alias("brands"),
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "cid1", "cid2", "cid3", "skus", "brands")


def snapshot_diff_vertices(old: DataFrame, new: DataFrame) -> DataFrame:
    """Vertex ids whose sets of distinct rows differ between two dates: added, removed or changed."""
    cols = old.columns
    tagged = old.select(*cols, F.lit(1).alias("o"), F.lit(0).alias("n")).unionByName(
        new.select(*cols, F.lit(0).alias("o"), F.lit(1).alias("n"))
    )
    rows = tagged.groupBy(*cols).agg(F.max("o").alias("o"), F.max("n").alias("n"))
    per_id = rows.groupBy("id").agg(
        F.max("o").alias("any_old"), F.max("n").alias("any_new"), F.min(F.col("o") * F.col("n")).alias("all_both")
    )
    status = (
        F.when(F.col("any_old") == 0, "added").when(F.col("any_new") == 0, "removed").otherwise("changed")
    )
    return per_id.where(F.col("all_both") == 0).select("id", status.alias("status"))


def snapshot_diff_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct edge rows whose multiplicity differs between two dates' ``graph_links``, with both counts.

    Only a link with a type becomes two rows before the shuffle, as its mirrored edge has none.
    """
    rest = [c for c in EDGE_COLUMNS if c not in ("v1", "v2")]
    same = [c for c in rest if c != "type"]
    tagged = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    way = lambda v1, v2, kind, both: F.struct(F.col(v1).alias("v1"), F.col(v2).alias("v2"), kind.alias("type"), both.alias("two_way"))
    kind, both, once = F.col("type"), F.col("two_way"), F.lit(False)
    apart = F.array(way("v1", "v2", kind, once), way("v2", "v1", F.lit(""), once))
    ways = F.when(both & (kind != ""), apart).otherwise(F.array(way("v1", "v2", kind, both)))
    links = tagged.select(*same, "new", F.inline(ways))
    counts = lambda edges: F.struct(
        F.sum(F.when(F.col("new"), 0).otherwise(edges)).alias("n_old"), F.sum(F.when(F.col("new"), edges).otherwise(0)).alias("n_new")
    )
    return pair_edges(linked_pairs(links, counts, *rest), *rest).where("n_old != n_new")


def weight_drift(old: DataFrame, new: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Entity-concept pairs whose weight differs by more than ``threshold`` between two snapshots.

    A pair weighs as much as its heaviest row; NULL, NaN and infinite weights don't count,
    and a pair without a weight in both snapshots gives no row.  Both snapshots are
    aggregated together, so there is one shuffle and no join.
    """
    tagged = old.select("entity", "concept", "weight", F.lit(False).alias("new")).unionByName(
        new.select("entity", "concept", "weight", F.lit(True).alias("new"))
    )
    finite = tagged.where(_usable(F.col("weight")) & (F.abs("weight") < float("inf")))
    weights = finite.groupBy("entity", "concept").agg(
        F.max(F.when(~F.col("new"), F.col("weight"))).alias("old_weight"), F.max(F.when(F.col("new"), F.col("weight"))).alias("new_weight")
    )
    return weights.where(F.abs(F.col("old_weight") - F.col("new_weight")) > threshold)


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row (NULL equal to NULL) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def latest_rows(df: DataFrame, key: str, as_of: str, date_col: str = "dt") -> DataFrame:
    """Per key, the distinct rows of its most recent date not after ``as_of``.

    The latest date per key is a partially aggregated ``max``; joining it back
    keeps a hot key from landing in one window partition.
    """
    eligible = df.where(F.col(date_col) <= F.lit(as_of))
    latest = eligible.groupBy(key).agg(F.max(date_col).alias("_latest"))
    return (
        eligible.join(latest, key)
        .where(F.col(date_col) == F.col("_latest"))
        .select(*df.columns)
        .distinct()
    )


def dangling_edges(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct ``(v1, v2, family)`` of the links' edges with an endpoint that is no vertex id.

    Ends are looked up once per unordered pair; only pairs that lack one are turned into edges.
    """
    ids = vertices.select("id").distinct()
    pairs = linked_pairs(links, lambda edges: F.struct(F.sum(edges).alias("edges")))
    for end in ("a", "b"):
        pairs = pairs.join(ids.select(F.col("id").alias(end), F.lit(True).alias(f"{end}_known")), end, "left")
    loose = pairs.where("a_known IS NULL OR b_known IS NULL")
    ends = loose.select(*(F.struct(F.col(e).alias("id"), F.col(f"{e}_known").alias("known")).alias(e) for e in ("a", "b")), "there", "back")
    lacks = [F.col(f"{end}.known").isNull() for end in ("v1", "v2")]
    missing = F.when(lacks[0] & lacks[1], "both").when(lacks[0], "v1").otherwise("v2")
    return pair_edges(ends).where("edges > 0").select(
        F.col("v1.id").alias("v1"), F.col("v2.id").alias("v2"), edge_family("v1.id", "v2.id").alias("family"), missing.alias("missing"), "edges"
    )


def duplicate_vertex_ids(vertices: DataFrame) -> DataFrame:
    """Vertex ids with more than one row: row count and number of distinct rows."""
    per_row = vertices.groupBy(*vertices.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("id")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") > 1)
    )


def word_id_conflicts(word_ids: DataFrame) -> DataFrame:
    """Words with several distinct ids and ids with several distinct words."""
    pairs = word_ids.select("id", "product_word").distinct()
    by_word = (
        pairs.groupBy("product_word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("word").alias("kind"), F.col("product_word").alias("value"), "n")
    )
    by_id = (
        pairs.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("value"), "n")
    )
    return by_word.unionByName(by_id)


def sku_word_unknown_ids(sku_words: DataFrame, word_ids: DataFrame) -> DataFrame:
    """Per SKU and token, how often a listed word id is missing from the dictionary."""
    tokens = (
        sku_words.select("sku_id", F.explode(F.split(F.col("product_word_ids"), ",", -1)).alias("token"))
        .where(F.col("token") != "")
        .groupBy("sku_id", "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_id", strict_digits_long(F.col("token")))
    )
    known = word_ids.select(F.col("id").alias("_id")).distinct()
    return tokens.join(known, "_id", "left_anti").select("sku_id", "token", "n")


def similar_word_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct similar-word pairs with a flag for pairs listed in both directions.

    Pairs are grouped by their unordered form, one shuffle instead of a self join.
    """
    lo = F.least("word", "similar")
    hi = F.greatest("word", "similar")
    grouped = pairs.groupBy(lo.alias("a"), hi.alias("b")).agg(
        F.max(F.col("word") == lo).alias("fwd"), F.max(F.col("word") == hi).alias("rev")
    )
    both = F.col("fwd") & F.col("rev")
    return grouped.select(
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.col("a").alias("word"), F.col("b").alias("similar"), both.alias("mutual"),
                             F.col("fwd").alias("keep")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("similar"), both.alias("mutual"),
                             F.col("rev").alias("keep")),
                ),
                lambda s: s["keep"],
            )
        )
    ).select("word", "similar", "mutual")


def incremental_feed_files(lines: DataFrame, watermark) -> DataFrame:
    """Feed files modified after ``watermark``, late files of older dates included, with line counts."""
    parts = F.split(F.col("path"), "/", -1)
    feed = F.get(parts, 0)
    second = F.get(parts, 1)
    date_text = F.when(feed == "relation", F.regexp_extract(second, r"version=(.*)\z", 1)).otherwise(second)
    return (
        lines.where(F.col("modified_ts") > F.lit(watermark))
        .groupBy("path")
        .agg(F.max("modified_ts").alias("modified_ts"), F.count(F.lit(1)).alias("lines"))
        .select(
            "path",
            feed.alias("feed"),
            F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date").alias("data_date"),
            "modified_ts",
            "lines",
        )
    )


def heavy_hitters(items: DataFrame, item: str, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of all occurrences, with their counts.

    Counts are exact: a partially aggregated ``count`` per item, compared with their sum,
    which a scalar subquery of the same plan finds.
    """
    counts = items.groupBy(item).agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= share * total).select(item, "approx_count")


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (relative standard deviation ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_weight_quantiles(links: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of the edges' ``w`` per endpoint family (Greenwald-Khanna sketch)."""
    there, back = edge_family("v1", "v2"), edge_family("v2", "v1")
    edges = links.select(F.explode(F.when(F.col("two_way"), F.array(there, back)).otherwise(F.array(there))).alias("family"), "w")
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy)
    return (
        edges.groupBy("family")
        .agg(q.alias("q"))
        .select(
            "family",
            F.col("q")[0].cast("float").alias("p50"),
            F.col("q")[1].cast("float").alias("p90"),
            F.col("q")[2].cast("float").alias("p99"),
        )
    )


def relation_pair_diff(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Narrower-word links ``(category, word, narrower)`` present in only one of two versions."""
    keys = ["category", "word", "narrower"]
    tagged = old_pairs.select(*keys, F.lit(1).alias("o"), F.lit(0).alias("n")).unionByName(
        new_pairs.select(*keys, F.lit(0).alias("o"), F.lit(1).alias("n"))
    )
    flags = tagged.groupBy(*keys).agg(F.max("o").alias("o"), F.max("n").alias("n"))
    return flags.where(F.col("o") != F.col("n")).select(
        *keys, F.when(F.col("n") == 1, "added").otherwise("removed").alias("status")
    )


def bag_key_changes(old: DataFrame, new: DataFrame, bags: tuple[str, ...] = ("is_attr", "ss_attr")) -> DataFrame:
    """Per vertex id present on both dates, the bag keys whose set of values changed.

    Each bag is read as a map of text values; an id's value set for a key is the
    distinct values over its rows of that date.  ``status`` is ``added`` (key only
    on the new date), ``removed`` or ``changed``; value sets are sorted arrays.
    """
    def entries(df: DataFrame, tag: str) -> DataFrame:
        parts = [
            df.select(
                "id", F.lit(bag).alias("bag"),
                F.explode(F.from_json(F.col(bag), "map<string,string>")).alias("key", "value"),
            )
            for bag in bags
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.withColumn("side", F.lit(tag))

    both_ids = old.select("id").distinct().join(new.select("id").distinct(), "id")
    values = (
        entries(old, "old").unionByName(entries(new, "new"))
        .join(both_ids, "id")
        .groupBy("id", "bag", "key")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("side") == "old", F.col("value")))).alias("old_values"),
            F.array_sort(F.collect_set(F.when(F.col("side") == "new", F.col("value")))).alias("new_values"),
        )
    )
    status = (
        F.when(F.size("old_values") == 0, "added").when(F.size("new_values") == 0, "removed").otherwise("changed")
    )
    return values.where(F.col("old_values") != F.col("new_values")).select(
        "id", "bag", "key", status.alias("status"), "old_values", "new_values"
    )
