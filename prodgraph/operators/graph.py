"""Knowledge-graph builders.

Vertices are ``(id, type, display, is_attr, fs_attr, ss_attr, bs_attr)``; edges are
``(v1, v2, w, dir, type, display, is_attr, fs_attr, ss_attr, bs_attr)``.  Bags
are compact JSON objects (``is_attr`` numbers, ``ss_attr`` strings; ``fs_attr``
and ``bs_attr`` are ``{}``).  A two-way relation is two edge rows.  Nothing is
deduplicated: repeated source rows give repeated vertices and parallel edges.

Each builder is one projection over one snapshot, so it runs as a single
scan-filter-project stage with no shuffle.  Mirrored edge kinds are emitted from
one scan with ``inline(array(forward, reverse))`` instead of scanning the source
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodgraph.functions.columns import (
    edge_family,
    id_token,
    numeric_bag,
    safe_weight,
    strict_long,
    string_bag,
    typed_id,
)
from prodgraph.schemas import EDGE_COLUMNS, VERTEX_COLUMNS
from prodgraph.sources.snapshots import scan_snapshot

EMPTY_BAG = "{}"

# SKU vertex bag keys, in declared order, with the source column of each.
SKU_NUMERIC_KEYS = {
    "brand_code": "brand_code",
    "shop_id": "shop_id",
    "cid1": "item_first_cate_cd",
    "cid2": "item_second_cate_cd",
    "cid3": "item_third_cate_cd",
    "main_sku_id": "main_sku_id",
}
SKU_STRING_KEYS = {
    "category": "category",
    "item_type": "item_type",
    "colour": "colour",
    "size": "size",
    "product_words_list": "product_words_list",
    "best_product": "best_product",
    "shop_name": "shop_name",
    "brandname_full": "brandname_full",
    "brandname_cn": "brandname_cn",
    "brandname_en": "brandname_en",
    "cid1_name": "item_first_cate_name",
    "cid2_name": "item_second_cate_name",
    "cid3_name": "item_third_cate_name",
    "itemtype_title": "itemtype_title",
}


def _required(c: Column, what: str) -> Column:
    """Fail the job on a NULL graph key rather than writing an unusable row."""
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL {what} in graph source"))).otherwise(c)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def vertex_columns(
    id_: Column,
    kind: str,
    display: Column | None = None,
    is_attr: Column | None = None,
    ss_attr: Column | None = None,
) -> list[Column]:
    """The seven vertex columns; bags default to ``{}`` and display to ``''``."""
    return [
        _required(id_, "vertex id").alias("id"),
        F.lit(kind).alias("type"),
        (_text(display) if display is not None else F.lit("")).alias("display"),
        (is_attr if is_attr is not None else F.lit(EMPTY_BAG)).alias("is_attr"),
        F.lit(EMPTY_BAG).alias("fs_attr"),
        (ss_attr if ss_attr is not None else F.lit(EMPTY_BAG)).alias("ss_attr"),
        F.lit(EMPTY_BAG).alias("bs_attr"),
    ]


@dataclass(frozen=True)
class EdgeSpec:
    """Column expressions of one edge kind; unset values take the edge defaults."""

    v1: Column
    v2: Column
    w: Column | None = None
    dir: int = 1
    type: str = ""
    display: str = ""
    is_attr: Column | None = None
    ss_attr: Column | None = None

    def struct(self) -> Column:
        return F.struct(*self.columns())

    def columns(self) -> list[Column]:
        return [
            _required(self.v1, "edge endpoint v1").alias("v1"),
            _required(self.v2, "edge endpoint v2").alias("v2"),
            (self.w if self.w is not None else F.lit(0.0)).cast("float").alias("w"),
            F.lit(self.dir).cast("tinyint").alias("dir"),
            F.lit(self.type).alias("type"),
            F.lit(self.display).alias("display"),
            (self.is_attr if self.is_attr is not None else F.lit(EMPTY_BAG)).alias("is_attr"),
            F.lit(EMPTY_BAG).alias("fs_attr"),
            (self.ss_attr if self.ss_attr is not None else F.lit(EMPTY_BAG)).alias("ss_attr"),
            F.lit(EMPTY_BAG).alias("bs_attr"),
        ]

    def reversed(self, type: str | None = None) -> EdgeSpec:
        """The mirrored kind: endpoints swapped, same weight, direction flag and bags."""
        return EdgeSpec(
            self.v2,
            self.v1,
            self.w,
            self.dir,
            self.type if type is None else type,
            self.display,
            self.is_attr,
            self.ss_attr,
        )


def edges_of(src: DataFrame, spec: EdgeSpec) -> DataFrame:
    """One edge row per source row."""
    return src.select(*spec.columns())


def mirrored_edges_of(src: DataFrame, forward: EdgeSpec, reverse: EdgeSpec) -> DataFrame:
    """Both kinds of a mirrored pair from a single scan of ``src``."""
    return src.select(F.inline(F.array(forward.struct(), reverse.struct()))).select(*EDGE_COLUMNS)


# ---------------------------------------------------------------- vertices


def vertex_sku(src_sku: DataFrame, *carry: str) -> DataFrame:
    """SKU vertices: ``sku_<item_sku_id>``, display ``sku_name``, 6 numeric and 14 string bag keys.

    ``carry`` names source columns to keep beside them.
    """
    is_attr = numeric_bag({k: F.col(c).try_cast("long") for k, c in SKU_NUMERIC_KEYS.items()})
    ss_attr = string_bag({k: F.col(c) for k, c in SKU_STRING_KEYS.items()})
    return src_sku.select(
        *carry, *vertex_columns(typed_id("sku", F.col("item_sku_id")), "sku", F.col("sku_name"), is_attr, ss_attr)
    )


def representative_match(id_col: Column, member_col: Column) -> Column:
    """True when the second ``_`` token of ``id_col`` is a strict integer equal to ``member_col``."""
    token = strict_long(id_token(id_col, 1))
    return F.coalesce(token == member_col.try_cast("long"), F.lit(False))


def filter_representative(df: DataFrame, id_col: str, member_col: str) -> DataFrame:
    """Keep rows whose id names the member of the same row (compared as 64-bit integers)."""
    return df.where(representative_match(F.col(id_col), F.col(member_col)))


def vertex_entity(src_sku_entity: DataFrame) -> DataFrame:
    """Entity vertices from the SKU-entity rows whose entity id names the row's own SKU."""
    kept = filter_representative(src_sku_entity, "entity_id", "item_sku_id")
    return kept.select(*vertex_columns(F.col("entity_id"), "entity", F.col("entity")))


def entity_sku_rejects(src_sku_entity: DataFrame) -> DataFrame:
    """SKU-entity rows that :func:`vertex_entity` drops, with the reason.

    ``no_number``: the id has no second ``_`` token, or it is not a strict 64-bit
    integer; ``other_sku``: the number differs from the row's SKU.
    """
    token = strict_long(id_token(F.col("entity_id"), 1))
    return src_sku_entity.where(~representative_match(F.col("entity_id"), F.col("item_sku_id"))).select(
        "item_sku_id",
        "entity_id",
        F.when(token.isNull(), F.lit("no_number")).otherwise(F.lit("other_sku")).alias("reason"),
    )


def vertex_concept(src_concept: DataFrame) -> DataFrame:
    """Concept vertices with ``concept_level`` in the numeric bag and ``concept_attribute`` in the string bag."""
    return src_concept.select(
        *vertex_columns(
            typed_id("concept", F.col("concept_id")),
            "concept",
            F.col("concept_name"),
            numeric_bag({"concept_level": F.col("concept_level").try_cast("long")}),
            string_bag({"concept_attribute": F.col("concept_attribute")}),
        )
    )


# ---------------------------------------------------------------- edges


def concept_concept_spec() -> EdgeSpec:
    return EdgeSpec(typed_id("concept", F.col("son")), typed_id("concept", F.col("father")))


def entity_concept_spec() -> EdgeSpec:
    return EdgeSpec(F.col("entity"), typed_id("concept", F.col("concept")), safe_weight(F.col("weight")))


def entity_concept_scored_spec() -> EdgeSpec:
    return EdgeSpec(
        F.col("entity_id"),
        typed_id("concept", F.col("concept_id")),
        safe_weight(F.col("score")),
        type="is_blc",
        ss_attr=numeric_bag({"algorithm": F.col("algorithm").try_cast("long")}),
    )


def sku_entity_spec() -> EdgeSpec:
    return EdgeSpec(typed_id("sku", F.col("item_sku_id")), F.col("entity_id"), dir=0)


def edge_concept_concept(src_concept_parent: DataFrame) -> DataFrame:
    """Child-to-parent concept edges, one per link row; no reverse row."""
    return edges_of(src_concept_parent, concept_concept_spec())


def edge_entity_concept(src_concept_weight: DataFrame) -> DataFrame:
    """Weighted entity-to-concept edges; a NULL or NaN weight gives 0."""
    return edges_of(src_concept_weight, entity_concept_spec())


def edge_concept_entity(src_concept_weight: DataFrame) -> DataFrame:
    """The reverse of :func:`edge_entity_concept`."""
    return edges_of(src_concept_weight, entity_concept_spec().reversed())


def edge_entity_concept_scored(src_concept_score: DataFrame) -> DataFrame:
    """Scored entity-to-concept edges labelled ``is_blc`` with the algorithm in ``ss_attr``."""
    return edges_of(src_concept_score, entity_concept_scored_spec())


def edge_concept_entity_scored(src_concept_score: DataFrame) -> DataFrame:
    """The reverse of the scored edges; only the forward direction carries the label."""
    return edges_of(src_concept_score, entity_concept_scored_spec().reversed(type=""))


def edge_sku_entity(src_sku_entity: DataFrame) -> DataFrame:
    """SKU-to-entity edges from every SKU-entity row, direction flag 0."""
    return edges_of(src_sku_entity, sku_entity_spec())


def edge_entity_sku(src_sku_entity: DataFrame) -> DataFrame:
    """The reverse of :func:`edge_sku_entity`."""
    return edges_of(src_sku_entity, sku_entity_spec().reversed())


# ---------------------------------------------------------------- SKU attribute tables


def sku_concepts(src_sku_concept: DataFrame) -> DataFrame:
    """Per-SKU concept attributes; the id stays the source text (no prefix, no trimming)."""
    return src_sku_concept.select(
        _required(F.col("item_sku_id"), "SKU id").alias("id"),
        *[
            _text(F.col(c)).alias(c)
            for c in ("sku_name", "concept_from_title", "concept_from_attribute", "main_product_name")
        ],
    )


def sku_pos_tags(src_sku_pos_tag: DataFrame) -> DataFrame:
    """Per-SKU part-of-speech tags, copied as given."""
    return src_sku_pos_tag.select(
        _required(F.col("skuid"), "SKU id").alias("id"),
        _text(F.col("skuname")).alias("sku_name"),
        _text(F.col("pos_tag")).alias("pos_tag"),
    )


def sku_segments(src_sku_segment: DataFrame) -> DataFrame:
    """Per-SKU word segments, copied as given."""
    return src_sku_segment.select(
        _required(F.col("sku_id"), "SKU id").alias("id"),
        _text(F.col("sku_name")).alias("sku_name"),
        _text(F.col("sku_segment")).alias("sku_segment"),
    )


# ---------------------------------------------------------------- whole graph

GRAPH_SOURCES = (
    "sku_attribute",
    "sku_entity",
    "concept_info",
    "concept_parent",
    "concept_weight",
    "concept_score",
    "sku_concept",
    "sku_pos_tag",
    "sku_segment",
)


class _Snapshots(Mapping):
    """Source tables by name, each opened on first use."""

    def __init__(self, scan: Callable[[str], DataFrame]):
        self._open = cache(scan)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in GRAPH_SOURCES:
            raise KeyError(name)
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(GRAPH_SOURCES)

    def __len__(self) -> int:
        return len(GRAPH_SOURCES)


@dataclass(frozen=True)
class GraphSources:
    """One date's source snapshots of the graph, by source table name."""

    frames: Mapping[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    @classmethod
    def scan(cls, spark: SparkSession, root: str | None, dt: str) -> GraphSources:
        """The snapshots of ``dt``; a table is opened when it is first asked for."""
        return cls(_Snapshots(lambda name: scan_snapshot(spark, root, name, dt)))


def graph_vertices(sources: GraphSources) -> DataFrame:
    """SKU, entity and concept vertices of one date as one multiset."""
    return (
        vertex_sku(sources["sku_attribute"])
        .unionByName(vertex_entity(sources["sku_entity"]))
        .unionByName(vertex_concept(sources["concept_info"]))
    )


def graph_edges(sources: GraphSources) -> DataFrame:
    """The seven edge kinds of one date; mirrored pairs come from one scan each."""
    weighted = entity_concept_spec()
    scored = entity_concept_scored_spec()
    linked = sku_entity_spec()
    return (
        edge_concept_concept(sources["concept_parent"])
        .unionByName(mirrored_edges_of(sources["concept_weight"], weighted, weighted.reversed()))
        .unionByName(mirrored_edges_of(sources["concept_score"], scored, scored.reversed(type="")))
        .unionByName(mirrored_edges_of(sources["sku_entity"], linked, linked.reversed()))
    )


def graph_links(sources: GraphSources) -> DataFrame:
    """The links behind :func:`graph_edges`, one row per source row: the edge columns and ``two_way``.

    A two-way link stands for its edge and for the mirrored one, which has the ends
    swapped and no type.  As nothing is mirrored yet, a query reads and builds only the
    columns it needs, and can aggregate links before it turns them into edges.
    """
    one_way = edge_concept_concept(sources["concept_parent"]).withColumn("two_way", F.lit(False))
    mirrored = (
        edge_entity_concept(sources["concept_weight"])
        .unionByName(edge_entity_concept_scored(sources["concept_score"]))
        .unionByName(edge_sku_entity(sources["sku_entity"]))
    )
    return one_way.unionByName(mirrored.withColumn("two_way", F.lit(True)))


def with_edge_family(edges: DataFrame) -> DataFrame:
    """Add ``family``, the endpoint-prefix family used to partition stored edges."""
    return edges.withColumn("family", edge_family(F.col("v1"), F.col("v2")))


__all__ = [
    "GRAPH_SOURCES",
    "GraphSources",
    "EdgeSpec",
    "VERTEX_COLUMNS",
    "edge_concept_concept",
    "edge_concept_entity",
    "edge_concept_entity_scored",
    "edge_entity_concept",
    "edge_entity_concept_scored",
    "edge_entity_sku",
    "edge_sku_entity",
    "entity_sku_rejects",
    "filter_representative",
    "graph_edges",
    "graph_links",
    "graph_vertices",
    "sku_concepts",
    "sku_pos_tags",
    "sku_segments",
    "vertex_concept",
    "vertex_entity",
    "vertex_sku",
    "with_edge_family",
]
