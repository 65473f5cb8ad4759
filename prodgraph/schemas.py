"""Target table schemas and their storage layout (partition and sort keys)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), False) for n in names]


VERTEX_COLUMNS = ["id", "type", "display", "is_attr", "fs_attr", "ss_attr", "bs_attr"]
EDGE_COLUMNS = ["v1", "v2", "w", "dir", "type", "display", "is_attr", "fs_attr", "ss_attr", "bs_attr"]
WORD_RELATION_COLUMNS = ["product_version", "category", "word", "relation", "word_list"]

VERTICES = StructType(_strings(*VERTEX_COLUMNS))
EDGES = StructType(
    _strings("v1", "v2")
    + [StructField("w", FloatType(), False), StructField("dir", ByteType(), False)]
    + _strings("type", "display", "is_attr", "fs_attr", "ss_attr", "bs_attr")
)
SKU_CONCEPTS = StructType(
    _strings("id", "sku_name", "concept_from_title", "concept_from_attribute", "main_product_name")
)
SKU_POS_TAGS = StructType(_strings("id", "sku_name", "pos_tag"))
SKU_SEGMENTS = StructType(_strings("id", "sku_name", "sku_segment"))
WORD_IDS = StructType([StructField("id", LongType(), False)] + _strings("product_word"))
SIMILAR_WORDS = StructType(_strings("word", "similar_words"))
SKU_WORDS = StructType(_strings("sku_id", "product_word_ids"))
WORD_RELATIONS = StructType(_strings(*WORD_RELATION_COLUMNS))


@dataclass(frozen=True)
class Layout:
    """How a target is stored: partition columns (after the snapshot date) and sort key."""

    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...]


LAYOUTS: dict[str, Layout] = {
    "vertices": Layout(("type",), ("id",)),
    # Edges are partitioned by endpoint family, never by ``type``: an empty
    # partition value would read back as NULL.  Files are sorted by v1; v2 breaks
    # ties so the range partitioner can split a very common v1 over many tasks.
    "edges": Layout(("family",), ("v1", "v2")),
    "sku_concepts": Layout((), ("id",)),
    "sku_pos_tags": Layout((), ("id",)),
    "sku_segments": Layout((), ("id",)),
    "word_ids": Layout((), ("id",)),
    "similar_words": Layout((), ("word",)),
    "sku_words": Layout((), ("sku_id",)),
    "word_relations": Layout(("relation",), ("word",)),
}
