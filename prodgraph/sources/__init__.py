"""Readers: dated warehouse snapshots and tab-separated text feeds."""

from prodgraph.sources.feeds import (
    FEED_LINE_SCHEMA,
    read_text_feed,
    relation_lines,
    scan_delimited,
    similar_lines,
    split_fields,
    with_path_labels,
    word_id_lines,
)
from prodgraph.sources.snapshots import read_table, scan_snapshot

__all__ = [
    "FEED_LINE_SCHEMA",
    "read_table",
    "read_text_feed",
    "relation_lines",
    "scan_delimited",
    "scan_snapshot",
    "similar_lines",
    "split_fields",
    "with_path_labels",
    "word_id_lines",
]
