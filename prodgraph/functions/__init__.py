"""Column expressions shared by the builders (ids, bags, text lists, dates, casts)."""

from prodgraph.functions.columns import (
    array_column,
    edge_family,
    id_token,
    lenient_cast,
    map_to_json,
    numeric_bag,
    safe_weight,
    strict_digits_long,
    strict_long,
    string_bag,
    strip_scores,
    strip_trailing,
    typed_id,
)
from prodgraph.functions.dates import date_text, expiry_cutoff, ready_date

__all__ = [
    "array_column",
    "date_text",
    "edge_family",
    "expiry_cutoff",
    "id_token",
    "lenient_cast",
    "map_to_json",
    "numeric_bag",
    "ready_date",
    "safe_weight",
    "strict_digits_long",
    "strict_long",
    "string_bag",
    "strip_scores",
    "strip_trailing",
    "typed_id",
]
