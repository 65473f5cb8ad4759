"""Catalyst column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that it
stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# A strict signed 64-bit integer in text: optional sign, ASCII digits only.
# \A and \z anchor the whole value (Java's $ would also match before a final
# line terminator).
SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Unsigned ASCII digits, as used for tokens of SKU word-id lists.
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_id(kind: str, key: Column | str) -> Column:
    """``<kind>_<key>`` with the key in decimal; NULL when the key is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, so a missing key is visible.
    """
    return F.concat(F.lit(f"{kind}_"), _col(key).cast("string"))


def lenient_cast(c: Column | str, data_type: str | DataType) -> Column:
    """Cast that yields NULL for unparsable text instead of failing under ANSI mode."""
    return _col(c).try_cast(data_type)


def strict_long(text: Column | str) -> Column:
    """Text as a signed 64-bit integer when it is ``[+-]?[0-9]+`` and in range, else NULL.

    ``try_cast`` alone is too loose (it trims white space), so the pattern guards it;
    ``try_cast`` then rejects values beyond 2^63-1.
    """
    t = _col(text)
    return F.when(t.rlike(SIGNED_INTEGER_PATTERN), t.try_cast("long"))


def strict_digits_long(text: Column | str) -> Column:
    """Text as a 64-bit integer when it is unsigned ASCII digits and in range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("long"))


def id_token(id_text: Column | str, n: int) -> Column:
    """Zero-based ``_``-separated token of an id; NULL when out of range."""
    return F.get(F.split(_col(id_text), "_", -1), n)


def numeric_bag(fields: Mapping[str, Column | str]) -> Column:
    """Compact JSON object of unquoted numbers, keys in declared order, NULLs left out.

    Values that are not numbers already are read with ``try_cast('long')``.
    """
    parts = []
    for key, value in fields.items():
        c = _col(value)
        parts.append(c.alias(key))
    return F.to_json(F.struct(*parts))


def string_bag(fields: Mapping[str, Column | str]) -> Column:
    """Compact JSON object of quoted strings, keys in declared order, NULLs left out."""
    return F.to_json(F.struct(*[_col(v).cast("string").alias(k) for k, v in fields.items()]))


def map_to_json(m: Column | str, empty: str = "NULL") -> Column:
    """A map as compact JSON with keys in code-point order; ``empty`` for a NULL or empty map.

    Values may be of any type.  Of a key that a parsed text repeats, the last value
    counts.  ``to_json`` escapes strings and writes numbers unquoted.
    """
    mc = _col(m)
    keys = F.array_sort(F.array_distinct(F.map_keys(mc)))
    last = lambda k: F.element_at(F.filter(F.map_entries(mc), lambda e: e["key"] == k), -1)["value"]
    ordered = F.map_from_arrays(keys, F.transform(keys, last))
    return F.when(F.coalesce(F.size(mc), F.lit(-1)) > 0, F.to_json(ordered)).otherwise(F.lit(empty))


def join_objects(*objects: Column | str, empty: str = "NULL") -> Column:
    """Compact JSON objects with different keys as one object; ``empty`` if they have none."""
    inner = [F.substring(_col(o), F.lit(2), F.length(_col(o)) - 2) for o in objects]
    joined = F.concat_ws(",", *(F.when(i != "", i) for i in inner))
    return F.when(joined == "", empty).otherwise(F.concat(F.lit("{"), joined, F.lit("}")))


def array_column(c: Column | str, element_type: DataType) -> Column:
    """Carry an array to a target as a native array of ``element_type``."""
    return _col(c).cast(ArrayType(element_type))


def strip_trailing(text: Column | str, ch: str) -> Column:
    """Remove every trailing occurrence of the single character ``ch``."""
    return F.regexp_replace(_col(text), "(?:" + _escape(ch) + r")+\z", "")


def strip_scores(items: Column) -> Column:
    """Cut each item of an array before its first colon (``b:0.9`` -> ``b``), order and repeats kept."""
    return F.transform(items, lambda x: F.substring_index(x, ":", 1))


def edge_family(v1: Column | str, v2: Column | str) -> Column:
    """Endpoint family of an edge: the id prefixes of both ends, e.g. ``concept_concept``."""
    return F.concat(
        F.substring_index(_col(v1), "_", 1), F.lit("_"), F.substring_index(_col(v2), "_", 1)
    )


def safe_weight(c: Column | str) -> Column:
    """A weight as a 32-bit float where NULL and NaN become 0."""
    w = _col(c).cast("double")
    return F.when(w.isNull() | F.isnan(w), F.lit(0.0)).otherwise(w).cast("float")


def _escape(ch: str) -> str:
    return "\\" + ch if ch in r"\^$.|?*+()[]{}" else ch
