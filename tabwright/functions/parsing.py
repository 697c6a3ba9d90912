"""Strict text-to-value parsing as column expressions.

Spark's own casts are lenient in places that matter for log validation:
``'1.5'`` casts to the integer 1, ``' 7'`` is trimmed, and ``'1e3'`` is a valid
decimal.  The helpers below first check the exact textual form with a regular
expression and only then cast with ``try_cast``, so bad text becomes null
instead of a silently different value or a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Dates in logs and payloads are written YYYY-MM-DD HH:MM:SS.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_bigint(c: Column | str) -> Column:
    """Base-10 integer text that fits a bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def strict_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text (``-3``, ``.5``, ``1234.50``) as ``decimal(p,s)``, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def strict_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as ``timestamp_ntz``; other forms or impossible dates give null."""
    c = _col(c)
    return F.when(c.rlike(DATETIME_TEXT), c.try_cast("timestamp_ntz"))


def parses_or_empty(value: Column, parsed: Column) -> Column:
    """True when ``value`` is null (an empty field) or parsed to a non-null value."""
    return value.isNull() | parsed.isNotNull()


def label_pattern(labels: list[str]) -> str:
    """Anchored pattern capturing each ``label=value`` of a ``', '``-joined payload.

    Every capture is greedy, so a value runs to the *last* occurrence of the
    next ``', label='``; text values may therefore hold commas, ``=`` and even
    the next label's name.  ``(?s)`` lets values span line breaks.
    """
    body = ", ".join(f"{label}=(.*)" for label in labels)
    return f"(?s)^{body}$"


# Control characters that mark a matched payload and separate its values.
PARTS_MARK = "\u0002"
PARTS_SEP = "\u0001"


def label_parts(payload: Column, labels: list[str]) -> Column:
    """All label values of a payload as one array, from a single regular-expression pass.

    The anchored pattern rewrites a matching payload into its values joined
    by a control character; a payload that does not match gives null.  The
    array has more elements than labels only when a value itself holds that
    control character; ``part_value`` falls back to a per-label extract then.
    """
    replacement = PARTS_MARK + PARTS_SEP.join(f"${i + 1}" for i in range(len(labels)))
    rewritten = F.regexp_replace(payload, label_pattern(labels), replacement)
    matched = F.coalesce(F.startswith(rewritten, F.lit(PARTS_MARK)) & ~F.startswith(payload, F.lit(PARTS_MARK)), F.lit(False))
    return F.when(matched, F.split(F.substring(rewritten, 2, 1 << 30), PARTS_SEP, -1))


def part_value(parts: Column, payload: Column, labels: list[str], index: int) -> Column:
    """Raw text of label ``index`` (0-based) from ``label_parts``; an empty value is null."""
    exact = F.size(parts) == F.lit(len(labels))
    value = F.when(parts.isNull(), F.lit(None)).when(exact, F.element_at(parts, index + 1)).otherwise(F.regexp_extract(payload, label_pattern(labels), index + 1))
    return F.nullif(value, F.lit(""))
