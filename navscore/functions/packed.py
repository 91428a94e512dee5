"""The packed text format of stored client histories.

A ``visites`` cell holds a client's visits joined by U+0002.  A visit is
``cookie U+0003 date U+0003 is_verified U+0003 views``; the views are joined by
U+0004 and a view is ``page U+0005 category_id U+0005 freq``.

Reading rules: trailing list separators are dropped and an empty list field
means an empty list; a record of n fields may have further parts only when
they are empty (so trailing field separators are accepted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the packed format, from the outermost level inwards.
VISIT_SEP = "\u0002"
FIELD_SEP = "\u0003"
VIEW_SEP = "\u0004"
VIEW_FIELD_SEP = "\u0005"
SEPARATORS = (VISIT_SEP, FIELD_SEP, VIEW_SEP, VIEW_FIELD_SEP)
SEPARATOR_CLASS = "[\u0002-\u0005]"


def split_list(text: Column, sep: str) -> Column:
    """Split a packed list: trailing separators dropped, empty text is ``[]``."""
    trimmed = F.rtrim(text, F.lit(sep))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, sep))


def fields_ok(parts: Column, n: int) -> Column:
    """True when ``parts`` has at least ``n`` entries and any beyond ``n`` are empty."""
    size = F.size(parts)
    extra = F.array_join(F.slice(parts, n + 1, F.greatest(size - n, F.lit(0))), "")
    return F.coalesce((size >= n) & ((size == n) | (extra == "")), F.lit(False))


def checked_fields(parts: Column, n: int, what: str) -> Column:
    """``parts`` unchanged when it is a valid n-field record, else a job failure."""
    from navscore.functions.guards import fail

    return F.when(fields_ok(parts, n), parts).otherwise(
        fail(f"malformed {what}", F.array_join(parts, "|"))
    )


def has_separator(text: Column) -> Column:
    """True when a value contains one of the packed-format separators."""
    return text.rlike(SEPARATOR_CLASS)
