"""Strict parsing guards.

Spark's casts are lenient: ``cast('yes' as boolean)`` is true and
``cast(' 7 ' as int)`` is 7.  The stored format is stricter, so every parse goes
through one of these guards.  Each ``is_*`` predicate says whether a text value
is acceptable; each ``strict_*`` function parses it or fails the whole job with
``raise_error``.  The guards behave the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"
# Day and month with or without zero padding, four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "d/M/yyyy"


def fail(message: str, value: Column | None = None) -> Column:
    """A column that fails the job when evaluated, naming the offending value."""
    if value is None:
        return F.raise_error(F.lit(message))
    shown = F.coalesce(value.cast("string"), F.lit("<null>"))
    return F.raise_error(F.concat(F.lit(message + ": "), shown))


def is_strict_int(text: Column) -> Column:
    """True when ``text`` is an optional minus sign and digits within int range."""
    return F.coalesce(text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def strict_int(text: Column, what: str) -> Column:
    """Parse an integer that is an optional minus and digits only, or fail."""
    return F.when(is_strict_int(text), text.try_cast("int")).otherwise(fail(f"bad {what}", text))


def is_strict_flag(text: Column) -> Column:
    """True when ``text`` is ``true`` or ``false`` in any case, with nothing else."""
    return F.coalesce(F.lower(text).isin("true", "false"), F.lit(False))


def strict_flag(text: Column, what: str) -> Column:
    """Parse ``true``/``false`` in any case, or fail."""
    low = F.lower(text)
    return (
        F.when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .otherwise(fail(f"bad {what}", text))
    )


def parse_date(text: Column) -> Column:
    """A ``d/M/yyyy`` date, or null when the text is not a real calendar date."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def is_strict_date(text: Column) -> Column:
    return parse_date(text).isNotNull()


def strict_date(text: Column, what: str = "date") -> Column:
    """Parse a ``d/M/yyyy`` calendar date, or fail."""
    return F.coalesce(parse_date(text), fail(f"bad {what}", text))
