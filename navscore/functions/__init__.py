"""Column-level helpers shared by the operators."""

from navscore.functions.guards import (
    fail,
    strict_date,
    strict_flag,
    strict_int,
    is_strict_date,
    is_strict_flag,
    is_strict_int,
)
from navscore.functions.packed import (
    FIELD_SEP,
    VIEW_FIELD_SEP,
    VIEW_SEP,
    VISIT_SEP,
    SEPARATORS,
    checked_fields,
    fields_ok,
    split_list,
)

__all__ = [
    "fail",
    "strict_date",
    "strict_flag",
    "strict_int",
    "is_strict_date",
    "is_strict_flag",
    "is_strict_int",
    "FIELD_SEP",
    "VIEW_FIELD_SEP",
    "VIEW_SEP",
    "VISIT_SEP",
    "SEPARATORS",
    "checked_fields",
    "fields_ok",
    "split_list",
]
