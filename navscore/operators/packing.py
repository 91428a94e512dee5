"""Packed client records <-> typed, nested clients.

``cells_to_records`` gathers a client's three ``navi`` cells into one record;
``decode_clients`` turns records into nested clients (visits holding views);
``encode_clients`` and ``records_to_cells`` go the other way.  Decoding follows
the strict reading rules of ``navscore.functions.packed`` and fails the job on
any malformed value.

Each record is one row, so decoding needs no shuffle; all work happens inside
one projection over the nested arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navscore.functions.guards import fail, is_strict_flag, strict_flag, strict_int
from navscore.functions.packed import (
    FIELD_SEP,
    VIEW_FIELD_SEP,
    VIEW_SEP,
    VISIT_SEP,
    checked_fields,
    has_separator,
    split_list,
)

FAMILY = "navi"
QUALIFIERS = ("isfictif", "isvalid", "visites")


def cells_to_records(cells: DataFrame) -> DataFrame:
    """One record per row key from its newest ``navi`` cells.

    Resolving the newest version and gathering the three qualifiers happen in a
    single aggregation keyed by ``row_key`` (one shuffle, partially aggregated on
    the map side).  Other families and qualifiers are ignored; a row key that
    lacks one of the three cells fails the job.
    """
    navi = cells.where((F.col("family") == FAMILY) & F.col("qualifier").isin(*QUALIFIERS))
    newest = [
        F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(q) for q in QUALIFIERS
    ]
    gathered = navi.groupBy("row_key").agg(*newest)
    return gathered.select(
        "row_key",
        *[
            F.when(F.col(q).isNull(), fail(f"missing cell navi:{q}", F.col("row_key")))
            .otherwise(F.col(f"{q}.value"))
            .alias(q)
            for q in QUALIFIERS
        ],
    )


def decode_views(text: Column) -> Column:
    """``array<struct<page, category_id, freq>>`` from a packed views field."""
    parts = F.transform(split_list(text, VIEW_SEP), lambda v: checked_fields(F.split(v, VIEW_FIELD_SEP), 3, "view"))
    return F.transform(
        parts,
        lambda p: F.struct(
            p.getItem(0).alias("page"),
            strict_int(p.getItem(1), "view category").alias("category_id"),
            strict_int(p.getItem(2), "view freq").alias("freq"),
        ),
    )


def decode_visits(text: Column) -> Column:
    """The visits array from a packed ``visites`` value."""
    parts = F.transform(split_list(text, VISIT_SEP), lambda v: checked_fields(F.split(v, FIELD_SEP), 4, "visit"))
    return F.transform(
        parts,
        lambda p: F.struct(
            p.getItem(0).alias("cookie"),
            p.getItem(1).alias("date"),
            strict_flag(p.getItem(2), "is_verified flag").alias("is_verified"),
            decode_views(p.getItem(3)).alias("views"),
        ),
    )


def decode_clients(records: DataFrame, *others: str) -> DataFrame:
    """Typed, nested clients from packed records, one row per ``row_key``; ``others`` are kept as they are.

    The flag checks are folded into ``visits`` as well, so any query that uses
    the visits validates the whole record even when the flags are pruned.
    """
    flags_ok = is_strict_flag(F.col("isfictif")) & is_strict_flag(F.col("isvalid"))
    visits = F.when(flags_ok, decode_visits(F.col("visites"))).otherwise(
        fail("bad client flag", F.concat_ws("/", "isfictif", "isvalid"))
    )
    return records.select(
        F.col("row_key").alias("client_id"),
        strict_flag(F.col("isfictif"), "isfictif").alias("is_fictive"),
        strict_flag(F.col("isvalid"), "isvalid").alias("is_valid"),
        visits.alias("visits"),
        *others,
    )


def _packable(text: Column, what: str) -> Column:
    """``text`` when it is non-null and free of separators, else a job failure."""
    return (
        F.when(text.isNull(), fail(f"null {what}"))
        .when(has_separator(text), fail(f"separator inside {what}", text))
        .otherwise(text)
    )


def _flag_text(flag: Column, what: str) -> Column:
    return F.when(flag.isNull(), fail(f"null {what}")).otherwise(F.lower(flag.cast("string")))


def _int_text(x: Column, what: str) -> Column:
    return F.when(x.isNull(), fail(f"null {what}")).otherwise(x.cast("string"))


def encode_visits(visits: Column) -> Column:
    def view_text(w: Column) -> Column:
        return F.concat(
            _packable(w["page"], "page"),
            F.lit(VIEW_FIELD_SEP),
            _int_text(w["category_id"], "category_id"),
            F.lit(VIEW_FIELD_SEP),
            _int_text(w["freq"], "freq"),
        )

    def visit_text(v: Column) -> Column:
        views = F.when(v["views"].isNull(), fail("null views")).otherwise(v["views"])
        return F.concat(
            _packable(v["cookie"], "cookie"),
            F.lit(FIELD_SEP),
            _packable(v["date"], "date"),
            F.lit(FIELD_SEP),
            _flag_text(v["is_verified"], "is_verified"),
            F.lit(FIELD_SEP),
            F.array_join(F.transform(views, view_text), VIEW_SEP),
        )

    checked = F.when(visits.isNull(), fail("null visits")).otherwise(visits)
    return F.array_join(F.transform(checked, visit_text), VISIT_SEP)


def encode_clients(clients: DataFrame, *others: str) -> DataFrame:
    """Packed records from nested clients, keeping the order of visits and views, and ``others`` as they are."""
    return clients.select(
        _packable(F.col("client_id"), "client_id").alias("row_key"),
        _flag_text(F.col("is_fictive"), "is_fictive").alias("isfictif"),
        _flag_text(F.col("is_valid"), "is_valid").alias("isvalid"),
        encode_visits(F.col("visits")).alias("visites"),
        *others,
    )


@dataclass(frozen=True)
class Binding:
    """Where a value of a keyed table is stored: the cell's family and qualifier, and a column or its name.

    ``only`` names a flag of the table; rows where it is false get no such cell.
    """

    family: str
    qualifier: str
    value: Column | str
    only: str | None = None


CLIENT_BINDINGS = [Binding(FAMILY, q, q) for q in QUALIFIERS]


def records_to_cells(records: DataFrame, bindings: list[Binding] = CLIENT_BINDINGS, key: str = "row_key") -> DataFrame:
    """One cell per record and binding: ``row_key, family, qualifier, value``.

    Any keyed table can be stored; the default is packed clients with their three
    ``navi`` cells.  A null key or value fails the job.
    """
    row_key = F.when(F.col(key).isNull(), fail("null row key")).otherwise(F.col(key).cast("string"))

    def cell(b: Binding) -> Column:
        text = (F.col(b.value) if isinstance(b.value, str) else b.value).cast("string")
        value = F.when(text.isNull(), fail(f"null {b.family}:{b.qualifier}", F.col(key))).otherwise(text)
        made = F.struct(row_key.alias("row_key"), F.lit(b.family).alias("family"), F.lit(b.qualifier).alias("qualifier"), value.alias("value"))
        return F.when(F.col(b.only), made) if b.only else made

    cells = F.array(*map(cell, bindings))
    return records.select(F.inline(F.array_compact(cells) if any(b.only for b in bindings) else cells))
