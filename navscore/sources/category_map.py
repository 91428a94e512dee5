"""The page-to-category map, kept as ``page;category`` text lines.

A line is split on ``;`` with trailing empty fields dropped; the first field is
the page and the second the category, further fields are ignored.  The
category must be an optional minus sign and digits within int range.  When a
page has several lines, the last line wins.  A malformed line fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navscore.functions.guards import fail, strict_int

MAP_SEP = ";"


def parse_map_line(value: Column) -> Column:
    """A ``struct(page, category_id)`` parsed from one line, or a job failure."""
    parts = F.split(F.rtrim(value, F.lit(MAP_SEP)), MAP_SEP)
    checked = F.when(F.size(parts) >= 2, parts).otherwise(fail("map line needs page;category", value))
    return F.struct(
        checked.getItem(0).alias("page"),
        strict_int(checked.getItem(1), "map category").alias("category_id"),
    )


def parse_map_lines(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Every line parsed: ``page, category_id`` plus the ordering column."""
    return lines.select(order, parse_map_line(F.col("value")).alias("m")).select(order, "m.page", "m.category_id")


def load_category_map(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per distinct page: the category of its last line.

    ``lines`` has ``value`` and an ordering column (``line_no`` for a table of
    numbered lines, ``line_order`` from ``read_lines_in_order``).
    """
    return (
        parse_map_lines(lines, order)
        .groupBy("page")
        .agg(F.max_by("category_id", order).alias("category_id"))
    )


def map_conflicts(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Pages listed with two or more distinct categories, and the winning one."""
    parsed = parse_map_lines(lines, order)
    return (
        parsed.groupBy("page")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sort_array(F.collect_set("category_id")).alias("categories"),
            F.max_by("category_id", order).alias("winner"),
        )
        .where(F.size("categories") >= 2)
    )


def map_lines(pairs: DataFrame) -> DataFrame:
    """``page;category`` text for each (page, category_id) row."""
    return pairs.withColumn("line", F.concat(F.col("page"), F.lit(MAP_SEP), F.col("category_id").cast("string")))
