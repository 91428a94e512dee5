"""Shards that each hold the whole table's mixture of sources.

Proportional stratified interleaving: rows are shuffled by a seeded hash and
ranked within their source from 0; the fractional rank ``(rank + start) / source
size`` spreads every source evenly over 0 to 1; rows sorted by it are cut into
shards of equal count, so each shard has each source in proportion.  ``start`` is
a half, but a seeded hash from 0 to 1 for a source with fewer rows than there are
shards, so that such sources don't all meet in the same few.

Ranks are exact and no task sorts a whole source: rows fall into buckets of the
sort key, a window ranks within a bucket, and a running sum over the small table
of bucket counts gives what stands before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navscore.sources.tables import saved

BUCKET_ROWS = 50_000
KEY_BITS = 53


def _ranked(rows: DataFrame, strata: list[str], bucket: Column, order: list[str], rank: str) -> DataFrame:
    """Adds each row's exact rank from 0 in its stratum, and the stratum's size as ``of``.

    ``bucket`` must not fall as the columns of ``order`` rise.
    """
    rows = rows.withColumn("bucket", bucket)
    # A null stratum is one like any other.
    same = [F.coalesce(F.xxhash64(s), F.lit(0)).alias(f"_{s}") for s in strata]
    rows = rows.select("*", *same)
    keys = [f"_{s}" for s in strata]
    counts = rows.groupBy(*keys, "bucket").agg(F.count("*").alias("n"))
    stratum = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    counts = counts.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("n").over(stratum.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(stratum).alias("of"),
    )
    place = F.row_number().over(Window.partitionBy(*keys, "bucket").orderBy(*order)) - 1
    ranked = rows.withColumn("_place", place).join(counts, [*keys, "bucket"])
    return ranked.withColumn(rank, F.col("before") + F.col("_place")).drop(*keys, "bucket", "before", "_place")


def shard_rows(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Every row's place: ``doc_id, size, text_crc32, shard, slot``.

    Shard counts differ by one at most; ``slot`` counts from 0 in each shard.
    ``size`` is the text's length in UTF-8 plus 16.  Null and empty texts have 0
    bytes and checksum 0, null sources are a source of their own, repeated rows
    each take a place, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            "source",
            (F.octet_length(text) + 16).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 64 - KEY_BITS).alias("key"),
        ),
        "shard-rows",
    )
    n = rows.count()
    buckets = n // BUCKET_ROWS + 1
    within = _ranked(rows, ["source"], F.floor(F.col("key") * buckets / 2**KEY_BITS), ["key", "doc_id", "text_crc32"], "rank")
    seeded = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 64 - KEY_BITS) / 2**KEY_BITS
    start = F.when(F.col("of") < shards, seeded).otherwise(0.5)
    within = within.withColumn("share", (F.col("rank") + start) / F.col("of")).drop("of")
    order = ["share", "source", "key", "doc_id", "text_crc32"]
    placed = _ranked(within, [], F.floor(F.col("share") * buckets), order, "at")
    shard = F.expr(f"at * {shards} div {max(n, 1)}")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("at") - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")).alias("slot"),
    )
