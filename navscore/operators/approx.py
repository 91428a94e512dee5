"""Approximate summaries and sampling for large audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.sources.feed import dedupe_feed


def approx_distinct_clients_per_page(feed: DataFrame, log2_slots: int = 14) -> DataFrame:
    """Distinct non-null clients per page; the error is below 1 % as a rule.

    Each page has one HyperLogLog sketch of at most ``2 ** log2_slots`` slots,
    which is exact while it holds few clients, and only sketches are shuffled.
    Repeated deliveries cannot change a distinct count.
    """
    sketch = F.hll_sketch_agg("client_id", F.lit(log2_slots))
    return feed.groupBy("page").agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_clients_est"))


def approx_quantiles(values: DataFrame, column: str, qs: tuple[float, ...], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of one column: a row ``q, <column>`` per q.

    The rank error is at most ``1 / accuracy`` of the row count, and each
    answer is a value that occurs in the data.
    """
    agg = values.agg(F.percentile_approx(column, list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias(column))
    return agg.select(F.inline(pairs))


def top_pages_by_freq(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pages with the largest total freq over distinct deliveries.

    Totals are partially aggregated per page before the shuffle, and the final
    ordering keeps only the top ``k`` of each task.
    """
    totals = (
        dedupe_feed(feed)
        .where(F.col("freq").isNotNull())
        .groupBy("page")
        .agg(F.sum("freq").cast("double").alias("freq_est"))
    )
    top = totals.orderBy(F.col("freq_est").desc(), F.col("page").asc()).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "page", "freq_est"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("freq_est").desc(), F.col("page").asc())


def heat_band(heat) -> "F.Column":
    """Heat bands: 1 for heat 1, 2 for 2-9, 3 for 10-99, 4 for 100 and above."""
    return (
        F.when(heat < 2, 1).when(heat < 10, 2).when(heat < 100, 3).otherwise(4).cast("int")
    )


def sample_by_heat_band(scores: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Each client kept independently with probability ``fraction``, per heat band."""
    banded = scores.select("client_id", heat_band(F.col("notes")[0]).alias("band"), "notes")
    return banded.sampleBy("band", {b: fraction for b in (1, 2, 3, 4)}, seed)
