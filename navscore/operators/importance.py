"""Importance of pages by the order in which visits lead from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.sources.tables import saved

STEPS_AT_ONCE = 6  # between two tables written, as each costs more than a step


def page_steps(clients: DataFrame) -> DataFrame:
    """``page, next_page, n_steps``: how often a visit goes from one page straight to another."""
    pages = clients.select(F.explode("visits").alias("v")).select(F.transform("v.views", lambda w: w["page"]).alias("pages"))
    pairs = F.arrays_zip(pages["pages"].alias("page"), F.slice("pages", 2, F.size("pages")).alias("next_page"))
    steps = pages.where(F.size("pages") > 0).select(F.inline(pairs)).where("page != next_page")
    return steps.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("n_steps"))


def page_importance(steps: DataFrame, follow: float = 0.85, tolerance: float = 1e-7, max_rounds: int = 50) -> DataFrame:
    """``page, importance`` of every page in ``steps``; the importances add up to 1.

    A reader goes on to the next page with probability ``follow``, as often as visits
    did, and otherwise starts anew at any page, as after a page that leads nowhere.
    Importance is the share of time spent on a page in the long run.  Starting anew
    favours no page, so weights that count each start as 1 only need scaling at the end.
    Fails if a round of steps still moves more than the share ``tolerance`` of all weight
    after ``max_rounds``.  No steps give no rows.
    """
    total = steps.groupBy("page").agg(F.sum("n_steps").alias("total"))
    links = saved(steps.join(total, "page").select("page", "next_page", (F.col("n_steps") / F.col("total")).alias("share")), "page-links")
    pages = saved(links.select("page").union(links.select("next_page")).distinct(), "pages")
    weights = pages.withColumn("weight", F.lit(1.0))
    for _ in range(max_rounds):
        after = weights
        for _ in range(STEPS_AT_ONCE):
            arrived = links.join(after, "page").groupBy(F.col("next_page").alias("page")).agg(F.sum(F.col("weight") * F.col("share")).alias("arrived"))
            after = pages.join(arrived, "page", "left").select("page", (1.0 + follow * F.coalesce("arrived", F.lit(0.0))).alias("weight"))
        moved = saved(after.join(weights.withColumnRenamed("weight", "before"), "page"), "page-weights")
        weights = moved.select("page", "weight")
        everything, change = moved.agg(F.sum("weight"), F.sum(F.abs(F.col("weight") - F.col("before")))).first()
        if not everything or change <= tolerance * everything:
            return weights.select("page", (F.col("weight") / F.lit(everything or 1.0)).alias("importance"))
    raise RuntimeError(f"page importance still moves after {max_rounds} rounds")
