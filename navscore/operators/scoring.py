"""Audience scoring.

A client's score is ``notes = [heat, slot_1, ..., slot_n]``:

* ``heat = (n(days) + 1) * (n(7 * weeks) + 1) * (n(30 * months) + 1)`` where
  ``n(w)`` counts the client's visits whose age at the as-of date lies strictly
  between 0 and ``w`` days.  Visits on or after the as-of date do not count.
* ``slot_c`` is the sum of ``freq`` over the client's views whose page the
  category map puts in category ``c``, over all dates.

Plan shape: heat is a narrow projection over each client's own nested row.
Slots unnest the views beside it, look pages up in the category map, and aggregate twice, by (client, category) and by client.
Both aggregations are clustered on the client key that the cell read already
hash-partitioned on, so scoring adds no shuffle of its own and never joins
the two halves back together.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navscore.functions.guards import fail, strict_date


@dataclass(frozen=True)
class BrowseParams:
    """Scoring constants of one advertiser.

    The defaults are the standard browsing campaign: as of 20/09/2013, periods
    of 4 days, 2 weeks and 1 month, and 100 category slots.  ``as_of`` may be a
    column of the clients, where each is scored at a date of its own.
    """

    as_of: dt.date | Column = dt.date(2013, 9, 20)
    days: int = 4
    weeks: int = 2
    months: int = 1
    n_slots: int = 100
    advertiser: str = "default"

    @property
    def periods(self) -> tuple[int, int, int]:
        """Period lengths in days: days, 7 * weeks and 30 * months."""
        return (self.days, 7 * self.weeks, 30 * self.months)


DEFAULT_PARAMS = BrowseParams()


def visit_recency(clients: DataFrame, as_of: dt.date = DEFAULT_PARAMS.as_of) -> DataFrame:
    """One row per visit: its position, parsed date and signed age in days."""
    visits = clients.select("client_id", F.posexplode("visits").alias("visit_pos", "v"))
    date = strict_date(F.col("v.date"), "visit date")
    return visits.select(
        "client_id",
        F.col("visit_pos").cast("int").alias("visit_pos"),
        date.alias("visit_date"),
        F.datediff(F.lit(as_of), date).alias("age"),
    )


def visit_dates(visits: Column) -> Column:
    """Each visit's parsed date; a bad date fails the job."""
    return F.transform(visits, lambda v: strict_date(v["date"], "visit date"))


def period_count(dates: Column, as_of: dt.date, length: int) -> Column:
    """Visits whose age at ``as_of`` is strictly between 0 and ``length`` days."""

    def inside(d: Column) -> Column:
        age = F.datediff(F.lit(as_of), d)
        return (age > 0) & (age < length)

    return F.size(F.filter(dates, inside)).cast("bigint")


def heat_from_dates(dates: Column, params: BrowseParams) -> Column:
    """Heat as a double; computed in doubles so it cannot overflow."""
    heat = F.lit(1.0)
    for length in params.periods:
        heat = heat * (period_count(dates, params.as_of, length).cast("double") + F.lit(1.0))
    return heat


def recency_counts(clients: DataFrame, params: BrowseParams = DEFAULT_PARAMS) -> DataFrame:
    """Per client: visits in each of the three trailing periods."""
    dated = clients.select("client_id", visit_dates(F.col("visits")).alias("dates"))
    names = ("n_days", "n_weeks", "n_months")
    return dated.select(
        "client_id",
        *[period_count(F.col("dates"), params.as_of, n).alias(name) for name, n in zip(names, params.periods)],
    )


def heat_score(clients: DataFrame, params: BrowseParams = DEFAULT_PARAMS) -> DataFrame:
    """Per client: ``heat``, at least 1.0."""
    dated = clients.select("client_id", visit_dates(F.col("visits")).alias("dates"))
    return dated.select("client_id", heat_from_dates(F.col("dates"), params).alias("heat"))


def category_frequencies(categorized: DataFrame) -> DataFrame:
    """Sum of freq per (client, mapped category), as a 64-bit integer."""
    return categorized.groupBy("client_id", "category_id").agg(F.sum("freq").cast("bigint").alias("freq_sum"))


def slot_vector(sums: Column, n_slots: int | Column) -> Column:
    """Dense ``array<double>`` of slots 1..n from a ``map<int, bigint>`` of sums."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(n_slots) if isinstance(n_slots, int) else n_slots),
        lambda i: F.coalesce(F.try_element_at(sums, i), F.lit(0)).cast("double"),
    )


def _sum_map(category: Column, total: Column, max_slot: int | Column) -> Column:
    """Aggregate: ``map<category, sum>`` for categories 1..max_slot only."""
    keep = category.isNotNull() & (category >= 1) & (category <= max_slot)
    entries = F.collect_list(F.when(keep, F.struct(category.alias("k"), total.alias("v"))))
    return F.map_from_entries(entries)


def category_vector(clients: DataFrame, frequencies: DataFrame, n_slots: int = 100) -> DataFrame:
    """Per stored client: ``slots``, the category sums laid out in slots 1..n."""
    per_client = frequencies.groupBy("client_id").agg(
        _sum_map(F.col("category_id"), F.col("freq_sum"), n_slots).alias("sums")
    )
    empty = F.create_map().cast("map<int,bigint>")
    return (
        clients.select("client_id")
        .join(per_client, "client_id", "left")
        .select("client_id", slot_vector(F.coalesce("sums", empty), n_slots).alias("slots"))
    )


def score_many(
    clients: DataFrame,
    category_map: DataFrame,
    params: list[BrowseParams],
) -> DataFrame:
    """Scores under several parameter sets in one pass: advertiser, client_id, notes.

    Visit dates are parsed once per client; each parameter set adds only its
    three filtered counts.  Category sums are computed once and sliced to each
    set's number of slots.
    """
    if not params:
        raise ValueError("at least one parameter set is needed")
    max_slots = max(p.n_slots for p in params)
    dated = clients.select(
        "client_id", visit_dates(F.col("visits")).alias("dates"), F.col("visits.views").alias("views")
    )
    heats = [f"heat_{i}" for i in range(len(params))]
    # Heat is computed once per client, in its own projection below the unnesting;
    # in the same select Spark would evaluate it again for every view row.
    with_heat = dated.select("client_id", *[heat_from_dates(F.col("dates"), p).alias(h) for h, p in zip(heats, params)], "views")
    per_view = with_heat.select("client_id", *heats, F.inline_outer(F.flatten("views")))
    categorized = categorize_views_outer(per_view, category_map)
    per_category = categorized.groupBy("client_id", "category_id").agg(
        # Plain numbers keep this a hash aggregation; an array would make Spark sort every view.
        *[F.max(h).alias(h) for h in heats],
        F.sum("freq").cast("bigint").alias("freq_sum"),
    )
    per_client = per_category.groupBy("client_id").agg(
        *[F.max(h).alias(h) for h in heats],
        _sum_map(F.col("category_id"), F.col("freq_sum"), max_slots).alias("sums"),
    )
    settings = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(p.advertiser).alias("advertiser"), F.lit(p.n_slots).alias("n_slots")) for i, p in enumerate(params)]
    )
    scored = per_client.select("client_id", F.array(*heats).alias("heats"), "sums", F.explode(settings).alias("s"))
    notes = F.concat(F.array(F.col("heats")[F.col("s.i")]), slot_vector(F.col("sums"), F.col("s.n_slots")))
    return scored.select(F.col("s.advertiser").alias("advertiser"), "client_id", notes.alias("notes"))


def categorize_views_outer(
    per_view: DataFrame, category_map: DataFrame
) -> DataFrame:
    """Like ``categorize_views`` but keeps view-less placeholder rows (null page)."""
    joined = per_view.drop("category_id").join(category_map, "page", "left")
    category = F.when(
        F.col("page").isNotNull() & F.col("category_id").isNull(),
        fail("page missing from the category map", F.col("page")),
    ).otherwise(F.col("category_id"))
    return joined.select(*[c for c in joined.columns if c != "category_id"], category.alias("category_id"))


def score_clients(
    clients: DataFrame,
    category_map: DataFrame,
    params: BrowseParams = DEFAULT_PARAMS,
) -> DataFrame:
    """One score per client: ``client_id, notes`` with ``n_slots + 1`` doubles."""
    return score_many(clients, category_map, [params]).drop("advertiser")
