"""Reports over stored clients, their views and their scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navscore.functions.guards import strict_date
from navscore.operators.scoring import DEFAULT_PARAMS, BrowseParams, categorize_views_outer


# -- per-client and per-day activity -------------------------------------------
def client_activity_stats(clients: DataFrame) -> DataFrame:
    """Visits, views, frequency, cookies and date range of each client.

    Everything is computed inside the client's own row, so there is no shuffle.
    """
    views = F.flatten("visits.views")
    dates = F.transform("visits", lambda v: strict_date(v["date"], "visit date"))
    freq_total = F.aggregate(views, F.lit(0).cast("bigint"), lambda acc, w: acc + w["freq"].cast("bigint"))
    with_dates = clients.select("client_id", "visits", dates.alias("dates"))
    return with_dates.select(
        "client_id",
        F.size("visits").cast("bigint").alias("n_visits"),
        F.size(views).cast("bigint").alias("n_views"),
        freq_total.alias("freq_total"),
        F.size(F.array_distinct("visits.cookie")).cast("bigint").alias("n_cookies"),
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
    )


def daily_visit_counts(clients: DataFrame) -> DataFrame:
    """Visits, distinct clients, views and frequency per visit date.

    Rows are first reduced per (date, client), which needs no shuffle because
    clients are already clustered by id; only those partial rows are shuffled
    by date.
    """
    visits = clients.select("client_id", F.explode("visits").alias("v")).select(
        "client_id",
        strict_date(F.col("v.date"), "visit date").alias("visit_date"),
        F.size("v.views").alias("n_views"),
        F.aggregate("v.views", F.lit(0).cast("bigint"), lambda acc, w: acc + w["freq"].cast("bigint")).alias("freq"),
    )
    per_client = visits.groupBy("visit_date", "client_id").agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("n_views").alias("n_views"), F.sum("freq").alias("freq")
    )
    return per_client.groupBy("visit_date").agg(
        F.sum("n_visits").cast("bigint").alias("n_visits"),
        F.count(F.lit(1)).alias("n_clients"),
        F.sum("n_views").cast("bigint").alias("n_views"),
        F.sum("freq").cast("bigint").alias("freq_total"),
    )


def flag_summary(clients: DataFrame) -> DataFrame:
    """Clients, clients with visits and visits per (is_fictive, is_valid)."""
    n = F.size("visits")
    return clients.groupBy("is_fictive", "is_valid").agg(
        F.count(F.lit(1)).alias("n_clients"),
        F.count(F.when(n > 0, 1)).alias("n_with_visits"),
        F.sum(n).cast("bigint").alias("n_visits"),
    )


# -- pages ---------------------------------------------------------------------
def top_pages_per_category(categorized: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pages with the highest total freq in each mapped category.

    The rank filter lets Spark keep only each task's local top ``k`` per
    category before the shuffle (a partial window group limit).
    """
    totals = categorized.groupBy("category_id", "page").agg(F.sum("freq").cast("bigint").alias("freq_sum"))
    w = Window.partitionBy("category_id").orderBy(F.col("freq_sum").desc(), F.col("page").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_id", F.col("rank").cast("int").alias("rank"), "page", "freq_sum")
    )


def page_cooccurrence(clients: DataFrame, min_visits: int = 2) -> DataFrame:
    """Pairs of distinct pages seen in the same visit, in at least ``min_visits`` visits.

    Pairs are formed inside each visit's own page set, one row at a time.
    """
    visits = clients.select(F.explode("visits").alias("v")).select(
        F.array_sort(F.array_distinct(F.transform("v.views", lambda w: w["page"]))).alias("pages")
    )
    first = visits.select(F.posexplode("pages").alias("at", "page_a"), "pages")
    pairs = first.select("page_a", F.explode(F.slice("pages", F.col("at") + 2, F.size("pages"))).alias("page_b"))
    return (
        pairs.groupBy("page_a", "page_b")
        .agg(F.count(F.lit(1)).alias("n_visits"))
        .where(F.col("n_visits") >= min_visits)
    )


# -- scores --------------------------------------------------------------------
def positive_slots(scores: DataFrame) -> DataFrame:
    """``client_id, category_id, slot`` for every slot above zero."""
    exploded = scores.select("client_id", F.posexplode(F.slice("notes", 2, F.size("notes") - 1)).alias("pos", "slot"))
    return exploded.where(F.col("slot") > 0).select(
        "client_id", (F.col("pos") + 1).cast("int").alias("category_id"), "slot"
    )


def category_audience_sizes(scores: DataFrame, n_slots: int = 100) -> DataFrame:
    """Per category 1..n: clients with a positive slot and the total of the slot."""
    spark = scores.sparkSession
    exploded = scores.select(F.posexplode(F.slice("notes", 2, F.size("notes") - 1)).alias("pos", "slot")).where(
        F.col("slot") != 0
    )
    sizes = exploded.groupBy((F.col("pos") + 1).cast("int").alias("category_id")).agg(
        F.count(F.when(F.col("slot") > 0, 1)).alias("n_clients"),
        F.sum(F.col("slot").cast("bigint")).alias("freq_total"),
    )
    categories = spark.range(1, n_slots + 1).select(F.col("id").cast("int").alias("category_id"))
    return categories.join(F.broadcast(sizes), "category_id", "left").select(
        "category_id",
        F.coalesce("n_clients", F.lit(0)).cast("bigint").alias("n_clients"),
        F.coalesce("freq_total", F.lit(0)).cast("bigint").alias("freq_total"),
    )


def top_clients_per_category(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the highest positive slot of each category."""
    w = Window.partitionBy("category_id").orderBy(F.col("slot").desc(), F.col("client_id").asc())
    return (
        positive_slots(scores)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_id", F.col("rank").cast("int").alias("rank"), "client_id", "slot")
    )


def audience_overlap(scores: DataFrame, n_slots: int = 100) -> DataFrame:
    """Clients shared by the audiences of each category pair a < b.

    Each client contributes its 0/1 membership vector once per category it
    belongs to, and the vectors are summed per category with ``n_slots``
    fixed-width sums, partially aggregated before the shuffle.  No pair rows
    are formed per client.
    """
    member = F.transform(F.slice("notes", 2, n_slots), lambda s: F.when(s > 0, 1).otherwise(0))
    # The membership vector is built once per client, below the unnesting.
    members = scores.select(member.alias("m"), F.slice("notes", 2, n_slots).alias("slots"))
    rows = members.select("m", F.posexplode("slots").alias("pos", "slot")).where(F.col("slot") > 0)
    sums = rows.groupBy((F.col("pos") + 1).cast("int").alias("cat_a")).agg(
        *[F.sum(F.col("m")[i]).alias(f"b{i + 1}") for i in range(n_slots)]
    )
    pairs = sums.select(
        "cat_a",
        F.explode(F.array(*[F.struct(F.lit(b).alias("cat_b"), F.col(f"b{b}").alias("n")) for b in range(1, n_slots + 1)])).alias("p"),
    )
    return pairs.where((F.col("p.cat_b") > F.col("cat_a")) & (F.col("p.n") > 0)).select(
        "cat_a", F.col("p.cat_b").alias("cat_b"), F.col("p.n").cast("bigint").alias("n_both")
    )


def heat_distribution(heats: DataFrame) -> DataFrame:
    """Clients per distinct heat value."""
    return heats.groupBy("heat").agg(F.count(F.lit(1)).alias("n_clients"))


def heat_history(
    clients: DataFrame, start: dt.date, end: dt.date, params: BrowseParams = DEFAULT_PARAMS
) -> DataFrame:
    """Heat of every client on every as-of date in [start, end], where above 1.0.

    Heat exceeds 1.0 exactly when some visit lies inside the longest period,
    so each visit is expanded only to the as-of dates it counts for (at most
    the longest period minus one), and counts are summed per (client, as-of).
    The aggregation is clustered on the client key the clients already have.
    """
    longest = max(params.periods)
    visits = clients.select("client_id", F.explode("visits").alias("v")).select(
        "client_id", strict_date(F.col("v.date"), "visit date").alias("d")
    )
    lo = F.greatest(F.date_add("d", 1), F.lit(start))
    hi = F.least(F.date_add("d", longest - 1), F.lit(end))
    as_of = F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>")))
    ages = visits.select("client_id", as_of.alias("as_of"), "d").select(
        "client_id", "as_of", F.datediff("as_of", "d").alias("age")
    )
    counts = ages.groupBy("as_of", "client_id").agg(
        *[F.count(F.when(F.col("age") < n, 1)).alias(f"n{i}") for i, n in enumerate(params.periods)]
    )
    heat: Column = F.lit(1.0)
    for i in range(len(params.periods)):
        heat = heat * (F.col(f"n{i}").cast("double") + 1.0)
    return counts.select("as_of", "client_id", heat.alias("heat")).where(F.col("heat") > 1.0)


def compare_score_runs(old: DataFrame, new: DataFrame, n_slots: int = 100) -> DataFrame:
    """Client-by-client comparison of earlier score lines with fresh scores.

    ``old`` is parsed score lines (``read_scores``); only complete lines count,
    and the latest line of a client wins.
    """
    complete = old.where(
        (F.col("n_fields") == n_slots + 2) & ~F.exists("notes", lambda x: x.isNull())
    )
    latest = complete.groupBy("client_id").agg(F.max_by("notes", "line_no").alias("old_notes"))
    fresh = new.select("client_id", F.col("notes").alias("new_notes"))
    both = latest.join(fresh, "client_id", "full_outer")
    diff = F.aggregate(
        F.zip_with(F.slice("old_notes", 2, n_slots), F.slice("new_notes", 2, n_slots), lambda a, b: F.abs(a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return both.select(
        "client_id",
        F.col("old_notes").isNotNull().alias("in_old"),
        F.col("new_notes").isNotNull().alias("in_new"),
        F.col("old_notes")[0].alias("heat_old"),
        F.col("new_notes")[0].alias("heat_new"),
        F.when(F.col("old_notes").isNotNull() & F.col("new_notes").isNotNull(), diff).alias("l1"),
    )


def label_snapshot(labels: DataFrame) -> DataFrame:
    """The latest non-null label of each (client, advertiser)."""
    known = labels.where(F.col("converted").isNotNull())
    latest = known.groupBy("client_id", "advertiser").agg(
        F.max_by(F.struct("converted", "labelled_at"), F.struct("labelled_at", "converted")).alias("l")
    )
    return latest.select("client_id", "advertiser", F.col("l.converted").alias("converted"), F.col("l.labelled_at").alias("labelled_at"))


def unmapped_pages(feed: DataFrame, stored_pages: DataFrame, category_map: DataFrame) -> DataFrame:
    """Pages of the feed or of stored views that the map lacks, with counts.

    ``feed`` holds deliveries (``feed_id, page``), ``stored_pages`` one ``page``
    per stored view.  Known pages go first, so that repeated deliveries are
    looked for among the few rows left.
    """
    # Reading the category too makes a malformed map fail here as everywhere.
    pages = category_map.where(F.col("category_id").isNotNull()).select("page")
    new = feed.select("feed_id", "page").join(pages, "page", "left_anti").dropDuplicates(["feed_id"])
    in_feed = new.groupBy("page").agg(F.count(F.lit(1)).alias("n_feed_rows"))
    stored = stored_pages.join(pages, "page", "left_anti").groupBy("page").agg(F.count(F.lit(1)).alias("n_stored_views"))
    return in_feed.join(stored, "page", "full_outer").select(
        "page",
        F.coalesce("n_feed_rows", F.lit(0)).cast("bigint").alias("n_feed_rows"),
        F.coalesce("n_stored_views", F.lit(0)).cast("bigint").alias("n_stored_views"),
    )


def category_trends(clients: DataFrame, category_map: DataFrame) -> DataFrame:
    """Per mapped category and week (from its Monday): clients with views, and total freq."""
    dated = F.transform("visits", lambda v: F.struct(strict_date(v["date"]).alias("day"), v["views"].alias("views")))
    visits = clients.select("client_id", F.inline(dated)).select(
        "client_id", F.date_sub("day", F.weekday("day")).alias("week_start"), "views"
    )
    views = visits.select("client_id", "week_start", F.inline("views"))
    per_client = (
        categorize_views_outer(views, category_map)
        .groupBy("category_id", "week_start", "client_id")
        .agg(F.sum("freq").cast("bigint").alias("freq"))
    )
    return per_client.groupBy("category_id", "week_start").agg(
        F.count_if(F.col("freq") > 0).alias("n_clients"), F.sum("freq").cast("bigint").alias("freq_total")
    )


def category_conversion_lift(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Conversion of each category's audience against all of an advertiser's labelled clients.

    ``lift`` is the ratio of the two shares, null when none of the advertiser's
    labelled clients converted.
    """
    labelled = labels.join(scores, "client_id").select("advertiser", "converted", "notes")
    overall = labelled.groupBy("advertiser").agg(F.count("*").alias("n_all"), F.sum("converted").alias("converted_all"))
    slots = labelled.select("advertiser", "converted", F.posexplode("notes").alias("category_id", "slot"))
    audiences = (
        slots.where((F.col("category_id") > 0) & (F.col("slot") > 0))
        .groupBy("advertiser", "category_id")
        .agg(F.count("*").alias("n_labelled"), F.sum("converted").cast("bigint").alias("n_converted"))
    )
    share = F.col("n_converted") / F.col("n_labelled")
    lift = F.when(F.col("converted_all") > 0, share / (F.col("converted_all") / F.col("n_all")))
    return audiences.join(overall, "advertiser").select("advertiser", "category_id", "n_labelled", "n_converted", lift.alias("lift"))


def score_differences(feed_scores: DataFrame, stored_scores: DataFrame) -> DataFrame:
    """Both scores of every client, and the sum of slot differences where it has both."""
    slots = lambda notes: F.slice(notes, 2, F.size(notes) - 1)
    differences = F.zip_with(slots(F.col("feed_notes")), slots(F.col("stored_notes")), lambda a, b: F.abs(a - b))
    both = F.col("feed_notes").isNotNull() & F.col("stored_notes").isNotNull()
    return (
        feed_scores.withColumnRenamed("notes", "feed_notes")
        .join(stored_scores.withColumnRenamed("notes", "stored_notes"), "client_id", "full_outer")
        .withColumn("l1", F.when(both, F.aggregate(differences, F.lit(0.0), lambda s, x: s + x)))
    )
