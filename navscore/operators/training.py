"""Training rows without hindsight: each label with the score its client had at that moment."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navscore.functions.guards import strict_date
from navscore.operators import packing, scoring

LABEL_KEY = ["advertiser", "client_id", "labelled_at"]


def micros(time: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone, the clock of cell versions."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def records_at(times: DataFrame, cells: DataFrame) -> DataFrame:
    """Each client's record as it was known at each of its times.

    ``times`` has ``client_id, at``; ``cells`` also ``known_at``, when a cell came in.
    The newest cell known counts, ties to the greater value; times at which the client
    lacked a cell are left out.  Returns packed records whose ``row_key`` is the struct
    ``(client_id, at)``.

    Cells are sorted into the gaps between a client's times and reduced to the newest
    of each gap, in part before any shuffle; only those few are then compared over time.
    So cells and times are never paired, and a client written very often does no harm.
    """
    asked = times.groupBy("client_id").agg(F.sort_array(F.collect_set("at")).alias("times"))
    navi = cells.where((F.col("family") == packing.FAMILY) & F.col("qualifier").isin(*packing.QUALIFIERS))
    gap = F.size(F.filter("times", lambda t: t < F.col("known_at")))
    found = navi.join(asked, navi["row_key"] == asked["client_id"]).withColumn("gap", gap).where(gap < F.size("times"))
    newest = [F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(q) for q in packing.QUALIFIERS]
    by_gap = found.groupBy("client_id", "gap").agg(*newest)

    moments = asked.select("client_id", F.posexplode("times").alias("gap", "at")).join(by_gap, ["client_id", "gap"], "left")
    so_far = Window.partitionBy("client_id").orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.select("client_id", "at", *[F.max(q).over(so_far).alias(q) for q in packing.QUALIFIERS])
    return known.dropna(subset=list(packing.QUALIFIERS)).select(
        F.struct("client_id", "at").alias("row_key"), *[F.col(f"{q}.value").alias(q) for q in packing.QUALIFIERS]
    )


def training_set(labels: DataFrame, cells: DataFrame, category_map: DataFrame, params: scoring.BrowseParams = scoring.DEFAULT_PARAMS) -> DataFrame:
    """``advertiser, client_id, labelled_at, converted, notes``: a row per label with an outcome.

    The score's as-of date is the day of the label, and visits from that day on count
    nowhere, though a page without category fails the job wherever it stands.
    ``cells`` is as in ``records_at``.  Labels whose client was incomplete are left out.
    """
    rows = labels.where(F.col("converted").isNotNull()).dropDuplicates(LABEL_KEY).withColumn("at", micros(F.col("labelled_at")))
    clients = packing.decode_clients(records_at(rows.select("client_id", "at"), cells))
    as_of = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("cast(client_id.at div 86400000000 as int)"))

    def without_later_views(visit: Column) -> Column:
        later = strict_date(visit["date"], "visit date") >= as_of
        return visit.withField("views", F.transform(visit["views"], lambda v: v.withField("freq", F.when(later, 0).otherwise(v["freq"]))))

    clients = clients.withColumn("visits", F.transform("visits", without_later_views))
    scores = scoring.score_clients(clients, category_map, replace(params, as_of=as_of))
    scores = scores.select("client_id.client_id", "client_id.at", "notes")
    return rows.join(scores, ["client_id", "at"]).select(*LABEL_KEY, "converted", "notes")
