"""Clients who have gone silent, from the page-view feed read as a stream.

A client falls silent on day D when, of its views received before D began, the
latest visit was exactly ``days`` before.  Every day is judged by what had arrived
by then: a view that comes in time prevents the report, a later one does not
withdraw it.

Each micro-batch adds only the visit dates that it brought, per client and day of
delivery, to a keyed table.  Copies of a row repeat a date that is there already, so
nothing has to be remembered about rows seen, and neither their order nor the cut
into micro-batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navscore.functions.guards import parse_date
from navscore.sources.feed import feed_reason
from navscore.sources.keyed import KeyedRuns
from navscore.streaming.feed import COMPACT_EVERY, QUARANTINE_SCHEMA, StreamSource, run_until_caught_up

VISITS_KEY = ["client_id", "visit_date", "received_on"]
SILENT_DAYS = 30  # by then a visit has left every period that heat looks at


def stream_visit_dates(spark: SparkSession, source: StreamSource, out: str) -> KeyedRuns:
    """Take in all feed rows that arrived since the last run; returns the table of visit dates.

    Invalid rows are set aside under ``out/quarantine`` with their reason.
    """
    visits = KeyedRuns(spark, f"{out}/visits", VISITS_KEY, "client_id string, visit_date date, received_on date, seen boolean", COMPACT_EVERY)
    quarantine = KeyedRuns(spark, f"{out}/quarantine", ["feed_id"], QUARANTINE_SCHEMA, COMPACT_EVERY)

    def add(batch: DataFrame, epoch: int) -> None:
        checked = batch.withColumn("reason", feed_reason())
        quarantine.write(checked.where(F.col("reason").isNotNull()).select("feed_id", "reason").distinct(), run=epoch + 1)
        dates = checked.where(F.col("reason").isNull()).select(
            "client_id", parse_date(F.col("visit_date")).alias("visit_date"), F.to_date("received_at").alias("received_on")
        )
        visits.write(dates.distinct().withColumn("seen", F.lit(True)), run=epoch + 1)

    run_until_caught_up(source.read(spark).writeStream.foreachBatch(add), f"{out}/checkpoint")
    return visits


def silent_clients(visits: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """``client_id, last_visit, silent_on``: every silence up to the last day of delivery.

    A client that came back can have several, each after another visit.
    """
    today = visits.agg(F.max("received_on")).first()[0]
    known = visits.groupBy("client_id", "visit_date").agg(F.min("received_on").alias("known_on"))
    later_visits = Window.partitionBy("client_id").orderBy(F.desc("visit_date")).rowsBetween(Window.unboundedPreceding, -1)
    silent_on = F.date_add("visit_date", days)
    due = known.select(
        "client_id",
        F.col("visit_date").alias("last_visit"),
        silent_on.alias("silent_on"),
        "known_on",
        F.min("known_on").over(later_visits).alias("back_on"),
    )
    silent = (F.col("known_on") < F.col("silent_on")) & (F.col("back_on").isNull() | (F.col("back_on") >= F.col("silent_on")))
    return due.where(silent & (F.col("silent_on") <= F.lit(today))).select("client_id", "last_visit", "silent_on")
