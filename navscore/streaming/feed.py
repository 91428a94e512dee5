"""Streaming ingest of the page-view feed.

The feed arrives as Parquet files in a folder.  Every query here keeps its
progress in a checkpoint folder, so a stopped query resumes where it left off
and a restarted one never counts a delivery twice: repeated ``feed_id`` values
are dropped by a checkpointed deduplication state, and every output is
committed per micro-batch under the batch's epoch id, so a replayed epoch
rewrites nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.functions.guards import parse_date
from navscore.operators.scoring import DEFAULT_PARAMS, BrowseParams, heat_from_dates, slot_vector
from navscore.sources.feed import feed_reason
from navscore.sources.keyed import KeyedRuns
from navscore.sources.tables import FEED_SCHEMA

TOTALS_SCHEMA = "client_id string, category_id int, freq_sum bigint, n_views bigint"
VISIT_TOTALS_SCHEMA = "client_id string, cookie string, visit_day date, category_id int, freq_sum bigint"
COMPACT_EVERY = 16
SCORES_SCHEMA = "client_id string, notes array<double>"
QUARANTINE_SCHEMA = "feed_id bigint, reason string"


@dataclass(frozen=True)
class StreamSource:
    """A folder of feed files; ``glob`` picks the files (e.g. ``view_feed*.parquet``)."""

    folder: str
    glob: str = "*.parquet"
    max_files_per_trigger: int = 1

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.schema(FEED_SCHEMA)
            .option("pathGlobFilter", self.glob)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.folder)
        )


def run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- running per-client, per-category totals ----------------------------------------
def stream_view_feed_totals(spark: SparkSession, source: StreamSource, out: str) -> KeyedRuns:
    """Running totals per (client, embedded category), counted once per feed_id.

    Rows with a null client, category or freq, or a freq below 1, are dropped.
    Each micro-batch's updated totals are upserted into the keyed table at
    ``out/totals`` as the run numbered by its epoch.
    """
    table = KeyedRuns(spark, f"{out}/totals", ["client_id", "category_id"], TOTALS_SCHEMA, COMPACT_EVERY)
    rows = (
        source.read(spark)
        .dropDuplicates(["feed_id"])
        .where(
            F.col("client_id").isNotNull()
            & F.col("category_id").isNotNull()
            & F.col("freq").isNotNull()
            & (F.col("freq") >= 1)
        )
    )
    totals = rows.groupBy("client_id", "category_id").agg(
        F.sum("freq").cast("bigint").alias("freq_sum"), F.count(F.lit(1)).alias("n_views")
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.write(batch.select("client_id", "category_id", "freq_sum", "n_views"), run=epoch + 1)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/checkpoint")
    return table


# -- daily views behind a watermark ------------------------------------------------
def stream_daily_views(
    spark: SparkSession, source: StreamSource, out: str, lateness: str = "3 days"
) -> DataFrame:
    """Daily view counts that close once the visit date falls behind the watermark.

    The watermark trails the latest visit date seen by ``lateness``; rows for a
    day already behind it are dropped, and each day is written once, when it
    closes (append mode into a Parquet file sink).  Null dates and dates later
    than the row's delivery are left out.  Returns the written days.
    """
    rows = source.read(spark).withColumn("visit_ts", F.to_timestamp(parse_date(F.col("visit_date"))))
    daily = (
        # A date after the delivery is a mistake; it would close every day before it.
        rows.where(F.to_date("visit_ts") <= F.to_date("received_at"))
        .withWatermark("visit_ts", lateness)
        .dropDuplicatesWithinWatermark(["feed_id"])
        .groupBy("visit_ts")
        .agg(F.count(F.lit(1)).alias("n_views"), F.sum("freq").cast("bigint").alias("freq_sum"))
        .select(F.to_date("visit_ts").alias("visit_date"), "n_views", "freq_sum")
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option("path", f"{out}/daily")
    run_until_caught_up(writer, f"{out}/checkpoint")
    return spark.read.schema("visit_date date, n_views bigint, freq_sum bigint").parquet(f"{out}/daily")


# -- live audience scores -----------------------------------------------------------
def scores_from_visit_totals(totals: DataFrame, params: BrowseParams = DEFAULT_PARAMS) -> DataFrame:
    """Scores from per-(client, cookie, day, category) totals.

    A visit is one (client, cookie, day).  Heat counts visits, slots sum freq
    per category; rows are reduced per visit, then per client.
    """
    per_visit = totals.groupBy("client_id", "cookie", "visit_day").agg(
        F.map_from_entries(F.collect_list(F.struct("category_id", "freq_sum"))).alias("sums")
    )
    per_category = totals.groupBy("client_id", "category_id").agg(F.sum("freq_sum").alias("freq_sum"))
    keep = (F.col("category_id") >= 1) & (F.col("category_id") <= params.n_slots)
    slots = per_category.groupBy("client_id").agg(
        F.map_from_entries(F.collect_list(F.when(keep, F.struct("category_id", "freq_sum")))).alias("sums")
    )
    heat = per_visit.groupBy("client_id").agg(heat_from_dates(F.collect_list("visit_day"), params).alias("heat"))
    return heat.join(slots, "client_id").select(
        "client_id", F.concat(F.array("heat"), slot_vector(F.col("sums"), params.n_slots)).alias("notes")
    )


def stream_feed_scores(
    spark: SparkSession,
    source: StreamSource,
    category_map: DataFrame,
    out: str,
    params: BrowseParams = DEFAULT_PARAMS,
) -> KeyedRuns:
    """Keep scores current from the feed; returns the score table.

    Per micro-batch (after the checkpointed ``feed_id`` deduplication): invalid
    and unmapped rows go to ``out/quarantine``; valid rows are summed per
    (client, cookie, day, mapped category) and added to ``out/visit_totals``;
    the clients touched by the batch are rescored from their full totals into
    ``out/scores``.  Each output is written as the run of the batch's epoch,
    and an epoch already written is skipped on replay.
    """
    totals = KeyedRuns(spark, f"{out}/visit_totals", ["client_id", "cookie", "visit_day", "category_id"], VISIT_TOTALS_SCHEMA, COMPACT_EVERY)
    scores = KeyedRuns(spark, f"{out}/scores", ["client_id"], SCORES_SCHEMA, COMPACT_EVERY)
    quarantine = KeyedRuns(spark, f"{out}/quarantine", ["feed_id"], QUARANTINE_SCHEMA)
    cmap = category_map.select("page", F.col("category_id").alias("map_category"))

    def process(batch: DataFrame, epoch: int) -> None:
        run = epoch + 1
        checked = batch.withColumn("reason", feed_reason()).join(cmap, "page", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("map_category").isNull(), F.lit("unmapped_page")))
        )
        quarantine.write(checked.where(F.col("reason").isNotNull()).select("feed_id", "reason"), run=run)
        valid = checked.where(F.col("reason").isNull())
        batch_totals = valid.groupBy(
            "client_id", "cookie", parse_date(F.col("visit_date")).alias("visit_day"), F.col("map_category").alias("category_id")
        ).agg(F.sum("freq").cast("bigint").alias("freq_sum"))
        if run not in totals.run_numbers():
            key = ["client_id", "cookie", "visit_day", "category_id"]
            before = totals.latest().join(batch_totals.select(*key), key, "left_semi")
            merged = (
                before.unionByName(batch_totals)
                .groupBy(*key)
                .agg(F.sum("freq_sum").cast("bigint").alias("freq_sum"))
            )
            totals.write(merged, run=run)
        touched = totals.read_run(run).select("client_id").distinct()
        current = totals.latest().join(touched, "client_id", "left_semi")
        scores.write(scores_from_visit_totals(current, params), run=run)

    deduped = source.read(spark).dropDuplicates(["feed_id"])
    run_until_caught_up(deduped.writeStream.foreachBatch(process), f"{out}/checkpoint")
    return scores
