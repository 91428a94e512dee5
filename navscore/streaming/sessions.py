"""Browsing sessions of each client, from the page-view feed read as a stream.

A session is a run of a client's views in which none comes more than ``idle`` after
the one before.  Views may arrive out of order: one that falls between two sessions
joins them, as long as it is no later than ``lateness``.  A session is written once,
when no view that could still arrive in time would change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.sources.feed import feed_reason
from navscore.streaming.feed import StreamSource, run_until_caught_up

SESSIONS_SCHEMA = "client_id string, started_at timestamp_ntz, ended_at timestamp_ntz, n_views bigint, freq_sum bigint"


def stream_sessions(
    spark: SparkSession, source: StreamSource, out: str, idle: str = "30 minutes", lateness: str = "1 day"
) -> DataFrame:
    """``client_id, started_at, ended_at, n_views, freq_sum``: every session closed so far.

    Invalid rows and repeated deliveries don't count.  The next call with the same
    ``out`` goes on where this one stopped; sessions still open are kept in its
    checkpoint, so the state holds no more than the views of ``lateness`` and ``idle``.
    """
    views = source.read(spark).where(feed_reason().isNull()).withColumn("at", F.col("received_at").cast("timestamp"))
    sessions = (
        views.withWatermark("at", lateness)
        .dropDuplicatesWithinWatermark(["feed_id"])
        .groupBy("client_id", F.session_window("at", idle).alias("session"))
        .agg(F.max("received_at").alias("ended_at"), F.count(F.lit(1)).alias("n_views"), F.sum("freq").cast("bigint").alias("freq_sum"))
        .select("client_id", F.col("session.start").cast("timestamp_ntz").alias("started_at"), "ended_at", "n_views", "freq_sum")
    )
    writer = sessions.writeStream.outputMode("append").format("parquet").option("path", f"{out}/sessions")
    run_until_caught_up(writer, f"{out}/checkpoint")
    return spark.read.schema(SESSIONS_SCHEMA).parquet(f"{out}/sessions")
