"""Queries over a folder of stored tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.  They are the entry
points a scheduler calls; each one composes the operators of
``navscore.operators`` and the readers of ``navscore.sources``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.operators import (
    activity,
    analytics,
    approx,
    evaluation,
    importance,
    models,
    packing,
    persons,
    scoring,
    training,
)
from navscore.plans import  jobs
from navscore.sources import fs
from navscore.sources.category_map import load_category_map as _load_map
from navscore.sources.category_map import map_conflicts
from navscore.sources.tables import read_table, saved, table_path
from navscore.streaming import cells as streaming_cells
from navscore.streaming import feed as streaming_feed
from navscore.streaming import sessions, silence

# The cell version of 2013-09-01 00:00, in microseconds since the epoch.
AS_OF_VERSION = 1377993600000000
# The as-of dates of the daily heat series.
HISTORY_START = dt.date(2013, 9, 1)
HISTORY_END = dt.date(2013, 10, 10)
# Labels from this time on test the conversion scorers; earlier ones train them.
BACKTEST_SPLIT = dt.datetime(2013, 10, 1)
# Labels from this time on judge the recency periods, which end the day before.
TUNING_START = dt.datetime(2013, 9, 21)
# The advertiser whose parameters are the standard browsing campaign.
DEFAULT_ADVERTISER = "adv_telco_north"


# -- shared inputs ------------------------------------------------------------
def stored_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_cells")


def stored_records(spark: SparkSession, folder: str) -> DataFrame:
    return packing.cells_to_records(stored_cells(spark, folder))


def stored_clients(spark: SparkSession, folder: str) -> DataFrame:
    return packing.decode_clients(stored_records(spark, folder))


def category_map(spark: SparkSession, folder: str) -> DataFrame:
    return _load_map(read_table(spark, folder, "category_lines"))


def cells_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """One packed record per stored client from its newest navi cells."""
    return stored_records(spark, folder)


def decode_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, nested stored clients."""
    return stored_clients(spark, folder)


def load_category_map(spark: SparkSession, folder: str) -> DataFrame:
    """The page-to-category lookup, last line winning."""
    return category_map(spark, folder)


def visit_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored visit's age in days at the standard as-of date."""
    return scoring.visit_recency(stored_clients(spark, folder))


def recency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per client in the three trailing periods."""
    return scoring.recency_counts(stored_clients(spark, folder))


def heat_score(spark: SparkSession, folder: str) -> DataFrame:
    """Recency heat per client."""
    return scoring.heat_score(stored_clients(spark, folder))


def score_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Heat followed by 100 category slots for every stored client."""
    return scoring.score_clients(stored_clients(spark, folder), category_map(spark, folder))


def category_map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages listed by the map with different categories, and the winner."""
    return map_conflicts(read_table(spark, folder, "category_lines"))


# -- packing --------------------------------------------------------------------
def records_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records spread back into one cell per binding."""
    return packing.records_to_cells(stored_records(spark, folder))


def encode_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded stored clients packed again into records."""
    return packing.encode_clients(stored_clients(spark, folder))


# -- jobs that write --------------------------------------------------------------
def export_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score lines of every stored client, saved to a new folder and read back."""
    return jobs.export_scores(
        spark, table_path(folder, "profile_cells"), category_map(spark, folder), fs.new_folder(spark, "scores")
    )


def count_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scoring job; reports the number and total length of score lines."""
    return jobs.count_scores(
        spark, table_path(folder, "profile_cells"), category_map(spark, folder), fs.new_folder(spark, "scores")
    )


def build_category_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map lines derived from the embedded categories of stored views."""
    return jobs.build_category_map(spark, table_path(folder, "profile_cells"), fs.new_folder(spark, "category-map"))


def rebuild_map_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from stored histories and the map that they imply, by way of saved text."""
    return jobs.rebuild_map_and_score(
        spark, table_path(folder, "profile_cells"), fs.new_folder(spark, "category-map"), fs.new_folder(spark, "scores")
    )


# -- the page-view feed ---------------------------------------------------------------
def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "view_feed")


def client_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client activity profile."""
    return analytics.client_activity_stats(stored_clients(spark, folder))


def daily_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per visit date."""
    return analytics.daily_visit_counts(stored_clients(spark, folder))


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clients and visits per flag combination."""
    return analytics.flag_summary(stored_clients(spark, folder))


def page_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Page pairs seen together in at least two visits."""
    return analytics.page_cooccurrence(stored_clients(spark, folder))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much stored visits lead readers to each page, to place campaigns there."""
    return importance.page_importance(importance.page_steps(stored_clients(spark, folder)))


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Audience and views of every category, week by week."""
    return analytics.category_trends(stored_clients(spark, folder), category_map(spark, folder))


# -- scores ---------------------------------------------------------------------------
def category_audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Audience size and total frequency per category."""
    return analytics.category_audience_sizes(score_clients(spark, folder))


def top_clients_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest clients of each category."""
    return analytics.top_clients_per_category(score_clients(spark, folder))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Clients shared by every pair of category audiences."""
    return analytics.audience_overlap(score_clients(spark, folder))


def heat_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per heat value."""
    return analytics.heat_distribution(heat_score(spark, folder))


def heat_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily heat of every client from 2013-09-01 to 2013-10-10."""
    return analytics.heat_history(stored_clients(spark, folder), HISTORY_START, HISTORY_END)


def label_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current conversion label per client and advertiser."""
    return analytics.label_snapshot(read_table(spark, folder, "conversion_labels"))


# -- approximate summaries and sampling -----------------------------------------------
def approx_distinct_clients_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per feed page."""
    return approx.approx_distinct_clients_per_page(_feed(spark, folder))


def approx_heat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of heat."""
    return approx.approx_quantiles(heat_score(spark, folder), "heat", (0.5, 0.9, 0.99))


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most viewed feed pages."""
    return approx.top_pages_by_freq(_feed(spark, folder), 20)


def sample_clients_by_heat(spark: SparkSession, folder: str) -> DataFrame:
    """Ten percent of scored clients from each heat band."""
    return approx.sample_by_heat_band(score_clients(spark, folder))


# -- models ------------------------------------------------------------------------
def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.label_snapshot(read_table(spark, folder, "conversion_labels"))


def category_conversion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often each category's audience converts, per advertiser."""
    return analytics.category_conversion_lift(score_clients(spark, folder), _labels(spark, folder))


def lookalike_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Clients most like the default advertiser's converted clients."""
    labels = _labels(spark, folder)
    seeds = labels.where((F.col("advertiser") == DEFAULT_ADVERTISER) & (F.col("converted") == 1)).select("client_id")
    return models.lookalike_audience(score_clients(spark, folder), seeds)


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Interest segments from clustering category vectors."""
    return models.kmeans_segments(score_clients(spark, folder))


def train_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-advertiser conversion model weights."""
    trained = models.train_conversion_models(score_clients(spark, folder), _labels(spark, folder))
    return models.model_weights(spark, trained)


def apply_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion probability of every stored client under each advertiser's model."""
    scores = score_clients(spark, folder)
    trained = models.train_conversion_models(scores, _labels(spark, folder))
    return models.apply_conversion_models(scores, trained)


def evaluate_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well each advertiser's conversion scorer predicts later labels."""
    return evaluation.backtest_conversion_scorers(
        stored_clients(spark, folder), category_map(spark, folder), _labels(spark, folder), BACKTEST_SPLIT
    )


def score_linked_clients(spark: SparkSession, folder: str) -> DataFrame:
    """One score per person, a person being all clients linked by shared cookies."""
    return persons.score_persons(saved(stored_clients(spark, folder), "clients"), category_map(spark, folder))


# -- streaming ------------------------------------------------------------------------
def _feed_stream(folder: str) -> "streaming_feed.StreamSource":
    return streaming_feed.StreamSource(folder, glob="view_feed.parquet")


def stream_view_feed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client, per-category feed totals kept by a streaming query."""
    table = streaming_feed.stream_view_feed_totals(spark, _feed_stream(folder), fs.new_folder(spark, "feed-totals"))
    return table.latest()


def stream_daily_views_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed views from a watermarked streaming aggregation."""
    return streaming_feed.stream_daily_views(spark, _feed_stream(folder), fs.new_folder(spark, "daily-views"))


def stream_feed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores kept current from the feed read as a stream."""
    table = streaming_feed.stream_feed_scores(
        spark, _feed_stream(folder), category_map(spark, folder), fs.new_folder(spark, "feed-scores")
    )
    return table.latest()


def stream_silent_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every time a client has stayed away for 30 days, found from the feed as a stream."""
    visits = silence.stream_visit_dates(spark, _feed_stream(folder), fs.new_folder(spark, "visit-dates"))
    return silence.silent_clients(visits.latest())


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's browsing sessions, closed after 30 minutes without a view."""
    return sessions.stream_sessions(spark, _feed_stream(folder), fs.new_folder(spark, "feed-sessions"))
