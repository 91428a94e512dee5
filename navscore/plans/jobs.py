"""Whole jobs: read stored tables, compute, write results as new folders.

Each job takes explicit locations.  Outputs are written to folders that must
not exist yet; the files are staged beside the target and moved into place
once the write has committed, so a stopped job leaves no partial output and a
rerun starts cleanly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.functions.render import SCORE_SEP, render_number
from navscore.operators import packing, scoring, validation, views
from navscore.plans import histories
from navscore.sources import fs
from navscore.sources.category_map import MAP_SEP, load_category_map, map_lines
from navscore.sources.cells import CellStore
from navscore.sources.keyed import KeyedRuns
from navscore.sources.scores import read_scores, score_lines
from navscore.sources.tables import BATCHES_SCHEMA, CELLS_SCHEMA, LINES_SCHEMA, SCORES_SCHEMA, saved
from navscore.sources.text import read_lines, read_lines_in_order, write_lines
from navscore.functions.guards import fail


# A page may hold any character but the separator and the line feed.
MAP_LINE = r"(?s)^(.*);(-?[0-9]+)\z"


def _require_new(spark: SparkSession, path: str) -> None:
    if fs.exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """A stored cell table with its declared schema; fails if it is missing."""
    return spark.read.schema(CELLS_SCHEMA).parquet(path)


def map_of_table(spark: SparkSession, path: str) -> DataFrame:
    """The category map kept as a table of numbered lines."""
    return load_category_map(spark.read.schema(LINES_SCHEMA).parquet(path))


def map_of_text(spark: SparkSession, folder: str) -> DataFrame:
    """The category map kept as text, as ``build_category_map`` saves it."""
    return load_category_map(read_lines_in_order(spark, folder), "line_order")


def export_scores(
    spark: SparkSession, cells_path: str, category_map: DataFrame, out: str, params=scoring.DEFAULT_PARAMS
) -> DataFrame:
    """Score every stored client and save one score line per client under ``out``.

    Returns the saved lines read back, as ``client_id, line``.
    """
    cells = read_cells(spark, cells_path)
    _require_new(spark, out)
    clients = packing.decode_clients(packing.cells_to_records(cells))
    scores = scoring.score_clients(clients, category_map, params)
    write_lines(spark, score_lines(scores).select("line"), out)
    saved = read_lines(spark, out)
    return saved.select(F.substring_index("value", ";", 1).alias("client_id"), F.col("value").alias("line"))


def count_scores(
    spark: SparkSession, cells_path: str, category_map: DataFrame, out: str, params=scoring.DEFAULT_PARAMS
) -> DataFrame:
    """The whole scoring job: save score lines, then report their count and length.

    The counts are taken from the saved lines, so every score is really
    computed (a bare ``count()`` would let the optimizer skip the scoring).
    """
    saved = export_scores(spark, cells_path, category_map, out, params)
    return saved.agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("bigint").alias("n_chars"),
    )


def map_line_checked() -> Column:
    """The map line of a page; one that could not be read back fails the job."""
    return (
        F.when(F.col("page").contains(MAP_SEP), fail("page contains ';'", F.col("page")))
        .when(F.col("page").contains("\n"), fail("page contains a line break", F.col("page")))
        .otherwise(F.col("line"))
        .alias("line")
    )


def build_category_map(spark: SparkSession, cells_path: str, out: str) -> DataFrame:
    """Derive ``page;category`` lines from the embedded categories of stored views.

    Lines are saved sorted by page, then numeric category.  Returns the saved
    lines read back as ``page, category_id, line``.
    """
    cells = read_cells(spark, cells_path)
    _require_new(spark, out)
    clients = packing.decode_clients(packing.cells_to_records(cells))
    pairs = views.distinct_page_categories(clients)
    checked = pairs.select("page", "category_id", map_line_checked())
    write_lines(spark, checked.orderBy("page", "category_id").select("line"), out)
    saved = read_lines(spark, out)
    return saved.select(
        F.regexp_extract("value", MAP_LINE, 1).alias("page"),
        F.regexp_extract("value", MAP_LINE, 2).cast("int").alias("category_id"),
        F.col("value").alias("line"),
    )


def rebuild_map_and_score(
    spark: SparkSession, cells_path: str, map_out: str, scores_out: str, params=scoring.DEFAULT_PARAMS
) -> DataFrame:
    """The whole run from stored histories alone.

    Saves the category map that the stored views imply as text, scores every
    client with the map read from that text, saves the score lines, and returns
    them read back as ``client_id, notes``.  Both folders must be new.
    """
    _require_new(spark, scores_out)
    build_category_map(spark, cells_path, map_out)
    export_scores(spark, cells_path, map_of_text(spark, map_out), scores_out, params)
    return read_scores(read_lines(spark, scores_out)).select("client_id", "notes")


def write_back_clients(store: CellStore) -> DataFrame:
    """Re-encode every decoded client and upsert its cells under a new version.

    The new version is one more than the largest stored version.  Returns the
    newest cells of the store after the upsert.
    """
    version = store.read().agg(F.max("version")).first()[0]
    new_version = (version or 0) + 1
    clients = packing.decode_clients(packing.cells_to_records(store.read()))
    cells = packing.records_to_cells(packing.encode_clients(clients)).withColumn("version", F.lit(new_version))
    store.append(cells)
    return store.newest()


def upsert_cells(store: CellStore, batches: DataFrame) -> DataFrame:
    """Append batch cells as given (null values ignored); return the newest cells."""
    store.append(batches.where(F.col("value").isNotNull()).select("row_key", "family", "qualifier", "value", "version"))
    return store.newest()


def apply_cell_batches(store: CellStore, batches: DataFrame, quarantine_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate batches, quarantine bad cells, upsert the valid ones.

    Batches already recorded by the store are skipped, so applying the same
    batches twice changes nothing.  The validated batch is written once to
    the store's staging area so validation is not repeated per output.

    Returns ``(newest cells after the upsert, valid cells applied)``.
    """
    spark = store.spark
    applied = store.applied_batches()
    fresh = batches.join(applied, "batch_id", "left_anti")
    checked_path = f"{store.root}/staging/checked-{uuid.uuid4().hex}"
    validation.check_batches(fresh).write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    bad = checked.where(F.col("reason").isNotNull()).select("batch_id", "row_key", "family", "qualifier", "version", "reason")
    quarantine_root = quarantine_root or f"{store.root}/quarantine"
    KeyedRuns(spark, quarantine_root, ["batch_id", "row_key", "family", "qualifier", "version"], "batch_id bigint, row_key string, family string, qualifier string, version bigint, reason string").write(bad)
    good = checked.where(F.col("reason").isNull())
    store.append(good.select("row_key", "family", "qualifier", "value", "version"), batch_ids=checked.select("batch_id"))
    return store.newest(), good.select("row_key", "family", "qualifier", "value", "version")


def rescore_changed_clients(
    store: CellStore,
    batches: DataFrame,
    category_map: DataFrame,
    score_table: KeyedRuns,
    params=scoring.DEFAULT_PARAMS,
) -> DataFrame:
    """Apply batches, then rescore only the clients whose newest cells changed.

    A client has changed when a cell written since the last scoring is now the
    newest of its key.  Scores are written as the run numbered like the store's
    last write, replacing those clients' earlier scores for readers, so the
    score table itself says what is still to do: if scoring fails after the
    batches are applied, the next call rescores the same clients.  A changed client
    that lacks a cell, as when its other cells were refused, can't be scored yet: it
    is set aside with the reason under ``incomplete`` in the store, and scored once
    the cell arrives.  Returns the run read back.
    """
    spark = store.spark
    apply_cell_batches(store, batches)
    scored = max(score_table.run_numbers(), default=0)
    last = max(run.number for run in store.runs())
    if last > scored:
        records = saved(validation.gather_records_lenient(store.changed_since(scored)), "changed-records")
        incomplete = KeyedRuns(spark, f"{store.root}/incomplete", ["row_key"], "row_key string, reason string")
        incomplete.write(validation.incomplete_records(records), run=last)
        clients = packing.decode_clients(validation.only_complete(records))
        score_table.write(scoring.score_clients(clients, category_map, params), run=last)
    return score_table.read_run(last)


def score_table(spark: SparkSession, root: str) -> KeyedRuns:
    return KeyedRuns(spark, root, ["client_id"], SCORES_SCHEMA)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BATCHES_SCHEMA).parquet(path)



def extended_map(category_map: DataFrame, clients: DataFrame) -> DataFrame:
    """The category map plus every page of the histories that it lacks.

    A missing page gets its largest embedded category.
    """
    seen = views.client_views(clients).groupBy("page").agg(F.max("category_id").alias("category_id"))
    return category_map.unionByName(seen.join(category_map, "page", "left_anti"))


def save_scores(spark: SparkSession, scores: DataFrame, out: str) -> DataFrame:
    """Save one score line per client in the new folder ``out``; returns the scores read back."""
    write_lines(spark, score_lines(scores).select("line"), out)
    return read_scores(read_lines(spark, out)).select("client_id", "notes")


def refresh_audience_scores(
    store: CellStore, batches: DataFrame, feed: DataFrame, category_map: DataFrame, out: str, params=scoring.DEFAULT_PARAMS
) -> DataFrame:
    """The regular run over everything that came in: ``client_id, notes`` of every client.

    Applies the cell batches, merges the feed, extends the category map and scores.
    Under the new folder ``out`` it saves ``incomplete`` (clients set aside because a
    cell is missing, and its reason), ``category-map`` and ``scores``.  A client that
    is incomplete but has feed visits becomes a new one.  Every step can be repeated,
    so a stopped run is started again with another ``out``, and earlier scores stay.
    """
    spark = store.spark
    _require_new(spark, out)
    apply_cell_batches(store, batches)
    histories.merge_feed_histories(store, feed, validation.complete_records)
    # Gathering the cells moves every history, so it is done once for all that follows.
    records = saved(validation.gather_records_lenient(store.read()), "merged-records")
    validation.incomplete_records(records).write.parquet(f"{out}/incomplete")
    clients = packing.decode_clients(validation.only_complete(records))
    lines = map_lines(extended_map(category_map, clients))
    write_lines(spark, lines.select(map_line_checked()), f"{out}/category-map")
    return save_scores(spark, scoring.score_clients(clients, map_of_text(spark, f"{out}/category-map"), params), f"{out}/scores")


def store_scores_as_cells(store: CellStore, category_map: DataFrame, params=scoring.DEFAULT_PARAMS) -> DataFrame:
    """Publish every client's score in the cell table, for lookups by client id.

    Each gets the cells ``score:heat`` and ``score:slots`` (joined by ``;``) under a
    version of their own, one more than the largest stored.  Returns the newest cells.
    """
    clients = packing.decode_clients(packing.cells_to_records(store.read()))
    scores = scoring.score_clients(clients, category_map, params)
    slots = F.transform(F.slice("notes", 2, params.n_slots), render_number)
    bindings = [
        packing.Binding("score", "heat", render_number(F.col("notes")[0])),
        packing.Binding("score", "slots", F.array_join(slots, SCORE_SEP)),
    ]
    version = (store.read().agg(F.max("version")).first()[0] or 0) + 1
    store.append(packing.records_to_cells(scores, bindings, key="client_id").withColumn("version", F.lit(version)))
    return store.newest()
