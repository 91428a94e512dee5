"""Declared schemas of the stored tables, and readers that impose them.

Tables are read with their declared schema rather than an inferred one, so a
file with a drifting schema fails at read time instead of producing wrong
types later on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navscore.sources import fs

CELLS_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
FEED_SCHEMA = (
    "feed_id bigint, client_id string, cookie string, visit_date string, is_verified boolean, "
    "page string, category_id int, freq int, received_at timestamp_ntz"
)
BATCHES_SCHEMA = (
    "batch_id bigint, written_at timestamp_ntz, version bigint, row_key string, family string, "
    "qualifier string, value string"
)
LINES_SCHEMA = "line_no bigint, value string"
LABELS_SCHEMA = "client_id string, advertiser string, converted int, labelled_at timestamp_ntz"
PARAMS_SCHEMA = "advertiser string, as_of string, days int, weeks int, months int, n_slots int"

CLIENTS_SCHEMA = (
    "client_id string, is_fictive boolean, is_valid boolean, "
    "visits array<struct<cookie:string,date:string,is_verified:boolean,"
    "views:array<struct<page:string,category_id:int,freq:int>>>>"
)
RECORDS_SCHEMA = "row_key string, isfictif string, isvalid string, visites string"
SCORES_SCHEMA = "client_id string, notes array<double>"

SCHEMAS = {
    "profile_cells": CELLS_SCHEMA,
    "view_feed": FEED_SCHEMA,
    "cell_batches": BATCHES_SCHEMA,
    "category_lines": LINES_SCHEMA,
    "score_lines": LINES_SCHEMA,
    "conversion_labels": LABELS_SCHEMA,
    "advertiser_params": PARAMS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    A missing path fails here, before any job runs.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage with files that every executor can read again after a loss.
    """
    path = fs.new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
