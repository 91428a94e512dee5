"""Streaming upserts of incoming cell batches into the cell store.

Each micro-batch is validated and merged exactly as the batch job does it:
invalid cells are quarantined, valid cells are appended as one store run.  The
run is tagged with the micro-batch epoch, so a replayed epoch (after a stop
between commit and checkpoint) is skipped instead of applied twice.  Because
the newest version always wins, arrival order and batch sizes do not change
the final table.

A micro-batch may hold part of a batch only, so the stream records no batch as
applied: the batch job then applies such a batch again, which changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.operators.validation import check_batches
from navscore.sources.cells import CellStore
from navscore.sources.keyed import KeyedRuns
from navscore.sources.tables import BATCHES_SCHEMA

QUARANTINE_SCHEMA = "batch_id bigint, row_key string, family string, qualifier string, version bigint, reason string"


def _stream_name(checkpoint: str) -> str:
    """Tells the streams of a store apart, as each counts its micro-batches from 0."""
    return hashlib.md5(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def stream_quarantine(store: CellStore, checkpoint: str) -> KeyedRuns:
    """The invalid cells that the stream with this checkpoint has set aside."""
    key = ["batch_id", "row_key", "family", "qualifier", "version"]
    return KeyedRuns(store.spark, f"{store.root}/stream-quarantine/{_stream_name(checkpoint)}", key, QUARANTINE_SCHEMA)


def stream_cell_batches(
    spark: SparkSession, batches_folder: str, store: CellStore, checkpoint: str, glob: str = "*.parquet", max_files: int = 1
) -> CellStore:
    """Apply all cells that have arrived under ``batches_folder`` since the last run.

    Invalid cells are set aside in ``stream_quarantine``, with their reason.
    """
    quarantine = stream_quarantine(store, checkpoint)

    def apply(batch: DataFrame, epoch: int) -> None:
        tag = f"stream-{_stream_name(checkpoint)}-{epoch}"
        if store.has_tag(tag):
            return
        checked = check_batches(batch)
        quarantine.write(
            checked.where(F.col("reason").isNotNull()).select(
                "batch_id", "row_key", "family", "qualifier", "version", "reason"
            ),
            run=epoch + 1,
        )
        valid = checked.where(F.col("reason").isNull())
        store.append(valid.select("row_key", "family", "qualifier", "value", "version"), tag=tag)

    stream = (
        spark.readStream.schema(BATCHES_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(batches_folder)
    )
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store
