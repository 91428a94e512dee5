"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes ``(spark, docs, folder)``, works on all rows that the stage
before it kept, and returns a table; every stage but the last returns documents
with the columns it was given.  Null and empty texts fall to the quality rules.
Rows are judged by their own text, also where ``doc_id`` is null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.llm import language, packing, quality, secret_scan, simhash
from navscore.llm.common import table
from navscore.sources.tables import saved


def _row(docs: DataFrame) -> str:
    """A name that no column has, for the hash that tells rows apart."""
    return "_" * (1 + max(map(len, docs.columns), default=0))


def _marked(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text, which tells rows apart whose ids are null or repeated."""
    return docs.withColumn(_row(docs), F.xxhash64("doc_id", "text"))


def _by_row(docs: DataFrame) -> DataFrame:
    """Texts under the row's hash in place of the id."""
    return _marked(docs).select(F.col(_row(docs)).alias("doc_id"), "text")


def _of_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return _marked(docs).join(chosen.select(_row(docs)).distinct(), _row(docs), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the fixed limits and the learned rules keep."""
    judged = quality.judge_documents(_marked(docs), table(spark, folder, "labels"), also=(_row(docs),))
    return _of_documents(docs, judged.where("kept")).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is determined: one language holds more of the text than all others.

    Some of them must say their language, or there is nothing to learn from and the stage fails.
    """
    model = language.train(docs)
    if model is None and not docs.isEmpty():
        raise ValueError("no document with letters has a language in its column lang")
    found = language.identify(_by_row(docs), model).withColumnRenamed("doc_id", _row(docs))
    return _of_documents(docs, found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > 0.5))).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest ``doc_id``, a null only if all are."""
    row = _row(docs)
    groups = simhash.near_duplicates(_by_row(docs), shingle_words=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias(row), "component_id").distinct()
    members = _marked(docs).select(row, "doc_id").distinct().join(groups, row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    firsts = members.groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return _of_documents(docs, firsts).dropDuplicates([row]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the kind of secret."""
    return secret_scan.redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1024 tokens, as pieces of documents with their place."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
