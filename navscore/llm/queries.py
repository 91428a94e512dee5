"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)`` and covers the whole table.  Texts, ids
and spans are reported as counts and digests, so results stay small enough to
compare between runs; the operators themselves return the real outputs.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.llm import (
    bpe,
    filter_audit,
    language,
    licenses,
    packing,
    phrases,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    vptree,
    warc,
)
from navscore.llm.common import table
from navscore.sources import fs


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    path = _tokenizer("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def _spans(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted by kind, with their places in the text."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_spans(base).cast("binary"), 256).alias("base_sha256"),
        _spans(F.col("secrets")).alias("spans"),
    )


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal count and equal mixture of sources."""
    placed = sharding.shard_rows(table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenized document and its place in a 1024-token sequence."""
    packed = packing.pack_documents(table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), length=1024)
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the fixed and learned rules keep it."""
    judged = quality.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model never saw, to measure it on.
    """
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "switches")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, among all others."""
    vectors = table(spark, folder, "embeddings")
    return vptree.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being low in quality and of being toxic.

    The labels name one kind of toxicity; low quality comes before it in the
    chain, because junk hides what a text says.
    """
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = toxicity.score(docs, toxicity.train(docs, labels, ["low_quality", "toxic"]))
    low, toxic = F.get("probabilities", F.lit(0)), F.get("probabilities", F.lit(1))
    return scored.select(
        "doc_id", low.alias("low_quality"), toxic.alias("toxicity"), F.coalesce(toxic >= 0.5, F.lit(False)).alias("toxic")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents declare, with how much of the notice was found."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest collocations of two or three words."""
    return phrases.collocations(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes, in every order, for every source."""
    failures = filter_audit.document_failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit_filters(failures, "ABCDE")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's record, written to an archive that stores each payload once and read back."""
    archive = fs.new_folder(spark, "web-archive")
    warc.write_archive(table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
