"""The corpus pipeline as a whole, and its stages on odd rows."""

import random

import pytest

import corpus_pipeline

STORY = "the quick brown fox jumps over the lazy dog while seven wizards watch in silence and nobody says a word about it "
OTHER = "a small boat left the harbour at dawn with four sailors who hoped to find calm water beyond the northern islands "


def test_stages_judge_rows_with_null_or_repeated_ids(spark, tmp_folder):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_folder}/labels.parquet")
    rows = [(None, STORY, "en"), (None, "!", "en"), (7, OTHER, "en"), (7, "12", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.known_language):
        kept = stage(spark, docs, tmp_folder)
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2]], key=str)


def test_one_row_stays_of_each_near_duplicate_group(spark, tmp_folder):
    rows = [(None, STORY), (3, STORY), (3, STORY), (5, STORY), (3, OTHER), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, tmp_folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, STORY), (3, OTHER), (None, "alone")], key=str)


def folder_of(spark, folder, rows, columns="doc_id bigint, text string, lang string, _row string"):
    spark.createDataFrame([(r[0], 1, 0) for r in rows], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_all_stages_on_a_small_corpus(spark, tmp_folder):
    rng = random.Random(1)
    words = (STORY + OTHER).split()
    text = lambda: " ".join(rng.sample(words, 30))
    # Made-up documents: copies, one with a credential, one too short to keep.
    rows = [(k, text(), "en", "mine") for k in range(20)]
    rows += [(90, rows[0][1], "en", "mine"), (91, text() + ' password = "hunter2hunter2"', "en", "mine"), (92, "too short", "en", "mine")]
    packed = corpus_pipeline.run(spark, folder_of(spark, tmp_folder, rows)).collect()
    assert {r.doc_id for r in packed} == {*range(20), 91}
    lengths = {}
    for r in packed:
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + len(r.ids) // 4
    assert max(lengths.values()) <= 1024
    docs = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_folder)
        assert kept.columns == docs.columns and {r._row for r in kept.collect()} == {"mine"}, name


def test_an_empty_corpus_gives_no_sequences(spark, tmp_folder):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_folder, [])).count() == 0


def test_documents_without_any_language_are_not_dropped_silently(spark, tmp_folder):
    docs = spark.createDataFrame([(1, STORY, None)], "doc_id bigint, text string, lang string")
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.known_language(spark, docs, tmp_folder)
