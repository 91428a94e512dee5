import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, size string, start int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, empty and very long texts, repeats, and columns whose names operators use too.

    The texts, the credential included, are made up for the tests.
    """
    story = "The quick brown fox jumps over the lazy dog while seven wizards watch in silence. "
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n\t ", "en", "a", 4),
        (4, "½ ² 12 !", None, "b", 8),
        (5, story * 3, "en", "a", len(story) * 3),
        (6, story * 3, "en", "a", len(story) * 3),
        (7, "x" * 50_000, "en", "b", 50_000),
        (8, story * 600, "en", None, len(story) * 600),
        (9, 'İstanbul token = "abc123DEF" <|endoftext|> ünḯcode 🙂', "tr", "b", 50),
        (9, 'İstanbul token = "abc123DEF" <|endoftext|> ünḯcode 🙂', "tr", "b", 50),
        (8, story * 600, "en", None, len(story) * 600),
    ]
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
