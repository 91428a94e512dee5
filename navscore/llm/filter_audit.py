"""How document filters work together: what each removes in every order of applying them.

Every document's failures are one bit mask, and the table shrinks to counts per
group and mask.  A recursive query then grows all orders letter by letter: each
level extends every prefix by the letters it lacks, carries the bits applied so
far along, and says for every mask what the newest filter does to it.  That
recursion depends on the number of filters only, never on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navscore.llm.common import let, words
from navscore.sources.tables import saved

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Filter k of the string :letters has bit 2^k.  Rows of level s: all prefixes of s filters with every mask.
FILTER_STEPS = """
WITH RECURSIVE filters AS (
  SELECT substr(:letters, k + 1, 1) AS letter, shiftleft(1, k) AS bit
  FROM (SELECT explode(sequence(0, length(:letters) - 1)) AS k)
),
steps AS (
  SELECT '' AS prefix, 0 AS before, 0 AS bit, fails
  FROM (SELECT explode(sequence(0, shiftleft(1, length(:letters)) - 1)) AS fails)
  UNION ALL
  SELECT concat(s.prefix, f.letter), s.before | s.bit, f.bit, s.fails
  FROM steps s JOIN filters f ON (s.before | s.bit) & f.bit = 0
)
SELECT * FROM steps WHERE bit > 0
"""


def text_failures(text: Column) -> list[Column]:
    """Whether a text is too short, too repetitive, too loud, or holds symbols."""

    def of_words(found: Column) -> Column:
        n, distinct = F.size(found), F.size(F.array_distinct(found))
        return F.array(n < 50, 100 * distinct < 65 * n)

    counted = let(words(text), of_words)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return [counted[0], counted[1], 100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, good, toxic``: each document's source, failed filters and labels.

    The filters, from bit 0: under 50 words; under 65 % different words; over 5 %
    capitals; one of ``#$%&*|``; the text of a document with a smaller ``doc_id``.
    Null texts are empty.  A null source is the part ``''``.  A row without id, like
    every copy of the row with the smallest id, does not fail the last filter.
    """
    text = F.coalesce("text", F.lit(""))
    failed = text_failures(text)
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failed)), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("fails"), F.sha2(text.cast("binary"), 256).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = saved(rows.join(marks, "doc_id", "left"), "filter-failures")
    # The id is in the key, so that a large group of copies spreads over all tasks.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["digest", "doc_id"], "left").select(
        "part",
        F.when(copy, F.col("fails") + (1 << len(failed))).otherwise(F.col("fails")).alias("fails"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def audit_filters(failures: DataFrame, letters: str) -> DataFrame:
    """The effect of every filter at every place in every order, per part.

    ``failures`` has ``part, fails, good, toxic``; bit k of ``fails`` is the filter
    that the k-th of ``letters`` names.  Per ``part, filter_order, step``: documents
    ``kept`` after the step; ``removed`` by it; ``redundant``, that fail its filter
    but were removed before; ``unique_fails``, that fail no other; ``good_lost`` and
    ``toxic_lost``, those removed with that mark; ``shapley``, the filter's removals
    summed over all orders.  Every part has all orders; an empty table has no part.
    """
    cells = failures.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = saved(failures.sparkSession.sql(FILTER_STEPS, {"letters": letters}), "filter-steps")
    fails, earlier = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    effects = cells.join(F.broadcast(steps), "fails").groupBy("part", "prefix").agg(
        total("n", ~fails & ~earlier).alias("kept"),
        total("n", fails & ~earlier).alias("removed"),
        total("n", fails & earlier).alias("redundant"),
        total("n", F.col("fails") == F.col("bit")).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"),
        total("toxic", fails & ~earlier).alias("toxic_lost"),
    )
    orders = steps.where(F.length("prefix") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    places = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    places = places.withColumn("prefix", F.expr("left(filter_order, step)"))
    same_filter = Window.partitionBy("part", F.expr("right(prefix, 1)"))
    return (
        effects.join(F.broadcast(places), "prefix")
        .withColumn("shapley", F.sum("removed").over(same_filter))
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
