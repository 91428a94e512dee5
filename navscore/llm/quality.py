"""Quality rules: text statistics and a decision list learned from labels.

``text_statistics`` counts, per document, what usually sets junk apart: symbols,
repeated lines, repeated phrases.  ``learn_rules`` learns ordered rules for bad
documents by sequential covering: each rule grows by the threshold condition
with the best information gain on two thirds of the labelled rows, is pruned on
the other third, and takes the rows it covers out of what the next rule must
explain.  The result is one ordered Spark conditional expression that a person
can read, and that costs next to nothing to apply.

Everything runs as Spark SQL expressions; only sums over labelled rows, a few
hundred numbers whatever their count, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navscore.llm.common import let, words
from navscore.sources.tables import saved

PHRASE_WORDS = 5
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _n_repeated(tokens: Column) -> Column:
    """Words inside phrases of five words that occur twice or more."""

    def overlap(state, at):
        return F.struct(
            (state["n"] + PHRASE_WORDS - F.greatest(state["end"] - at, F.lit(0))).alias("n"), (at + PHRASE_WORDS).alias("end")
        )

    def covered(phrases):
        # Equal phrases stand together once sorted; their places, in order, may overlap.
        placed = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda p: F.filter(
                p, lambda e, j: F.coalesce(F.get(p, j - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(p, j + 1)["h"] == e["h"], F.lit(False))
            ),
        )
        places = F.sort_array(F.transform(twice, lambda e: e["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, zero, overlap, lambda s: s["n"])

    starts = F.sequence(F.lit(0), F.size(tokens) - PHRASE_WORDS)
    phrases = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(PHRASE_WORDS)]))
    counted = let(phrases, lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), covered(p)).otherwise(0))
    return F.when(F.size(tokens) > PHRASE_WORDS, counted).otherwise(0)


def text_statistics(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and counts over the whole text of every row.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_dup_lines``,
    lines with a word that equal an earlier one; ``n_repeat_words``, words inside
    repeated five-word phrases, first occurrence included; ``n_marks``, ``!`` and
    ``?``.  All are 0 for a null or empty text; repeated rows stay and other
    columns are ignored, but for those named in ``also``.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda kept: F.char_length(F.regexp_replace(text, f"[^{kept}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        words(F.col("text")),
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"), _n_repeated(w).alias("n_repeat_words")
        ),
    )
    counts = {
        "n_words": F.col("w.n_words"),
        "word_chars": F.col("w.word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": F.col("w.n_repeat_words"),
        "n_marks": F.col("n_marks"),
    }
    return docs.select(
        "doc_id",
        *also,
        of_words.alias("w"),
        without(SYMBOLS).alias("n_symbols"),
        without("!?").alias("n_marks"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    ).select("doc_id", *also, *[c.cast("bigint").alias(name) for name, c in counts.items()])


def base_failed() -> Column:
    """Fixed limits that no learned rule may loosen: too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def measures() -> dict[str, Column]:
    """What rules set thresholds on: the counts as shares, so that long texts compare."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbols_per_char": share("n_symbols", "word_chars"),
        "marks_per_word": share("n_marks", "n_words"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "dup_lines_per_word": share("n_dup_lines", "n_words"),
        "chars_per_word": share("word_chars", "n_words"),
        "n_words": F.col("n_words").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self, of: dict[str, Column]) -> Column:
        value = of[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


def _all(conditions: list[Condition], of: dict[str, Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column(of)
    return out


def _n_below(thresholds: list[float], value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value))


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.95, min_bad: int = 3, cuts: int = 24
) -> list[list[Condition]]:
    """Ordered rules for bad rows of ``labelled`` (``bad`` 0/1 and the text statistics).

    A rule is a list of conditions that must all hold.  It is kept only if it
    covers at least ``min_bad`` bad rows, ``min_precision`` of what it covers being
    bad, over all labelled rows left.  No labelled or no bad rows give no rules.
    """
    of = measures()
    names = list(of)
    rows = saved(
        labelled.where("bad is not null").select(
            "bad", (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("prune"), *[c.alias(n) for n, c in of.items()]
        ),
        "labelled",
    )
    of = {n: F.col(n) for n in names}
    # Candidate thresholds: quantiles of good and of bad rows, so that rare junk has its own.
    at = [i / cuts for i in range(cuts + 1)]
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(n, at, 2000).alias(n) for n in names]).collect()
    seen = {n: sorted({t for q in quantiles for t in q[n] or []}) for n in names}
    # Half-way between neighbours, which leaves unseen rows of either class room.
    thresholds = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] or v for n, v in seen.items()}

    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < max_rules:
        rule: list[Condition] = []
        before = None
        while len(rule) < max_conditions:
            covered = left.where(_all(rule, of) & ~F.col("prune"))
            bins = F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(n).alias("measure"),
                            # How many of the measure's thresholds lie below the value.
                            _n_below(thresholds[n], of[n]).alias("bin"),
                        )
                        for n in names
                    ]
                )
            ).alias("b")
            counts = covered.select("bad", bins).groupBy("b.measure", "b.bin").agg(F.sum("bad").alias("p"), F.count("*").alias("n")).collect()
            best = None
            for name in names:
                own = {r["bin"]: (r["p"], r["n"] - r["p"]) for r in counts if r["measure"] == name}
                total = [sum(x) for x in zip(*own.values())] or [0, 0]
                before = before or total
                low = [0, 0]
                for i, threshold in enumerate(thresholds[name]):
                    low = [a + b for a, b in zip(low, own.get(i, (0, 0)))]
                    for above, (p, n) in ((False, low), (True, [a - b for a, b in zip(total, low)])):
                        if p:
                            gain = p * (math.log2(p / (p + n)) - math.log2(before[0] / sum(before)))
                            if best is None or gain > best[0]:
                                best = (gain, Condition(name, above, threshold), [p, n])
            if best is None or best[0] <= 1e-9:
                break
            rule.append(best[1])
            before = best[2]
            if not before[1]:
                break
        if not rule:
            break
        # Prune: the shortest beginning of the rule that does best on rows it was not grown on.
        sums = [F.count_if(_all(rule[:k], of) & which & (F.col("bad") == bad)) for k in range(1, len(rule) + 1)
                for which in (F.col("prune"), F.lit(True)) for bad in (1, 0)]
        found = list(left.agg(*sums).first())
        scored = []
        for k in range(len(rule)):
            p, n, all_p, all_n = found[4 * k : 4 * k + 4]
            scored.append(((p - n) / max(1, p + n), -k, all_p, all_n))
        _, k, p, n = max(scored)
        rule = rule[: 1 - k]
        if p < min_bad or p < min_precision * (p + n):
            break
        rules.append(rule)
        left = left.where(~_all(rule, of))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The ordered conditional expression of the rules: false at the first that holds."""
    of = measures()
    kept = F.when(base_failed(), False)
    for rule in rules:
        kept = kept.when(_all(rule, of), False)
    return kept.otherwise(True)


def judge_documents(docs: DataFrame, labels: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The statistics of every document with ``base_failed`` and ``kept``.

    ``labels`` holds ``doc_id, quality`` (1 good, 0 bad); null labels and labels
    of missing documents are ignored, and without any only the fixed limits
    decide.  Columns of ``docs`` named in ``also`` are returned too.
    """
    statistics = saved(text_statistics(docs, also), "text-statistics")
    marked = labels.where("quality is not null").groupBy("doc_id").agg((1 - F.min("quality")).cast("int").alias("bad"))
    # Rows that the fixed limits reject teach nothing.
    rules = learn_rules(statistics.where(~base_failed()).join(marked, "doc_id"))
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", verdict(rules))
