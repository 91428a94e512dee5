"""Toxicity by a chain of classifiers, one per category.

Categories are predicted in order, and each linear model sees the probabilities
of the categories before it beside the words of the text, so that what tends to
come together is learned.  While training, those probabilities come from models
that did not see the row (out-of-fold predictions): later models then learn from
guesses as good as the ones they will get.

A text is seen through its words and their beginnings, which stand for the forms
of one word, each by how often it occurs and by its share of the text.  Those that
occur most unevenly in labelled texts are chosen.  Counting and choosing runs in
Spark; the fits use at most ``sample_docs`` labelled rows, each reduced to the few
chosen names it holds.
"""

from __future__ import annotations

import re
import warnings
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.llm.common import map_rows
from navscore.sources.tables import saved

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)
FOLDS = 3
REMEMBERED_WORDS = 500_000


def names(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class Link:
    category: str
    weights: np.ndarray  # of the words, then of the earlier probabilities, then the constant


@dataclass
class Chain:
    words: dict[str, int]  # chosen words and beginnings
    links: list[Link]
    known: dict[str, list[int]] = field(default_factory=dict)  # words met so far, as places in `words`

    def probabilities(self, seen: np.ndarray) -> np.ndarray:
        """``row x category`` from what ``table`` gives."""
        out = np.empty((len(seen), 0))
        for link in self.links:
            out = np.column_stack([out, _predict(link.weights, np.column_stack([seen, out]))])
        return out

    def table(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the logarithms of every chosen name's count and of its count in 1,000 words."""
        counts, sizes = np.zeros((len(texts), len(self.words))), np.ones((len(texts), 1))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for row, text in enumerate(texts):
            found = Counter(WORD.findall((text or "").lower()))
            sizes[row] = max(1, found.total())
            for word, times in found.items():
                places = self.known.get(word)
                if places is None:
                    places = self.known[word] = [self.words[n] for n in names(word) if n in self.words]
                for at in places:
                    counts[row, at] += times
        return np.log1p(np.column_stack([counts, counts * 1000 / sizes]))


def _predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps; the constant is not penalised."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
    warnings.warn(f"the fit still moved by {np.abs(step).max():.2g} after {steps} steps")
    return weights


def fit_links(seen: np.ndarray, labels: np.ndarray, categories: list[str]) -> list[Link]:
    """One model per column of ``labels``, later ones fed with out-of-fold predictions."""
    fold = np.arange(len(seen)) % FOLDS
    earlier, links = np.empty((len(seen), 0)), []
    for column, category in enumerate(categories):
        x, y = np.column_stack([seen, earlier]), labels[:, column]
        unseen = np.zeros(len(seen))
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = _predict(fit_linear(x[fold != k], y[fold != k]), x[fold == k])
        links.append(Link(category, fit_linear(x, y)))
        earlier = np.column_stack([earlier, unseen])
    return links


def train(
    docs: DataFrame, labels: DataFrame, categories: list[str], sample_docs: int = 20_000, words_per_category: int = 80
) -> Chain | None:
    """A chain over the 0/1 columns ``categories`` of ``labels``; None without full labels.

    The sample is decided by a hash of ``doc_id``; rows with a null text or label
    are left out.
    """
    full = labels.select("doc_id", *[F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)]).na.drop()
    chosen = full.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    ys = [f"y{i}" for i in range(len(categories))]
    sample = saved(
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *ys),
        "toxicity-sample",
    )
    totals = sample.agg(F.count("*"), *[F.sum(y) for y in ys]).first()
    if not totals[0]:
        return None

    def each(texts, *marks):
        return [[sorted({n for w in set(WORD.findall(t.lower())) for n in names(w)}) for t in texts], *marks]

    marks = ", ".join(f"{y} int" for y in ys)
    held = map_rows(sample.select("text", *ys), each, f"names array<string>, {marks}")
    counts = held.select(F.explode("names").alias("name"), *ys).groupBy("name").agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in ys])
    counts = saved(counts.where("n >= 5"), "toxicity-names")
    words: set[str] = set()
    for y, marked in zip(ys, totals[1:]):
        # Chi-square of name and category: how far their meeting is from chance.
        expected = F.col("n") * (marked / totals[0])
        unevenness = F.pow(F.col(y) - expected, 2) / F.greatest(expected * (1 - marked / totals[0]), F.lit(1e-9))
        best = counts.orderBy(F.desc(unevenness), "name").limit(words_per_category)
        words |= {r["name"] for r in best.select("name").collect()}
    chain = Chain({w: i for i, w in enumerate(sorted(words))}, [])

    def reduced(ids, texts, *marks):
        return [ids, [row.astype(np.float32).tobytes() for row in chain.table(texts)], *marks]

    rows = map_rows(sample.select("doc_id", "text", *ys), reduced, f"doc_id bigint, seen binary, {marks}").orderBy("doc_id").limit(sample_docs).collect()
    seen = np.array([np.frombuffer(r["seen"], np.float32) for r in rows], float)
    chain.links = fit_links(seen, np.array([[r[y] for y in ys] for r in rows], float), categories)
    return chain


def score(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """``doc_id, probabilities`` for every row, one number per category in chain order.

    A null or empty text is scored as one without any of the words; without a
    chain the list is empty.  Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # at most a few hundred words

    def run(ids, texts):
        found = shared.value
        return [ids, found.probabilities(found.table(texts)).tolist() if found else [[]] * len(ids)]

    return map_rows(docs.select("doc_id", "text"), run, "doc_id bigint, probabilities array<double>")
