"""Language of every word and text by a linear-chain conditional random field.

Each word is a position of a chain whose label is its language.  A word's own
evidence comes from its affixes, character n-grams and, as a lexicon, the word
itself; learned transition weights say how readily a text switches language.
Forward-backward gives each word's probability of each language, so that
code-switched text is labelled word by word; a text's language is the one with
the largest share.

Training texts are in one language each, so chains for training are spliced from
runs of several texts.  The model is fitted on a bounded sample of labelled rows
(``sample_docs`` whole texts, and some of every language) and applied to all rows in parallel.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navscore.llm.common import map_rows

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 16
UNDETERMINED = "und"
REMEMBERED_WORDS = 500_000
LEAST_FACTOR = 1e-30
UNSCALED_STEPS = 4  # LEAST_FACTOR to this power, twice over, is still a number above zero


class _Hashed(dict):
    """Feature numbers of affixes and n-grams, which are few; each is hashed once."""

    def __missing__(self, name: str) -> int:
        self[name] = number = zlib.crc32(name.encode()) % FEATURES
        return number


_numbers = _Hashed()


def word_features(word: str) -> list[int]:
    """Hashed features: the word itself, its prefixes and suffixes up to three, its 2- and 3-grams."""
    word = word.lower()
    names = ["<" + word[:1], "<" + word[:2], "<" + word[:3], word[-1:] + ">", word[-2:] + ">", word[-3:] + ">"]
    names += [word[i : i + 2] for i in range(len(word) - 1)]
    names += [word[i : i + 3] for i in range(len(word) - 2)]
    if len(_numbers) > REMEMBERED_WORDS:
        _numbers.clear()
    return [zlib.crc32(word.encode()) % FEATURES, *map(_numbers.__getitem__, names)]


def forward_backward(
    evidence: np.ndarray, lengths: np.ndarray, transition: np.ndarray, with_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of each position and, if asked, sums over neighbouring labels.

    ``evidence`` holds positive factors, ``chain x position x label``, with ones
    past a chain's length; chains are handled side by side, position by position.
    Messages are scaled now and then, which leaves the probabilities as they are.
    """
    chains, longest, labels = evidence.shape
    ahead = np.empty_like(evidence)
    behind = np.ones_like(evidence)
    at = ahead[:, 0] = evidence[:, 0]
    for t in range(1, longest):
        at = (at @ transition) * evidence[:, t]
        if t % UNSCALED_STEPS == 0:
            at /= at.sum(axis=1, keepdims=True)
        ahead[:, t] = at
    inside = np.arange(longest)[None, :] < lengths[:, None]
    all_inside = int(lengths.min())
    at, back = behind[:, -1], transition.T
    for t in range(longest - 2, -1, -1):
        at = (at * evidence[:, t + 1]) @ back
        if t % UNSCALED_STEPS == 0:
            at /= at.sum(axis=1, keepdims=True)
        if t + 1 >= all_inside:
            at = np.where(inside[:, t + 1, None], at, 1.0)
        behind[:, t] = at
    single = ahead * behind
    single /= single.sum(axis=2, keepdims=True)
    if not with_pairs:
        return single, None
    pairs = np.zeros((labels, labels))
    if longest > 1:
        after = behind[:, 1:] * evidence[:, 1:]
        joint = ahead[:, :-1, :, None] * transition * after[:, :, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        pairs = (joint * inside[:, 1:, None, None]).sum(axis=(0, 1))
    return single, pairs


def _flat(features: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All words' features in one array, and where each word's begin."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    return np.fromiter(chain.from_iterable(features), np.int64, int(sizes.sum())), np.cumsum(sizes) - sizes


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray  # feature x label
    transition: np.ndarray  # label x label, as logarithms
    known: dict[str, int] = field(default_factory=dict)  # words met so far, as rows of `scores`
    scores: np.ndarray | None = None

    def meet(self, texts: list[list[str]]) -> None:
        """Work out the factors of words not met before, each distinct word once."""
        new = set().union(*texts).difference(self.known)
        if not new:
            return
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, self.scores = {}, None
            new = set().union(*texts)
        found = [word_features(w) for w in new]
        flat, starts = _flat(found)
        sums = np.add.reduceat(self.weights[flat], starts)
        sums = np.exp(sums - sums.max(axis=1, keepdims=True)).clip(LEAST_FACTOR).astype(np.float32)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = sums if self.scores is None else np.concatenate([self.scores, sums])

    def evidence(self, words: list[str]) -> np.ndarray:
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def word_probabilities(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text's words, ``word x label``; texts of like length are handled together."""
        out: list = [None] * len(texts)
        self.meet(texts)
        order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: len(texts[i]))
        transition = np.exp(self.transition)
        while order:
            longest = len(texts[order[-1]])
            group = [order.pop()]
            while order and len(texts[order[-1]]) > 0.7 * longest - 16 and len(group) * longest < 500_000:
                group.append(order.pop())
            lengths = np.array([len(texts[i]) for i in group])
            evidence = np.ones((len(group), longest, len(self.labels)))
            for row, i in enumerate(group):
                evidence[row, : lengths[row]] = self.evidence(texts[i])
            single, _ = forward_backward(evidence, lengths, transition)
            for row, i in enumerate(group):
                out[i] = single[row, : lengths[row]]
        return out


def fit(texts: list[str], languages: list[str], rounds: int = 30, seed: int = 5) -> Model:
    """Fit a chain model on texts in one language each, by gradient steps on the likelihood.

    The number of ``rounds`` is fixed: stopping early keeps weights of rare features small.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(languages))
    # Runs of 5 to 60 words from all texts in random order, spliced into chains of 64 words.
    runs = []
    for text, language in zip(texts, languages):
        words, at = WORD.findall(text), 0
        while at < len(words):
            size = int(rng.integers(5, 60))
            runs.append((words[at : at + size], labels.index(language)))
            at += size
    order = rng.permutation(len(runs))
    words = [w for i in order for w in runs[i][0]]
    truth = np.concatenate([np.full(len(runs[i][0]), runs[i][1]) for i in order])
    length = min(64, len(words))
    chains = len(words) // length
    words, truth = words[: chains * length], truth[: chains * length]

    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    found = [word_features(w) for w in distinct]
    flat, starts = _flat(found)
    owner = np.repeat(np.arange(len(found)), list(map(len, found)))
    position = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))

    weights = np.zeros((FEATURES, len(labels)))
    transition = np.zeros((len(labels), len(labels)))
    squares = [np.full_like(weights, 1e-8), np.full_like(transition, 1e-8)]
    steps = truth.reshape(chains, length)
    seen_pairs = np.zeros_like(transition)
    np.add.at(seen_pairs, (steps[:, :-1].ravel(), steps[:, 1:].ravel()), 1)
    lengths = np.full(chains, length)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[flat], starts)
        evidence = np.exp(scores - scores.max(axis=1, keepdims=True)).clip(LEAST_FACTOR)[position]
        single, pairs = forward_backward(evidence.reshape(chains, length, -1), lengths, np.exp(transition), with_pairs=True)
        miss = -single.reshape(len(words), -1)
        miss[np.arange(len(words)), truth] += 1
        by_word = np.stack([np.bincount(position, miss[:, k], len(distinct)) for k in range(len(labels))], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, k], FEATURES) for k in range(len(labels))], axis=1)
        for value, gradient, square in zip((weights, transition), (slope / len(words), (seen_pairs - pairs) / len(words)), squares):
            gradient = gradient - 1e-6 * value
            square += gradient**2
            value += 0.3 * gradient / np.sqrt(square)
    return Model(labels, weights.astype(np.float32), transition)


def train(labelled: DataFrame, sample_docs: int = 500, each_language: int = 20) -> Model | None:
    """A model from ``text, lang`` rows; None if no row has both.

    Takes ``sample_docs`` different whole texts in an order that a hash of the
    text decides, however often each is repeated, and from every language its
    first ``each_language``, so that rare languages are learned too.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("at"))
    rows = rows.where(F.col("text").rlike(r"\p{L}"))
    different = rows.groupBy("at").agg(F.min("lang").alias("lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("at")).alias("place")
    # The first texts of all are among the first of each language.
    firsts = different.select("at", "lang", place).where(F.col("place") <= max(sample_docs, each_language)).collect()
    if not firsts:
        return None
    firsts.sort(key=lambda r: r["at"])
    chosen = {r["at"]: r["lang"] for i, r in enumerate(firsts) if i < sample_docs or r["place"] <= each_language}
    sample = rows.where(F.col("at").isin(list(chosen))).select("at", "text").dropDuplicates(["at"]).orderBy("at").collect()
    return fit([r["text"] for r in sample], [chosen[r["at"]] for r in sample])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, switches`` for every row, from its whole text alone.

    ``score`` is the language's mean probability over the text's words, 0 to 1,
    and ``switches`` counts neighbouring words in different languages.  A null
    text, or one without a letter, is ``und`` with score 0; without a model every
    row is.  Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 65,536 features, whatever the data

    def run(ids, texts):
        found = shared.value
        words = [WORD.findall(t or "") if found else [] for t in texts]
        words = [w if any(c.isalpha() for x in w for c in x) else [] for w in words]  # fractions alone are no words
        names, scores, switches = [], [], []
        for p in found.word_probabilities(words) if found else [None] * len(ids):
            if p is None:
                names.append(UNDETERMINED), scores.append(0.0), switches.append(0)
                continue
            mean = p.mean(axis=0, dtype=np.float64)
            best = int(mean.argmax())
            each = p.argmax(axis=1)
            names.append(found.labels[best])
            scores.append(min(1.0, float(mean[best])))
            switches.append(int((each[1:] != each[:-1]).sum()))
        return [ids, names, scores, switches]

    return map_rows(docs.select("doc_id", "text"), run, "doc_id bigint, lang_pred string, score double, switches bigint", rows=1024)
