"""Collocations against counting every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from navscore.llm import phrases

# Invented sentences: common and rare words, pieces, tabs, repeats and letters outside ASCII.
TEXTS = [
    ("en", "New York is far from New York State. New York, new York! the the the the\tend"),
    ("en", "Élan vital élan VITAL; over the hill and over the hill and over the moon"),
    (None, "a b a b a b a b\na b a b c"),
    ("de", "über den Berg über den Berg: über  den Fluss ½ ½ ½"),
    ("de", None),
    ("fr", ""),
    ("fr", " \t\n.,;"),
]


def plain_counts(rows):
    found = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for length in (0, 1, 2, 3):
                parts = zip(*(words[k:] for k in range(length))) if length else [()] * len(words)
                found[lang or "und"].update(parts)
    return found


def plain_collocations(rows, min_count, top):
    out = []
    for lang, n in plain_counts(rows).items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        inner = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * n[q]}
        ranked = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[()], -score))
    return sorted(out)


@pytest.mark.parametrize("held", [None, 5])
def test_collocations_equal_plain_counting(spark, monkeypatch, held):
    if held:  # tasks hand on their counts after every few words
        for limit in ("HELD_UNITS", "HELD_PAIRS", "TEXT_AT_ONCE"):
            monkeypatch.setattr(phrases, limit, held)
    rows = TEXTS * 3
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    got = phrases.collocations(docs, min_count=3, top=12)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 3, 12)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 10**12
    rows = [("en", "", 9 * big, 0), ("en", "a", 3 * big, 1), ("en", "b", 7 * big, 1), ("en", "a b", big + 1, 2)]
    counted = spark.createDataFrame(rows, "lang string, phrase string, n bigint, words int")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: counted)
    (got,) = phrases.collocations(None).collect()
    assert got.score == 1_000_000 * (big + 1) ** 2 // (21 * big * big)


def test_pairs_of_full_and_thin_tiles():
    rng = np.random.default_rng(1)
    side = phrases.SIDE
    left = np.concatenate([rng.integers(0, side, 60_000), rng.integers(0, 10 * side, 5_000), rng.integers(0, 10**6, 5_000)])
    right = np.concatenate([rng.integers(side, 2 * side, 60_000), rng.integers(0, 10 * side, 5_000), rng.integers(0, 10**6, 5_000)])
    got = zip(*(column.tolist() for column in phrases.count_pairs(left, right)))
    assert {(a, b): n for a, b, n in got} == Counter(zip(left.tolist(), right.tolist()))


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert sorted(tuple(r) for r in phrases.collocations(odd_docs).collect()) == plain_collocations(rows, 10, 2000)
