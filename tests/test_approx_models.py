"""Approximate summaries, sampling and models against brute-force answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from navscore.operators import models
from navscore.plans import queries
from navscore.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


def test_distinct_clients_within_five_percent(spark, folder):
    est = {r.page: r.n_clients_est for r in queries.approx_distinct_clients_per_page(spark, folder).collect()}
    feed = read_table(spark, folder, "view_feed")
    exact = {r.page: r.n for r in feed.groupBy("page").agg(F.count_distinct("client_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for page, n in exact.items():
        assert abs(est[page] - n) <= 0.05 * n, page


def test_heat_quantiles_rank_bounds(spark, folder):
    heats = sorted(r.heat for r in queries.heat_score(spark, folder).collect())
    n = len(heats)
    for r in queries.approx_heat_quantiles(spark, folder).collect():
        assert r.heat in heats
        lo = heats.index(r.heat) + 1
        hi = n - heats[::-1].index(r.heat)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_sample_by_band(spark, folder):
    sample = queries.sample_clients_by_heat(spark, folder).collect()
    scores = {r.client_id: r.notes for r in queries.score_clients(spark, folder).collect()}
    assert len({r.client_id for r in sample}) == len(sample)
    bands = {}
    for cid, notes in scores.items():
        h = notes[0]
        bands.setdefault(1 if h < 2 else 2 if h < 10 else 3 if h < 100 else 4, []).append(cid)
    for band, ids in bands.items():
        kept = [r for r in sample if r.band == band]
        n = len(ids)
        assert abs(len(kept) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        assert all(r.notes == scores[r.client_id] for r in kept)


def test_lookalike_matches_brute_force(spark, folder):
    got = queries.lookalike_audience(spark, folder).collect()
    scores = {r.client_id: np.array(r.notes[1:101]) for r in queries.score_clients(spark, folder).collect()}
    labels = queries.label_snapshot(spark, folder).where("advertiser = 'adv_telco_north' and converted = 1").collect()
    seeds = {r.client_id for r in labels if r.client_id in scores}
    units = [v / np.linalg.norm(v) for c, v in scores.items() if c in seeds and np.linalg.norm(v) > 0]
    centroid = np.mean(units, axis=0)

    def sim(v):
        n = np.linalg.norm(v)
        return 0.0 if n == 0 else float(v @ centroid / (n * np.linalg.norm(centroid)))

    expected = sorted(((-round(sim(v), 12), c) for c, v in scores.items() if c not in seeds))[:1000]
    assert [r.client_id for r in got] == [c for _, c in expected]
    assert all(abs(r.similarity + s) < 1e-9 for r, (s, _) in zip(got, expected))


def test_conversion_weights_match_newton(spark, folder):
    weights = queries.train_conversion_model(spark, folder).collect()
    scores = {r.client_id: r.notes for r in queries.score_clients(spark, folder).collect()}
    labels = [r for r in queries.label_snapshot(spark, folder).collect() if r.client_id in scores]
    for adv in sorted({r.advertiser for r in weights}):
        sub = [r for r in labels if r.advertiser == adv]
        X = np.array([[1.0] + list(np.log1p(scores[r.client_id])) for r in sub])
        s = np.array([1.0 if r.converted == 1 else -1.0 for r in sub])
        w = np.zeros(X.shape[1])
        reg = np.eye(X.shape[1]) * 0.01
        reg[0, 0] = 0.0
        for _ in range(60):
            p = 1 / (1 + np.exp(s * (X @ w)))
            g = -(X.T @ (s * p)) / len(s) + reg @ w
            h = (X.T * (p * (1 - p))) @ X / len(s) + reg
            w -= np.linalg.solve(h, g)
        got = np.array([r.weight for r in sorted((r for r in weights if r.advertiser == adv), key=lambda r: (r.feature != "intercept", r.feature != "heat", int(r.feature[5:]) if r.feature.startswith("slot_") else 0))])
        assert np.abs(got - w).max() < 1e-3, adv


def test_segments_compute_each_score_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def notes(i):
        computed.add(1)
        return [1.0] + [float(i % 3 == slot) for slot in range(100)]

    scores = spark.range(60).select(F.col("id").cast("string").alias("client_id"), notes("id").alias("notes"))
    found = models.kmeans_segments(scores, k=3).collect()
    assert computed.value == 60
    assert len({(r.segment, int(r.client_id) % 3) for r in found}) == 3
    assert max(r.distance for r in found) < 1e-9
