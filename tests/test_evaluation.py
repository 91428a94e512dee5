"""Backtest measures against a count over all pairs, and compaction of keyed tables."""

import math
import random

import pytest

from navscore.operators.evaluation import ranking_quality
from navscore.plans import queries
from tests.conftest import data_dir


def test_ranking_quality_equals_a_count_over_all_pairs(spark):
    rng = random.Random(3)
    # Few distinct values, several within one bin, so that ties and near ties occur.
    rows = [(a, rng.randint(0, 1), 0.2 + rng.randint(0, 20) / 70_000) for a in ("x", "y") for _ in range(80)] + [("one", 1, 0.5)]
    found = {r["advertiser"]: r for r in ranking_quality(spark.createDataFrame(rows, "advertiser string, converted int, p double")).collect()}
    for name in ("x", "y"):
        hits = [p for a, c, p in rows if a == name and c]
        misses = [p for a, c, p in rows if a == name and not c]
        wins = sum((h > m) + (h == m) / 2 for h in hits for m in misses)
        loss = -sum(map(math.log, hits)) - sum(math.log(1 - p) for p in misses)
        assert (found[name]["n_test"], found[name]["n_converted"]) == (80, len(hits))
        assert found[name]["auc"] == pytest.approx(wins / len(hits) / len(misses))
        assert found[name]["log_loss"] == pytest.approx(loss / 80)
    assert found["one"]["auc"] is None


def test_backtest_covers_every_current_label_of_stored_clients(spark):
    folder = f"{data_dir()}/sf0.01"
    found = queries.evaluate_conversion_model(spark, folder).collect()
    stored = {r["client_id"] for r in queries.stored_clients(spark, folder).select("client_id").collect()}
    labels = [r for r in queries.label_snapshot(spark, folder).collect() if r["client_id"] in stored]
    assert found
    for row in found:
        own = [r for r in labels if r["advertiser"] == row["advertiser"]]
        late = [r["converted"] for r in own if r["labelled_at"] >= queries.BACKTEST_SPLIT]
        assert (row["n_train"], row["n_test"], row["n_converted"]) == (len(own) - len(late), len(late), sum(late))
        assert row["auc"] is None or 0 <= row["auc"] <= 1


def test_a_certain_but_wrong_prediction_costs(spark):
    rows = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 1.0)], "advertiser string, converted int, p double")
    assert ranking_quality(rows).first().log_loss > 15
