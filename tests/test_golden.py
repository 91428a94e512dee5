"""Scores of a hand-computed history against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from navscore.operators import packing, scoring
from navscore.sources.category_map import load_category_map
from tests.fixtures import MAP_LINES, cells_df, golden_cells, lines_df


@pytest.fixture
def clients(spark):
    return packing.decode_clients(packing.cells_to_records(cells_df(spark, golden_cells())))


@pytest.fixture
def cmap(spark):
    return load_category_map(lines_df(spark, MAP_LINES))


def test_recency_counts(clients):
    got = {r.client_id: (r.n_days, r.n_weeks, r.n_months) for r in scoring.recency_counts(clients).collect()}
    assert got == {"c1": (3, 5, 7), "c2": (0, 0, 0), "c3": (0, 1, 1)}


def test_visit_ages(clients):
    ages = [r.age for r in scoring.visit_recency(clients).where("client_id = 'c1'").orderBy("visit_pos").collect()]
    assert ages == [-1, 0, 1, 1, 3, 4, 13, 14, 29, 30]


def test_scores(clients, cmap):
    got = {r.client_id: r.notes for r in scoring.score_clients(clients, cmap).collect()}
    assert set(got) == {"c1", "c2", "c3"}
    assert all(len(n) == 101 for n in got.values())
    assert got["c1"][0] == 192.0 and got["c2"][0] == 1.0 and got["c3"][0] == 4.0
    nonzero = {k: {i: v for i, v in enumerate(n) if i > 0 and v} for k, n in got.items()}
    assert nonzero == {"c1": {1: 5.0, 2: 10.0, 100: 5.0}, "c2": {}, "c3": {2: 7.0}}


def test_heat_does_not_wrap(spark, cmap):
    visits = [("k", "19/09/2013", "true", [("/home", 1, 1)])] * 1290
    from tests.fixtures import pack

    rows = [("big", "navi", "isfictif", "false", 1), ("big", "navi", "isvalid", "true", 1), ("big", "navi", "visites", pack(visits), 1)]
    clients = packing.decode_clients(packing.cells_to_records(cells_df(spark, rows)))
    assert scoring.heat_score(clients).first().heat == 2151685171.0


def test_result_ignores_partitioning(spark, clients, cmap):
    a = sorted((r.client_id, tuple(r.notes)) for r in scoring.score_clients(clients, cmap).collect())
    shuffled = clients.repartition(5, F.rand(3))
    b = sorted((r.client_id, tuple(r.notes)) for r in scoring.score_clients(shuffled, cmap).collect())
    assert a == b
