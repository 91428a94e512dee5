"""Page importance against the solution of the dense equations."""

import numpy as np
import pytest

from navscore.operators.importance import page_importance, page_steps
from navscore.plans import queries
from tests.conftest import data_dir


def dense_importance(steps, follow=0.85):
    pages = sorted({p for a, b, _ in steps for p in (a, b)})
    at = {p: i for i, p in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for a, b, n in steps:
        moves[at[b], at[a]] += n
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(pages))
    ranks = np.linalg.solve(np.eye(len(pages)) - follow * moves, np.full(len(pages), (1 - follow) / len(pages)))
    return dict(zip(pages, ranks))


def test_importance_equals_the_dense_solution(spark):
    steps = page_steps(queries.stored_clients(spark, f"{data_dir()}/sf0.001"))
    found = {r.page: r.importance for r in queries.page_importance(spark, f"{data_dir()}/sf0.001").collect()}
    assert found == pytest.approx(dense_importance([tuple(r) for r in steps.collect()]), abs=1e-7)


def test_steps_and_dead_ends(spark):
    schema = "visits array<struct<views:array<struct<page:string>>>>"
    visits = [["/a", "/b", "/b", "/c"], ["/a", "/b"], ["/c"], [], ["/d", "/a"]]
    rows = [([([(page,) for page in visit],) for visit in visits],)]
    clients = spark.createDataFrame(rows, schema)
    steps = page_steps(clients)
    plain = [("/a", "/b", 2), ("/b", "/c", 1), ("/d", "/a", 1)]
    assert sorted(map(tuple, steps.collect())) == plain
    found = {r.page: r.importance for r in page_importance(steps).collect()}
    assert found == pytest.approx(dense_importance(plain), abs=1e-7)
    assert page_importance(steps.limit(0)).count() == 0
    with pytest.raises(RuntimeError):
        page_importance(steps, max_rounds=1)
