"""Merging the feed, expiring visits, refreshing scores and training sets, against plain Python."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from navscore.operators import packing, training
from navscore.sources.category_map import load_category_map
from tests.fixtures import  MAP_LINES, cells_df, golden_cells, lines_df, pack

JOB_FAILS = (PySparkException, Py4JJavaError)
AT = dt.datetime(2013, 10, 1)


@pytest.fixture
def seed(spark, tmp_folder):
    cells_df(spark, [*golden_cells(version=10), ("c1", "meta", "source", "x", 3)]).write.parquet(f"{tmp_folder}/seed")
    return f"{tmp_folder}/seed"


@pytest.fixture
def cmap(spark):
    return load_category_map(lines_df(spark, MAP_LINES))


def plain(df):
    """Clients as ``{id: (fictive, valid, [(cookie, date, verified, [(page, category, freq)])])}``."""
    found = {}
    for r in df.collect():
        assert r.client_id not in found
        visits = [(v.cookie, v.date, str(v.is_verified).lower(), [tuple(w) for w in v.views]) for v in r.visits]
        found[r.client_id] = (r.is_fictive, r.is_valid, visits)
    return found


def cells_of(df):
    return {(r.row_key, r.family, r.qualifier): (r.value, r.version) for r in df.collect()}


# Made-up deliveries: a late view for a stored visit, a new visit, a new client, repeats and invalid rows.
FEED = [
    (1, "c1", "k1", "19/9/2013", True, "/phones", 2, 9, AT),
    (1, "c1", "k1", "19/9/2013", True, "/phones", 2, 9, AT),
    (2, "c1", "k0", "19/09/2013", False, "/home", 1, 1, AT),
    (3, "new", "é", "1/9/2013", False, "/plans", 2, 1, AT),
    (4, "new", "é", "01/09/2013", True, "/home", 1, 2, AT),
    (5, "c2", "k", "31/02/2013", True, "/home", 1, 2, AT),
    (6, None, "k", "01/09/2013", True, "/home", 1, 2, AT),
]


def test_any_keyed_table_becomes_cells_but_not_nulls(spark):
    rows = spark.createDataFrame([(7, "a", 1.5), (8, None, 2.0)], "id int, name string, size double")
    bindings = [packing.Binding("f", "name", rows.name), packing.Binding("g", "size", rows["size"])]
    got = packing.records_to_cells(rows.where("id = 7"), bindings, key="id").collect()
    assert [tuple(r) for r in got] == [("7", "f", "name", "a"), ("7", "g", "size", "1.5")]
    with pytest.raises(JOB_FAILS):
        packing.records_to_cells(rows, bindings, key="id").collect()


def micros(time):
    return (time - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def test_training_rows_know_nothing_of_later_cells_and_visits(spark, cmap):
    day = lambda n, hour=0: dt.datetime(2013, 9, n, hour)
    known = [  # row_key, qualifier, value, version, known_at
        *((k, q, v, day(1), day(1)) for k in ("a", "b") for q, v in (("isfictif", "false"), ("isvalid", "true"))),
        ("a", "visites", pack([("k", "02/09/2013", "true", [("/home", 1, 1)])]), day(5), day(5)),
        ("a", "visites", pack([("k", "02/09/2013", "true", [("/home", 1, 2)]), ("k", "12/9/2013", "true", [("/plans", 2, 4)])]), day(12), day(12)),
        ("a", "visites", pack([("k", "02/09/2013", "true", [("/help", 1, 8)])]), day(11), day(20)),
        ("b", "visites", "", day(15), day(15)),
    ]
    cells = spark.createDataFrame(
        [(k, "navi", q, v, micros(at), micros(seen)) for k, q, v, at, seen in known],
        "row_key string, family string, qualifier string, value string, version bigint, known_at bigint",
    )
    labels = [("x", "a", 1, day(4)), ("x", "a", 0, day(5)), ("y", "a", 1, day(12, 5)), ("x", "a", 1, day(13)), ("x", "a", None, day(14)), ("x", "b", 1, day(14)), ("x", "b", 1, day(16)), ("x", "c", 1, day(16)), ("x", "a", 1, day(30))]
    rows = spark.createDataFrame([(a, c, n, t) for a, c, n, t in [*labels, labels[1]]], "advertiser string, client_id string, converted int, labelled_at timestamp_ntz")
    got = {}
    for r in training.training_set(rows, cells, cmap).collect():
        got[r.advertiser, r.client_id, r.labelled_at] = (r.converted, r.notes[0], r.notes[1], r.notes[2], sum(r.notes[3:]))
    # One visit 3, 10, 11 and 28 days before; from the 13th on also one a day old, later 18.
    assert got == {
        ("x", "a", day(5)): (0, 8.0, 1.0, 0.0, 0.0),
        ("y", "a", day(12, 5)): (1, 4.0, 2.0, 0.0, 0.0),
        ("x", "a", day(13)): (1, 2.0 * 3 * 3, 2.0, 4.0, 0.0),
        ("x", "a", day(30)): (1, 3.0, 2.0, 4.0, 0.0),
        ("x", "b", day(16)): (1, 1.0, 0.0, 0.0, 0.0),
    }
