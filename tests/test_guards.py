"""Malformed input fails the job, even when the malformed field is not used.

The packed values below are made up and deliberately malformed.
"""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from navscore.operators import packing, scoring
from navscore.sources.category_map import load_category_map
from tests.fixtures import cells_df, lines_df

V, F3, W, F5 = "\u0002", "\u0003", "\u0004", "\u0005"
ERRORS = (PySparkException, Py4JJavaError)


def record(spark, visites, fict="false", valid="true", extra=()):
    rows = [("c", "navi", "isfictif", fict, 1), ("c", "navi", "isvalid", valid, 1), ("c", "navi", "visites", visites, 1)]
    return packing.decode_clients(packing.cells_to_records(cells_df(spark, rows + list(extra))))


GOOD_VISIT = F3.join(["k", "19/09/2013", "true", F5.join(["/home", "1", "2"])])


def test_good_record_decodes(spark):
    assert scoring.heat_score(record(spark, GOOD_VISIT)).first().heat == 8.0


@pytest.mark.parametrize(
    "visites",
    [
        F3.join(["k", "31/02/2013", "true", F5.join(["/home", "1", "2"])]),  # not a calendar date
        F3.join(["k", "2013-09-14", "true", F5.join(["/home", "1", "2"])]),  # wrong date form
        F3.join(["k", "19/09/2013", "yes", F5.join(["/home", "1", "2"])]),  # lenient flag
        F3.join(["k", "19/09/2013", "true"]),  # three fields
        F3.join(["k", "19/09/2013", "true", F5.join(["/home", "1"])]),  # two-field view
        F3.join(["k", "19/09/2013", "true", F5.join(["/home", "1", " 7"])]),  # spaces in an int
        F3.join(["k", "19/09/2013", "true", F5.join(["/home", "x", "2"])]),  # non-integer category
        F3.join(["k", "19/09/2013", "true", F5.join(["/home", "1", "2", "9"])]),  # non-empty fourth view field
    ],
)
def test_malformed_visit_fails_heat(spark, visites):
    with pytest.raises(ERRORS):
        scoring.heat_score(record(spark, visites)).collect()


def test_bad_client_flag_fails_even_when_flags_unused(spark):
    with pytest.raises(ERRORS):
        scoring.heat_score(record(spark, GOOD_VISIT, fict="yes")).collect()


def test_missing_cell_fails(spark):
    rows = [("c", "navi", "isfictif", "false", 1), ("c", "navi", "isvalid", "true", 1)]
    with pytest.raises(ERRORS):
        packing.cells_to_records(cells_df(spark, rows)).collect()


def test_extra_cells_are_ignored(spark):
    extra = [("c", "meta", "source", "x", 9), ("c", "navi", "segment", "y", 9)]
    assert record(spark, GOOD_VISIT, extra=extra).count() == 1


def test_trailing_separators_and_empty_lists(spark):
    clients = record(spark, GOOD_VISIT + W + V).collect()
    assert len(clients[0].visits) == 1 and len(clients[0].visits[0].views) == 1
    empty = record(spark, "").first()
    assert empty.visits == []
    no_views = record(spark, F3.join(["k", "19/09/2013", "TRUE", ""])).first()
    assert no_views.visits[0].views == [] and no_views.visits[0].is_verified is True


def test_map_last_line_wins_and_extra_fields(spark):
    cmap = load_category_map(lines_df(spark, ["/a;9", "/a;1", "/b;3;x", "/c;4;"]))
    assert {r.page: r.category_id for r in cmap.collect()} == {"/a": 1, "/b": 3, "/c": 4}


@pytest.mark.parametrize("line", ["/a", "", "/a;x", "/a; 1"])
def test_bad_map_line_fails(spark, line):
    with pytest.raises(ERRORS):
        load_category_map(lines_df(spark, ["/ok;1", line])).collect()


def test_encode_refuses_separator_inside_value(spark):
    clients = spark.createDataFrame(
        [("c", False, True, [("k" + V, "19/09/2013", True, [("/p", 1, 1)])])],
        "client_id string, is_fictive boolean, is_valid boolean, visits array<struct<cookie:string,date:string,is_verified:boolean,views:array<struct<page:string,category_id:int,freq:int>>>>",
    )
    with pytest.raises(ERRORS):
        packing.encode_clients(clients).collect()
