"""Whole jobs on small hand-made histories and feeds, with values worked out by hand."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from navscore.functions.guards import is_strict_int
from navscore.operators import activity, analytics, models, packing, scoring
from navscore.plans import jobs
from navscore.sources.category_map import load_category_map
from navscore.sources.tables import BATCHES_SCHEMA, FEED_SCHEMA
from navscore.streaming import feed as streaming_feed
from tests.fixtures import MAP_LINES, cells_df, golden_cells, lines_df, pack

JOB_FAILS = (PySparkException, Py4JJavaError)  # the second when several tasks fail at once
HEATS = {"c1": 192.0, "c2": 1.0, "c3": 4.0}


@pytest.fixture
def cells_path(spark, tmp_folder):
    cells_df(spark, golden_cells(version=10)).write.parquet(f"{tmp_folder}/cells")
    return f"{tmp_folder}/cells"


@pytest.fixture
def cmap(spark):
    return load_category_map(lines_df(spark, MAP_LINES))


def one_visit(key, pages, date="19/09/2013"):
    packed = pack([("k", date, "true", [(p, c, 1) for p, c in pages])])
    return [(key, "navi", "isfictif", "false", 1), (key, "navi", "isvalid", "true", 1), (key, "navi", "visites", packed, 1)]


def test_map_keeps_every_page_and_scores_from_its_text(spark, tmp_folder):
    pages = ["/a\rb", "/a\u0085b", "/a b", " /A ", "/a\rb"]
    cells_df(spark, one_visit("c", list(zip(pages, [5, 6, 7, 8, 50])))).write.parquet(f"{tmp_folder}/cells")
    scores = jobs.rebuild_map_and_score(spark, f"{tmp_folder}/cells", f"{tmp_folder}/map", f"{tmp_folder}/scores").collect()
    kept = {(r.page, r.category_id) for r in load_category_map(jobs.read_lines_in_order(spark, f"{tmp_folder}/map"), "line_order").collect()}
    assert kept == {("/a\rb", 50), ("/a\u0085b", 6), ("/a b", 7), (" /A ", 8)}
    assert [(r.client_id, {i: v for i, v in enumerate(r.notes) if i and v}) for r in scores] == [("c", {50: 2.0, 6: 1.0, 7: 1.0, 8: 1.0})]
    for bad in ("/a;b", "/a\nb"):
        cells_df(spark, one_visit("c", [(bad, 5)])).write.mode("append").parquet(f"{tmp_folder}/bad{ord(bad[2])}")
        with pytest.raises(JOB_FAILS):
            jobs.build_category_map(spark, f"{tmp_folder}/bad{ord(bad[2])}", f"{tmp_folder}/map{ord(bad[2])}").collect()


def test_digits_before_a_line_break_are_no_number(spark):
    texts = ["7", "-7", "7\n", "7\r", " 7", "99999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_strict_int(F.col("t")).alias("ok"))
    assert {r.t for r in rows.collect() if r.ok} == {"7", "-7"}


def test_malformed_map_fails_the_search_for_unmapped_pages(spark):
    feed = spark.createDataFrame([(1, "/new"), (1, "/new"), (2, "/home")], "feed_id bigint, page string")
    stored = spark.createDataFrame([("/new",), ("/old",)], "page string")
    good = load_category_map(lines_df(spark, MAP_LINES))
    found = analytics.unmapped_pages(feed, stored, good).collect()
    assert {tuple(r) for r in found} == {("/new", 1, 1), ("/old", 0, 1)}
    with pytest.raises(JOB_FAILS):
        analytics.unmapped_pages(feed, stored, load_category_map(lines_df(spark, ["/home;x"]))).collect()


def test_scores_under_several_parameter_sets_and_scorers(spark, cells_path, cmap):
    clients = packing.decode_clients(packing.cells_to_records(jobs.read_cells(spark, cells_path)))
    sets = [scoring.BrowseParams(advertiser="all"), scoring.BrowseParams(as_of=dt.date(2013, 9, 22), days=2, n_slots=2, advertiser="short")]
    found = {(r.advertiser, r.client_id): r.notes for r in scoring.score_many(clients, cmap, sets).collect()}
    assert {k[1]: v[0] for k, v in found.items() if k[0] == "all"} == HEATS
    # As of 22/09 one visit is a day old, six are within two weeks, eight within 30 days.
    assert found["short", "c1"] == [2.0 * 7 * 9, 5.0, 10.0]
    settings = activity.BrowseSettings(params=sets[0], category_map=cmap)
    assert {r.client_id: r.notes[0] for r in activity.score_activity(activity.BrowseScorer(), settings, clients).collect()} == HEATS
    with pytest.raises(TypeError):
        activity.score_activity(activity.BrowseScorer(), sets[0], clients)


def test_conversion_probabilities_and_segments(spark):
    notes = lambda heat, slot: [float(heat), float(slot)] + [0.0] * 99
    scores = spark.createDataFrame([(f"c{i}", notes(i % 3, 9 * (i % 2))) for i in range(40)], "client_id string, notes array<double>")
    labels = spark.createDataFrame([(f"c{i}", "ad", i % 2) for i in range(30)], "client_id string, advertiser string, converted int")
    found = {r.client_id: r.p for r in models.apply_conversion_models(scores, models.train_conversion_models(scores, labels)).collect()}
    assert len(found) == 40
    assert min(found[f"c{i}"] for i in range(1, 40, 2)) > 0.5 > max(found[f"c{i}"] for i in range(0, 40, 2))
    segments = {r.client_id: r.segment for r in models.kmeans_segments(scores, k=2).collect()}
    assert len({segments[f"c{i}"] for i in range(0, 40, 2)}) == 1 and segments["c0"] != segments["c1"]


def test_pairs_of_pages_in_a_visit(spark):
    rows = one_visit("a", [("/z", 1), ("/b", 1), ("/b", 1)]) + one_visit("b", [("/b", 1), ("/z", 1), ("/y", 1)]) + one_visit("c", [])
    clients = packing.decode_clients(packing.cells_to_records(cells_df(spark, rows)))
    assert [tuple(r) for r in analytics.page_cooccurrence(clients).collect()] == [("/b", "/z", 2)]


def test_trends_and_lift(spark, cells_path, cmap):
    clients = packing.decode_clients(packing.cells_to_records(jobs.read_cells(spark, cells_path)))
    trends = {(r.category_id, str(r.week_start)): (r.n_clients, r.freq_total) for r in analytics.category_trends(clients, cmap).collect()}
    assert trends[2, "2013-09-16"] == (1, 7) and trends[2, "2013-09-09"] == (1, 7) and trends[1, "2013-09-16"] == (1, 4)
    assert sum(f for (c, _), (_, f) in trends.items() if c == 2) == 17
    labels = spark.createDataFrame([("c1", "x", 1), ("c2", "x", 0), ("c3", "x", 0), ("zz", "x", 1), ("c3", "y", 0)], "client_id string, advertiser string, converted int")
    lift = {(r.advertiser, r.category_id): (r.n_labelled, r.n_converted, r.lift) for r in analytics.category_conversion_lift(scoring.score_clients(clients, cmap), labels).collect()}
    assert lift == {("x", 1): (1, 1, 3.0), ("x", 2): (2, 1, 1.5), ("x", 100): (1, 1, 3.0), ("y", 2): (1, 0, None)}


def feed_rows(spark, rows):
    at = dt.datetime(2013, 9, 30)
    full = [(i, c, "k", d, True, p, 1, f, r or at) for i, c, d, p, f, r in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_daily_views_by_date_in_any_time_zone(spark, tmp_folder, zone):
    early = dt.datetime(2013, 9, 2)
    rows = [(1, "c", "01/09/2013", "/p", 2, early), (1, "c", "01/09/2013", "/p", 2, early), (2, "c", "1/9/2013", "/p", 3, early),
            (3, "c", "01/01/2099", "/p", 1, early), (4, "c", "02/09/2013", "/p", 1, early), (5, "c", "20/09/2013", "/p", 1, None)]
    for part in (rows[:4], rows[4:]):
        feed_rows(spark, part).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/feed")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = streaming_feed.stream_daily_views(spark, streaming_feed.StreamSource(f"{tmp_folder}/feed"), f"{tmp_folder}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {str(r.visit_date): (r.n_views, r.freq_sum) for r in days} == {"2013-09-01": (2, 5), "2013-09-02": (1, 1)}


def batch(spark, number, *cells):
    at = dt.datetime(2013, 10, 1)
    return spark.createDataFrame([(number, at, 20 + number, key, "navi", name, value) for key, name, value in cells], BATCHES_SCHEMA)


def test_part_files_follow_each_other_by_number(spark, tmp_folder):
    for number, line in ((99999, "/a;1"), (100000, "/a;2")):
        with open(f"{tmp_folder}/part-{number}-x.txt", "w") as file:
            file.write(line + "\n")
    assert jobs.map_of_text(spark, tmp_folder).first().category_id == 2
