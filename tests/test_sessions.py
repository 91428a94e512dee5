"""Streamed browsing sessions against a plain pass over each client's views."""

import datetime as dt

from navscore.plans import queries
from navscore.sources.tables import FEED_SCHEMA
from navscore.streaming.feed import StreamSource
from navscore.streaming.sessions import stream_sessions

IDLE = dt.timedelta(minutes=30)
DAY = dt.datetime(2013, 9, 2)


def plain_sessions(views, until):
    """``views`` are (client, time, freq); only sessions that had ended by ``until`` count."""
    found = []
    for client, at, freq in sorted(views):
        if found and found[-1][0] == client and at - found[-1][2] <= IDLE:
            start, count, total = found[-1][1], found[-1][3], found[-1][4]
            found[-1] = (client, start, at, count + 1, total + freq)
        else:
            found.append((client, at, at, 1, freq))
    return sorted(s for s in found if s[2] + IDLE <= until)


def deliver(spark, folder, name, views):
    """Feed rows made up for the test: (feed id, client, minutes after midnight)."""
    rows = [(i, client, "k1", "02/09/2013", True, "/home", 1, 2, DAY + dt.timedelta(minutes=m)) for i, client, m in views]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/feed/{name}")


def test_a_late_view_joins_two_sessions_across_a_restart(spark, tmp_folder):
    source, out = StreamSource(f"{tmp_folder}/feed/*"), f"{tmp_folder}/out"
    deliver(spark, tmp_folder, "part-1", [(1, "a", 600), (2, "a", 650), (3, "b", 600), (4, "b", 631), (5, None, 600), (6, "c", 600), (7, "c", 630)])
    assert stream_sessions(spark, source, out).count() == 0  # a view may still come for each
    deliver(spark, tmp_folder, "part-2", [(8, "a", 625), (1, "a", 600), (3, "b", 600)])
    deliver(spark, tmp_folder, "part-3", [(9, "d", 5000)])
    stream_sessions(spark, source, out)
    expected = [("a", 600, 650, 3), ("b", 600, 600, 1), ("b", 631, 631, 1), ("c", 600, 630, 2)]
    expected = [(c, DAY + dt.timedelta(minutes=s), DAY + dt.timedelta(minutes=e), n, 2 * n) for c, s, e, n in expected]
    assert sorted(map(tuple, stream_sessions(spark, source, out).collect())) == expected
