"""Silent clients, linked clients, journeys, reach and period tuning against plain Python."""

import datetime as dt
import itertools
import random

import pytest

from navscore.operators import persons, scoring
from navscore.sources.category_map import load_category_map
from navscore.sources.tables import CLIENTS_SCHEMA, FEED_SCHEMA
from navscore.streaming import silence
from navscore.streaming.feed import StreamSource
from tests.fixtures import lines_df

DAY = dt.timedelta(days=1)
START = dt.date(2013, 7, 1)
PAGES = {f"/p{c}": c for c in (1, 2, 3, 100, 101)}


def shown(day):
    return f"{day.day}/{day.month}/{day.year}"


@pytest.fixture(scope="module")
def cmap(spark):
    return load_category_map(lines_df(spark, [f"{p};{c}" for p, c in PAGES.items()]))


@pytest.fixture(scope="module")
def histories():
    """Random made-up histories: ``(client, [(cookie, day, [pages])])``."""
    rng = random.Random(5)
    visits = lambda k: [
        (rng.choice(["", f"own{k}", f"shared{rng.randrange(25)}"]), START + rng.randrange(80) * DAY, rng.choices(list(PAGES), k=rng.randrange(4)))
        for _ in range(rng.randrange(6))
    ]
    return [(f"c{k:02d}", visits(k)) for k in range(60)]


@pytest.fixture(scope="module")
def clients(spark, histories):
    nested = [(c, False, True, [(k, shown(d), True, [(p, 0, 1 + len(p)) for p in pages]) for k, d, pages in visits]) for c, visits in histories]
    return spark.createDataFrame(nested, CLIENTS_SCHEMA).repartition(4)


@pytest.mark.parametrize("files", [1, 5])
def test_silences_do_not_depend_on_micro_batches(spark, tmp_folder, files):
    rng = random.Random(3)
    rows = []
    for k in range(400):
        visit = START + rng.randrange(120) * DAY
        received = dt.datetime.combine(visit, dt.time()) + rng.choice([0, 0, 1, 9, 33]) * DAY + dt.timedelta(hours=rng.randrange(24))
        rows.append((k, f"c{k % 9}", "k", shown(visit), True, "/p1", 1, 1, received))
    invalid = [(900, "c1", "k", "31/2/2013", True, "/p1", 1, 1, dt.datetime(2015, 1, 1)), (901, None, "k", "1/7/2013", True, "/p1", 1, 1, dt.datetime(2015, 1, 1))]

    want = set()
    last_day = max(r[-1].date() for r in rows)
    for client in {r[1] for r in rows}:
        for ahead in range((last_day - START).days + 1):
            day = START + ahead * DAY
            known = [dt.datetime.strptime(r[3], "%d/%m/%Y").date() for r in rows if r[1] == client and r[-1].date() < day]
            if known and max(known) == day - 30 * DAY:
                want.add((client, max(known), day))

    sent = [*rows, *invalid, *rows[:50]]
    rng.shuffle(sent)
    source = StreamSource(f"{tmp_folder}/in/*")
    for part in range(files):
        spark.createDataFrame(sent[part::files], FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_folder}/in/{part}")
        if part in (1, 2, files - 1):  # stopped and started again between files
            visits = silence.stream_visit_dates(spark, source, f"{tmp_folder}/out")
    assert {tuple(r) for r in silence.silent_clients(visits.latest()).collect()} == want
    quarantined = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_folder}/out/quarantine/runs")
    assert {r.feed_id for r in quarantined.collect()} == {900, 901}


def test_linked_clients_are_scored_once(clients, histories, cmap):
    group = {c: {c} for c, _ in histories}
    for (a, va), (b, vb) in itertools.combinations(histories, 2):
        if {k for k, *_ in va if k} & {k for k, *_ in vb if k} and group[a] is not group[b]:
            merged = group[a] | group[b]
            for c in merged:
                group[c] = merged
    want = {}
    for members in {frozenset(g) for g in group.values()}:
        visits = [v for c, vs in histories if c in members for v in vs]
        notes = [1.0] + [0.0] * 100
        for length in scoring.DEFAULT_PARAMS.periods:
            notes[0] *= 1 + sum(0 < (scoring.DEFAULT_PARAMS.as_of - d).days < length for _, d, _ in visits)
        for page in itertools.chain(*(pages for *_, pages in visits)):
            if PAGES[page] <= 100:
                notes[PAGES[page]] += 1 + len(page)
        want[min(members)] = (sorted(members), notes)
    assert 1 < len(want) < len(histories)
    got = {r.person_id: (r.client_ids, r.notes) for r in persons.score_persons(clients, cmap).collect()}
    assert got == want
