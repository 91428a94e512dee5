"""Clients that share cookies, linked into persons and scored once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navscore.operators import scoring
from navscore.operators.components import connected_components
from navscore.sources.tables import saved


def link_clients(clients: DataFrame) -> DataFrame:
    """``client_id, person_id`` of every client; ``person_id`` is the smallest id of its group.

    Two clients with a cookie in common are one person, and so are those linked to
    them in turn; an empty cookie links nobody.  A cookie links each of its clients to
    the smallest one only, so a cookie that very many share makes no pairs.
    """
    cookies = F.array_distinct(F.filter("visits.cookie", lambda c: c != ""))
    used = saved(clients.select("client_id", F.explode(cookies).alias("cookie")), "client-cookies")
    first = used.groupBy("cookie").agg(F.min("client_id").alias("a"), F.max("client_id").alias("last"))
    shared = first.where("a < last").select("cookie", "a")
    links = used.join(shared, "cookie").select("a", F.col("client_id").alias("b")).distinct()
    persons = connected_components(links).select(F.col("node").alias("client_id"), F.col("root").alias("person_id"))
    return clients.select("client_id").join(persons, "client_id", "left").select("client_id", F.coalesce("person_id", "client_id").alias("person_id"))


def score_persons(clients: DataFrame, category_map: DataFrame, params: scoring.BrowseParams = scoring.DEFAULT_PARAMS) -> DataFrame:
    """``person_id, client_ids, notes``: one score per person over all visits of its clients.

    Period counts and category sums are added up over a person's clients; histories
    themselves are never brought together.
    """
    persons = saved(link_clients(clients), "persons")
    dated = clients.select("client_id", scoring.visit_dates(F.col("visits")).alias("dates"))
    counts = [scoring.period_count(F.col("dates"), params.as_of, n).alias(f"n_{k}") for k, n in enumerate(params.periods)]
    visits = dated.select("client_id", *counts).join(persons, "client_id").groupBy("person_id")
    heat = F.lit(1.0)
    for k in range(len(params.periods)):
        heat = heat * (F.sum(f"n_{k}").cast("double") + 1.0)
    heats = visits.agg(heat.alias("heat"), F.sort_array(F.collect_list("client_id")).alias("client_ids"))

    slots = scoring.score_clients(clients, category_map, params).select("client_id", F.posexplode(F.slice("notes", 2, params.n_slots)).alias("slot", "freq"))
    sums = slots.where("freq <> 0").join(persons, "client_id").groupBy("person_id", "slot").agg(F.sum("freq").alias("freq"))
    by_person = sums.groupBy("person_id").agg(F.map_from_entries(F.collect_list(F.struct(F.col("slot") + 1, "freq"))).alias("sums"))
    empty = F.create_map().cast("map<int,double>")
    notes = F.concat(F.array("heat"), scoring.slot_vector(F.coalesce("sums", empty), params.n_slots))
    return heats.join(by_person, "person_id", "left").select("person_id", "client_ids", notes.alias("notes"))
