"""Pluggable scorers: each advertiser may score clients with its own logic.

A scorer declares the kind of settings it accepts and maps a DataFrame of
clients to the scores schema, ``client_id string, notes array<double>``, with
one row per client.  ``score_activity`` checks the settings before any data is
read and checks the result schema before returning it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from navscore.operators.models import ConversionModel, apply_conversion_models
from navscore.operators.scoring import BrowseParams, score_clients


class Scorer(Protocol):
    settings_type: type

    def score(self, clients: DataFrame, settings) -> DataFrame: ...


@dataclass(frozen=True)
class BrowseSettings:
    """Settings of the browsing scorer: constants and the category map."""

    params: BrowseParams
    category_map: DataFrame


class BrowseScorer:
    """The built-in scorer: heat followed by the category slots."""

    settings_type = BrowseSettings

    def score(self, clients: DataFrame, settings: BrowseSettings) -> DataFrame:
        return score_clients(clients, settings.category_map, settings.params)


@dataclass(frozen=True)
class ConversionSettings:
    """Settings of a conversion scorer: one trained model and the browsing scores."""

    model: ConversionModel
    browse: BrowseSettings


class ConversionScorer:
    """Scores a client by its conversion probability under one trained model."""

    settings_type = ConversionSettings

    def score(self, clients: DataFrame, settings: ConversionSettings) -> DataFrame:
        scores = BrowseScorer().score(clients, settings.browse)
        p = apply_conversion_models(scores, [settings.model])
        return p.select("client_id", F.array(F.col("p")).alias("notes"))


def _check_scores(df: DataFrame) -> DataFrame:
    fields = [(f.name, f.dataType) for f in df.schema.fields]
    if fields != [("client_id", StringType()), ("notes", ArrayType(DoubleType(), True))] and fields != [
        ("client_id", StringType()),
        ("notes", ArrayType(DoubleType(), False)),
    ]:
        raise TypeError(f"a scorer must return client_id string, notes array<double>; got {df.schema.simpleString()}")
    return df


def score_activity(scorer: Scorer, settings, clients: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """Score ``clients`` with ``scorer``; settings of the wrong kind fail first.

    ``clients`` may be a callable so that nothing is read before the check.
    """
    if not isinstance(settings, scorer.settings_type):
        raise TypeError(
            f"{type(scorer).__name__} takes {scorer.settings_type.__name__}, not {type(settings).__name__}"
        )
    frame = clients() if callable(clients) else clients
    return _check_scores(scorer.score(frame, settings))
