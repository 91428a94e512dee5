"""Backtests of conversion scorers: learn from earlier labels, predict later ones."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navscore.functions.guards import strict_date
from navscore.operators.activity import BrowseSettings, ConversionScorer, ConversionSettings, score_activity
from navscore.operators.models import train_conversion_models
from navscore.operators.scoring import DEFAULT_PARAMS, BrowseParams, score_clients
from navscore.sources import fs

BINS = 10_000


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """How well ``advertiser, converted, p`` rank and calibrate, one row per advertiser.

    ``auc`` is the share of pairs of a converted and an unconverted client in which
    the converted one has the higher ``p``, equal ones counting half.  Clients are
    counted per value and per bin of ``p``, so no pair is formed and no task ranks
    all clients of an advertiser.
    """
    hit = F.col("converted") == 1
    values = predictions.groupBy("advertiser", F.floor(F.col("p") * BINS).alias("bin"), "p").agg(
        F.count_if(hit).alias("n_hit"), F.count_if(~hit).alias("n_miss")
    )
    bins = values.groupBy("advertiser", "bin").agg(F.sum("n_miss").alias("in_bin"))
    lower_bins = Window.partitionBy("advertiser").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("advertiser", "bin", F.coalesce(F.sum("in_bin").over(lower_bins), F.lit(0)).alias("below_bin"))
    in_bin = Window.partitionBy("advertiser", "bin").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("below_bin") + F.coalesce("below_value", F.lit(0)) + F.col("n_miss") / 2
    # A rounded probability of 0 or 1 is taken for the nearest one that is not, so being wrong has a price.
    certain = F.lit(2.0**-53)
    loss = -F.col("n_hit") * F.ln(F.greatest("p", certain)) - F.col("n_miss") * F.ln(F.greatest(1 - F.col("p"), certain))
    n_hit, n_miss = F.sum("n_hit"), F.sum("n_miss")
    return (
        values.withColumn("below_value", F.sum("n_miss").over(in_bin))
        .join(bins, ["advertiser", "bin"])
        .groupBy("advertiser")
        .agg(
            (n_hit + n_miss).alias("n_test"),
            n_hit.alias("n_converted"),
            F.try_divide(F.sum(F.col("n_hit") * below), n_hit.cast("double") * n_miss).alias("auc"),
            (F.sum(loss) / (n_hit + n_miss)).alias("log_loss"),
        )
    )


def backtest_conversion_scorers(
    clients: DataFrame, category_map: DataFrame, labels: DataFrame, split: dt.datetime, params: BrowseParams = DEFAULT_PARAMS
) -> DataFrame:
    """Train on labels before ``split``, test on the rest, with visits before the as-of date only.

    ``labels`` holds one current label per client and advertiser; labels of unknown
    clients are ignored.  Advertisers whose earlier labels are all one class have
    no row; without later labels the measures are null.
    """
    spark = clients.sparkSession
    # Labelled clients are read once for training and once per advertiser: keep them decoded.
    path = fs.new_folder(spark, "labelled-clients")
    past = F.filter("visits", lambda v: strict_date(v["date"], "visit date") < F.lit(params.as_of))
    clients.join(labels.select("client_id").distinct(), "client_id", "left_semi").withColumn("visits", past).write.parquet(path)
    known = spark.read.schema(clients.schema).parquet(path)

    labels = labels.join(known.select("client_id"), "client_id", "left_semi")
    early = F.col("labelled_at") < F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")
    train, test = labels.where(early), labels.where(~early)
    models = train_conversion_models(score_clients(known, category_map, params), train)
    browse = BrowseSettings(params=params, category_map=category_map)

    def predicted(model) -> DataFrame:
        own = test.where(F.col("advertiser") == model.advertiser)
        asked = known.join(own, "client_id", "left_semi")
        scores = score_activity(ConversionScorer(), ConversionSettings(model, browse), asked)
        return own.join(scores, "client_id").select("advertiser", "converted", F.col("notes")[0].alias("p"))

    none = spark.createDataFrame([], "advertiser string, converted int, p double")
    quality = ranking_quality(reduce(DataFrame.unionByName, map(predicted, models), none))
    trained = spark.createDataFrame([(m.advertiser,) for m in models], "advertiser string")
    counts = train.groupBy("advertiser").agg(F.count("*").alias("n_train")).join(trained, "advertiser", "left_semi")
    zero = F.lit(0).cast("bigint")
    return counts.join(quality, "advertiser", "left").select(
        "advertiser", "n_train", F.coalesce("n_test", zero).alias("n_test"), F.coalesce("n_converted", zero).alias("n_converted"), "auc", "log_loss"
    )
