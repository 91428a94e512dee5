"""Audience models over score vectors: lookalikes, segments, conversion models.

Model fitting uses Spark ML's distributed solvers; only the fitted
parameters (a centroid, cluster centres, one weight vector per advertiser,
all of fixed size) ever reach the driver.
"""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navscore.sources import fs
from navscore.sources.tables import saved

N_SLOTS = 100


def _slots(notes: Column, n_slots: int = N_SLOTS) -> Column:
    return F.slice(notes, 2, n_slots)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


# -- lookalike audiences ------------------------------------------------------
def seed_centroid(seed_scores: DataFrame, n_slots: int = N_SLOTS) -> list[float]:
    """Mean of the seeds' slot vectors, each scaled to unit length.

    Zero vectors are skipped.  Returns ``n_slots`` zeros when no seed is usable.
    """
    vec = _slots(F.col("notes"), n_slots)
    unit = seed_scores.select(vec.alias("v"), _norm(vec).alias("n")).where(F.col("n") > 0)
    row = unit.agg(*[F.avg(F.col("v")[i] / F.col("n")).alias(f"c{i}") for i in range(n_slots)]).first()
    return [float(x) if x is not None else 0.0 for x in row]


def lookalike_audience(
    scores: DataFrame, seed_ids: DataFrame, k: int = 1000, n_slots: int = N_SLOTS
) -> DataFrame:
    """The ``k`` non-seed clients closest (cosine) to the seeds' centroid.

    ``seed_ids`` holds the seed ``client_id`` values.  Ties go to the smaller
    client id; the final ordering keeps only each task's top ``k``.
    """
    seeds = scores.join(seed_ids, "client_id", "left_semi")
    centroid = seed_centroid(seeds, n_slots)
    c_norm = sum(x * x for x in centroid) ** 0.5
    c = F.array(*[F.lit(x) for x in centroid])
    vec = _slots(F.col("notes"), n_slots)
    sim = F.when((_norm(vec) > 0) & F.lit(c_norm > 0), _dot(vec, c) / (_norm(vec) * F.lit(c_norm if c_norm > 0 else 1.0))).otherwise(0.0)
    # Rounded so that mathematically equal cosines (proportional vectors) tie
    # exactly and the client id decides, rather than the last bit of rounding.
    others = scores.join(seed_ids, "client_id", "left_anti").select("client_id", F.round(sim, 12).alias("similarity"))
    top = others.orderBy(F.col("similarity").desc(), F.col("client_id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("similarity").desc(), F.col("client_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_id", "similarity")


MAX_ROUNDS = 100


# -- interest segments --------------------------------------------------------
def kmeans_segments(scores: DataFrame, k: int = 8, seed: int = 7, n_slots: int = N_SLOTS) -> DataFrame:
    """Cluster clients on their log-scaled category vectors.

    Returns ``client_id, segment, distance`` where ``distance`` is the Euclidean
    distance to the segment centre.
    """
    logs = F.transform(_slots(F.col("notes"), n_slots), lambda x: F.log1p(F.greatest(x, F.lit(0.0))))
    # Fitting and assigning read the vectors several times; the scores behind them are computed once.
    vectors = saved(scores.select("client_id", logs.alias("logs")), "segment-vectors")
    data = vectors.select("client_id", array_to_vector("logs").alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=MAX_ROUNDS).fit(data)
    if model.summary.numIter >= MAX_ROUNDS:
        warnings.warn(f"the segments still moved after {MAX_ROUNDS} rounds")
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    out = model.transform(data).select("client_id", "segment", vector_to_array("features").alias("f"))
    diff = F.zip_with("f", centre[F.col("segment")], lambda a, b: (a - b) * (a - b))
    return out.select(
        "client_id",
        F.col("segment").cast("int").alias("segment"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
    )


# -- conversion models --------------------------------------------------------
FEATURES = ["intercept", "heat"] + [f"slot_{c}" for c in range(1, N_SLOTS + 1)]


def conversion_features(notes: Column) -> Column:
    """``ln(1 + heat)`` then ``ln(1 + slot_c)`` for c = 1..100 (101 features)."""
    return F.transform(notes, lambda x: F.log1p(x))


@dataclass(frozen=True)
class ConversionModel:
    advertiser: str
    weights: tuple[float, ...]  # intercept first, then one weight per feature


def train_conversion_models(
    scores: DataFrame,
    labels: DataFrame,
    l2: float = 0.005,
    max_iter: int = 300,
    tol: float = 1e-10,
    parallel: int = 4,
) -> list[ConversionModel]:
    """One L2-regularised logistic regression per advertiser.

    Minimises the mean log-loss plus ``l2 * sum(w_j ** 2)`` over all weights
    but the intercept.  Spark's penalty is ``reg * ||w||^2 / 2`` on unscaled
    weights when standardisation is off, so ``reg = 2 * l2``.  Advertisers whose
    labels are all one class get no model.  ``labels`` holds one current label
    per (client_id, advertiser).
    """
    data = labels.join(scores, "client_id", "inner").select(
        "advertiser",
        F.col("converted").cast("double").alias("label"),
        array_to_vector(conversion_features(F.col("notes"))).alias("features"),
    )
    # The solver passes over the data many times: write the training set once
    # to the shared scratch folder so scoring is not recomputed for each pass.
    spark = scores.sparkSession
    path = fs.new_folder(spark, "training-set")
    # One folder per advertiser, so that each fit reads its own rows only.
    data.write.partitionBy("advertiser").parquet(path)
    data = spark.read.schema(data.schema).parquet(path)
    classes = data.groupBy("advertiser").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    trainable = [r["advertiser"] for r in classes.where(F.col("lo") < F.col("hi")).orderBy("advertiser").collect()]

    def fit(advertiser: str) -> ConversionModel:
        lr = LogisticRegression(
            regParam=2 * l2,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
        )
        model = lr.fit(data.where(F.col("advertiser") == advertiser))
        if model.summary.totalIterations >= max_iter:
            raise RuntimeError(f"the model of {advertiser} did not converge in {max_iter} iterations")
        return ConversionModel(advertiser, (float(model.intercept), *map(float, model.coefficients)))

    # Each fit is a distributed job; independent advertisers are fitted concurrently.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(trainable)))) as pool:
        return list(pool.map(fit, trainable))


def model_weights(spark, models: list[ConversionModel]) -> DataFrame:
    rows = [(m.advertiser, name, w) for m in models for name, w in zip(FEATURES, m.weights)]
    return spark.createDataFrame(rows, "advertiser string, feature string, weight double")


def apply_conversion_models(scores: DataFrame, models: list[ConversionModel]) -> DataFrame:
    """``advertiser, client_id, p``: each model's conversion probability per client."""
    if not models:
        return scores.sparkSession.createDataFrame([], "advertiser string, client_id string, p double")
    specs = F.array(
        *[
            F.struct(F.lit(m.advertiser).alias("advertiser"), F.array(*[F.lit(w) for w in m.weights]).alias("w"))
            for m in models
        ]
    )
    x = F.concat(F.array(F.lit(1.0)), conversion_features(F.col("notes")))
    # Features are built once per client, below the unnesting over models.
    per = scores.select("client_id", x.alias("x")).select("client_id", "x", F.explode(specs).alias("m"))
    z = _dot(F.col("x"), F.col("m.w"))
    return per.select(F.col("m.advertiser").alias("advertiser"), "client_id", (1.0 / (1.0 + F.exp(-z))).alias("p"))
