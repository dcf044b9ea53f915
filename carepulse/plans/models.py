"""Municipal pressure profiles (k-means) and drivers of admission volume (random forest).

Both models take the municipalities with known bed capacity.  Features are
assembled with built-in expressions and fitted with Spark MLlib, so only the
fitted parameters and metrics reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.config import PROFILE_NAMES
from carepulse.functions.rounding import round_half_even, safe_ratio
from carepulse.operators.sampling import exact_split
from carepulse.operators.standardize import zscores

CLUSTER_FEATURES = ("total_internacoes", "permanencia_media_dias", "internacoes_por_leito")
VOLUME_FEATURES = ("leitos_existentes_total", "leitos_sus_total", "estabelecimentos_distintos", "permanencia_media_dias")
VOLUME_TARGET = "total_internacoes"
KEY = "municipio_codigo"

TEST_SET, TRAIN_SET = "teste", "treino"


def model_base(indicator: DataFrame) -> DataFrame:
    """Municipalities with a known bed total (zero beds kept), all indicator columns."""
    return indicator.filter(F.col("leitos_existentes_total").isNotNull())


def standardize_features(base: DataFrame) -> DataFrame:
    """Z-scores of the clustering features (NULL as 0, population sd, sd 0 gives 0)."""
    z = zscores(base, CLUSTER_FEATURES)
    return z.select(KEY, *[f"z_{f}" for f in CLUSTER_FEATURES])


def _parallelism(df: DataFrame) -> int:
    """Task slots of the cluster (8 when the session does not expose them)."""
    try:
        return int(df.sparkSession.sparkContext.defaultParallelism)
    except Exception:
        return 8


@dataclass(frozen=True)
class KMeansChoice:
    """The best of several seeded k-means starts."""

    assignments: DataFrame
    cost: float
    seed: int


def best_kmeans(
    base: DataFrame, k: int = 3, starts: int = 10, max_iter: int = 300, seed: int = 42
) -> KMeansChoice:
    """Fit k-means ``starts`` times from different seeds; keep the lowest within-cluster cost.

    Each start iterates until no centre moves (``tol=0``) or ``max_iter``, so
    at the end every row sits in the cluster whose centre -- the mean of its
    members -- is nearest.  The standardized features are small (one row per
    municipality) and are cached once for all starts.
    """
    z = standardize_features(base)
    zcols = [f"z_{f}" for f in CLUSTER_FEATURES]
    features = VectorAssembler(inputCols=zcols, outputCol="features").transform(z).select(KEY, "features")
    # One partition in key order: the starts then see the same rows in the same
    # order on any cluster, so a seed always gives the same clustering.
    features = features.coalesce(1).sortWithinPartitions(KEY).cache()
    features.count()

    def fit(start_seed: int):
        km = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=start_seed, featuresCol="features",
                    predictionCol="cluster")
        model = km.fit(features)
        return model.summary.trainingCost, start_seed, model

    try:
        # The starts are independent Spark jobs; submitting them from a few
        # threads lets the scheduler run them side by side.
        workers = max(1, min(starts, _parallelism(base)))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            fitted = list(pool.map(fit, [seed + i for i in range(starts)]))
        cost, chosen_seed, model = min(fitted, key=lambda t: (t[0], t[1]))
        labels = model.transform(features).select(KEY, F.col("cluster").cast("int").alias("cluster"))
        labels = labels.cache()
        labels.count()
    finally:
        features.unpersist()
    return KMeansChoice(labels, float(cost), chosen_seed)


def name_profiles(base: DataFrame, labels: DataFrame) -> DataFrame:
    """Name clusters by mean admissions per bed, highest first; a cluster with no ratio ranks last."""
    clustered = base.join(labels, KEY, "inner")
    pressure = clustered.groupBy("cluster").agg(F.avg("internacoes_por_leito").alias("_pressure"))
    order = Window.orderBy(F.desc_nulls_last("_pressure"), F.asc("cluster"))
    names = F.array(*[F.lit(n) for n in PROFILE_NAMES])
    # At most k rows: one per cluster.
    naming = pressure.select(
        "cluster", F.try_element_at(names, F.row_number().over(order)).alias("perfil")
    )
    return clustered.join(F.broadcast(naming), "cluster", "left").select(*base.columns, "cluster", "perfil")


def municipal_pressure_profiles(base: DataFrame, k: int = 3, starts: int = 10, seed: int = 42) -> DataFrame:
    """The model base with its k-means cluster and named pressure profile."""
    choice = best_kmeans(base, k=k, starts=starts, seed=seed)
    return name_profiles(base, choice.assignments)


def cluster_profile_summary(profiles: DataFrame) -> DataFrame:
    """Per profile: means of the unscaled features (1 place, halves to even) and size."""
    return profiles.groupBy("perfil").agg(
        round_half_even(F.avg("total_internacoes"), 1).alias("media_total_internacoes"),
        round_half_even(F.avg("permanencia_media_dias"), 1).alias("media_permanencia_media_dias"),
        round_half_even(F.avg("internacoes_por_leito"), 1).alias("media_internacoes_por_leito"),
        F.count(F.lit(1)).alias("municipios"),
    )


def train_test_split(base: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """One row per municipality: ``teste`` for exactly ceil(0.2 n) of them, else ``treino``."""
    train, test = exact_split(base.select(KEY), [KEY], test_fraction, seed)
    return train.select(KEY, F.lit(TRAIN_SET).alias("conjunto")).unionByName(
        test.select(KEY, F.lit(TEST_SET).alias("conjunto"))
    )


def _volume_features(df: DataFrame) -> DataFrame:
    filled = df.select(
        KEY,
        F.col(VOLUME_TARGET).cast("double").alias("label"),
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in VOLUME_FEATURES],
    )
    return VectorAssembler(inputCols=list(VOLUME_FEATURES), outputCol="features").transform(filled)


@dataclass(frozen=True)
class VolumeForest:
    model: RandomForestRegressionModel
    predictions: DataFrame


def fit_volume_forest(
    base: DataFrame, split: DataFrame, trees: int = 200, depth: int = 6, seed: int = 42, max_bins: int = 256
) -> VolumeForest:
    """Fit the volume forest on the training municipalities and predict the test ones.

    Every split considers all four features, as a regression forest usually
    does; ``max_bins`` sets how finely continuous features are split.
    """
    data = _volume_features(base).join(split, KEY, "inner")
    # Bootstrap draws follow row order within partitions; a single partition in
    # key order (the base has one row per municipality) makes the seed decisive.
    train = data.filter(F.col("conjunto") == TRAIN_SET).coalesce(1).sortWithinPartitions(KEY)
    test = data.filter(F.col("conjunto") == TEST_SET)
    forest = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy="all",
        maxBins=max_bins,
        labelCol="label",
        featuresCol="features",
        predictionCol="previsao",
    )
    model = forest.fit(train)
    predicted = model.transform(test).select(
        KEY, F.col("label").cast("long").alias(VOLUME_TARGET), F.col("previsao").cast("double")
    )
    return VolumeForest(model, predicted)


def volume_drivers_scores(predictions: DataFrame) -> DataFrame:
    """Hold-out R^2 (NULL when every actual value is equal), MAE and number of test rows."""
    y, p = F.col(VOLUME_TARGET).cast("double"), F.col("previsao")
    # The test set is a fifth of the municipalities: small by construction.
    centred = predictions.withColumn("_mean", F.avg(y).over(Window.partitionBy()))
    agg = centred.agg(
        F.sum((y - p) * (y - p)).alias("_ss_res"),
        F.sum((y - F.col("_mean")) * (y - F.col("_mean"))).alias("_ss_tot"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.count(F.lit(1)).alias("n_teste"),
    )
    r2 = F.when(F.col("_ss_tot") > 0, F.lit(1.0) - safe_ratio(F.col("_ss_res"), F.col("_ss_tot")))
    return agg.select(r2.alias("r2"), "mae", "n_teste")


def volume_feature_importances(forest: VolumeForest) -> DataFrame:
    """The four drivers by impurity-based importance (3 places, halves to even), largest first."""
    spark = forest.predictions.sparkSession
    values = forest.model.featureImportances.toArray().tolist()
    rows = list(zip(VOLUME_FEATURES, [float(v) for v in values]))
    df = spark.createDataFrame(rows, "feature string, importancia_bruta double")
    return df.select(
        "feature", round_half_even(F.col("importancia_bruta"), 3).alias("importancia")
    ).orderBy(F.desc("importancia"), F.desc("importancia_bruta"), "feature")
