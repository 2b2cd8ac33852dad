"""Clustering of cities by mean temperature, humidity and wind speed."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import measure
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize, scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import publish

CLIMATE_FEATURES = {
    "avg_temp": "temp_celsius",
    "avg_humidity": "humidity_percent",
    "avg_wind": "wind_speed_mps",
}


def climate_groups(
    facts: DataFrame,
    model_dir: str,
    n_clusters: int = 6,
    seeds: tuple[int, ...] = (1, 2, 3),
) -> DataFrame:
    """Cluster cities with k-means on their standardised feature means.

    k-means can converge to a poor local optimum, so several seeds are run concurrently and the
    lowest-cost model is kept. The published ``model`` table has one row per feature, with its scaling
    parameters and the standardised centroid coordinates.
    """
    spark = facts.sparkSession
    means = [
        F.avg(measure(column)).alias(name) for name, column in CLIMATE_FEATURES.items()
    ]
    cities = materialize(facts.groupBy("city_id").agg(*means).dropna())
    scaling = (
        cities.agg(
            *(
                F.array(F.avg(name), F.stddev_pop(name)).alias(name)
                for name in CLIMATE_FEATURES
            )
        )
        .first()
        .asDict()
    )
    if scaling["avg_temp"][0] is None:
        return cities.withColumn("climate_group", F.lit(0))

    scaled_cols = [
        F.nanvl((F.col(name) - mean) / (std or 1.0), F.lit(0.0))
        for name, (mean, std) in scaling.items()
    ]
    features_df = cities.withColumn("features", array_to_vector(F.array(*scaled_cols)))

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
            predictionCol="climate_group",
        )
        return kmeans.fit(features_df)

    candidates = run_concurrently(spark, *(partial(fit_kmeans, seed) for seed in seeds))
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    centroids = model.clusterCenters()
    model_rows = [
        (name, *scaling[name], [float(centroid[i]) for centroid in centroids])
        for i, name in enumerate(CLIMATE_FEATURES)
    ]
    schema = "measure string, mean double, deviation double, centres array<double>"
    publish(spark.createDataFrame(model_rows, schema), f"{model_dir}/model")
    return model.transform(features_df).drop("features")


def climate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into six climate groups."""
    return climate_groups(
        read_table(spark, data_dir, "weather_fact"),
        scratch_path(spark, "climate_groups"),
    )
