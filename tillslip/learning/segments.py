"""Segment products by price level, promotion intensity and vendor coverage."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.operators.marts import OFFER, PRICE, is_discounted
from tillslip.parallel import run_in_parallel
from tillslip.sources.scratch import materialize_with_metrics

# A standard deviation below this is floating-point error, so the feature is treated as constant.
_EPSILON = 1e-12


def build_product_profiles(staged: DataFrame) -> DataFrame:
    """Compute each product's geometric mean price, share of discounted rows and vendor count."""
    by_offer = staged.filter(F.col(PRICE) > 0).groupBy(*OFFER)
    offer_totals = by_offer.agg(
        F.count("*").alias("rows"),
        F.sum(F.log(PRICE)).alias("logs"),
        F.count_if(is_discounted()).alias("discounted"),
    )
    return offer_totals.groupBy("product_name").agg(
        F.exp(F.sum("logs") / F.sum("rows")).alias("geo_mean_price"),
        (F.sum("discounted") / F.sum("rows")).alias("discounted_share"),
        F.count("*").alias("vendors"),
    )


def segment_products(
    staged: DataFrame, num_segments: int = 6, num_runs: int = 4
) -> DataFrame:
    """Assign a ``segment`` to each product profile using the best of several k-means runs on standardised features.

    Segments are numbered in ascending order of price.
    """
    features = {
        "price": F.log("geo_mean_price"),
        "promotion": F.col("discounted_share"),
        "reach": F.log("vendors"),
    }
    moments = {
        name: F.array(F.avg(feature), F.stddev_pop(feature))
        for name, feature in features.items()
    }
    profiles, metrics = materialize_with_metrics(
        build_product_profiles(staged), **moments
    )
    if metrics["rows"] < 2:
        return profiles.withColumn("segment", F.lit(0))

    def standardise(name: str) -> Column:
        mean, stddev = metrics[name]
        return (features[name] - mean) / stddev if stddev > _EPSILON else F.lit(0.0)

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*map(standardise, features)))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    models = run_in_parallel(
        staged.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(features_df).select(
        *profiles.columns, F.get(F.lit(ranks), "prediction").alias("segment")
    )
