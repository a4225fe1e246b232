"""Find similar payers using nearest-neighbour search and clustering."""

from functools import partial
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.numbers import clamp, log_ratio
from payoutlake.operators.neighbours import find_nearest_neighbours
from payoutlake.parallel import run_concurrently
from payoutlake.sources.scratch import materialise_with_metrics

PROFILE_FEATURES = ("log_yield", "growth", "log_payments")


def find_growth_peers(
    payments: DataFrame, last_year: int, num_years: int = 5, num_peers: int = 5
) -> DataFrame:
    """Find each symbol's `num_peers` nearest neighbours by annual log growth over `num_years` ending in `last_year`.

    Only symbols that paid in all of those years and the preceding year are included.
    """
    years = range(last_year - num_years, last_year + 1)
    recent = payments.filter(F.col("ex_year").between(years[0], years[-1]))
    totals = recent.groupBy("symbol").agg(
        *(
            F.sum(_value_in_year(year, "dividend_adj")).alias(str(year))
            for year in years
        )
    )
    growth_vector = F.array(
        *(log_ratio(str(later), str(earlier)) for earlier, later in pairwise(years))
    )
    points = totals.dropna().select(
        F.col("symbol").alias("id"), growth_vector.alias("vector")
    )
    return find_nearest_neighbours(points, num_years, num_peers).select(
        F.col("id").alias("symbol"),
        "position",
        F.col("neighbour").alias("peer_symbol"),
        F.round("distance", 6).alias("distance"),
    )


def build_payer_profiles(
    payments: DataFrame, last_year: int, num_years: int = 5
) -> DataFrame:
    """Build log-scale features per symbol: yield and payment count in `last_year`, and annual growth over `num_years`."""
    first_year = last_year - num_years
    growth = (
        log_ratio(
            F.sum(_value_in_year(last_year, "dividend_adj")),
            F.sum(_value_in_year(first_year, "dividend_adj")),
        )
        / num_years
    )
    profiles = (
        payments.filter(F.col("ex_year").isin(first_year, last_year))
        .groupBy("symbol")
        .agg(
            F.log(F.sum(_value_in_year(last_year, "yield_pct"))).alias("log_yield"),
            growth.alias("growth"),
            F.log(F.count(_value_in_year(last_year, "dividend_adj"))).alias(
                "log_payments"
            ),
        )
    )
    return profiles.dropna().withColumn("growth", clamp(F.col("growth"), -0.5, 0.5))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, starts: int = 4, tasks: int = 8
) -> DataFrame:
    """Assign each profile a `segment` from 0 to `num_clusters` - 1 using k-means on the standardised features.

    K-means can converge to a poor local optimum, so the best of `starts` seeded runs is used. Each run uses `tasks`
    partitions regardless of the number of payers, and results are reproducible for the same partition count.
    """
    means = {f"mean_{name}": F.avg(name) for name in PROFILE_FEATURES}
    stddevs = {
        f"deviation_{name}": F.round(F.stddev_pop(name), 12)
        for name in PROFILE_FEATURES
    }
    profiles, metrics = materialise_with_metrics(
        profiles, payers=F.count("*"), **means, **stddevs
    )
    if not metrics["payers"]:
        return profiles.withColumn("segment", F.lit(0))
    standardised = (
        (F.col(name) - metrics[f"mean_{name}"]) / (metrics[f"deviation_{name}"] or 1)
        for name in PROFILE_FEATURES
    )
    # Initial centroids are sampled per partition, so reproducibility requires deterministic partitioning and row order.
    partitioned = profiles.repartition(tasks, "symbol").sortWithinPartitions("symbol")
    points = partitioned.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="segment")
        for seed in range(starts)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / metrics["payers"], 9),
    )
    return best_model.transform(points).drop("features")


def _value_in_year(year: int, column: str) -> Column:
    return F.when(F.col("ex_year") == year, F.col(column))
