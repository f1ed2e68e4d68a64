"""Segment subscribers with k-means on each application category's share of their flows.

Each category is one feature dimension. Profiles are sparse, so they store only the categories a subscriber uses.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.measures import is_non_empty
from meterline.operators.sequences import with_rank
from meterline.operators.skew import join_lookup
from meterline.parallel import parallel_map
from meterline.scratch import materialize, materialize_with_metric
from meterline.sources.raw import Sources
from meterline.sources.schemas import schema

NUM_SEGMENTS = 6

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def subscriber_segments(
    spark: SparkSession, raw_location: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each subscriber's categorized flow count and the segment nearest to their usage profile."""
    profiles = build_category_profiles(Sources(spark, raw_location).flows())
    profile_counts = materialize(profiles.groupBy("profile").count())
    segment = _nearest_centroid(fit_centroids(profile_counts, num_segments))["segment"]
    return profiles.select("msisdn", "flows", segment.alias("segment"))


def build_category_profiles(flows: DataFrame) -> DataFrame:
    """Count each subscriber's distinct categorized `flows` and compute each category's share of them.

    `profile` is sparse: `size` is the total category count, `indices` the categories used and `values` their shares.
    """
    category_col = "application_category"
    categorized_flows = flows.filter(
        is_non_empty("msisdn") & F.isnotnull(category_col)
    ).distinct()
    counts = materialize(categorized_flows.groupBy("msisdn", category_col).count())
    category_ranks, num_categories = materialize_with_metric(
        with_rank(counts.select(category_col).distinct(), [], [category_col]),
        F.count("*"),
    )
    indexed_counts = join_lookup(
        counts,
        category_ranks.select(
            category_col, (F.col("rank") - 1).cast("int").alias("index")
        ),
        [category_col],
    )
    usage = indexed_counts.groupBy("msisdn").agg(
        F.sum("count").alias("flows"),
        F.sort_array(F.collect_list(F.struct("index", "count"))).alias("used"),
    )
    shares = F.transform("used.count", lambda count: count / F.col("flows"))
    profile = F.struct(
        F.lit(num_categories).alias("size"),
        F.col("used.index").alias("indices"),
        shares.alias("values"),
    )
    return usage.select("msisdn", "flows", profile.alias("profile"))


def fit_centroids(profile_counts: DataFrame, num_segments: int) -> list[np.ndarray]:
    """Fit centroids to distinct profiles weighted by `count`, replacing empty clusters if there are enough profiles."""
    if profile_counts.isEmpty():
        return [np.zeros(1)]

    # Spark has no function to build a sparse vector, but it can parse one from JSON, where type 0 means sparse.
    vector_json = F.to_json(
        F.struct(F.col("profile").withField("type", F.lit(0)).alias("vector"))
    )
    vector = F.from_json(vector_json, schema(vector=VectorUDT()))["vector"]
    training_df = materialize(profile_counts.select("count", vector.alias("features")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            weightCol="count", k=num_segments, seed=seed, maxIter=50, tol=1e-3
        ).fit(training_df)

    best_model = min(
        parallel_map(profile_counts.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = best_model.clusterCenters()
    while True:
        assignments = profile_counts.withColumn("nearest", _nearest_centroid(centroids))
        non_empty_segments, farthest = assignments.agg(
            F.collect_set("nearest.segment"),
            F.max(F.struct("nearest.distance", "profile")),
        ).first()
        centroids = sorted(
            (centroids[segment] for segment in non_empty_segments),
            key=list,
            reverse=True,
        )
        if len(centroids) == num_segments or farthest.distance == 0:
            return centroids
        centroids.append(SparseVector(*farthest.profile).toArray())


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    """Return the squared `distance` from a row's profile to the nearest centroid, and its index as `segment`."""

    def sum_of_squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value * value)

    def distance_to_centroid(segment: int, centroid: np.ndarray) -> Column:
        means = F.transform("profile.indices", lambda index: F.lit(centroid)[index])
        # Both sums add in the same order, so they cancel exactly if the centroid has no categories outside the profile.
        unused_category_distance = float(
            np.cumsum(centroid * centroid)[-1]
        ) - sum_of_squares(means)
        distance = (
            sum_of_squares(
                F.zip_with("profile.values", means, lambda share, mean: share - mean)
            )
            + unused_category_distance
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(
        F.array(
            *(
                distance_to_centroid(segment, centroid)
                for segment, centroid in enumerate(centroids)
            )
        )
    )
