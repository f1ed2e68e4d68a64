"""Recommend applications that are popular in a subscriber's cohort but that the subscriber has not used.

A cohort is the subscribers who spend the most hours on the same application category. Applications are ranked by
user count within each cohort, with a global ranking as a fallback. For a subscriber who uses n applications, the
top five unused ones are within a ranking's first n + 5, so only those ranks are joined. This avoids a cross join
of subscribers and applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.measures import argmax_by, is_non_empty
from meterline.operators.grids import explode_range
from meterline.operators.prepare import filter_valid_labels
from meterline.operators.sequences import with_rank
from meterline.operators.skew import join_lookup
from meterline.scratch import materialize
from meterline.sources.raw import Sources

HISTORY_CUTOFF = "2024-02-05--00"
TOP_K = 5

_GLOBAL_COHORT = "everyone"


def application_recommendations(
    spark: SparkSession, raw_location: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """For each subscriber seen before the cutoff, rank the top five applications they had not used by then."""
    history_filter = (
        is_non_empty("msisdn")
        & is_non_empty("application")
        & (F.col("event_date_hour") < cutoff)
    )
    return recommend_applications(
        filter_valid_labels(Sources(spark, raw_location).flows().filter(history_filter))
    )


def recommend_applications(history: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return up to `top_k` unused applications per subscriber, ranked by `place`."""
    usage = materialize(
        history.groupBy("msisdn", "application", "application_category").agg(
            F.count_distinct("hour").alias("hours")
        )
    )
    used_apps = usage.select("msisdn", "application").distinct()
    subscriber_cohorts = materialize(
        _assign_cohorts(usage).join(used_apps.groupBy("msisdn").count(), "msisdn")
    )

    user_counts = (
        used_apps.join(subscriber_cohorts, "msisdn")
        .groupBy("chart", "application")
        .agg(F.count("*").alias("users"))
    )
    rankings = with_rank(
        materialize(user_counts), ["chart"], [F.desc("users"), "application"]
    )

    candidate_ranks = explode_range(
        subscriber_cohorts, F.lit(1), F.col("count") + top_k, "rank"
    )
    candidates = join_lookup(
        candidate_ranks,
        rankings.select("chart", "rank", "application"),
        ["chart", "rank"],
    )
    sort_key = F.struct((F.col("chart") == _GLOBAL_COHORT).alias("filler"), "rank")
    unused_apps = (
        candidates.join(used_apps, ["msisdn", "application"], "left_anti")
        .groupBy("msisdn", "application")
        .agg(F.min(sort_key).alias("merit"))
    )
    ranked = unused_apps.withColumn(
        "place", F.row_number().over(Window.partitionBy("msisdn").orderBy("merit"))
    )
    return ranked.filter(F.col("place") <= top_k).select(
        "msisdn", "place", "application"
    )


def _assign_cohorts(usage: DataFrame) -> DataFrame:
    """Assign each subscriber to the global cohort and, if they have a top category, to its cohort, as `chart`."""
    category_hours = usage.groupBy("msisdn", "application_category").agg(
        F.sum("hours").alias("hours")
    )
    top_categories = category_hours.groupBy("msisdn").agg(
        argmax_by(F.col("hours"), "application_category").alias("category")
    )
    cohorts = F.array_compact(
        F.array(F.concat(F.lit("peers in "), "category"), F.lit(_GLOBAL_COHORT))
    )
    return top_categories.select("msisdn", F.explode(cohorts).alias("chart"))
