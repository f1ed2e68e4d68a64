"""Predict which subscribers are about to exhaust their quota or stop using data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.measures import EXHAUSTED, is_non_empty
from meterline.learning.backtest import Backtest
from meterline.operators.prepare import with_record_time, fill_default_monitoring_key
from meterline.sources.raw import Sources

HISTORY_CUTOFF = "2024-02-05--00"
HORIZON_HOURS = 48

# Activity weights decay exponentially with this half-life, so the length of the history has little effect.
_HALF_LIFE_HOURS = 48

_LOW_STATUS = "LOW"
_BALANCE_STATUSES = ("ACTIVE", _LOW_STATUS, EXHAUSTED)


def quota_exhaustion_prediction(
    spark: SparkSession, raw_location: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Return the exhaustion probability and outcome per subscriber and monitoring key seen before the cutoff."""
    records = fill_default_monitoring_key(
        Sources(spark, raw_location).records()
    ).filter(is_non_empty("msisdn"))
    backtest = Backtest(["msisdn", "reserved_2"], cutoff, HORIZON_HOURS)

    status = F.upper(F.trim("quota_status"))
    timestamped_status = F.when(
        status.isin(*_BALANCE_STATUSES),
        F.struct("second", "hour", status.alias("status")),
    )
    history_stats = (
        with_record_time(backtest.history(records))
        .groupBy(*backtest.keys, "as_of")
        .agg(
            F.max(timestamped_status)["status"].alias("last_status"),
            F.count("*").alias("reports"),
            F.count_if(status == _LOW_STATUS).alias("low_reports"),
            F.count_if(status == EXHAUSTED).alias("exhausted_reports"),
            F.sum(_recency_weight()).alias("recent_reports"),
            F.sum(_recency_weight() * F.greatest("quota_usage", F.lit(0))).alias(
                "recent_bytes"
            ),
            F.min("age").alias("idle_hours"),
        )
    )
    is_low, is_exhausted = (
        F.col("last_status").eqNullSafe(name).cast("int")
        for name in (_LOW_STATUS, EXHAUSTED)
    )
    log_activity = F.log1p("recent_reports")
    features = {
        "is_low": is_low,
        "is_out": is_exhausted,
        "pace": log_activity,
        "pace_while_low": log_activity * is_low,
        "pace_while_out": log_activity * is_exhausted,
        "was_ever_out": F.col("exhausted_reports") > 0,
        "low_share": F.col("low_reports") / F.col("reports"),
        "volume": F.log1p(F.col("recent_bytes") / 2**20),
        "idleness": F.log1p("idle_hours"),
    }
    predictions = backtest.predict(
        history_stats,
        features,
        occurrences=records.filter(F.col("quota_status") == EXHAUSTED),
    )
    return predictions.select(
        *backtest.keys, F.col("happened").alias("exhausted"), "probability"
    )


def subscriber_inactivity_prediction(
    spark: SparkSession, raw_location: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Return the inactivity probability and outcome for each subscriber with flows before the cutoff."""
    flows = Sources(spark, raw_location).flows().filter(is_non_empty("msisdn"))
    backtest = Backtest(["msisdn"], cutoff, HORIZON_HOURS)

    active_hours = backtest.history(flows).groupBy("msisdn", "as_of", "age").count()
    history_stats = active_hours.groupBy("msisdn", "as_of").agg(
        F.sum("count").alias("history_flows"),
        F.sum(_recency_weight()).alias("recent_hours"),
        F.min("age").alias("idle_hours"),
    )
    log_activity = F.log1p("recent_hours")
    log_idle_days = F.log1p(F.col("idle_hours") / 24)
    # Interaction term: idle time is a stronger signal for subscribers who used to be very active.
    features = {
        "pace": log_activity,
        "idleness": log_idle_days,
        "broken_habit": log_activity * log_idle_days,
    }
    return backtest.predict(history_stats, features, occurrences=flows).select(
        "msisdn",
        "history_flows",
        (~F.col("happened")).alias("inactive"),
        (1 - F.col("probability")).alias("probability"),
    )


def _recency_weight() -> Column:
    return F.pow(0.5, F.col("age") / _HALF_LIFE_HOURS)
