"""Impute the application category of unclassified flows from their volumes and network attributes.

The model is naive Bayes over binned features. Training counts flows per combination of bins and category, so it takes
a single pass regardless of the number of flows. The counts stay in a DataFrame to scale to any number of categories
and tag lists, and each distinct feature combination is scored once, using a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.measures import argmax_by
from meterline.operators.skew import join_lookup
from meterline.scratch import materialize
from meterline.sources.raw import Sources

TRAINING_CUTOFF = "2024-02-06--00"

# Most feature values never occur with a given category, so add-one smoothing would overwhelm rare categories.
_SMOOTHING = 0.01

_BINS_PER_DOUBLING = 3
_WELL_KNOWN_PORT_LIMIT = 1024

# Constant feature present in every flow.
_BIAS_FEATURE = ""


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model. `weights` holds the log-probability contribution of each observed (`feature`, `category`) pair."""

    weights: DataFrame

    @classmethod
    def train(cls, flows: DataFrame) -> CategoryModel:
        """Train the model on flows labelled with a category."""
        count = F.col("count")
        combinations = materialize(
            flows.groupBy(
                F.col("application_category").alias("category"), _encode_features()
            ).count()
        )
        features = combinations.select(
            "category",
            "count",
            F.posexplode(_decode_features()).alias("input", "feature"),
        )
        feature_counts = materialize(
            features.groupBy("category", "input", "feature").agg(
                F.sum(count).alias("count")
            )
        )
        # Collects only one distinct count per input to the driver.
        cardinalities = [
            size
            for _, size in feature_counts.groupBy("input")
            .agg(F.count_distinct("feature"))
            .collect()
        ]

        # A category's bias assumes all of a flow's feature values are unseen; each observed value then adds its weight.
        bias = sum(
            (F.log(_SMOOTHING / (count + _SMOOTHING * size)) for size in cardinalities),
            F.log(count),
        )
        category_counts = combinations.groupBy("category").agg(
            F.sum(count).alias("count")
        )
        bias_weights = category_counts.select(
            F.lit(_BIAS_FEATURE).alias("feature"), "category", bias.alias("weight")
        )
        return cls(
            bias_weights.union(
                feature_counts.select(
                    "feature", "category", F.log1p(count / _SMOOTHING)
                )
            )
        )

    def classify(self, flows: DataFrame) -> DataFrame:
        """Add `predicted_category`. Null is a regular feature value, so every flow gets a prediction unless the model is empty."""
        encoded = flows.select("*", _encode_features())
        features = (
            encoded.select("inputs")
            .distinct()
            .select("*", F.explode(F.array_append(_decode_features(), _BIAS_FEATURE)))
        )
        terms = join_lookup(
            features.toDF("inputs", "feature"), self.weights, ["feature"]
        )
        scores = terms.groupBy("inputs", "category").agg(
            F.round(F.sum("weight"), 9).alias("score")
        )
        predictions = scores.groupBy("inputs").agg(
            argmax_by(F.col("score"), "category").alias("predicted_category")
        )
        return join_lookup(encoded, predictions, ["inputs"], "left").select(
            *flows.columns, "predicted_category"
        )


def flow_category_classifier(
    spark: SparkSession, raw_location: str, trained_before: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on categorized flows in partitions before `trained_before` and predict the category of all other flows."""
    flows = Sources(spark, raw_location).flows()
    is_training_row = F.isnotnull("application_category") & (
        F.col("event_date_hour") < trained_before
    )
    model = CategoryModel.train(flows.filter(is_training_row).distinct())
    return model.classify(flows.filter(~is_training_row).distinct()).select(
        "region",
        "msisdn",
        "timestamp_text",
        "client_port",
        "event_date_hour",
        "application_category",
        "predicted_category",
    )


def _encode_features() -> Column:
    """Encode a flow's binned features as a single JSON string column, `inputs`.

    Bytes sent are encoded as a ratio to bytes received, because the ratio is nearly independent of flow size.
    """
    log_received = F.log2("vol_inc")
    log_sent = F.log2("vol_out")
    binned_features = {
        "size": F.floor(log_received * _BINS_PER_DOUBLING / 2),
        "direction": F.floor((log_sent - log_received) * _BINS_PER_DOUBLING),
        "sent_only": F.when(log_received.isNull(), F.floor(log_sent)),
        "port": F.when(F.col("client_port") >= _WELL_KNOWN_PORT_LIMIT, -1).otherwise(
            F.col("client_port")
        ),
        "radio": F.upper("rat"),
        "tags": F.col("monitoring_key_tag"),
    }
    feature_strings = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in binned_features.items()
    )
    return F.to_json(F.array(*feature_strings)).alias("inputs")


def _decode_features() -> Column:
    return F.from_json("inputs", "array<string>")
