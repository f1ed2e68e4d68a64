"""Market basket analysis of applications that subscribers use together, to find bundle candidates."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import extract_label_date
from meterline.functions.measures import is_non_empty
from meterline.operators.itemsets import find_frequent_itemsets
from meterline.scratch import materialize
from meterline.sources.raw import Sources

MIN_BASKETS = 2


def frequent_application_sets(
    spark: SparkSession,
    raw_location: str,
    min_support: Fraction = Fraction(1, 100),
    max_size: int = 4,
) -> DataFrame:
    """Find application itemsets that meet `min_support`. A basket is the applications one subscriber used in a day."""
    flows_df = (
        Sources(spark, raw_location)
        .flows()
        .filter(is_non_empty("msisdn") & is_non_empty("application"))
    )
    basket_keys = ["msisdn", "day"]
    usage_df = flows_df.select(
        "msisdn", extract_label_date().alias("day"), F.col("application").alias("item")
    )
    basket_items_df = materialize(usage_df.distinct())
    basket_count = basket_items_df.select(*basket_keys).distinct().count()
    return find_frequent_itemsets(
        basket_items_df,
        basket_keys,
        max(MIN_BASKETS, math.ceil(min_support * basket_count)),
        max_size,
    ).select(
        F.col("items").alias("applications"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )
