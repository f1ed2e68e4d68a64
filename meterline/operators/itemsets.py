"""Size-limited frequent itemset mining with the level-wise Apriori algorithm (Agrawal and Srikant, 1994).

MLlib's FP-growth has no maximum itemset size, so a few baskets that contain nearly every item make it
enumerate exponentially many itemsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.skew import broadcast_if_small, filter_by_keys
from meterline.scratch import materialize
from meterline.sources.raw import union_all


def find_frequent_itemsets(
    basket_items: DataFrame, basket_keys: Sequence[str], min_baskets: int, max_size: int
) -> DataFrame:
    """Return each itemset found in at least `min_baskets` baskets, as sorted `items` and a `baskets` support count.

    `basket_items` has one row per basket and distinct `item`. Infrequent items are filtered out before any list is
    collected, so list length is bounded by the number of frequent items: at most the row count divided by
    `min_baskets`. Identical baskets are counted together, and an itemset is extended only with items that are
    frequent in combination with its parent.
    """
    counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = materialize(counts.filter(F.col("baskets") >= min_baskets))
    filtered = filter_by_keys(basket_items, frequent_items, "item")
    baskets = filtered.groupBy(*basket_keys).agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )
    basket_counts = (
        baskets.filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
    )

    itemsets_by_size = [
        frequent_items.select(F.array("item").alias("items"), "baskets")
    ]
    prefixes = _extend_itemsets(
        materialize(basket_counts).withColumn("items", F.array().cast("array<string>"))
    )
    for size in range(2, max_size + 1):
        candidates = prefixes.select(
            "items", F.explode("rest").alias("item"), "baskets"
        )
        counts = candidates.groupBy("items", "item").agg(
            F.sum("baskets").alias("baskets")
        )
        frequent = materialize(counts.filter(F.col("baskets") >= min_baskets))
        itemsets_by_size.append(
            frequent.select(
                F.array_append("items", F.col("item")).alias("items"), "baskets"
            )
        )
        if size < max_size:
            extensions = broadcast_if_small(
                frequent.groupBy("items").agg(F.collect_list("item").alias("allowed"))
            )
            pruned = prefixes.join(extensions, "items").withColumn(
                "rest", F.array_intersect("rest", "allowed")
            )
            prefixes = _extend_itemsets(pruned)
    return union_all(itemsets_by_size)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per item of `rest` but the last, appending it to `items` and keeping the later items in `rest`."""
    exploded = prefixes.select(
        "items", "rest", "baskets", F.posexplode("rest").alias("position", "item")
    )
    return exploded.filter(F.col("position") + 1 < F.size("rest")).select(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )
