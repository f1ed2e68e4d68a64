"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.clock import extract_label_date, period_index
from meterline.functions.measures import is_non_empty
from meterline.operators.grids import explode_range
from meterline.operators.sequences import with_rank
from meterline.plans.warehouse import Warehouse
from meterline.scratch import materialize
from meterline.sources.raw import Sources

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
REACH_PRECISION = 14

# 2^15 hashes in a theta sketch take 256 KB and have a standard error of 0.6%.
AUDIENCE_PRECISION = 15
_AUDIENCES_PER_BLOCK = 32

# A quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, an item's count error is under 0.03% of the rows. The threshold is further than
# that from both 0.5%, which must be reported, and 0.4%, which must not.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.0045
HEAVY_HITTER_DIMENSIONS = ("tokenized_msisdn", "client_ip", "location", "application")
_HEAVY_HITTER_MERGE_TASKS = 512


def daily_reach_summaries(flows_df: DataFrame) -> DataFrame:
    """Return the exact `row_count` and a HyperLogLog `sketch` of subscribers per application and day."""
    valid_df = flows_df.filter(is_non_empty("msisdn") & F.isnotnull("application"))
    return valid_df.groupBy("application", extract_label_date().alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("msisdn", REACH_PRECISION).alias("sketch"),
    )


def reach_from_summaries(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per application for each day and across all days (period `all`)."""
    daily_df = summaries_df.withColumnRenamed("day", "period")
    overall_df = summaries_df.groupBy("application", F.lit("all").alias("period")).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    estimate = F.hll_sketch_estimate("sketch").alias("subscribers")
    return daily_df.unionByName(overall_df).select(
        "application", "period", "row_count", estimate
    )


def approx_application_reach(spark: SparkSession, raw_location: str) -> DataFrame:
    """Store daily summaries in a new table and estimate each application's daily and overall subscribers from it."""
    summaries_df = daily_reach_summaries(Sources(spark, raw_location).flows())
    table = Warehouse.scratch(spark).table(
        "application_reach", summaries_df.schema, "day"
    )
    table.replace_partitions(table.clustered(summaries_df))
    return reach_from_summaries(table.read())


def approx_volume_quantiles(spark: SparkSession, raw_location: str) -> DataFrame:
    """Estimate the median and tail quantiles of bytes received by distinct flows, per category and radio type."""
    flows_df = (
        Sources(spark, raw_location).flows().filter(F.isnotnull("vol_inc")).distinct()
    )
    estimates = F.percentile_approx(
        "vol_inc", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return flows_df.groupBy("application_category", "rat").agg(
        F.count("*").alias("flows"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_heavy_hitters(spark: SparkSession, raw_location: str) -> DataFrame:
    """Find the subscribers, addresses, cells and applications that account for about 0.5% or more of a region's rows."""
    flows_df = (
        Sources(spark, raw_location)
        .flows()
        .withColumnRenamed("msisdn", "tokenized_msisdn")
    )
    # Upper bound on the number of items that can reach the threshold, allowing for null and sketch error.
    top_k = int(2 / HEAVY_HITTER_SHARE)
    # Merge the per-partition sketches in two stages so that no single task receives all of them.
    merge_bucket = F.pmod(
        F.spark_partition_id(), F.lit(_HEAVY_HITTER_MERGE_TASKS)
    ).alias("merger")
    partial_sketches_df = (
        flows_df.select("*", merge_bucket)
        .groupBy("region", "merger")
        .agg(
            F.count("*").alias("region_rows"),
            *(
                F.expr(
                    f"approx_top_k_accumulate({name}, {HEAVY_HITTER_COUNTERS}) AS {name}"
                )
                for name in HEAVY_HITTER_DIMENSIONS
            ),
        )
    )
    merge_exprs = (
        f"approx_top_k_combine({name}, {HEAVY_HITTER_COUNTERS})"
        for name in HEAVY_HITTER_DIMENSIONS
    )
    estimates_df = partial_sketches_df.groupBy("region").agg(
        F.sum("region_rows").alias("region_rows"),
        *(
            F.expr(f"approx_top_k_estimate({merge_expr}, {top_k}) AS {name}")
            for name, merge_expr in zip(HEAVY_HITTER_DIMENSIONS, merge_exprs)
        ),
    )
    top_k_df = estimates_df.unpivot(
        ["region", "region_rows"], list(HEAVY_HITTER_DIMENSIONS), "dimension", "leaders"
    )
    items_df = top_k_df.select(
        "region",
        "dimension",
        F.inline("leaders").alias("item", "estimated_rows"),
        "region_rows",
    )
    return items_df.filter(
        F.isnotnull("item")
        & (F.col("estimated_rows") >= F.col("region_rows") * HEAVY_HITTER_SHARE)
    )


def approx_audience_overlap(spark: SparkSession, raw_location: str) -> DataFrame:
    """Estimate the subscriber union and intersection sizes for every pair of data packages.

    Each package is reduced to one theta sketch, which avoids a self-join on subscribers. Sketches are grouped into
    blocks and each block is replicated once per block pair, so package pairs are generated within a task.
    """
    records_df = (
        Sources(spark, raw_location)
        .records()
        .filter(is_non_empty("msisdn") & F.isnotnull("quota_name"))
    )
    audiences_df = records_df.groupBy("quota_name").agg(
        F.theta_sketch_agg("msisdn", AUDIENCE_PRECISION).alias("sketch")
    )
    ranked_df = with_rank(materialize(audiences_df), [], ["quota_name"])
    grouped_by_block = ranked_df.groupBy(
        *(period_index(column, _AUDIENCES_PER_BLOCK) for column in ("rank", "rank_end"))
    )
    blocks_df = materialize(
        grouped_by_block.agg(F.collect_list(F.struct("quota_name", "sketch"))).toDF(
            "own", "last", "block"
        )
    )

    left_df = explode_range(
        blocks_df, F.col("own"), F.col("last"), "second"
    ).selectExpr("own AS first", "second", "block")
    right_df = explode_range(blocks_df, F.lit(0), F.col("own"), "first").selectExpr(
        "first", "own AS second", "block AS later"
    )
    joined_df = left_df.join(right_df, ["first", "second"]).select(
        F.inline("block").alias("package_a", "a"), "later"
    )
    pairs_df = joined_df.select(
        "package_a", "a", F.inline("later").alias("package_b", "b")
    ).filter("package_a < package_b")
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", AUDIENCE_PRECISION))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs_df.select(
        "package_a",
        "package_b",
        union_size.alias("in_either"),
        intersection_size.alias("in_both"),
    )
