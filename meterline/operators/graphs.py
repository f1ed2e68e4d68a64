"""Graph algorithms on edge DataFrames with `source` and `target` columns. Iterations use reliable checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.measures import argmax_by, coalesce_zero, safe_divide, total
from meterline.operators.skew import with_group_aggregate
from meterline.scratch import cached, materialize, materialize_with_metric

_ITERATIONS_PER_CHECKPOINT = 2
_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node of its component (`root`). The roots themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths geometrically
    and never add edges, until every component is a star. High-degree nodes are salted to mitigate skew.
    """
    source = F.col("source")
    target = F.col("target")
    min_node = F.col("least")
    oriented = edges.filter(source != target).select(
        F.greatest(source, target), F.least(source, target)
    )
    links = materialize(oriented.toDF("source", "target").distinct())
    while not _is_star_forest(links):
        neighbours = with_group_aggregate(
            _symmetrize_edges(links), "source", "least", F.least(source, target), F.min
        )
        large_star = materialize(
            neighbours.filter(target > source)
            .select(target, min_node)
            .toDF("source", "target")
        )
        smaller_neighbours = with_group_aggregate(
            large_star, "source", "least", target, F.min
        )
        small_star = smaller_neighbours.select(
            F.when(target == min_node, source).otherwise(target), min_node
        )
        links = materialize(small_star.toDF("source", "target").distinct())
    return links.toDF("node", "root")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Run synchronous weighted label propagation on the undirected graph and return each `node` with its `label`.

    Each node starts with its own id as its label. Neighbours vote for their labels with the edge `weight`. A node
    also votes for its own label with its maximum edge weight, which keeps pairs from oscillating. Ties go to the
    smallest label.
    """
    links = (
        _symmetrize_edges(edges, "weight")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    self_loops = (
        links.groupBy("source")
        .agg(F.max("weight").alias("weight"))
        .withColumn("target", F.col("source"))
    )
    adjacency = materialize(links.unionByName(self_loops))
    labels = adjacency.filter("source = target").select(
        "source", F.col("source").alias("label")
    )
    for iteration in range(1, iterations + 1):
        votes = (
            adjacency.join(labels, "source")
            .groupBy("target", "label")
            .agg(F.sum("weight").alias("votes"))
        )
        labels = votes.groupBy(F.col("target").alias("source")).agg(
            argmax_by(F.col("votes"), "label").alias("label")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            labels = materialize(labels)
    return labels.toDF("node", "label")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score`. Dangling nodes distribute their score uniformly.

    The scores are proportional to the solution of `visits = 1 + damping * (incoming visits)`. Each step propagates
    the residual along the edges. The edges are partitioned by source once and cached, and each step's sums are
    co-partitioned with them, so a step shuffles only partial sums. Every few steps the remainder of the series is
    extrapolated, which eliminates most iterations.
    """
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = with_group_aggregate(edges, "source", "leaving", F.col("weight"), F.sum)
    transitions = weighted.select(
        "source",
        "target",
        coalesce_zero(safe_divide(damping * F.col("weight"), "leaving")).alias("share"),
    )
    nodes = _symmetrize_edges(edges).select("source").distinct()
    # A self-loop with a null share carries each node's state into the next step.
    adjacency = materialize(
        transitions.unionByName(
            nodes.withColumn("target", F.col("source")), allowMissingColumns=True
        )
    )
    links = cached(
        adjacency.repartition(num_partitions, "source").sortWithinPartitions("source")
    )

    state = adjacency.filter(F.isnull("share")).selectExpr(
        "source", "0D AS visits", "1D AS flow_0"
    )
    residual_cols = [f"flow_{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]
    try:
        while True:
            for current_col, next_col in pairwise(residual_cols):
                state_aggs = [
                    F.expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}")
                    for name in state.columns[1:]
                ]
                messages = (
                    state.hint("merge")
                    .join(links, "source")
                    .groupBy(F.col("target").alias("source"))
                )
                state = messages.agg(
                    *state_aggs,
                    F.expr(f"coalesce(sum(share * {current_col}), 0) AS {next_col}"),
                )
            state, total_visits, residual_norm = _extrapolate_visits(
                state, residual_cols
            )
            if residual_norm <= tolerance * (1 - damping) * total_visits:
                return state.select(
                    F.col("source").alias("node"),
                    (F.col("visits") / total_visits).alias("score"),
                )
    finally:
        links.unpersist()


def _extrapolate_visits(
    state: DataFrame, residual_cols: Sequence[str]
) -> tuple[DataFrame, float, float]:
    """Add the steps' residuals to the visits, weighted to minimize the new residual (reduced rank extrapolation).

    Falls back to the unweighted sum when that leaves a smaller residual, so convergence is never slower. Returns the
    new state, its total visits and the L1 norm of its residual.
    """
    dot_products = ", ".join(
        f"coalesce(sum({left} * {right}), 0)"
        for left in residual_cols
        for right in residual_cols
    )
    state, gram = materialize_with_metric(state, F.expr(f"array({dot_products})"))
    gram = np.reshape(gram, (len(residual_cols), -1))
    identity = np.eye(len(residual_cols))
    differences = identity[:-1] - identity[1:]
    optimal_weights = (
        1
        + np.linalg.lstsq(
            differences @ gram @ differences.T, differences @ gram[-1], rcond=1e-14
        )[0]
    )

    def weighted_sum(weights: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{weight!r}D * {name}"
                for weight, name in zip(weights.tolist(), residual_cols)
            )
        )

    candidates = [
        {
            "visits": F.col("visits") + weighted_sum(weights),
            residual_cols[0]: weighted_sum(identity[0] - weights @ differences),
        }
        for weights in (optimal_weights, np.ones(len(optimal_weights)))
    ]
    sums = state.agg(
        *(
            F.array(total(update["visits"]), total(F.abs(update[residual_cols[0]])))
            for update in candidates
        )
    ).first()
    best_update, (total_visits, residual_norm) = min(
        zip(candidates, sums), key=lambda pair: pair[1][1]
    )
    return (
        state.withColumns(best_update).select("source", *best_update),
        total_visits,
        residual_norm,
    )


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "source", "target"
        ),
        *extra_cols,
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.stack(F.lit(2), "source", F.lit(True), "target", F.lit(False)).alias(
            "node", "points"
        )
    )
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )
