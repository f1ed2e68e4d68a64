"""Mix sources to target weights, where a document may belong to several sources.

Token counts are aggregated by membership pattern, the set of sources a document belongs to. A min-cost flow allocates
each pattern's tokens to the source quotas with minimal repetition. Each pattern's documents are then ordered by a
seeded hash, and its sources take consecutive ranges of the cumulative token count, wrapping around when one pass is
not enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.measures import coalesce_zero, total
from meterline.llm.corpus import resample_rows, row_key, explode_copies
from meterline.llm.flow import allocate_tokens
from meterline.llm.workers import prepare_workers
from meterline.operators.graphs import connected_components
from meterline.operators.sequences import with_running_total
from meterline.operators.skew import join_lookup
from meterline.scratch import materialize, materialize_with_metric

MAX_NETWORK_ARCS = 1_000_000

_CHUNK_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    `sources` has one row per `source` with its `weight`, `source_size` and `target`. `routes` has the `tokens`
    allocated from each `pattern` to each `source`. `documents` has one row per input row: `doc_id`, `size`, `sources`,
    the number of `copies` sampled, and `drawn_for`, the source that each copy is attributed to.
    """

    sources: DataFrame
    routes: DataFrame
    documents: DataFrame
    key: Column

    def rows(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the `docs` it was built from, returning one row per sampled copy with all columns."""
        counts = self.documents.groupBy("key").agg(
            F.count("*").alias("rows"), F.sum("copies").alias("copies")
        )
        return resample_rows(docs, self.key, counts)


def plan_mix(
    docs: DataFrame,
    size: Column,
    sources: Column,
    weights: DataFrame,
    budget: float | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` tokens (by default the corpus total) across sources in proportion to their `weights`.

    `docs` has `doc_id` and `text`; `size` is a row's token count and `sources` is its array of sources. `weights` has
    `source` and `weight`. Each target is capped at `max_passes` times its source's size, and the excess is
    redistributed to the other sources by weight. Documents are sampled whole and at most `max_passes` times across all
    their sources. A source therefore receives its flow allocation to within one document per pattern. The allocation
    falls short of the target only when overlapping sources compete for too few tokens.

    Null is a valid source. Rows with a null or empty source array, or without a positive size, are never sampled. A
    source without a positive weight gets no tokens, and duplicate weight entries are summed. Duplicate rows, null ids
    and texts longer than their source's target are treated like any other document. Other columns are ignored, and
    empty input gives an empty mix. The result is deterministic for a given `seed`, regardless of partitioning.
    """
    sorted_sources = F.sort_array(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    key = row_key("text", F.to_json(sorted_sources))
    keyed_docs = docs.select(
        "doc_id",
        key.alias("key"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
        sorted_sources.alias("sources"),
    )
    # Number duplicate rows, so that each is sampled independently and they do not skew one chunk of the running total.
    numbered_docs = explode_copies(
        keyed_docs.groupBy(*keyed_docs.columns).agg(F.count("*").alias("copies"))
    )
    pattern_docs, total_tokens = materialize_with_metric(
        numbered_docs.withColumn("pattern", F.to_json("sources")), total("size")
    )
    patterns = pattern_docs.groupBy("pattern", "sources").agg(
        F.sum("size").alias("size")
    )
    arcs = patterns.select("*", F.explode("sources").alias("source")).withColumn(
        "name", _source_key(F.col("source"))
    )
    arcs = materialize(arcs)

    targets = _compute_token_targets(
        arcs, weights, total_tokens if budget is None else budget, max_passes
    )
    routes = materialize(_routes(arcs, targets, max_passes))
    return MixPlan(
        targets.drop("name"),
        routes,
        _sample_documents(pattern_docs, routes, max_passes, seed),
        key,
    )


def _source_key(source: Column) -> Column:
    """Encode a source as a non-null join key."""
    return F.to_json(F.array(source.cast("string")))


def _compute_token_targets(
    arcs: DataFrame, weights: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute targets by water-filling: raise tokens per unit weight until the budget is met or all sources are capped."""
    source_weights = weights.groupBy(_source_key(F.col("source")).alias("name")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = arcs.groupBy("name", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(source_weights, "name", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    weight = F.col("weight")
    cap = max_passes * F.col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        capped_tokens, uncapped_weight = sources.agg(
            total(F.when(is_capped, cap)), total(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, cap)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _routes(arcs: DataFrame, targets: DataFrame, max_passes: int) -> DataFrame:
    """Solve the min-cost flow separately for each connected component of sources that share documents."""
    overlaps = arcs.select(
        F.col("name").alias("source"), _source_key(F.col("sources")[0]).alias("target")
    )
    networks = targets.join(
        connected_components(overlaps).toDF("name", "root"), "name", "left"
    ).select(
        "name",
        F.coalesce("root", "name").alias("network"),
        F.round("target").cast("long").alias("quota"),
    )
    network_arcs = join_lookup(
        arcs.select("name", "source", "pattern", "size"), networks, ["name"]
    )
    if (
        not network_arcs.groupBy("network")
        .count()
        .where(F.col("count") > MAX_NETWORK_ARCS)
        .isEmpty()
    ):
        raise ValueError(
            f"The sources overlap in more than {MAX_NETWORK_ARCS} ways; group them more coarsely."
        )

    def solve_network(network: pd.DataFrame) -> pd.DataFrame:
        network = network.sort_values(["pattern", "name"])
        sizes = dict(zip(network["pattern"], network["size"].tolist()))
        quotas = dict(zip(network["name"], network["quota"].tolist()))
        flow = allocate_tokens(
            sizes,
            network.groupby("pattern")["name"].agg(list).to_dict(),
            quotas,
            max_passes,
        )
        tokens = [flow.get(arc, 0) for arc in zip(network["pattern"], network["name"])]
        return network[["pattern", "source"]].assign(tokens=tokens)

    prepare_workers(arcs.sparkSession)
    allocations = network_arcs.groupBy("network").applyInPandas(
        solve_network, "pattern string, source string, tokens long"
    )
    return allocations.where("tokens > 0")


def _sample_documents(
    docs: DataFrame, routes: DataFrame, max_passes: int, seed: int
) -> DataFrame:
    """Sample documents, assigning each copy to the source whose token range contains the copy's midpoint."""
    range_ends = routes.withColumn(
        "end", F.sum("tokens").over(Window.partitionBy("pattern").orderBy("source"))
    )
    source_ranges = range_ends.groupBy("pattern").agg(
        F.sort_array(F.collect_list(F.struct("end", "source"))).alias("stretches"),
        F.max("end").alias("routed"),
    )
    hashed_docs = docs.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "key", "copy"), "postponed": F.lit(False)}
    )
    docs_with_offsets = _with_cumulative_tokens(
        _defer_oversized_docs(
            _with_cumulative_tokens(
                join_lookup(hashed_docs, source_ranges, ["pattern"], "left")
            )
        )
    )

    first_midpoint = F.col("upto") - F.expr("(size + 1) div 2")
    midpoints = F.array(
        *(
            first_midpoint + pass_index * F.col("upto_end")
            for pass_index in range(max_passes)
        )
    )
    sampled_midpoints = F.filter(
        midpoints,
        lambda midpoint: (F.col("size") > 0) & (midpoint < coalesce_zero("routed")),
    )
    assigned_sources = F.transform(
        sampled_midpoints,
        lambda midpoint: F.filter(
            "stretches", lambda token_range: token_range["end"] > midpoint
        )[0]["source"],
    )
    assignments = docs_with_offsets.select(
        "doc_id", "key", "size", "sources", assigned_sources.alias("drawn_for")
    )
    return assignments.withColumn("copies", F.size("drawn_for"))


def _with_cumulative_tokens(docs: DataFrame) -> DataFrame:
    """Add `upto`, each document's end token offset within its pattern. Large patterns are summed in many chunks."""
    chunk = (
        F.shiftright("draw", 64 - _CHUNK_BITS)
        + F.col("postponed").cast("int") * 2**_CHUNK_BITS
    )
    return with_running_total(
        docs, ["pattern"], ["draw", "key", "copy"], chunk, F.col("size"), "upto"
    )


def _defer_oversized_docs(docs: DataFrame) -> DataFrame:
    """Flag documents too long for the gap at the last pass's cutoff to sort last, so that shorter ones can fill it."""
    docs = materialize(docs)
    cutoff = F.try_mod("routed", "upto_end")
    past_cutoff = F.col("upto") > cutoff
    gap = cutoff - F.col("upto") + F.col("size")
    gaps = docs.where(past_cutoff & (gap > 0)).select("pattern", gap.alias("gap"))
    is_deferred = F.coalesce(past_cutoff & (F.col("size") > F.col("gap")), F.lit(False))
    return (
        join_lookup(docs, gaps, ["pattern"], "left")
        .withColumn("postponed", is_deferred)
        .drop("upto", "upto_end", "gap")
    )
