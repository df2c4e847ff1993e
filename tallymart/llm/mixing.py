"""Upsample and downsample documents so that each source contributes its target number of words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.tasks import join_lookup, materialize_and_cleanup, unique_column_name
from tallymart.llm.words import word_count
from tallymart.operators.lineage import release
from tallymart.operators.ordering import RangePartitionedWindow

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute each document's copy count in the mix. Adds `size`, `source_size`, `target`, `rate` and `copies`.

    Allocates `budget` times the total word count to the sources by weight. `weights` either maps sources to
    weights (default 0) or is a sequence assigned round-robin to the sources in code point order, null last.
    Targets are capped at `max_repeats` times the source's word count; the excess is redistributed to the other
    sources by weight, up to their own caps.

    A document gets `floor(rate)` copies, plus one if a uniform value hashed from its id and a seed is below the
    fractional part of the rate. Each source uses the seed in `seeds` that brings it closest to its target, which
    matters for sources with few documents. The result is independent of partitioning and row order.

    Null text has size 0, and a null source is treated like any other. A source without words has rate 0.
    Duplicate rows are all counted and get the same copy count. Rows with a null id are sampled by their text.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or max_repeats < 1
        or not seeds
    ):
        raise ValueError(
            "give weights and a budget that are not negative, at least one repeat and a seed"
        )
    doc_hash = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"))
    sizes = materialize_and_cleanup(
        docs.select(
            "source", word_count("text").alias("size"), doc_hash.alias("identity")
        )
    )
    sources = _with_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    rates = materialize_and_cleanup(_with_targets(sources, budget, max_repeats))

    def compute_target_error(seed: int) -> Column:
        sampled_words = F.sum(
            F.col("size") * _sample_copy_count(F.col("identity"), F.lit(seed))
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("words"),
            F.lit(seed).alias("seed"),
        )

    seed_col = unique_column_name(docs, "seed")
    best_seed = F.array_min(F.array(*map(compute_target_error, seeds)))["seed"]
    source_plan = materialize_and_cleanup(
        join_lookup(sizes, rates, "source")
        .groupBy(*rates.columns)
        .agg(best_seed.alias(seed_col))
    )
    release(sizes, rates)
    planned_docs = join_lookup(
        docs.withColumns({"size": word_count("text"), "copies": doc_hash}),
        source_plan,
        "source",
    )
    return planned_docs.withColumn(
        "copies", _sample_copy_count(F.col("copies"), F.col(seed_col))
    ).drop(seed_col)


def emit_mix(planned_docs: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `copies` rows, with a zero-based `copy` index."""
    return planned_docs.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _sample_copy_count(doc_hash: Column, seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64(doc_hash, seed.cast("long")), 11) / 2**53
    return F.floor("rate") + (uniform < F.col("rate") - F.floor("rate")).cast("long")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    window = RangePartitionedWindow([], ["unnamed", "source"])
    numbered_df = window.with_totals(
        window.split(sources.withColumn("unnamed", F.isnull("source"))), F.lit(1)
    )
    weight_index = ((F.col("running_total") - 1) % len(weights)).cast("int")
    return numbered_df.select(
        *sources.columns,
        F.get(F.lit([float(w) for w in weights]), weight_index).alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate targets by weighted max-min fairness: equal words per unit weight, up to each source's capacity.

    Sources saturate in order of capacity per unit weight. Assuming any prefix of that order is saturated gives a
    lower bound on the words per unit weight. The bound is exact for the correct prefix, so take the maximum.
    """
    capacity = F.col("source_size") * max_repeats
    window = RangePartitionedWindow([], ["overflow", "source"])
    partitioned_df = window.split(
        sources.withColumn("overflow", F.try_divide(capacity, "weight"))
    )
    usable_capacity = F.when(F.col("weight") > 0, capacity).otherwise(0)
    capacity_totals = window.with_totals(partitioned_df, usable_capacity).withColumn(
        "full", F.col("running_total") - usable_capacity
    )
    weight_totals = window.with_totals(
        capacity_totals.drop("running_total", "group_total"), F.col("weight")
    ).filter("weight > 0")

    word_budget = budget * (partitioned_df.agg(F.sum("source_size")).first()[0] or 0)
    remaining_weight = F.col("group_total") - F.col("running_total") + F.col("weight")
    words_per_weight = (
        weight_totals.agg(
            F.max((word_budget - F.col("full")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = F.least(capacity.cast("double"), F.col("weight") * words_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return partitioned_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
