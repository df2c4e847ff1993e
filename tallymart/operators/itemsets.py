"""Exact frequent itemset and association rule mining.

Every function takes rows of non-null `basket` and `item`; duplicate rows do not affect the results.

A small basket is collected into one bounded array, and its pairs are counted within a single task. A large
basket is never collected into one array, and a prefix filter avoids enumerating its pairs: a pair with support
`s` is still found if each item skips its `s - 1` largest baskets. Only the resulting candidate pairs are then
looked up in the skipped baskets. A basket containing every item therefore costs no more than scanning it, and
still counts fully towards support.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.grouping import (
    repartition_across_cores,
    top_per_group,
    union_all,
)
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize, release

# These three settings only tune performance; they never change the counts.
MAX_GATHERED_ITEMS = 512
MAX_SKIPPED_BASKETS = 16
SEED_ITEMS = 128

_VOTE_SCALE = 1_000_000


class _PairCounts(NamedTuple):
    """Pairs with `first <= second`, where a self-pair represents the single item."""

    frequent: DataFrame
    occurrences: DataFrame


def find_frequent_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs `first < second` found in at least `min_support` baskets, with their support as `baskets`."""
    return _find_frequent_pairs(
        items, materialize(_count_rows_per_item(items)), min_support
    ).filter("first < second")


def build_pair_rules(items: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent pairs in both directions, as `antecedent` and `consequent`.

    `baskets` is the pair's support; `antecedent_baskets` and `consequent_baskets` are the support of each item.
    """
    item_counts = materialize(_count_rows_per_item(items))
    pair_counts = materialize(_find_frequent_pairs(items, item_counts, min_support))
    release(item_counts)
    rules = pair_counts.filter("first < second").selectExpr(
        "stack(2, first, second, second, first) AS (antecedent, consequent)", "baskets"
    )
    for side in ("antecedent", "consequent"):
        item_support = pair_counts.filter("first = second").selectExpr(
            f"first AS {side}", f"baskets AS {side}_baskets"
        )
        rules = lookup(rules, item_support, side)
    return rules


def build_weighted_rules(
    items: DataFrame, min_support: int, min_confidence: float, prior: int = 0
) -> DataFrame:
    """Return the rules that meet both thresholds, as `antecedent`, `consequent`, `baskets` and `confidence`.

    Each basket gives its pairs a weight (`vote`) of `1 / (size - 1)`. Confidence is a pair's total weight divided by
    the antecedent's support plus `prior`, so an item's confidences sum to at most 1 and large baskets count for little.

    Pairs are not enumerated for baskets whose weight is below half of `min_confidence`. A rule needs the other half
    from the smaller baskets, which at most `2 / min_confidence` pairs per item reach; only those candidates are looked
    up in the large baskets. The result is exact.
    """
    if not 0 < min_confidence <= 1:
        raise ValueError(
            f"min_confidence must be above 0 and at most 1, not {min_confidence}"
        )
    basket_items = items.select("basket", "item").distinct()
    # Weights are fixed-point integers, so that summation order cannot move a rule across the threshold.
    basket_weights = basket_items.groupBy("basket").agg(
        F.expr(f"{_VOTE_SCALE} div greatest(count(*) - 1, 1) AS vote")
    )
    basket_items = materialize(lookup(basket_items, basket_weights, "basket"))
    is_large = F.col("vote") < _VOTE_SCALE * min_confidence / 2
    antecedents = basket_items.groupBy(F.col("item").alias("antecedent")).agg(
        ((F.count("*") + prior) * _VOTE_SCALE).alias("all_votes"),
        F.sum(F.when(is_large, F.col("vote")).otherwise(0)).alias("long_votes"),
    )

    pair_counts = (
        _generate_small_basket_pairs(basket_items.filter(~is_large), ["vote"])
        .filter("first < second")
        .groupBy("first", "second")
        .agg(F.sum("vote").alias("vote"), F.count("*").alias("baskets"))
        .selectExpr(
            "stack(2, first, second, second, first) AS (antecedent, consequent)",
            "vote",
            "baskets",
        )
    )
    is_candidate = (
        F.col("vote") + F.col("long_votes") >= F.col("all_votes") * min_confidence
    )
    candidates = materialize(
        lookup(pair_counts, antecedents, "antecedent").filter(is_candidate)
    )

    large_basket_items = basket_items.filter(is_large)
    # Pairs compress so well that Spark, estimating from file size, would otherwise broadcast millions of them.
    pairs = candidates.drop("vote", "baskets").hint("shuffle_hash")
    probes = lookup(
        large_basket_items.withColumnRenamed("item", "antecedent"), pairs, "antecedent"
    )
    matches = lookup(
        probes,
        large_basket_items.withColumnRenamed("item", "consequent"),
        ["basket", "consequent"],
        "left_semi",
    )
    rules = materialize(
        candidates.unionByName(matches.drop("basket").withColumn("baskets", F.lit(1)))
        .groupBy("antecedent", "consequent", "all_votes")
        .agg(F.sum("baskets").alias("baskets"), F.sum("vote").alias("vote"))
        .filter(
            (F.col("baskets") >= min_support)
            & (F.col("vote") >= F.col("all_votes") * min_confidence)
        )
        .selectExpr(
            "antecedent", "consequent", "baskets", "vote / all_votes AS confidence"
        )
    )
    release(basket_items, candidates)
    return rules


def find_top_pairs(
    items: DataFrame,
    count: int,
    min_support: int = 1,
    allowed_items: DataFrame | None = None,
) -> DataFrame:
    """Return the top `count` pairs by support, subject to `min_support`. Ties are broken by ascending item order.

    Pairs of the most popular items give a lower bound on the support of the last-ranked pair. That bound only raises
    the support threshold for the full count. If `allowed_items` is given, only those items are considered.
    """
    item_counts = _count_rows_per_item(items)
    item_counts = materialize(
        item_counts
        if allowed_items is None
        else item_counts.join(allowed_items, "item", "left_semi")
    )
    seed_items = F.broadcast(
        item_counts.orderBy(F.desc("rows"), "item").limit(SEED_ITEMS)
    )
    seed_pairs = _select_top_pairs(
        _count_pairs(
            _generate_small_basket_pairs(items.join(seed_items, "item", "left_semi"))
        ),
        count,
    ).collect()
    threshold = (
        max(seed_pairs[-1].baskets, min_support)
        if seed_pairs and len(seed_pairs) == count
        else min_support
    )
    return _select_top_pairs(_find_frequent_pairs(items, item_counts, threshold), count)


def find_frequent_itemsets(
    items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return the itemsets of size 2 to `max_size` found in at least `min_support` `baskets`, as sorted `items` arrays.

    Itemsets grow one item at a time. Each consists of a shared prefix and a last item, so finding the next size is
    another pair search, over the last items that follow the same prefix in the same basket.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, not {max_size}")
    prefix: list[str] = []
    items = _drop_infrequent_items(
        items, materialize(_count_rows_per_item(items)), min_support
    )
    large_baskets = _find_large_baskets(items)
    itemsets_by_size = []
    while True:
        pairs = _find_pairs(items, large_baskets, min_support, prefix)
        item_cols = [*prefix, "first", "second"]
        frequent = materialize(pairs.frequent.filter("first < second"))
        itemsets_by_size.append(
            frequent.select(F.array(*item_cols).alias("items"), "baskets")
        )
        if len(item_cols) == max_size:
            release(items)
            return union_all(itemsets_by_size)
        prefix = [*prefix, f"item_{len(prefix) + 1}"]
        occurrences = lookup(
            pairs.occurrences.filter("first < second"), frequent, item_cols, "left_semi"
        )
        previous_items = items
        items = materialize(
            occurrences.withColumnsRenamed({"first": prefix[-1], "second": "item"})
        )
        release(previous_items)
        if large_baskets is not None:
            large_baskets = _find_large_baskets(items, prefix)


def _count_rows_per_item(items: DataFrame) -> DataFrame:
    return items.groupBy("item").agg(F.count("*").alias("rows"))


def _drop_infrequent_items(
    items: DataFrame, item_counts: DataFrame, min_support: int
) -> DataFrame:
    """Drop items with fewer than `min_support` rows, since a pair's support cannot exceed either item's row count."""
    return lookup(
        items, item_counts.filter(F.col("rows") >= min_support), "item", "left_semi"
    )


def _find_frequent_pairs(
    items: DataFrame, item_counts: DataFrame, min_support: int
) -> DataFrame:
    items = _drop_infrequent_items(items, item_counts, min_support)
    return _find_pairs(items, _find_large_baskets(items), min_support).frequent


def _find_large_baskets(
    items: DataFrame, prefix: Sequence[str] = ()
) -> DataFrame | None:
    """Return the baskets with too many rows to collect into one array, or None if there are none."""
    sizes = items.groupBy(*prefix, "basket").agg(F.count("*").alias("size"))
    large_baskets = sizes.filter(F.col("size") > MAX_GATHERED_ITEMS)
    return None if large_baskets.isEmpty() else materialize(large_baskets)


def _find_pairs(
    items: DataFrame,
    large_baskets: DataFrame | None,
    min_support: int,
    prefix: Sequence[str] = (),
) -> _PairCounts:
    """Count the frequent pairs. `occurrences` lists each of them once per basket, and may include infrequent pairs."""
    is_frequent = F.col("baskets") >= min_support
    if large_baskets is None:
        occurrences = _generate_small_basket_pairs(items, prefix)
        return _PairCounts(
            _count_pairs(occurrences, prefix).filter(is_frequent), occurrences
        )

    basket = [*prefix, "basket"]
    large_basket_items = materialize(lookup(items, large_baskets, basket).distinct())
    max_skips = min(min_support - 1, MAX_SKIPPED_BASKETS)
    skipped = materialize(
        top_per_group(
            large_basket_items, [*prefix, "item"], [F.desc("size"), "basket"], max_skips
        )
    )
    occurrences = _generate_small_basket_pairs(
        lookup(items, large_baskets, basket, "left_anti"), prefix
    ).unionByName(
        _generate_pairs_by_block(
            lookup(large_basket_items, skipped, [*basket, "item"], "left_anti"), prefix
        )
    )
    pair_counts = materialize(
        _count_pairs(occurrences, prefix).filter(
            F.col("baskets") + max_skips >= min_support
        )
    )
    skipped_occurrences = _find_pairs_in_skipped_baskets(
        pair_counts, skipped, large_basket_items, min_support, prefix
    )
    totals = (
        pair_counts.unionByName(_count_pairs(skipped_occurrences, prefix))
        .groupBy(*prefix, "first", "second")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return _PairCounts(
        totals.filter(is_frequent), occurrences.unionByName(skipped_occurrences)
    )


def _generate_small_basket_pairs(
    items: DataFrame, prefix: Sequence[str] = ()
) -> DataFrame:
    basket = [*prefix, "basket"]
    return _pairs_between(
        items.groupBy(*basket).agg(F.collect_set("item").alias("own")),
        basket,
        "own",
        "own",
    )


def _generate_pairs_by_block(items: DataFrame, prefix: Sequence[str]) -> DataFrame:
    """Generate pairs from the remaining items of large baskets by self-joining bounded blocks across the cluster."""
    basket = [*prefix, "basket"]
    block_counts = items.groupBy(*basket).agg(
        F.ceil(F.count("*") / MAX_GATHERED_ITEMS).alias("blocks")
    )
    blocks = (
        lookup(items, block_counts, basket)
        .groupBy(*basket, "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block"))
        .agg(F.collect_list("item").alias("own"))
    )
    replicated_blocks = blocks.selectExpr(
        *basket, "own AS visiting", "explode(sequence(0, blocks - 1)) AS block"
    )
    block_pairs = repartition_across_cores(replicated_blocks, *basket, "block").join(
        blocks, [*basket, "block"]
    )
    return _pairs_between(block_pairs, basket, "own", "visiting")


def _find_pairs_in_skipped_baskets(
    pair_counts: DataFrame,
    skipped: DataFrame,
    large_basket_items: DataFrame,
    min_support: int,
    prefix: Sequence[str],
) -> DataFrame:
    """Look up the pairs that can still reach `min_support` in the few baskets that either item skipped."""
    skips = skipped.groupBy(*prefix, "item").agg(
        F.collect_list("basket").alias("skips")
    )
    for side in ("first", "second"):
        pair_counts = lookup(
            pair_counts,
            skips.withColumnsRenamed({"item": side, "skips": f"{side}_skips"}),
            [*prefix, side],
        )
    candidates = pair_counts.filter(
        f"baskets + least(size(first_skips), size(second_skips)) >= {min_support}"
    )
    probes = candidates.select(
        *prefix,
        F.explode(F.array_union("first_skips", "second_skips")).alias("basket"),
        "first",
        "second",
    )
    for side in ("first", "second"):
        probes = lookup(
            probes,
            large_basket_items.withColumnRenamed("item", side),
            [*prefix, "basket", side],
            "left_semi",
        )
    return probes


def _pairs_between(
    arrays: DataFrame, basket: Sequence[str], firsts: str, seconds: str
) -> DataFrame:
    exploded = arrays.withColumn("first", F.explode(firsts))
    return exploded.select(*basket, "first", F.explode(seconds).alias("second")).filter(
        "first <= second"
    )


def _count_pairs(occurrences: DataFrame, prefix: Sequence[str] = ()) -> DataFrame:
    return occurrences.groupBy(*prefix, "first", "second").agg(
        F.count("*").alias("baskets")
    )


def _select_top_pairs(pair_counts: DataFrame, count: int) -> DataFrame:
    return (
        pair_counts.filter("first < second")
        .orderBy(F.desc("baskets"), "first", "second")
        .limit(count)
    )
