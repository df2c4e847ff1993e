"""Tests that itemset counts match brute-force counts for both short and long baskets."""

import itertools
import random
from collections import Counter

import pytest

from tallymart.operators import itemsets
from tallymart.plans import queries
from tests.support import connect_duckdb


@pytest.fixture(scope="module")
def baskets():
    """Return many short baskets skewed toward popular items, plus a few long, overlapping ones."""
    rng = random.Random(5)
    items = [f"i{i:02}" for i in range(30)]
    popularity = [1 / (rank + 1) for rank in range(len(items))]
    short_baskets = [
        rng.choices(items, popularity, k=rng.randint(1, 6)) for _ in range(200)
    ]
    return [
        *short_baskets,
        *(rng.sample(items, size) for size in (9, 9, 12, 12, 14, 16, 18)),
        items * 2,
    ]


@pytest.fixture
def items(spark, baskets):
    rows = [(f"b{i}", item) for i, basket in enumerate(baskets) for item in basket]
    return spark.createDataFrame(rows, "basket string, item string").cache()


@pytest.fixture(params=[512, 25, 6], ids=["all short", "one long", "many long"])
def any_basket_limit(request, monkeypatch):
    monkeypatch.setattr(itemsets, "MAX_GATHERED_ITEMS", request.param)
    monkeypatch.setattr(itemsets, "SEED_ITEMS", 6)


def count_itemsets(baskets, size):
    return Counter(
        itemset
        for basket in baskets
        for itemset in itertools.combinations(sorted(set(basket)), size)
    )


def sort_pairs_by_count(counts):
    return sorted(
        ((*pair, count) for pair, count in counts.items()),
        key=lambda row: (-row[2], row[:2]),
    )


@pytest.mark.usefixtures("any_basket_limit")
@pytest.mark.parametrize("support", [1, 4, 20])
def test_pair_rules(items, baskets, support):
    item_counts = count_itemsets(baskets, 1)
    frequent = {
        pair: n for pair, n in count_itemsets(baskets, 2).items() if n >= support
    }
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for pair, n in frequent.items()
        for a, b in (pair, pair[::-1])
    ]
    assert sorted(itemsets.build_pair_rules(items, support).collect()) == sorted(
        expected
    )


@pytest.mark.usefixtures("any_basket_limit")
def test_frequent_itemsets(items, baskets):
    expected = [
        (list(key), n)
        for size in (2, 3, 4)
        for key, n in count_itemsets(baskets, size).items()
        if n >= 4
    ]
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
    assert sorted(itemsets.find_frequent_itemsets(items, 4, 4).collect()) == sorted(
        expected
    )


@pytest.mark.usefixtures("any_basket_limit")
@pytest.mark.parametrize("count", [1, 12, 60])
def test_top_pairs_are_exact(items, baskets, count):
    assert (
        itemsets.find_top_pairs(items, count, 3).collect()
        == sort_pairs_by_count(count_itemsets(baskets, 2))[:count]
    )


@pytest.mark.parametrize("seed_items", [1, 7, 128])
def test_top_pairs_are_independent_of_seed_item_count(
    items, baskets, monkeypatch, seed_items
):
    monkeypatch.setattr(itemsets, "SEED_ITEMS", seed_items)
    assert (
        itemsets.find_top_pairs(items, 15).collect()
        == sort_pairs_by_count(count_itemsets(baskets, 2))[:15]
    )


@pytest.mark.parametrize("min_confidence", [0.02, 0.2])
def test_weighted_rules(items, baskets, min_confidence):
    item_counts = count_itemsets(baskets, 1)
    pair_counts = count_itemsets(baskets, 2)
    weights = Counter()
    for basket in map(set, baskets):
        weights.update(
            {pair: 1 / (len(basket) - 1) for pair in itertools.permutations(basket, 2)}
        )
    confidences = {
        (a, b, pair_counts[min(a, b), max(a, b)]): w / (item_counts[a,] + 1)
        for (a, b), w in weights.items()
    }
    expected = {
        rule: conf
        for rule, conf in confidences.items()
        if rule[2] >= 3 and conf >= min_confidence
    }

    actual = {
        row[:3]: row.confidence
        for row in itemsets.build_weighted_rules(
            items, 3, min_confidence, prior=1
        ).collect()
    }

    assert expected
    assert actual == pytest.approx(expected, abs=1e-5)


def test_large_baskets_are_counted_without_enumerating_all_pairs(
    spark, baskets, monkeypatch
):
    """Enumerating all pairs in six 4,000-item baskets would produce 48 million rows."""
    all_items = [f"i{i:02}" for i in range(4000)]
    rows = [
        (i, item)
        for i, basket in enumerate([*baskets, *[all_items] * 6])
        for item in basket
    ]
    items = spark.createDataFrame(rows, "basket long, item string").cache()
    generated_row_counts = []
    original_pairs_between = itemsets._pairs_between

    def spy_pairs_between(*args):
        generated_row_counts.append(original_pairs_between(*args).count())
        return original_pairs_between(*args)

    monkeypatch.setattr(itemsets, "_pairs_between", spy_pairs_between)

    pair_counts = count_itemsets(baskets, 2)
    assert itemsets.find_top_pairs(items, 20, 5).collect() == [
        (a, b, n + 6) for a, b, n in sort_pairs_by_count(pair_counts)[:20]
    ]
    rules = itemsets.build_weighted_rules(items, 2, 0.02).collect()
    assert rules
    assert all(n == pair_counts[min(a, b), max(a, b)] + 6 for a, b, n, _ in rules)
    assert sum(generated_row_counts) < 100_000


def test_basket_with_every_item_is_counted_without_enumerating_all_pairs(spark):
    """Enumerating all pairs in this basket would produce 20 billion rows."""
    full_basket = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets = spark.range(4).selectExpr(
        "id AS basket", "explode(array(7L, 199999L)) AS item"
    )
    assert itemsets.find_frequent_itemsets(
        full_basket.union(two_item_baskets), 5, 3
    ).collect() == [([7, 199_999], 5)]


def test_approximate_top_pairs_on_sample_tables(spark, sample_folder):
    exact = connect_duckdb(sample_folder).execute("""
        SELECT one.product_id, other.product_id, count(DISTINCT invoice_id)
        FROM fact_sales AS one JOIN fact_sales AS other USING (invoice_id)
        WHERE one.product_id < other.product_id GROUP BY ALL
        """)
    true_counts = {(a, b): n for a, b, n in exact.fetchall()}
    top_100_threshold = sorted(true_counts.values())[-100]

    actual = {
        (a, b): n
        for a, b, n in queries.approx_top_product_pairs(spark, sample_folder).collect()
    }

    assert len(actual) == 100
    assert all(
        n == true_counts[pair] >= 0.8 * top_100_threshold for pair, n in actual.items()
    )
    assert {
        pair for pair, n in true_counts.items() if n > 1.25 * top_100_threshold
    } <= set(actual)
