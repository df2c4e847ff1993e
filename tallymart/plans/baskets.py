"""Market basket analysis of products bought on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators import graph, itemsets
from tallymart.operators.grouping import drop_null_rows
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize

# Minimum number of shared invoices for products to count as frequently bought together.
MIN_SUPPORT = 5


def basket_items(sales: DataFrame) -> DataFrame:
    """Select the invoice as `basket` and the product as `item`, dropping rows where either is null."""
    return drop_null_rows(sales, "invoice_id", "product_id").selectExpr(
        "invoice_id AS basket", "product_id AS item"
    )


def product_cross_sell(
    sales: DataFrame,
    products: DataFrame,
    min_support: int = MIN_SUPPORT,
    limit: int = 20,
) -> DataFrame:
    """Return the names of the top `limit` pairs of known products, ranked by shared invoice count."""
    pairs = itemsets.find_top_pairs(
        basket_items(sales),
        limit,
        min_support,
        products.selectExpr("product_id AS item"),
    )
    for key, alias in {"first": "product_a_name", "second": "product_b_name"}.items():
        pairs = products.selectExpr(
            f"product_id AS {key}", f"product_name AS {alias}"
        ).join(F.broadcast(pairs), key)
    top_pairs = pairs.orderBy(F.desc("baskets"), "first", "second").limit(limit)
    return top_pairs.selectExpr(
        "product_a_name", "product_b_name", "baskets AS bought_together_count"
    )


def approx_top_product_pairs(sales: DataFrame, limit: int = 100) -> DataFrame:
    """Return the `limit` most frequent product pairs, for datasets too large to count every pair.

    Products that cannot reach the top `limit` are pruned before pairing, so the counts are exact, not estimated.
    """
    pairs = itemsets.find_top_pairs(basket_items(sales), limit)
    return pairs.selectExpr(
        "first AS product_a", "second AS product_b", "baskets AS estimated_count"
    )


def cross_sell_rules(sales: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Build pairwise association rules with their support, confidence and lift."""
    items = basket_items(sales)
    return (
        itemsets.build_pair_rules(items, min_support)
        .withColumn("invoices", items.agg(F.count_distinct("basket")).scalar())
        .selectExpr(
            "antecedent AS antecedent_id",
            "consequent AS consequent_id",
            "baskets AS together",
            "baskets / invoices AS support",
            "baskets / antecedent_baskets AS confidence",
            "double(baskets) * invoices / (double(antecedent_baskets) * consequent_baskets) AS lift",
        )
    )


def frequent_product_sets(
    sales: DataFrame, min_support: int = MIN_SUPPORT, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: itemsets of 2 to `max_size` products on at least `min_support` invoices."""
    return itemsets.find_frequent_itemsets(
        basket_items(sales), min_support, max_size
    ).select(
        F.size("items").alias("set_size"),
        *[
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ],
        F.col("baskets").alias("invoices"),
    )


def product_affinity_groups(
    sales: DataFrame, min_support: int = MIN_SUPPORT, min_share_pct: int = 5
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products are linked only if their shared invoices are at least `min_share_pct` percent of each product's
    invoices. This prevents a product that appears on every invoice from connecting the whole graph.
    """
    rules = itemsets.build_pair_rules(basket_items(sales), min_support).filter(
        "antecedent < consequent"
    )
    meets_min_share = (
        F.col("baskets") * 100
        >= F.greatest("antecedent_baskets", "consequent_baskets") * min_share_pct
    )
    edges = materialize(
        rules.filter(meets_min_share).selectExpr(
            "antecedent AS first", "consequent AS second"
        )
    )
    components = graph.connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    degrees = (
        graph.symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("links"))
    )
    return lookup(
        components.join(degrees, "node"), component_sizes, "component"
    ).selectExpr("node AS product_id", "component AS group_id", "group_size", "links")


def product_centrality(sales: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Score products by PageRank on the co-purchase graph, weighted by shared invoice count."""
    pairs = materialize(itemsets.find_frequent_pairs(basket_items(sales), min_support))
    ranks = graph.page_rank(pairs.withColumnRenamed("baskets", "weight"))
    return ranks.selectExpr("node AS product_id", "strength AS link_weight", "score")
