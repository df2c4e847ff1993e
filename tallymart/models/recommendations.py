"""Cross-sell recommendations for each customer.

A product's score for a customer is the confidence of the association rules with that product as consequent, summed
over the customer's purchases, plus the share of all customers who buy it. Only rule consequents and the most popular
unpurchased products can rank at the top, so customers are never cross joined with the whole catalogue.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.models.quality import report_quality
from tallymart.operators import itemsets
from tallymart.operators.dealing import PARTITION_COLUMN, SkewPartitioner
from tallymart.operators.grouping import (
    merge_summaries,
    repartition_across_cores,
    top_per_group,
    union_all,
)
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize, release
from tallymart.operators.ordering import RangePartitionedWindow
from tallymart.plans.baskets import basket_items
from tallymart.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tallymart.sources.warehouse import Warehouse

RECOMMENDATIONS = "recommendations"
CUTOFF = date(2025, 3, 31)

# Default minimum support (invoices containing both products) and confidence; weaker rules are mostly noise.
RULE_SUPPORT = 2
RULE_CONFIDENCE = 0.02
# Smoothing: invoices added to the confidence denominator, so that two out of two does not give a confidence of 1.
CONFIDENCE_PRIOR = 5

# Scores are summed as fixed-point integers (millionths), so that summation order cannot change a ranking.
_SCORE_SCALE = 1_000_000
_PLACES_PER_BLOCK = 1024


class Offers(NamedTuple):
    """Model and popularity-baseline recommendations, each with `customer_id`, `rank`, `product_id` and `score`."""

    learned: DataFrame
    most_popular: DataFrame


def recommend(
    history: DataFrame,
    count: int = 10,
    min_support: int = RULE_SUPPORT,
    min_confidence: float = RULE_CONFIDENCE,
) -> Offers:
    """For each customer in `history`, recommend `count` products from it that the customer has not purchased.

    Rules come from `itemsets.build_weighted_rules`, so each purchase yields at most `1 / min_confidence` candidates.
    """
    purchases = materialize(
        history.groupBy("customer_id", "product_id").agg(
            F.count("*").alias("purchases")
        )
    )
    customers = materialize(
        purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )
    popularity = materialize(_rank_by_popularity(purchases, customers.count()))
    partitioner = SkewPartitioner.of(purchases, "customer_id")

    def select_top_unpurchased(candidates: DataFrame) -> DataFrame:
        unpurchased = (
            partitioner.split(union_all([candidates, purchases]), "product_id")
            .groupBy("customer_id", PARTITION_COLUMN, "product_id")
            .agg(
                F.sum("points").alias("points"),
                F.max("popularity").alias("popularity"),
                F.max("place").alias("place"),
                F.count("purchases").alias("bought"),
            )
            .filter("bought = 0")
        )
        scored = unpurchased.withColumn(
            "score", F.expr(f"(points + popularity) / {_SCORE_SCALE}")
        )
        # IDs often share a prefix, so sorting by their hash first avoids most string comparisons.
        hashed = scored.withColumn("customer_hash", F.hash("customer_id"))
        top_products = top_per_group(
            hashed, ["customer_hash", "customer_id"], [F.desc("score"), "place"], count
        )
        return top_products.select("customer_id", "rank", "product_id", "score")

    popularity_cols = ["place", "popularity"]
    baseline_exprs = ["customer_id", "product_id", *popularity_cols, "0L AS points"]
    baseline_candidates = lookup(
        _candidate_popularity_ranks(customers, count),
        _with_shuffle_hint(popularity),
        "place",
    )
    most_popular = materialize(
        select_top_unpurchased(baseline_candidates.selectExpr(*baseline_exprs))
    )
    rules = itemsets.build_weighted_rules(
        basket_items(history), min_support, min_confidence, CONFIDENCE_PRIOR
    )
    enriched_rules = lookup(
        rules,
        _with_shuffle_hint(popularity.withColumnRenamed("product_id", "consequent")),
        "consequent",
    )
    rule_candidates = lookup(
        purchases,
        _with_shuffle_hint(
            enriched_rules.withColumnRenamed("antecedent", "product_id")
        ),
        "product_id",
    ).selectExpr(
        "customer_id",
        "consequent AS product_id",
        *popularity_cols,
        f"purchases * floor(confidence * {_SCORE_SCALE}) AS points",
    )
    popular_candidates = lookup(
        most_popular, _with_shuffle_hint(popularity), "product_id"
    ).selectExpr(*baseline_exprs)
    return Offers(
        select_top_unpurchased(rule_candidates.unionByName(popular_candidates)),
        most_popular,
    )


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, so that neither side is broadcast.

    Spark estimates each side's size from its files. Recommendation lists compress very well or have not been exploded
    yet, so Spark would mistake a side with many rows per customer for a small table and collect it on the driver.
    """
    return df.hint("shuffle_hash")


def _rank_by_popularity(purchases: DataFrame, customer_count: int) -> DataFrame:
    """Return each product's rank by buyer count (`place`) and the share of customers who bought it (`popularity`)."""
    buyer_counts = (
        purchases.groupBy("product_id").count().withColumn("falling", -F.col("count"))
    )
    rank_window = RangePartitionedWindow([], ["falling", "product_id"])
    return rank_window.with_totals(
        rank_window.split(buyer_counts), F.lit(1)
    ).selectExpr(
        "product_id",
        "running_total AS place",
        f"count * {_SCORE_SCALE} div {max(customer_count, 1)} AS popularity",
    )


def _candidate_popularity_ranks(customers: DataFrame, count: int) -> DataFrame:
    """Generate enough top popularity ranks per customer to cover `count` products that they have not purchased.

    The ranks are repartitioned in blocks, so a customer who has bought most of the catalogue spans many tasks.
    """
    rank_limits = customers.withColumn("last", F.col("owned") + count)
    blocks = rank_limits.withColumn(
        "first", F.expr(f"explode(sequence(1, last, {_PLACES_PER_BLOCK}))")
    )
    ranks = F.expr(
        f"explode(sequence(first, least(first + {_PLACES_PER_BLOCK - 1}, last)))"
    )
    return repartition_across_cores(blocks, "customer_id", "first").withColumn(
        "place", ranks
    )


def product_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    count: int = 10,
    min_support: int = RULE_SUPPORT,
    min_confidence: float = RULE_CONFIDENCE,
) -> DataFrame:
    """Write and return cross-sell recommendations for every customer, trained on sales up to `cutoff`.

    Also writes the number of customers who bought a recommended product after the cutoff, along with the same
    metric for the popularity baseline.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "recommendations")
    valid_sales = lookup(
        warehouse.read(SALES), warehouse.read(CUSTOMERS), "customer_id", "left_semi"
    )
    valid_sales = lookup(
        valid_sales, warehouse.read(PRODUCTS), "product_id", "left_semi"
    )
    valid_sales = materialize(
        valid_sales.select("invoice_id", "invoice_date", "customer_id", "product_id")
    )
    offers = recommend(
        valid_sales.filter(F.col("invoice_date") <= cutoff),
        count,
        min_support,
        min_confidence,
    )
    saved_offers = target.write(RECOMMENDATIONS, offers.learned)

    holdout = (
        valid_sales.filter(F.col("invoice_date") > cutoff)
        .select("customer_id", "product_id")
        .distinct()
    )
    hit_counts = [
        offers_df.hint("merge")
        .join(holdout, holdout.columns)
        .agg(F.count_distinct("customer_id").alias(name))
        for name, offers_df in {
            "hits": saved_offers,
            "most_popular_hits": offers.most_popular,
        }.items()
    ]
    report_quality(target, RECOMMENDATIONS, merge_summaries(hit_counts, []))
    release(valid_sales, offers.most_popular)
    return saved_offers
