"""Check that task and broadcast sizes stay bounded as the sales table grows. All data is synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest
from tallymart.models import anomalies, recommendations
from tallymart.operators import dealing
from tallymart.plans import queries
from tallymart.sources.schemas import CALENDAR, CUSTOMERS, PRODUCTS, REPS, SALES
from tallymart.sources.warehouse import read_tables
from tallymart.statements import collect_sql_statements
from tests.support import (
    assert_matches_sql,
    customer,
    line,
    product,
    settings,
    collect_sorted_rows,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def crowded_folder(warehouse):
    """Create a warehouse with skewed sales: invoice, customer and product IDs each have a hot key and many nulls."""

    def make_skewed_key(prefix, n, hot_interval, num_keys):
        return (
            f"{prefix}0"
            if n % hot_interval == 0
            else None if n % 7 == hot_interval else f"{prefix}{n % num_keys}"
        )

    return warehouse(
        sales=[
            line(
                f"2024-0{n % 9}-15" if n % 9 else None,
                n % 13 or None,
                invoice_id=make_skewed_key("R-", n, 5, 401),
                customer_id=make_skewed_key("c", n, 2, 53),
                product_id=make_skewed_key("p", n, 3, 47),
                quantity=n % 11,
            )
            for n in range(1200)
        ],
        customers=[
            customer(f"c{n}", country_code=["DE", "AT", None][n % 3]) for n in range(50)
        ],
        products=[
            product(
                f"p{n}",
                category=["A", "B", None][n % 3],
                subcategory=["a", None][n % 2],
            )
            for n in range(45)
        ],
    )


def test_recommendations_are_not_broadcast(spark, crowded_folder, plan_of, monkeypatch):
    plans = []
    original_top_per_group = recommendations.top_per_group

    def capture_plan_and_rank(scored_df, *args):
        plans.append(plan_of(scored_df))
        return original_top_per_group(scored_df, *args)

    monkeypatch.setattr(recommendations, "top_per_group", capture_plan_and_rank)
    monkeypatch.setattr(
        recommendations,
        "report_quality",
        lambda target, name, hits: plans.append(plan_of(hits)),
    )

    recommendations.product_recommendations(spark, crowded_folder)

    assert ["Broadcast" in plan for plan in plans] == [False] * 3


def test_recommendations_are_unchanged_when_skewed_customer_is_split_across_tasks(
    spark, crowded_folder, monkeypatch
):
    expected = collect_sorted_rows(
        recommendations.product_recommendations(spark, crowded_folder)
    )
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 12)
    assert (
        collect_sorted_rows(
            recommendations.product_recommendations(spark, crowded_folder)
        )
        == expected
    )


ORDER_COUNT_QUERIES = [
    "revenue_cube",
    "revenue_rollup",
    "order_velocity",
    "category_performance",
]


@pytest.mark.parametrize("name", ORDER_COUNT_QUERIES)
def test_order_count_shuffle_partitions_scale_with_row_count(
    spark, warehouse, plan_of, monkeypatch, name
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    warehouse_dir = warehouse(
        sales=[line(invoice_id=f"R-{n}", product_id=f"p{n}") for n in range(1000)]
    )

    plan = plan_of(getattr(queries, name)(spark, warehouse_dir))

    [(num_partitions, shuffle_origin)] = re.findall(
        r"Exchange hashpartitioning\(.*invoice_id.*, (\d+)\), (\w+)", plan
    )
    assert int(num_partitions) >= 100
    assert shuffle_origin == "REPARTITION_BY_NUM"


@pytest.mark.parametrize("name", [*ORDER_COUNT_QUERIES, "abc_classification"])
def test_counts_are_exact_with_skewed_and_null_keys(
    spark, crowded_folder, monkeypatch, name
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    assert set(
        dealing.SkewPartitioner.of(
            *read_tables(spark, crowded_folder, SALES), "invoice_id"
        ).crowded
    ) == {"R-0", None}
    assert_matches_sql(
        getattr(queries, name)(spark, crowded_folder),
        collect_sql_statements()[name],
        crowded_folder,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_invoice_scores_are_independent_of_partitioning_and_avoid_sort(
    spark, crowded_folder, plan_of, monkeypatch
):
    expected = collect_sorted_rows(
        anomalies.invoice_anomaly_scores(spark, crowded_folder)
    )
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)

    scores_df = anomalies.invoice_anomaly_scores(spark, crowded_folder)

    assert "Sort" not in plan_of(scores_df)
    assert collect_sorted_rows(scores_df) == expected


def test_salted_lookup_distributes_hot_keys_and_is_null_safe(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 300)
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = skewed_df.groupBy("key").count()

    joined_df = (
        dealing.SkewPartitioner.of(skewed_df, "key")
        .lookup(skewed_df, lookup_df, "id")
        .selectExpr("*", "spark_partition_id() AS task")
    )

    expected = [[(n, 0, 3000), (n, n, 1), (n, None, 3000)][n % 3] for n in range(9000)]
    assert collect_sorted_rows(joined_df, "id", "key", "count") == expected
    assert max(Counter(row.task for row in joined_df.collect()).values()) < 1200
