"""Scalability checks on query plans: scan pruning, skew handling, and no cross joins or Python workers."""

import re

import pytest
from pyspark.sql import functions as F

from tallymart.catalog import commands_by_topic
from tallymart.operators.grouping import top_per_group
from tallymart.operators.joins import lookup
from tallymart.plans import queries
from tests.support import settings

READ_ONLY_COMMANDS = commands_by_topic()["Reports and audits"]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_COMMANDS)
def test_no_cross_join_and_no_python_worker(spark, empty_folder, plan_of, name):
    plan = plan_of(READ_ONLY_COMMANDS[name](spark, empty_folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|ExistingRDD", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder, plan_of):
    plan = plan_of(queries.cohort_retention(spark, sample_folder))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<invoice_date:date,customer_id:string>"
    ]
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(invoice_date)]" in plan


def test_order_velocity_scans_sales_twice(spark, sample_folder, plan_of):
    assert plan_of(queries.order_velocity(spark, sample_folder)).count("FileScan") == 2


def test_inner_lookup_pushes_down_not_null_filter_on_join_key(
    spark, sample_folder, plan_of
):
    plan = plan_of(queries.category_moving_avg(spark, sample_folder))
    assert plan.count("PushedFilters: [IsNotNull(product_id)]") == 2


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "query",
    [queries.rfm_segments, queries.abc_classification, queries.invoice_number_gaps],
)
def test_global_ordering_shuffles_only_range_aggregates_to_single_partition(
    spark, awkward_folder, plan_of, query
):
    exchange_children = re.findall(
        r"Exchange SinglePartition.*\n(.*)", plan_of(query(spark, awkward_folder))
    )
    assert all(
        re.search(r"HashAggregate\(keys=\[_range#\d+\]", child)
        for child in exchange_children
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of, how):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup(skewed_df, lookup_df, "key", how)
            .groupBy("key")
            .agg(F.sum("value").alias("sum"))
            .agg(F.max("sum"))
        )
        totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_window_group_limit_applies_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(top_per_group(df, ["key"], ["id"], 5))
    )
