"""Apply the customer change feed to build the current dimension and its SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.grouping import first_per_group, union_all, drop_null_rows
from tallymart.operators.lineage import materialize
from tallymart.operators.ordering import RangePartitionedWindow
from tallymart.sources.schemas import CUSTOMER_UPDATES, CUSTOMERS
from tallymart.sources.warehouse import Warehouse

HISTORY = "dim_customer_history"
RECEIVED_UPDATES = "customer_updates_received"
TRACKED_COLUMNS = ("segment", "country_code", "city")


def merge_customers(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each customer's latest update to the dimension as a full-row upsert or delete."""
    latest_df = first_per_group(
        drop_null_rows(updates, "customer_id"),
        ["customer_id"],
        [F.desc("changed_at"), F.desc("update_id")],
    )
    unchanged_df = customers.join(latest_df, "customer_id", "left_anti")
    return unchanged_df.unionByName(
        latest_df.filter("NOT is_deleted").select(customers.columns)
    )


def customer_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the customer dimension, then write and return the result.

    All received updates are retained in the output directory, so the result does not depend on how the feed is
    batched, and a late-arriving update cannot undo a newer update or delete. Updates with a null customer ID go to
    `customer_updates_quarantine`.
    """
    warehouse = Warehouse(spark, source)
    warehouse.verify(CUSTOMERS, CUSTOMER_UPDATES)
    target = warehouse.output(output, "customer-upsert")
    received_df = target.append_new(
        RECEIVED_UPDATES,
        warehouse.read(CUSTOMER_UPDATES).distinct(),
        CUSTOMER_UPDATES.key,
    )
    target.write(CUSTOMER_UPDATES.quarantine, received_df.filter("customer_id IS NULL"))
    return target.write(
        CUSTOMERS.name, merge_customers(warehouse.read(CUSTOMERS), received_df)
    )


def build_scd2_history(
    customers: DataFrame,
    updates: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build SCD Type 2 history with one row per period in which a customer's `tracked_cols` are unchanged.

    The dimension row is the first version and has a null `valid_from`. A delete closes a version without
    opening a new one. The feed may be skewed toward one customer, so events are range-partitioned across tasks.
    """
    window = RangePartitionedWindow(["customer_id"], ["changed_at"])
    dedup_keys = ["customer_id", "changed_at"]
    feed_df = drop_null_rows(updates, "customer_id").select(
        *dedup_keys, "update_id", "is_deleted", *tracked_cols
    )
    initial_df = customers.select(
        "customer_id", F.lit(False).alias("is_deleted"), *tracked_cols
    )
    events_df = window.split(
        union_all(
            [initial_df, first_per_group(feed_df, dedup_keys, [F.desc("update_id")])]
        )
    )

    state = F.struct("is_deleted", *tracked_cols)
    lagged_df = window.with_previous(events_df, state, "previous")
    changes_df = materialize(
        lagged_df.filter(~state.eqNullSafe(F.col("previous"))).drop(
            "previous", "update_id"
        )
    )

    versioned_df = window.with_totals(changes_df, F.expr("int(NOT is_deleted)"))
    return (
        window.with_next(versioned_df, F.col("changed_at"), "valid_to")
        .filter("NOT is_deleted")
        .selectExpr(
            "customer_id",
            "int(running_total) AS version_no",
            *tracked_cols,
            "changed_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def customer_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's segment and location."""
    warehouse = Warehouse(spark, source)
    history_df = build_scd2_history(
        warehouse.read(CUSTOMERS), warehouse.read(CUSTOMER_UPDATES)
    )
    return warehouse.output(output, "customer-history").write(HISTORY, history_df)
