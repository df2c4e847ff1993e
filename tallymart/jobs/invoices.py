"""Transform billing messages into sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.grouping import first_per_group, summarize, union_all
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import cached, materialize, release
from tallymart.sources.schemas import (
    AMOUNT,
    HOME_CURRENCY,
    INVOICE_FEED,
    PRODUCTS,
    SALES,
)
from tallymart.sources.warehouse import Revision, Warehouse, to_partition_month

MESSAGE_KINDS = ("issue", "correct", "cancel")
# Log of messages applied to the sales table, including cancellations.
APPLIED_MESSAGES = f"{SALES.name}_messages"


def price_positions(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Return one sales row per line item, at list price, using the message's `sent_at` as `posted_at`.

    `reason` is null for successfully priced items and holds the rejection reason otherwise.
    """
    line_items_df = messages.selectExpr(
        "*", "posexplode(positions) AS (index, position)"
    ).selectExpr("*", "position.*")
    priced_df = lookup(line_items_df, products, "product_id", "left").withColumns(
        {
            "position_no": F.col("index") + 1,
            "date_key": periods.date_key("invoice_date"),
            "unit_price": F.col("list_price"),
            "line_total": money.discounted_total(
                "list_price", "quantity", "discount_pct"
            ).try_cast(AMOUNT),
            "cost_total": F.expr("unit_cost * quantity").try_cast(AMOUNT),
            "currency": F.lit(HOME_CURRENCY),
            "posted_at": F.col("sent_at"),
        }
    )
    reason = (
        F.when(F.isnull("quantity"), "no quantity")
        .when(F.isnull("list_price"), "no list price for the product")
        .when(
            F.expr(
                "line_total IS NULL OR (cost_total IS NULL AND unit_cost IS NOT NULL)"
            ),
            "amount too large",
        )
    )
    return SALES.with_defaults(priced_df).select(
        "message_id", "position_no", *SALES.columns, reason.alias("reason")
    )


def invoice_pricing_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Price newly issued invoices, write them as a sales table and return its rows.

    Line items that cannot be priced go to `invoice_feed_quarantine`.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "invoice-pricing")
    issued_df = warehouse.read(INVOICE_FEED).filter("kind = 'issue'").distinct()
    with cached(price_positions(issued_df, warehouse.read(PRODUCTS))) as line_items_df:
        loaded_df = target.write(
            SALES.name, line_items_df.filter("reason IS NULL").drop("reason")
        )
        target.write(INVOICE_FEED.quarantine, _get_quarantine_rows(line_items_df))
    return loaded_df.drop("posted_at")


def invoice_feed_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge new, corrected and cancelled invoices into the sales table, and return its daily totals.

    The merge starts from the table published in `output`, falling back to `source`; the two paths may be the same.
    An invoice's latest message replaces all its rows, and only the affected month partitions are rewritten.
    Applied messages are logged alongside the table, so the result depends only on the set of messages merged so far,
    not on their order or batching. Invalid messages and unpriced line items go to `invoice_feed_quarantine`.
    """
    warehouse = Warehouse(spark, source)
    txn = Revision(warehouse.output(output, "invoice-merge", in_place=True), warehouse)
    base_warehouse = txn.holder(SALES.name)
    sales_df = base_warehouse.read(SALES)
    feed_df = warehouse.read(INVOICE_FEED)
    reason = F.when(F.isnull("invoice_id"), "no invoice id").when(
        ~F.col("kind").isin(*MESSAGE_KINDS), "unknown kind"
    )
    latest_df = materialize(
        _get_latest_unapplied_messages(feed_df.filter(reason.isNull()), base_warehouse)
    )
    changed_ids_df = latest_df.select("invoice_id")

    with cached(
        price_positions(latest_df.filter("kind != 'cancel'"), warehouse.read(PRODUCTS))
    ) as line_items_df:
        inserts_df = line_items_df.filter("reason IS NULL").select(*SALES.columns)
        affected_df = lookup(
            sales_df, changed_ids_df, "invoice_id", "left_semi"
        ).unionByName(inserts_df)
        months = [
            month
            for (month,) in affected_df.select(to_partition_month("invoice_date"))
            .distinct()
            .collect()
        ]
        unchanged_df = lookup(
            base_warehouse.read(SALES, months),
            changed_ids_df,
            "invoice_id",
            "left_anti",
        )
        merged_df = txn.replace_months(
            SALES.name, unchanged_df.unionByName(inserts_df), months
        )

        flagged_messages_df = feed_df.select(
            "message_id", "invoice_id", reason.alias("reason")
        )
        rejected_df = _get_quarantine_rows(
            union_all([line_items_df, flagged_messages_df])
        )
        prior_rejects_df = base_warehouse.read_if_present(
            INVOICE_FEED.quarantine, rejected_df.schema
        )
        unresolved_df = lookup(
            prior_rejects_df.filter("position_no IS NOT NULL"),
            changed_ids_df,
            "invoice_id",
            "left_anti",
        )
        quarantine_df = union_all(
            [rejected_df, unresolved_df, prior_rejects_df.filter("position_no IS NULL")]
        )
        txn.replace(INVOICE_FEED.quarantine, quarantine_df.distinct())
    txn.append(
        APPLIED_MESSAGES, latest_df.select("invoice_id", "sent_at", "message_id")
    )
    txn.publish()
    release(latest_df)

    aggregations = {
        "line_count": F.count("*"),
        "revenue": money.total("line_total"),
        "cost": money.total("cost_total"),
    }
    daily_df = summarize(
        merged_df, ["invoice_date"], aggregations, distinct={"invoices": "invoice_id"}
    )
    return daily_df.select("invoice_date", "line_count", "invoices", "revenue", "cost")


def _get_latest_unapplied_messages(
    messages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the latest message per invoice, unless it or a newer one has already been applied."""
    applied_df = warehouse.read_if_present(
        APPLIED_MESSAGES, messages.select("invoice_id", "sent_at", "message_id").schema
    )
    matched_applied_df = lookup(
        applied_df, messages.select("invoice_id").distinct(), "invoice_id", "left_semi"
    )
    latest_first = [F.desc("sent_at"), F.desc("message_id"), F.asc_nulls_first("kind")]
    return first_per_group(
        union_all([messages, matched_applied_df]), ["invoice_id"], latest_first
    ).filter("kind IS NOT NULL")


def _get_quarantine_rows(rows: DataFrame) -> DataFrame:
    rejected_df = rows.filter("reason IS NOT NULL")
    return rejected_df.select(
        "message_id", "position_no", "invoice_id", "product_id", "quantity", "reason"
    )
