"""Streaming ingestion of billing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.sources.schemas import INVOICE_FEED
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runtime import MAX_BATCH_BYTES, read_stream, run_stream


def stream_invoice_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Ingest each billing message exactly once, and return hourly totals for all messages ingested so far.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Instead, each
    micro-batch is deduplicated by message ID against the landing table, which also makes replays idempotent.
    """
    source_warehouse = Warehouse(spark, source)
    target_warehouse = source_warehouse.output(output, "invoice-intake")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target_warehouse.append_new(
            INVOICE_FEED.name, batch_df.distinct(), INVOICE_FEED.key
        )

    messages_df = read_stream(source_warehouse, INVOICE_FEED, max_batch_bytes)
    run_stream(
        messages_df.writeStream.foreachBatch(write_batch),
        target_warehouse,
        INVOICE_FEED.name,
        every,
    )
    return hourly_intake(
        target_warehouse.read_if_present(INVOICE_FEED.name, INVOICE_FEED.schema)
    )


def hourly_intake(messages: DataFrame) -> DataFrame:
    """Aggregate message, line item and unit counts by `sent_at` hour and message kind."""
    units_expr = "aggregate(positions.quantity, 0L, (units, quantity) -> units + coalesce(quantity, 0))"
    return messages.groupBy(
        F.window("sent_at", "1 hour").start.alias("hour_start"), "kind"
    ).agg(
        F.count("*").alias("messages"),
        F.expr("coalesce(sum(array_size(positions)), 0)").alias("position_count"),
        F.expr(f"coalesce(sum({units_expr}), 0)").alias("units"),
        F.count_if(F.isnull("invoice_id")).alias("without_invoice_id"),
    )
