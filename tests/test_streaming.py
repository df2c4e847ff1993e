"""Streams end at the batch result, however the rows arrive and wherever a run is stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallymart.sources.schemas import INVOICE_FEED, SALES
from tallymart.sources.warehouse import Revision, Warehouse
from tallymart.statements import collect_sql_statements
from tallymart.streaming import billing, sales
from tallymart.streaming.runtime import PartitionMergeSink, UpsertSink, get_current_rows
from tests import awkward
from tests.support import (
    assert_matches_sql,
    line,
    make_message,
    collect_sorted_rows,
    stopping_at,
    read_stored_table,
    write_file,
)

# Each stream with the last write that it makes for a batch.
STREAM_WRITE_METHODS = {
    sales.stream_daily_revenue: "write_partitions",
    sales.stream_budget_attainment: "write",
    sales.stream_customer_activity: "publish",
    billing.stream_invoice_intake: "append",
}
NUM_PARTS = 4


@pytest.mark.parametrize(
    "after_writing", [False, True], ids=["before writing", "after writing"]
)
@pytest.mark.parametrize("stream", STREAM_WRITE_METHODS)
def test_a_stopped_stream_resumes_without_losing_or_doubling_rows(
    spark, warehouse, output, stream, after_writing
):
    tables = awkward.tables(seed=3)
    folder = warehouse(**tables | {"sales": None, "messages": None})

    def arrive(part):
        for table, records in {
            SALES: tables["sales"],
            INVOICE_FEED: tables["messages"],
        }.items():
            write_file(
                Path(folder, f"{table.name}.parquet", f"{part}.parquet"),
                table,
                records[part::NUM_PARTS],
            )

    arrive(0)
    stream(spark, folder, output)
    arrive(1)
    with stopping_at(STREAM_WRITE_METHODS[stream], after_writing), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        stream(spark, folder, output)
    arrive(2)
    arrive(3)
    stream(spark, folder, output, max_batch_bytes=1)

    assert_matches_sql(
        stream(spark, folder, output), collect_sql_statements()[stream.__name__], folder
    )


@pytest.mark.parametrize("stream", STREAM_WRITE_METHODS)
def test_a_stream_without_files_gives_an_empty_table(spark, warehouse, stream):
    folder = warehouse(sales=None, messages=None)
    for table in (SALES, INVOICE_FEED):
        Path(folder, f"{table.name}.parquet").mkdir()
    assert stream(spark, folder).isEmpty()


def test_with_an_interval_a_stream_picks_up_files_until_it_is_stopped(spark, warehouse):
    folder = warehouse(messages=None)
    feed = Path(folder, "invoice_feed.parquet")
    feed.mkdir()

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            billing.stream_invoice_intake, spark, folder, every="100 milliseconds"
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for number in (1, 2):
                write_file(
                    feed / "_arriving",
                    INVOICE_FEED,
                    [make_message(number, "cancel", "R-1", None)],
                )
                (feed / "_arriving").rename(feed / f"{number}.parquet")
                query.processAllAvailable()
        finally:
            query.stop()

    assert collect_sorted_rows(running.result(), "kind", "messages") == [("cancel", 2)]


def test_a_replay_restores_a_half_replaced_partition_and_leaves_the_others_alone(
    spark, output
):
    target = Warehouse(spark, output)
    sink = PartitionMergeSink(target, "numbers", "part", DataFrame.unionByName)
    untouched = Path(target.path("numbers"), "part=0")
    sink(spark.range(2).selectExpr("id", "id AS part"), 0)
    files = set(untouched.iterdir())
    batch = spark.sql("SELECT 3L AS id, 1L AS part")
    sink(batch, 1)
    target.write_partitions("numbers", batch, ["part"])

    sink(batch, 1)

    assert collect_sorted_rows(read_stored_table(spark, output, "numbers")) == [
        (0, 0),
        (1, 1),
        (3, 1),
    ]
    assert set(untouched.iterdir()) == files


def test_a_new_checkpoint_does_not_publish_what_an_earlier_one_staged(spark, output):
    sink = PartitionMergeSink(
        Warehouse(spark, output), "numbers", "part", DataFrame.unionByName
    )
    for number, batch_id in enumerate([0, 1, 0, 1]):
        sink(spark.sql(f"SELECT {number} AS id, 0 AS part"), batch_id)
    assert collect_sorted_rows(read_stored_table(spark, output, "numbers"), "id") == [
        (2,),
        (3,),
    ]


def test_a_running_stream_stores_the_status_and_writes_only_changed_customers(
    spark, warehouse, output
):
    folder = warehouse(sales=None)
    lines = Path(folder, "fact_sales.parquet")
    write_file(
        lines / "1.parquet",
        SALES,
        [line(customer_id=f"c{number}") for number in range(500)],
    )

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            sales.stream_customer_activity,
            spark,
            folder,
            output,
            every="100 milliseconds",
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_file(
                lines / "_arriving",
                SALES,
                [line("2025-06-20", 1, invoice_id="R-2")] * 3000 + [line()],
            )
            (lines / "_arriving").rename(lines / "2.parquet")
            query.processAllAvailable()
            current = sales.customer_activity(spark, output).filter(
                "customer_id IN ('c1', 'c2')"
            )
            assert collect_sorted_rows(
                current, "total_orders", "total_spent", "status", "status_as_of"
            ) == [
                (1, 10, "Churned (365+ days)", "2025-06-30"),
                (2, 3020, "Active (0-30 days)", "2025-06-30"),
            ]
        finally:
            query.stop()

    assert collect_sorted_rows(
        read_stored_table(spark, output, sales.CUSTOMER_ACTIVITY)
        .groupBy("batch_id")
        .count()
    ) == [(0, 500), (1, 1)]
    later = sales.customer_activity(spark, output, date(2025, 8, 1)).filter(
        "customer_id = 'c1'"
    )
    assert collect_sorted_rows(later, "status") == [("Warm (31-90 days)",)]


def test_outdated_rows_are_dropped_now_and_then(spark, output):
    sink = UpsertSink(
        Warehouse(spark, output),
        "numbers",
        "id",
        lambda _, changes: changes,
        max_folders=2,
    )
    sizes = []
    for batch_id, count in enumerate([3, 2, 1]):
        sink(spark.range(count).selectExpr("id", f"{count} AS value"), batch_id)
        sizes.append(read_stored_table(spark, output, "numbers").count())
    assert sizes == [3, 5, 3]
    assert collect_sorted_rows(
        get_current_rows(read_stored_table(spark, output, "numbers"), "id")
    ) == [(0, 1), (1, 2), (2, 3)]


def test_a_stream_takes_up_added_releases_and_starts_afresh_after_replaced_rows(
    spark, warehouse, output
):
    folder = warehouse(sales=None)
    rows = Warehouse(spark, warehouse(sales=[line(), line(None)])).read(SALES)
    for change, revenue in (("replace", 10), ("append", 20), ("replace", 10)):
        revision = Revision(Warehouse(spark, folder))
        getattr(revision, change)(SALES.name, rows)
        revision.publish()
        assert (
            collect_sorted_rows(
                sales.stream_daily_revenue(spark, folder, output), "revenue"
            )
            == [(revenue,)] * 2
        )
