"""Tests that merges of feeds and late-arriving data are idempotent and independent of batching and arrival order."""

import os
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tallymart.jobs import build, customer_changes, invoices, summaries
from tallymart.sources import schemas
from tallymart.sources.warehouse import Warehouse
from tallymart.statements import collect_sql_statements
from tests import awkward
from tests.support import (
    Stop,
    assert_matches_sql,
    customer,
    files_by_month,
    line,
    make_message,
    product,
    rows,
    collect_sorted_rows,
    stopping_at,
    read_stored_table,
    update,
    write_file,
)


def test_overlapping_update_batches_produce_same_dimension(spark, warehouse, output):
    tables = awkward.tables(seed=2)
    customers = tables["customers"]
    updates = tables["updates"]
    for batch in (updates[60:], updates[:70], updates[:70], []):
        merged = customer_changes.customer_upsert(
            spark, warehouse(customers=customers, updates=batch), output
        )

    assert_matches_sql(
        merged, collect_sql_statements()["customer_upsert"], warehouse(**tables)
    )
    quarantined = read_stored_table(spark, output, schemas.CUSTOMER_UPDATES.quarantine)
    null_key_updates = {
        (row["update_id"],) for row in updates if row["customer_id"] is None
    }
    assert collect_sorted_rows(quarantined, "update_id") == sorted(null_key_updates)


def test_late_update_does_not_restore_deleted_customer(spark, warehouse, output):
    for change in (
        update(2, "2024-02-01", "c1", is_deleted=True),
        update(1, "2024-01-01", "c1"),
    ):
        folder = warehouse(customers=[customer("c1")], updates=[change])
        assert customer_changes.customer_upsert(spark, folder, output).isEmpty()


def test_history_adds_version_only_when_tracked_state_changes(spark, warehouse, output):
    folder = warehouse(
        customers=[customer("c1")],
        updates=[
            update(1, "2024-01-01", "c1", customer_name="Renamed"),
            update(2, "2024-02-01", "c1", city="Overruled"),
            update(3, "2024-02-01", "c1", city=None),
            update(4, "2024-03-01", "c1", city=None, is_deleted=True),
            update(5, "2024-04-01", "c1", is_deleted=True),
            update(6, "2024-05-01", "c1", city=None),
        ],
    )
    for _ in range(2):
        history = customer_changes.customer_history(spark, folder, output)
        assert collect_sorted_rows(
            history, "version_no", "city", "valid_from", "valid_to"
        ) == [
            (1, "Au", None, "2024-02-01 00:00:00"),
            (2, None, "2024-02-01 00:00:00", "2024-03-01 00:00:00"),
            (3, None, "2024-05-01 00:00:00", None),
        ]


def test_line_items_that_cannot_be_priced_are_quarantined(spark, warehouse, output):
    line_items = [("p1", None, 0), ("p9", 1, 0), ("dear", 1000, 0), ("p1", -3, 12.55)]
    folder = warehouse(
        messages=[make_message(1, "issue", "R-1", line_items)] * 2,
        products=[product("p1"), product("dear", list_price=10**15)],
    )

    priced = invoices.invoice_pricing_load(spark, folder, output)

    assert rows(priced, "position_no", "line_total", "cost_total") == [(4, -26.24, -18)]
    assert collect_sorted_rows(
        read_stored_table(spark, output, schemas.INVOICE_FEED.quarantine),
        "position_no",
        "reason",
    ) == [
        (1, "no quantity"),
        (2, "no list price for the product"),
        (3, "amount too large"),
    ]
    Warehouse(spark, output).verify(schemas.SALES)


def test_feed_merge_is_idempotent(spark, warehouse, output):
    feed = {
        "products": [product("p1")],
        "messages": [
            make_message(2, "correct", "R-1", [("p1", 2, None), ("p9", 1, 0)]),
            make_message(1, "cancel", "R-1", None),
            make_message(3, "cancel", "R-2", None),
            make_message(4, "issue", None, [("p1", 1, 0)]),
            make_message(5, "remind", "R-3", None),
        ],
    }
    original = warehouse(sales=[line(invoice_id=f"R-{n}") for n in (1, 2, 3)], **feed)
    merged_once = warehouse(**feed)
    invoices.invoice_feed_merge(spark, original, merged_once)

    invoices.invoice_feed_merge(spark, merged_once, output)

    merged = read_stored_table(spark, output, "fact_sales")
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        read_stored_table(spark, merged_once, "fact_sales")
    )
    assert collect_sorted_rows(merged, "invoice_id", "line_total") == [
        ("R-1", 20),
        ("R-3", 10),
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, output, schemas.INVOICE_FEED.quarantine),
        "message_id",
        "reason",
    ) == [
        (2, "no list price for the product"),
        (4, "no invoice id"),
        (5, "unknown kind"),
    ]


def test_late_correction_does_not_restore_cancelled_invoice(spark, warehouse, output):
    late = warehouse(
        sales=None,
        messages=[make_message(1, "correct", "R-1", [("p1", 2, 0)])],
        products=[product("p1")],
    )
    cancelled = warehouse(
        sales=[line()], messages=[make_message(2, "cancel", "R-1", None)]
    )

    assert invoices.invoice_feed_merge(spark, cancelled, late).isEmpty()
    assert invoices.invoice_feed_merge(spark, late, output).isEmpty()


def test_batched_merge_matches_single_merge_after_interruption(
    spark, warehouse, output, tmp_path
):
    tables = awkward.tables(seed=4)
    feed = tables["messages"]
    invoices.invoice_feed_merge(spark, warehouse(**tables), str(tmp_path))

    invoices.invoice_feed_merge(
        spark, warehouse(**tables | {"messages": feed[50:]}), output
    )
    with stopping_at("publish"), pytest.raises(Stop):
        invoices.invoice_feed_merge(
            spark, warehouse(**tables | {"messages": feed[:30]}), output
        )
    invoices.invoice_feed_merge(
        spark, warehouse(**tables | {"messages": feed[:60], "sales": None}), output
    )

    for name in ("fact_sales", schemas.INVOICE_FEED.quarantine):
        assert collect_sorted_rows(
            read_stored_table(spark, output, name)
        ) == collect_sorted_rows(read_stored_table(spark, tmp_path, name))


def test_merge_and_kpi_refresh_process_only_changed_partitions(
    spark, warehouse, output
):
    days = ["2024-01-10", "2024-02-10", "2024-03-10", "2024-03-11", None]
    feed = [
        make_message(1, "cancel", "R-1", None),
        make_message(2, "correct", "R-2", [("p1", 3, 0)], invoice_date="2024-04-01"),
    ]
    sales = [line(day, invoice_id=f"R-{i}") for i, day in enumerate(days)]
    source = warehouse(sales=sales, messages=feed, products=[product("p1")])
    build.warehouse_build(spark, source, output)
    summaries.refresh_monthly_kpis(Warehouse(spark, output), Warehouse(spark, output))
    before = {
        name: files_by_month(spark, output, name)
        for name in ("fact_sales", schemas.MONTHLY_KPIS)
    }

    invoices.invoice_feed_merge(spark, source, output)
    # Corrupt January's file while preserving its size and mtime to verify that the refresh never reads it.
    (january_file,) = (
        Path(unquote(urlparse(file).path)) for file in before["fact_sales"]["2024-01"]
    )
    file_stat = january_file.stat()
    january_file.write_bytes(bytes(file_stat.st_size))
    os.utime(january_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    kpis = summaries.refresh_monthly_kpis(
        Warehouse(spark, output), Warehouse(spark, output)
    )

    assert collect_sorted_rows(kpis, "month", "revenue") == [
        (None, 10),
        ("2024-01", 10),
        ("2024-03", 10),
        ("2024-04", 30),
    ]
    for name, files in before.items():
        after = files_by_month(spark, output, name)
        assert {month for month in after if after[month] == files.get(month)} == {
            "2024-01",
            "undated",
        }


class TestMonthlyKpis:
    EARLY = (line("2024-01-10"), line("2024-02-10"), line(None))
    # One late row ties with the latest posted_at in EARLY; the other was posted before every EARLY row.
    LATE = (
        line("2024-02-11", posted_at="2024-02-10"),
        line(None, posted_at="2023-06-02"),
    )
    EXPECTED = ((None, 20, 1), ("2024-01", 10, 1), ("2024-02", 20, 1))

    @pytest.fixture
    def refresh(self, spark, tmp_path, output):
        def run_refresh(posted_before=date.max, **batches):
            for name, sales in batches.items():
                write_file(
                    tmp_path / "fact_sales.parquet" / f"{name} lines.parquet",
                    schemas.SALES,
                    sales,
                )
            source = Warehouse(spark, str(tmp_path))
            target = Warehouse(spark, output)
            kpis = summaries.refresh_monthly_kpis(source, target, posted_before)
            return tuple(collect_sorted_rows(kpis, "month", "revenue", "orders"))

        return run_refresh

    def test_only_affected_months_are_rewritten(self, spark, refresh, output):
        refresh(early=self.EARLY)
        before = files_by_month(spark, output, schemas.MONTHLY_KPIS)
        assert refresh(late=self.LATE) == self.EXPECTED
        after = files_by_month(spark, output, schemas.MONTHLY_KPIS)
        assert after["2024-01"] == before["2024-01"]
        assert after["2024-02"] != before["2024-02"]

        assert refresh() == self.EXPECTED
        assert files_by_month(spark, output, schemas.MONTHLY_KPIS) == after

    @pytest.mark.parametrize("after_writing", [False, True])
    def test_batch_is_applied_exactly_once_after_interruption(
        self, refresh, after_writing
    ):
        refresh(early=self.EARLY)
        with stopping_at("publish", after_writing), pytest.raises(Stop):
            refresh(late=self.LATE)
        assert refresh() == self.EXPECTED

    def test_rewritten_file_is_reprocessed_and_earlier_cutoff_does_not_roll_back(
        self, refresh
    ):
        assert refresh(date(2024, 2, 1), only=self.EARLY) == (
            (None, 10, 1),
            ("2024-01", 10, 1),
        )
        assert refresh() == ((None, 10, 1), ("2024-01", 10, 1), ("2024-02", 10, 1))
        assert (
            refresh(date(2024, 2, 1), only=self.EARLY[1:] + self.LATE)
            == self.EXPECTED[::2]
        )


def test_every_scored_customer_is_stored(spark, warehouse, output):
    ids = "abcde"
    sales = [line(total=-i, customer_id=key) for i, key in enumerate(ids)]
    summaries.rfm_segment_summary(
        spark, warehouse(sales=sales, customers=map(customer, ids)), output
    )
    scores = collect_sorted_rows(
        read_stored_table(spark, output, summaries.RFM_SCORES),
        "customer_id",
        "r_score",
        "f_score",
        "m_score",
    )
    assert scores == [
        (key, rank, rank, 6 - rank) for rank, key in enumerate(ids, start=1)
    ]
