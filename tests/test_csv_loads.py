"""Loading folders of CSV files. The records are made up, and many are corrupted on purpose."""

import gzip

import pytest

from tallymart.jobs import csv_loads, deliveries
from tallymart.sources import schemas
from tallymart.sources.csv_records import read_numbered_lines
from tallymart.sources.warehouse import Warehouse, WarehouseError
from tests.support import (
    Stop,
    customer,
    line,
    product,
    rows,
    settings,
    collect_sorted_rows,
    stopping_at,
    read_stored_table,
)


def write_csv(path, table, *records, line_end="\n"):
    header = ",".join(name for name in table.columns if name != "posted_at")
    path.write_bytes(
        "".join(text + line_end for text in (header, *records)).encode("utf-8-sig")
    )
    return str(path.parent)


def make_sales_line(invoice_id, invoice_date="2025-01-02", keys="20250102,c1,p1,r1"):
    return f"{invoice_id},{invoice_date},{keys},1,2.50,,2.50,1,"


def test_product_records_are_loaded_or_quarantined_with_reason(spark, tmp_path, output):
    reject_reasons = {
        "p1,Again,,,,,,": "repeated product_id",
        'p2,"Open,,,,,,': "wrong quoting",
        'p2,3/4",,,,,,': "wrong quoting",
        "p2;Saw;;;;;;": "wrong number of fields",
        "": "wrong number of fields",
        'p2,Saw,,,,"1,50",,': "invalid unit_cost",
        "p2,Saw,,,,,1.505,": "invalid list_price",
        "p2,Saw,,,,,,2147483648": "invalid is_active",
        ",Saw,,,,,,": "missing product_id",
        'p2,"",,,,,,': "missing product_name",
    }
    valid_record = 'p1," Säge, 3/4"" \\",Tools,,"",-0.5,007,'
    input_dir = write_csv(
        tmp_path / "März 100%+.csv",
        schemas.PRODUCTS,
        valid_record,
        *reject_reasons,
        line_end="\r\n",
    )

    loaded_df = csv_loads.product_csv_load(spark, input_dir, output)

    assert rows(loaded_df) == [
        ("p1", ' Säge, 3/4" \\', "Tools", None, None, -0.5, 7, 1, "März 100%+.csv", 2)
    ]
    quarantined = collect_sorted_rows(
        read_stored_table(spark, output, schemas.PRODUCTS.quarantine),
        "line_no",
        "line",
        "reason",
    )
    assert quarantined == [
        (line_no, *entry)
        for line_no, entry in enumerate(reject_reasons.items(), start=3)
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    input_dir = write_csv(
        tmp_path / "long.csv", schemas.PRODUCTS, 'p1,"' + 'a,""' * 100_000 + '",,,,,,'
    )
    assert rows(csv_loads.product_csv_load(spark, input_dir), "product_name") == [
        ('a,"' * 100_000,)
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    text = "".join(f"{line_no}\n" for line_no in range(1, 2001))
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "packed.CSV.GZ").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "_SUCCESS").write_text(text)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))

    assert lines == [
        (name, n, str(n))
        for name in ("packed.CSV.GZ", "plain.csv")
        for n in range(1, 2001)
    ]


def test_file_extension_is_case_insensitive(spark, tmp_path):
    write_csv(tmp_path / "a.csv", schemas.SALES, make_sales_line("R-1"))
    input_dir = write_csv(tmp_path / "B.CSV", schemas.SALES, make_sales_line("R-2"))
    assert collect_sorted_rows(
        csv_loads.sales_csv_load(spark, input_dir), "file_name"
    ) == [("B.CSV",), ("a.csv",)]


def test_load_fails_on_unsupported_files_and_subdirectories(spark, tmp_path):
    for name in ("a.csv", "_b.csv", "c.txt"):
        write_csv(tmp_path / name, schemas.SALES, make_sales_line("R-1"))
    (tmp_path / "more").mkdir()
    (tmp_path / "nested.csv").mkdir()
    with pytest.raises(
        WarehouseError, match="would not be read: _b.csv, c.txt, more/, nested.csv/$"
    ):
        csv_loads.sales_csv_load(spark, str(tmp_path))


def test_reused_file_name_does_not_lose_records(spark, tmp_path, output):
    path = tmp_path / "sales.csv"
    csv_loads.sales_csv_load(
        spark, write_csv(path, schemas.SALES, make_sales_line("MON-1"), "cut"), output
    )
    input_dir = write_csv(
        path,
        schemas.SALES,
        make_sales_line("TUE-1"),
        make_sales_line("TUE-2"),
        make_sales_line("TUE-3"),
    )
    with stopping_at("publish"), pytest.raises(Stop):
        csv_loads.sales_csv_load(spark, input_dir, output)

    for _ in range(2):
        loaded_df = csv_loads.sales_csv_load(spark, input_dir, output)
        assert collect_sorted_rows(loaded_df, "line_no", "invoice_id") == [
            (2, "MON-1"),
            (3, "TUE-2"),
            (4, "TUE-3"),
        ]
        assert collect_sorted_rows(
            read_stored_table(spark, output, schemas.SALES.quarantine), "line", "reason"
        ) == [
            (make_sales_line("TUE-1"), csv_loads.REUSED_FILE_NAME_REASON),
            ("cut", "wrong number of fields"),
        ]


def test_customers_with_invalid_values_are_quarantined(spark, tmp_path, output):
    records = ["c1,Bo,,,de,,,,", "c1,Bo,,,DE,,Retail,,", "c1,Bo,,,DE,,Enterprise,,"]
    loaded_df = csv_loads.customer_csv_load(
        spark, write_csv(tmp_path / "k.csv", schemas.CUSTOMERS, *records), output
    )
    assert rows(loaded_df, "line_no") == [(4,)]
    quarantined = collect_sorted_rows(
        read_stored_table(spark, output, schemas.CUSTOMERS.quarantine), "reason"
    )
    assert quarantined == [("invalid country_code",), ("invalid segment",)]


def test_load_fails_on_header_mismatch(spark, tmp_path):
    with pytest.raises(WarehouseError, match="reps.csv should start with 'year,month"):
        csv_loads.budget_csv_load(spark, write_csv(tmp_path / "reps.csv", schemas.REPS))


def test_empty_delivery_does_not_truncate_table(spark, tmp_path, warehouse):
    warehouse_dir = warehouse(budget=[{"year": 2024}])
    with pytest.raises(WarehouseError, match="neither"):
        csv_loads.budget_csv_load(spark, str(tmp_path), warehouse_dir)
    assert read_stored_table(spark, warehouse_dir, "fact_budget").count() == 1


def test_budget_load_overwrites_previous_load(spark, tmp_path, output):
    path = tmp_path / "plan.csv"
    csv_loads.budget_csv_load(
        spark, write_csv(path, schemas.BUDGET, "2024,1,,,9,", "cut"), output
    )

    report_df = csv_loads.budget_csv_load(
        spark, write_csv(path, schemas.BUDGET, "2025,1,,,1,", "2025,1,,,2,CHF"), output
    )

    assert rows(report_df) == [("plan.csv", 2, 2, 0, 3, 1)]
    assert collect_sorted_rows(
        read_stored_table(spark, output, "fact_budget"), "year", "currency"
    ) == [(2025, "CHF"), (2025, "EUR")]
    assert read_stored_table(spark, output, schemas.BUDGET.quarantine).isEmpty()


def test_sales_load_is_incremental_and_idempotent(spark, tmp_path, output):
    input_dir = write_csv(
        tmp_path / "1.csv",
        schemas.SALES,
        make_sales_line("R-1"),
        make_sales_line("R-1"),
        make_sales_line("R-2", "2025-02-30"),
    )
    csv_loads.sales_csv_load(spark, input_dir, output)
    write_csv(tmp_path / "2.csv", schemas.SALES, make_sales_line("R-3"))

    for _ in range(2):
        loaded_df = csv_loads.sales_csv_load(spark, input_dir, output)
        assert collect_sorted_rows(loaded_df, "invoice_id", "currency") == [
            ("R-1", "EUR"),
            ("R-1", "EUR"),
            ("R-3", "EUR"),
        ]
        assert rows(
            read_stored_table(spark, output, schemas.SALES.quarantine), "reason"
        ) == [("invalid invoice_date",)]
    Warehouse(spark, output).verify(schemas.SALES)


@pytest.mark.parametrize(
    ("load", "table", "record", "expected"),
    [
        (
            csv_loads.rep_csv_load,
            schemas.REPS,
            "r1,Ada,,North,2020-02-29",
            ("r1", "Ada", None, "North", "2020-02-29"),
        ),
        (
            csv_loads.customer_csv_load,
            schemas.CUSTOMERS,
            "c1,Bo,,,,,,,",
            ("c1", "Bo", *[None] * 6, 0),
        ),
    ],
)
def test_rep_and_customer_loads_parse_and_deduplicate(
    spark, tmp_path, output, load, table, record, expected
):
    load(spark, write_csv(tmp_path / "rows.csv", table, record, record), output)
    assert rows(Warehouse(spark, output).read(table)) == [expected]


def test_delivery_merge_is_atomic_and_idempotent(spark, warehouse, tmp_path):
    warehouse_dir = warehouse(
        sales=[line(customer_id="gone", currency=None)],
        customers=[customer("c1", credit_limit=5), customer("c2")],
        products=[product("p1")],
    )
    write_csv(
        tmp_path / "k.csv",
        schemas.CUSTOMERS,
        "c1,New,,,,,,,70",
        "c3,Cy,,,,,,,",
        "c3,Twice,,,,,,,9",
    )
    write_csv(tmp_path / "v.csv", schemas.REPS, "r1,,,,")
    write_csv(tmp_path / "b.csv", schemas.BUDGET, "2025,1,,,4,", "2025,1,,,4,", "cut")
    foreign_keys = [
        "20250102,c3,p1,r1",
        ",,,",
        "20250102,C3,p1,r1",
        "20250102,c1,p9,r1",
        "20250102,c1,p1,r9",
        "20250229,,,",
    ]
    delivery_dir = write_csv(
        tmp_path / "s.csv",
        schemas.SALES,
        *(make_sales_line("R-9", keys=row_keys) for row_keys in foreign_keys),
    )

    with stopping_at("publish"), pytest.raises(Stop):
        deliveries.warehouse_delivery_load(
            spark, warehouse_dir, warehouse_dir, delivery_dir
        )
    assert [
        Warehouse(spark, warehouse_dir).read(table).count()
        for table in schemas.STAR_SOURCES
    ] == [2, 1, 0, 1, 0]

    for rerun in (0, 1):
        assert collect_sorted_rows(
            deliveries.warehouse_delivery_load(
                spark, warehouse_dir, warehouse_dir, delivery_dir
            )
        ) == [
            ("dim_customer", 3, 1 - rerun, 1 + rerun, 1, 3, 70),
            ("dim_product", 0, 0, 0, 0, 1, 10),
            ("dim_sales_rep", 1, 1 - rerun, rerun, 0, 1, None),
            ("fact_budget", 3, 2, 0, 1, 2, 8),
            ("fact_sales", 6, 2, 0, 4, 3, 15),
        ]
        assert collect_sorted_rows(
            read_stored_table(spark, warehouse_dir, schemas.SALES.quarantine),
            "line_no",
            "reason",
        ) == [
            (4, "unknown customer_id"),
            (5, "unknown product_id"),
            (6, "unknown rep_id"),
            (7, "unknown date_key"),
        ]
        assert rows(
            read_stored_table(spark, warehouse_dir, schemas.CUSTOMERS.quarantine),
            "reason",
        ) == [("repeated customer_id",)]
    merged = collect_sorted_rows(
        read_stored_table(spark, warehouse_dir, "dim_customer"),
        "customer_id",
        "city",
        "credit_limit",
    )
    assert merged == [("c1", None, 70), ("c2", "Au", None), ("c3", None, 0)]
