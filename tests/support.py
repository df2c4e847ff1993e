"""Helpers for building small test warehouses and comparing results. All test data is synthetic."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymart.session import build_session
from tallymart.sources import schemas
from tallymart.sources.releases import MONTH_COLUMN
from tallymart.sources.schemas import TableSpec
from tallymart.sources.warehouse import Revision, Warehouse

Record = dict[str, Any]

TABLES = {
    "sales": schemas.SALES,
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "reps": schemas.REPS,
    "budget": schemas.BUDGET,
    "rates": schemas.FX_RATES,
    "messages": schemas.INVOICE_FEED,
    "updates": schemas.CUSTOMER_UPDATES,
    "csv_lines": schemas.CSV_LINES,
    "master_csv_lines": schemas.MASTER_CSV_LINES,
}


def start_session() -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn300m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class Stop(Exception):
    """A made-up failure that stands for a job being killed."""


@contextmanager
def stopping_at(write: str, after_writing: bool = False) -> Iterator[None]:
    """Patch the method named by `write` to raise `Stop` before or after it runs.

    The method is looked up on `Warehouse` first, then on `Revision`.
    """
    target_cls = Warehouse if hasattr(Warehouse, write) else Revision
    original_method = getattr(target_cls, write)

    def inject_failure(*args: Any) -> None:
        if after_writing:
            original_method(*args)
        raise Stop

    with mock.patch.object(target_cls, write, inject_failure):
        yield


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def line(
    day: str | None = "2024-01-15", total: object = 10, **values: object
) -> Record:
    """Build a sales line record. Dates are ISO strings and amounts can be any numeric type."""
    defaults = {
        "invoice_id": "R-1",
        "invoice_date": day,
        "date_key": day and int(day.replace("-", "")),
        "customer_id": "c1",
        "product_id": "p1",
        "rep_id": "r1",
        "quantity": 1,
        "unit_price": total,
        "discount_pct": 0,
        "line_total": total,
        "cost_total": 0,
        "currency": "EUR",
        "posted_at": day or "2024-01-01",
    }
    return defaults | values


def customer(customer_id: str | None, **values: object) -> Record:
    defaults = {
        "customer_name": f"Name of {customer_id}",
        "city": "Au",
        "country_code": "DE",
        "segment": "Enterprise",
    }
    return {"customer_id": customer_id} | defaults | values


def product(product_id: str, **values: object) -> Record:
    defaults = {
        "product_name": f"Name of {product_id}",
        "category": "Tools",
        "unit_cost": 6,
        "list_price": 10,
    }
    return {"product_id": product_id} | defaults | values


def update(
    update_id: int, changed_at: str, customer_id: str | None, **values: object
) -> Record:
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "is_deleted": False,
    } | customer(customer_id, **values)


def make_message(
    message_id: int,
    kind: str,
    invoice_id: str | None,
    line_items: Sequence | None,
    **values: object,
) -> Record:
    """Build a billing message. Each line item is a (product ID, quantity, discount) tuple."""
    header = {
        "sent_at": "2025-07-10 08:30:00",
        "invoice_date": "2025-07-10",
        "customer_id": "c1",
        "rep_id": "r1",
    }
    return (
        {
            "message_id": message_id,
            "kind": kind,
            "invoice_id": invoice_id,
            "positions": line_items,
        }
        | header
        | values
    )


def write_file(path: Path, table: TableSpec, records: Iterable[Record]) -> None:
    typed_records = [
        {
            name: _coerce_value(value, table.columns[name])
            for name, value in record.items()
        }
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(typed_records, to_arrow_schema(table.schema)), path
    )


def write_warehouse(folder: Path, **records_by_table: Iterable[Record] | None) -> str:
    """Write one Parquet file per table. Tables are empty by default and skipped if passed as None."""
    for name, records in ({name: () for name in TABLES} | records_by_table).items():
        if records is not None:
            write_file(folder / f"{TABLES[name].name}.parquet", TABLES[name], records)
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, converting decimals to floats and dates to strings to simplify assertions."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(map(_normalize_value, row)) for row in selected_df.collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_stored_table(
    spark: SparkSession, folder: object, table_name: str
) -> DataFrame:
    return Warehouse(spark, str(folder)).table(table_name)


def files_by_month(
    spark: SparkSession, folder: str, table_name: str
) -> dict[str, set[str]]:
    """Return the current data files of a month-partitioned table, grouped by partition."""
    files = defaultdict(set)
    for path in read_stored_table(spark, folder, table_name).inputFiles():
        files[re.search(f"{MONTH_COLUMN}=([^/]+)", path)[1]].add(path)
    return dict(files)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`.

    Queries that exceed the memory limit fail rather than spill to disk.
    """
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for path in Path(folder).glob("*.parquet"):
        source_path = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source_path}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that columns and rows match the DuckDB result, including row order if `sql` has a top-level ORDER BY."""
    cursor = connect_duckdb(folder).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = [tuple(row) for row in result_df.collect()]
    expected = cursor.fetchall()
    assert len(actual) == len(expected)
    if not re.search(r"^ORDER BY", sql, re.MULTILINE):
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected, strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"


def _coerce_value(value: Any, data_type: DataType) -> Any:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, StructType):
        return {
            field.name: _coerce_value(item, field.dataType)
            for field, item in zip(data_type, value, strict=True)
        }
    return value


def _normalize_value(value: Any) -> Any:
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
