"""The star schema and its feeds: columns, keys, allowed values and defaults.

Storage enforces none of the constraints. `tallymart.plans.constraints` checks data against them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
PERCENTAGE = DecimalType(5, 2)

HOME_CURRENCY = "EUR"
# Supported markets, keyed by country code, and customer segments.
COUNTRY_NAMES = {"DE": "Deutschland", "AT": "Österreich", "CH": "Schweiz"}
SEGMENTS = ("Enterprise", "Mittelstand", "Kleinunternehmen", "Privatkunde")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints. A foreign key has the same name as the key it references."""

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, int | str] = field(default_factory=dict)
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for this table's rejected rows."""
        return f"{self.name}_quarantine"

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Replace nulls with the declared defaults, keeping the column types."""
        filled_cols = {
            name: F.coalesce(name, F.lit(default).cast(self.columns[name]))
            for name, default in self.defaults.items()
        }
        return df.withColumns(filled_cols)


CUSTOMERS = TableSpec(
    "dim_customer",
    {
        "customer_id": TEXT,
        "customer_name": TEXT,
        "company_name": TEXT,
        "city": TEXT,
        "country_code": TEXT,
        "region": TEXT,
        "segment": TEXT,
        "registration_date": DATE,
        "credit_limit": AMOUNT,
    },
    key=("customer_id",),
    required=("customer_name",),
    allowed={"country_code": tuple(COUNTRY_NAMES), "segment": SEGMENTS},
    defaults={"credit_limit": 0},
)

PRODUCTS = TableSpec(
    "dim_product",
    {
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "brand": TEXT,
        "unit_cost": AMOUNT,
        "list_price": AMOUNT,
        "is_active": INT,
    },
    key=("product_id",),
    required=("product_name",),
    defaults={"is_active": 1},
)

CALENDAR = TableSpec(
    "dim_date",
    {
        "date_key": INT,
        "full_date": DATE,
        "year": INT,
        "quarter": INT,
        "month": INT,
        "month_name": TEXT,
        "week_iso": INT,
        "day_of_week": INT,
        "day_name": TEXT,
        "is_weekend": INT,
        "fiscal_year": INT,
        "fiscal_quarter": INT,
    },
    key=("date_key",),
)

REPS = TableSpec(
    "dim_sales_rep",
    {"rep_id": TEXT, "rep_name": TEXT, "team": TEXT, "region": TEXT, "hire_date": DATE},
    key=("rep_id",),
)

SALES = TableSpec(
    "fact_sales",
    {
        "invoice_id": TEXT,
        "invoice_date": DATE,
        "date_key": INT,
        "customer_id": TEXT,
        "product_id": TEXT,
        "rep_id": TEXT,
        "quantity": INT,
        "unit_price": AMOUNT,
        "discount_pct": PERCENTAGE,
        "line_total": AMOUNT,
        "cost_total": AMOUNT,
        "currency": TEXT,
        "posted_at": TIMESTAMP,
    },
    defaults={"discount_pct": 0, "currency": HOME_CURRENCY},
    foreign_keys={
        "customer_id": CUSTOMERS,
        "product_id": PRODUCTS,
        "rep_id": REPS,
        "date_key": CALENDAR,
    },
)

BUDGET = TableSpec(
    "fact_budget",
    {
        "year": INT,
        "month": INT,
        "category": TEXT,
        "region": TEXT,
        "budget_amount": AMOUNT,
        "currency": TEXT,
    },
    key=("year", "month", "category", "region"),
    defaults={"currency": HOME_CURRENCY},
)

FX_RATES = TableSpec(
    "fx_rates",
    {"rate_date": DATE, "currency": TEXT, "eur_rate": DecimalType(12, 6)},
    key=("currency", "rate_date"),
)

LINE_ITEM = (
    StructType()
    .add("product_id", TEXT)
    .add("quantity", INT)
    .add("discount_pct", PERCENTAGE)
)

INVOICE_FEED = TableSpec(
    "invoice_feed",
    {
        "message_id": BIGINT,
        "sent_at": TIMESTAMP,
        "kind": TEXT,
        "invoice_id": TEXT,
        "invoice_date": DATE,
        "customer_id": TEXT,
        "rep_id": TEXT,
        "positions": ArrayType(LINE_ITEM),
    },
    key=("message_id",),
)

CUSTOMER_UPDATES = TableSpec(
    "customer_updates",
    {
        "update_id": BIGINT,
        "changed_at": TIMESTAMP,
        "is_deleted": BooleanType(),
        **CUSTOMERS.columns,
    },
    key=("update_id",),
)

CSV_LINES = TableSpec(
    "csv_lines",
    {"file_name": TEXT, "line_no": BIGINT, "dataset": TEXT, "line": TEXT},
    key=("file_name", "line_no"),
)

MASTER_CSV_LINES = TableSpec("master_csv_lines", CSV_LINES.columns, CSV_LINES.key)

MONTHLY_KPIS = "monthly_kpis"

# Maps each table published in monthly partitions to the date column its partition is derived from.
PARTITION_DATE_COLUMNS = {SALES.name: "invoice_date", MONTHLY_KPIS: "first_day"}

# Star schema tables loaded from source data; the calendar dimension is generated.
STAR_SOURCES = (CUSTOMERS, PRODUCTS, REPS, SALES, BUDGET)
