"""Strict parsing of input CSV files with one RFC 4180 record per line.

Spark's CSV reader is permissive: it accepts an unclosed quote and parses "12,5" as 125. Amounts must not be
silently coerced, so records are validated with Spark's string functions and invalid ones get a rejection reason.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize
from tallymart.sources import folders
from tallymart.sources.schemas import (
    BUDGET,
    CSV_LINES,
    CUSTOMERS,
    MASTER_CSV_LINES,
    PRODUCTS,
    REPS,
    SALES,
    TableSpec,
)
from tallymart.sources.warehouse import Warehouse, WarehouseError

PROVENANCE_COLUMNS = ["file_name", "line_no"]

# Table spec for each CSV dataset. Sales files have no `posted_at` column.
DATASETS = {
    "customer": CUSTOMERS,
    "product": PRODUCTS,
    "rep": REPS,
    "budget": BUDGET,
    "sales": dataclasses.replace(
        SALES,
        columns={
            name: dtype for name, dtype in SALES.columns.items() if name != "posted_at"
        },
    ),
}

_MASTER_DATASETS = ("customer", "rep")
_EXTENSIONS = (".csv", ".csv.gz")

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'

# Required formats for non-string values.
_TYPE_PATTERNS = {
    IntegerType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(\.[0-9]{1,2})?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def read_dataset_lines(source: Warehouse, *datasets: str) -> dict[str, DataFrame]:
    """Return `file_name`, `line_no` and `line` for each of the requested `DATASETS`, including headers.

    Reads the source's raw line tables if it has any. Otherwise the source is treated as a directory of CSV
    files, each of which must start with the header of one of the requested datasets.
    """
    if source.has(CSV_LINES.name) or source.has(MASTER_CSV_LINES.name):
        tables = {
            name: source.read(
                MASTER_CSV_LINES if name in _MASTER_DATASETS else CSV_LINES
            )
            for name in datasets
        }
    else:
        tables = dict.fromkeys(
            datasets,
            _detect_datasets(
                read_numbered_lines(source.spark, source.location), datasets
            ),
        )
    return {
        name: lines_df.filter(F.col("dataset") == name).drop("dataset")
        for name, lines_df in tables.items()
    }


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's CSV files with 1-based line numbers, while still reading file splits in parallel.

    Accepts `.csv` and `.csv.gz` extensions, case-insensitively. To avoid silently skipping input, any other file
    or subdirectory raises an error, unless its name starts with a dot or an underscore (e.g. `_SUCCESS`).
    """
    names = [
        name for name in folders.list_dir(spark, input_dir) if not name.startswith(".")
    ]
    # Spark skips files whose names start with an underscore, even CSV files.
    if unsupported := [
        name
        for name in names
        if name.lower().endswith(_EXTENSIONS) == name.startswith("_")
    ]:
        raise WarehouseError(
            f"the delivery in {input_dir} has entries that would not be read: {', '.join(unsupported)}"
        )
    raw_df = spark.read.text(input_dir)
    lines_df = materialize(
        raw_df.selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            "file_name", "split", (cumulative_line_count - F.col("last")).alias("shift")
        )
    )
    return lookup(lines_df, offsets_df, ["file_name", "split"]).selectExpr(
        "file_name", "position + shift AS line_no", "line"
    )


def parse_records(lines_df: DataFrame, table: TableSpec) -> DataFrame:
    """Parse each non-header line into the table's typed columns and apply defaults.

    Empty fields become null and whitespace is not trimmed. `reason` is null for a valid record, and otherwise
    holds its first validation error: malformed input, a missing key or required value, or a disallowed value.
    """
    raw_cols = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(table.columns)
    }
    typed_cols = {
        name: _cast_field(name, dtype)
        for name, dtype in table.columns.items()
        if type(dtype) in _TYPE_PATTERNS
    }
    # The budget key only defines the table's grain, so its columns are nullable.
    required_cols = () if table is BUDGET else (*table.key, *table.required)
    rejection_reason = F.coalesce(
        F.when(F.isnull("fields"), "wrong quoting"),
        F.when(F.size("fields") != len(table.columns), "wrong number of fields"),
        *[
            F.when(F.isnull(name) & raw_cols[name].isNotNull(), f"invalid {name}")
            for name in typed_cols
        ],
        *[F.when(F.isnull(name), f"missing {name}") for name in required_cols],
        *[
            F.when(~F.col(name).isin(*allowed), f"invalid {name}")
            for name, allowed in table.allowed.items()
        ],
    )
    records_df = (
        lines_df.filter("line_no != 1")
        .withColumn("fields", _split_fields(F.col("line")))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("reason", rejection_reason)
    )
    return table.with_defaults(records_df.drop("fields"))


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN)), _unquote_field
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z"), fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _cast_field(col_name: str, dtype: DataType) -> Column:
    raw_col = F.col(col_name)
    return F.when(raw_col.rlike(_TYPE_PATTERNS[type(dtype)]), raw_col.try_cast(dtype))


def _detect_datasets(lines_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Detect each file's dataset from its header. Fields are parsed by position, so headers must match exactly."""
    expected_headers = {name: list(DATASETS[name].columns) for name in datasets}
    matches = [
        F.when(_split_fields(F.col("line")) == F.lit(columns), name)
        for name, columns in expected_headers.items()
    ]
    headers_df = materialize(
        lines_df.filter("line_no = 1").withColumn("dataset", F.coalesce(*matches))
    )
    if headers_df.isEmpty():
        raise WarehouseError(
            "the source holds neither tables of CSV lines nor CSV files"
        )
    if invalid_header := headers_df.filter("dataset IS NULL").first():
        choices = " or ".join(
            repr(",".join(columns)) for columns in expected_headers.values()
        )
        raise WarehouseError(
            f"{invalid_header.file_name} should start with {choices}, not {invalid_header.line!r}"
        )
    return lookup(lines_df, headers_df.select("file_name", "dataset"), "file_name")
