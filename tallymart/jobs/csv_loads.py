"""Load incoming CSV files into typed tables.

The source directory contains either the `csv_lines` and `master_csv_lines` tables or UTF-8 CSV files with
headers. Each record is written either to its target table or to `<table>_quarantine` with its file name, line
and rejection reason. Both tables are published atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.operators.grouping import merge_summaries
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import cached
from tallymart.sources.csv_records import (
    DATASETS,
    PROVENANCE_COLUMNS,
    read_dataset_lines,
    parse_records,
)
from tallymart.sources.schemas import BUDGET, HOME_CURRENCY, SALES, TableSpec
from tallymart.sources.warehouse import Revision, Warehouse

REUSED_FILE_NAME_REASON = "another record was loaded under this file name and line"


def product_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the product table from CSV and return it, keeping the first valid record per ID."""
    return _load_dimension(Warehouse(spark, source), output, "product")


def customer_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the customer table from CSV and return it, keeping the first valid record per ID."""
    return _load_dimension(Warehouse(spark, source), output, "customer")


def rep_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the sales rep table from CSV and return it, keeping the first valid record per ID."""
    return _load_dimension(Warehouse(spark, source), output, "rep")


def budget_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the budget table from CSV and return record counts and totals per file."""
    warehouse = Warehouse(spark, source)
    txn = Revision(warehouse.output(output, "budget-load"))
    lines_df = read_dataset_lines(warehouse, "budget")["budget"]
    with cached(parse_records(lines_df, BUDGET)) as records_df:
        loaded_df = txn.replace(
            BUDGET.name,
            filter_accepted(records_df).select(*BUDGET.columns, *PROVENANCE_COLUMNS),
        )
        rejected_df = txn.replace(BUDGET.quarantine, rejected(records_df))
    txn.publish()
    file_stats = [
        lines_df.groupBy("file_name").agg(
            F.expr("count_if(line_no != 1)").alias("records")
        ),
        rejected_df.groupBy("file_name").agg(F.count("*").alias("rejected")),
        loaded_df.groupBy("file_name").agg(
            F.count("*").alias("loaded"),
            money.total_or_zero("budget_amount").alias("budget_total"),
            money.total_or_zero(
                "budget_amount", where=f"currency = '{HOME_CURRENCY}'"
            ).alias("eur_total"),
        ),
    ]
    report_df = merge_summaries(file_stats, ["file_name"]).fillna(0)
    return report_df.select(
        "file_name", "records", "loaded", "rejected", "budget_total", "eur_total"
    )


def sales_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append invoice lines from CSV to the sales table and return all lines loaded so far.

    Reloading a file is idempotent. A different record with a previously loaded file name and line number
    could be a correction or a new sale, so it is quarantined; resubmit it under a new file name to load it.
    """
    warehouse = Warehouse(spark, source)
    txn = Revision(warehouse.output(output, "sales-load"))
    parsed_df = parse_records(
        read_dataset_lines(warehouse, "sales")["sales"], DATASETS["sales"]
    )
    with cached(flag_new_records(parsed_df, txn, SALES)) as records_df:
        loaded_df = append_facts(
            records_df, txn, SALES, [*PROVENANCE_COLUMNS, *SALES.columns]
        )
    txn.publish()
    return loaded_df.filter("file_name IS NOT NULL").drop("posted_at")


def reject_duplicate_keys(records_df: DataFrame, table: TableSpec) -> DataFrame:
    """Set a rejection reason on all but the first valid record per key, ordered by file name and line number."""
    provenance = F.struct(*PROVENANCE_COLUMNS)
    first_seen_df = (
        filter_accepted(records_df)
        .groupBy(*table.key)
        .agg(F.min(provenance).alias("first"))
    )
    reason = F.when(provenance != F.col("first"), f"repeated {', '.join(table.key)}")
    return (
        lookup(records_df, first_seen_df, table.key, "left")
        .withColumn("reason", F.coalesce("reason", reason))
        .drop("first")
    )


def flag_new_records(
    records_df: DataFrame, txn: Revision, table: TableSpec
) -> DataFrame:
    """Add an `is_new` flag to fact records, matching on file name, line number and `line_hash`.

    Previously received records keep their original accepted or rejected status. A new record is rejected if a
    loaded record has the same file name and line number.
    """
    hashed_df = records_df.withColumn("line_hash", F.xxhash64("line"))
    join_keys = [*PROVENANCE_COLUMNS, "line_hash"]
    warehouse = txn.holder(_received(table))
    if not warehouse.has(_received(table)):
        return hashed_df.withColumn("is_new", F.lit(True))
    # File names tend to sort chronologically, so a range filter lets Parquet skip most of the ingestion log.
    min_file, max_file = records_df.agg(F.min("file_name"), F.max("file_name")).first()
    received_df = warehouse.table(_received(table)).filter(
        F.col("file_name").between(min_file, max_file)
    )
    seen_df = received_df.selectExpr(
        *join_keys, "reason AS earlier_reason", "false AS is_new"
    )
    loaded_keys_df = filter_accepted(received_df).select(
        *PROVENANCE_COLUMNS, F.lit(REUSED_FILE_NAME_REASON).alias("conflict")
    )
    return (
        hashed_df.join(seen_df, join_keys, "left")
        .join(loaded_keys_df, PROVENANCE_COLUMNS, "left")
        .fillna(True, "is_new")
        .withColumn(
            "reason", F.expr("IF(is_new, coalesce(reason, conflict), earlier_reason)")
        )
        .drop("earlier_reason", "conflict")
    )


def append_facts(
    records_df: DataFrame, txn: Revision, table: TableSpec, columns: list[str]
) -> DataFrame:
    """Append new records to a fact table or its quarantine, update the ingestion log, and return the full table."""
    new_df = records_df.filter("is_new")
    txn.append(
        _received(table), new_df.select(*PROVENANCE_COLUMNS, "line_hash", "reason")
    )
    txn.append(table.quarantine, rejected(new_df))
    # The files have no posting timestamp, so use the load time.
    return txn.append(
        table.name,
        filter_accepted(new_df)
        .withColumn("posted_at", F.localtimestamp())
        .select(columns),
    )


def filter_accepted(records_df: DataFrame) -> DataFrame:
    return records_df.filter("reason IS NULL")


def rejected(records_df: DataFrame) -> DataFrame:
    """Return records that have a rejection reason, projected to the quarantine schema."""
    return records_df.filter("reason IS NOT NULL").select(
        *PROVENANCE_COLUMNS, "reason", "line"
    )


def _load_dimension(
    warehouse: Warehouse, output: str | None, dataset: str
) -> DataFrame:
    table = DATASETS[dataset]
    txn = Revision(warehouse.output(output, f"{dataset}-load"))
    with cached(
        parse_records(read_dataset_lines(warehouse, dataset)[dataset], table)
    ) as parsed_df:
        records_df = reject_duplicate_keys(parsed_df, table)
        loaded_df = txn.replace(
            table.name,
            filter_accepted(records_df).select(*table.columns, *PROVENANCE_COLUMNS),
        )
        txn.replace(table.quarantine, rejected(records_df))
    txn.publish()
    return loaded_df


def _received(table: TableSpec) -> str:
    return f"{table.name}_received"
