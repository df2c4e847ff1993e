"""Merge a batch of CSV files into the star schema in a single transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.jobs import csv_loads
from tallymart.jobs.build import control_figures
from tallymart.jobs.concurrency import map_concurrently
from tallymart.operators.grouping import merge_summaries
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import cached
from tallymart.sources.csv_records import DATASETS, read_dataset_lines, parse_records
from tallymart.sources.literals import create_literal_df
from tallymart.sources.schemas import (
    BUDGET,
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    REPS,
    SALES,
    STAR_SOURCES,
    TableSpec,
)
from tallymart.sources.warehouse import Revision, Warehouse

_DIMENSIONS = {"customer": CUSTOMERS, "product": PRODUCTS, "rep": REPS}
_FACTS = {"budget": BUDGET, "sales": SALES}
_LOAD_STATS_SCHEMA = "table_name string, delivered bigint, inserted bigint, replaced bigint, rejected bigint"

LoadStats = tuple[str, int, int, int, int]


def warehouse_delivery_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a CSV batch into the five star schema tables and return load statistics per table.

    `source` is the warehouse directory, and `output` may be the same path. Each merge starts from the table
    published in `output`, falling back to the one in `source`. `delivery` is a directory of CSV files, identified
    by their headers, or of tables holding their raw lines; it defaults to `source`.

    Dimension records are upserted by ID. Budget and sales records are appended, except for sales with a foreign
    key missing from the merged dimension or the calendar. Rejected records go to the quarantine tables.
    All tables are published atomically, and previously received fact records are skipped.
    """
    warehouse = Warehouse(spark, source)
    txn = Revision(warehouse.output(output, "delivery", in_place=True), warehouse)
    for table in STAR_SOURCES:
        txn.holder(table.name).verify(table)
    lines = read_dataset_lines(Warehouse(spark, delivery or source), *DATASETS)
    records = {
        dataset: parse_records(lines[dataset], table)
        for dataset, table in DATASETS.items()
    }

    def merge_dimension(dataset: str) -> LoadStats:
        return _merge_dimension(records[dataset], txn, _DIMENSIONS[dataset])

    def merge_facts(dataset: str) -> LoadStats:
        return _merge_facts(records[dataset], txn, _FACTS[dataset])

    load_stats = map_concurrently(spark, merge_dimension, _DIMENSIONS)
    if warehouse.has(CALENDAR.name) and not txn.target.has(CALENDAR.name):
        txn.replace(CALENDAR.name, warehouse.read(CALENDAR))
    load_stats += map_concurrently(spark, merge_facts, _FACTS)
    txn.publish()

    totals = [
        control_figures(table, txn.target.read(table)).drop("null_cells")
        for table in STAR_SOURCES
    ]
    return merge_summaries(
        [create_literal_df(spark, load_stats, _LOAD_STATS_SCHEMA), *totals],
        ["table_name"],
    )


def _merge_dimension(
    parsed_df: DataFrame, txn: Revision, table: TableSpec
) -> LoadStats:
    existing_df = txn.holder(table.name).read(table)
    dim_keys_df = (
        existing_df.select(*table.key).distinct().withColumn("replaces", F.lit(True))
    )
    with cached(
        lookup(
            csv_loads.reject_duplicate_keys(parsed_df, table),
            dim_keys_df,
            table.key,
            "left",
        )
    ) as records_df:
        incoming_df = csv_loads.filter_accepted(records_df).select(*table.columns)
        txn.replace(
            table.name,
            existing_df.join(incoming_df, list(table.key), "left_anti").unionByName(
                incoming_df
            ),
        )
        rejected_df = csv_loads.rejected(records_df)
        prior_rejects_df = txn.holder(table.quarantine).read_if_present(
            table.quarantine, rejected_df.schema
        )
        txn.append(
            table.quarantine,
            rejected_df.join(prior_rejects_df, rejected_df.columns, "left_anti"),
        )
        return _compute_load_stats(table, records_df)


def _merge_facts(parsed_df: DataFrame, txn: Revision, table: TableSpec) -> LoadStats:
    for key, dimension in table.foreign_keys.items():
        dim_keys_df = (
            txn.draft.read(dimension)
            .select(key)
            .distinct()
            .withColumn("found", F.lit(True))
        )
        orphan_reason = F.when(F.isnotnull(key) & F.isnull("found"), f"unknown {key}")
        parsed_df = (
            lookup(parsed_df, dim_keys_df, key, "left")
            .withColumn("reason", F.coalesce("reason", orphan_reason))
            .drop("found")
        )
    with cached(csv_loads.flag_new_records(parsed_df, txn, table)) as records_df:
        csv_loads.append_facts(records_df, txn, table, list(table.columns))
        return _compute_load_stats(
            table, records_df.withColumn("replaces", F.lit(False))
        )


def _compute_load_stats(table: TableSpec, records_df: DataFrame) -> LoadStats:
    counts_df = records_df.selectExpr(
        "count(*)", "count_if(reason IS NULL AND replaces)", "count(reason)"
    )
    delivered, replaced, rejected = counts_df.first()
    return table.name, delivered, delivered - replaced - rejected, replaced, rejected
