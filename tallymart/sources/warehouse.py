"""Read and write the Parquet tables in a warehouse directory."""

from __future__ import annotations

import functools
import logging
import secrets
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions import periods
from tallymart.sources import folders
from tallymart.sources.calendar import build_calendar
from tallymart.sources.literals import create_literal_df
from tallymart.sources.releases import (
    MONTH_COLUMN,
    UNDATED_PARTITION,
    VERSIONS_DIR,
    WRITE_ID_COLUMN,
    Release,
    TableVersion,
    parse_partition_month,
)
from tallymart.sources.schemas import CALENDAR, PARTITION_DATE_COLUMNS, TableSpec

log = logging.getLogger(__name__)


class WarehouseError(Exception):
    """Raised when a table is missing, incomplete or has a schema mismatch, or a directory is unusable."""


class Warehouse:
    """A directory of Parquet tables.

    A table is either published (see `Revision`) or an unversioned `<name>.parquet` file or directory.
    An instance is pinned to the release it first loaded or last published, so it reads a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    @functools.cached_property
    def release(self) -> Release:
        return Release.newest(self.spark, self.location)

    def path(self, name: str) -> str:
        """Return the path of the unversioned table with this name."""
        return f"{self.location}/{name}.parquet"

    def versions_path(self, name: str) -> str:
        return f"{self.location}/{VERSIONS_DIR}/{name}"

    def paths(self, name: str, months: Collection[str] | None = None) -> list[str]:
        """Return a table's data paths, pruning partitions outside `months` where possible."""
        if not self.is_published(name):
            return [self.path(name)]
        data_dirs = self.release.tables[name].folders
        selected_dirs = [
            path
            for path in data_dirs
            if months is None or parse_partition_month(path) in ("", *months)
        ]
        return [f"{self.versions_path(name)}/{path}" for path in selected_dirs]

    def has(self, name: str) -> bool:
        return self.is_published(name) or folders.exists(self.spark, self.path(name))

    def is_published(self, name: str) -> bool:
        return name in self.release.tables

    def is_complete(self, name: str) -> bool:
        """Return whether the table's last `write` completed successfully."""
        return self.is_published(name) or folders.exists(
            self.spark, f"{self.path(name)}/_SUCCESS"
        )

    def read(
        self, table: TableSpec, months: Collection[str] | None = None
    ) -> DataFrame:
        """Validate and read a table, optionally filtering to rows whose `to_partition_month` is in `months`.

        Falls back to the default calendar if the warehouse has no calendar table.
        """
        if table is CALENDAR and not self.has(table.name):
            return build_calendar(self.spark)
        self.verify(table)
        df = self.read_as(table.name, table.schema, months)
        return (
            df
            if months is None
            else df.filter(_in_months(PARTITION_DATE_COLUMNS[table.name], months))
        )

    def read_as(
        self, name: str, schema: StructType, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table's `paths`, returning exactly the columns of `schema` in schema order."""
        paths = self.paths(name, months)
        if not paths:
            return create_literal_df(self.spark, [], schema.toDDL())
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if df.columns == schema.names else df.select(schema.names)

    def read_if_present(self, name: str, schema: StructType) -> DataFrame:
        """Like `read_as`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read_as(name, schema)
            if self.has(name)
            else create_literal_df(self.spark, [], schema.toDDL())
        )

    def table(self, name: str) -> DataFrame:
        """Read any table, such as a job's output, using its stored schema."""
        if self.is_published(name):
            return self.read_as(
                name, StructType.fromDDL(self.release.tables[name].schema)
            )
        return self.spark.read.parquet(self.path(name))

    def verify(self, *tables: TableSpec) -> None:
        """Raise `WarehouseError` listing any missing or incomplete tables, missing columns and type mismatches."""
        errors = [error for table in tables for error in self._problems(table)]
        if errors:
            raise WarehouseError(
                f"cannot use the tables in {self.location}: {'; '.join(errors)}"
            )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return it as stored. Existing data is preserved if computing `df` fails.

        A published table is replaced atomically. For an unversioned table, the data is staged first and then
        copied into place, and `read` rejects the table until the copy completes.
        """
        if self.is_published(name):
            transaction = Revision(self)
            transaction.replace(name, df)
            transaction.publish()
            return self.read_as(name, df.schema)
        if not self.has(name):
            return self._overwrite(name, df, partition_by, "static")
        staging_dir = folders.ScratchDirectory(self.spark)
        try:
            return self._overwrite(
                name,
                Warehouse(self.spark, staging_dir.path).write(name, df),
                partition_by,
                "static",
            )
        finally:
            staging_dir.remove()

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions of an unversioned table that are present in `df`, and return the full table."""
        return self._overwrite(name, df, partition_by, "dynamic")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an unversioned table and return the full table as stored."""
        # Writes with the same attempt ID share a temp directory, so one could commit files left by a failed write.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.path(name))
        return self.read_as(name, df.schema)

    def append_new(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Append rows whose non-null key is not already in the table, and return the full table as stored.

        This is idempotent, even after a partial write. The anti join only considers existing rows within the
        incoming range of the first key column, so increasing keys let the Parquet scan skip old files.
        """
        new_df = df
        if self.has(name):
            min_key, max_key = df.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
            existing_df = self.read_as(name, df.schema).filter(
                F.col(key_cols[0]).between(min_key, max_key)
            )
            new_df = df.join(existing_df, list(key_cols), "left_anti").select(
                df.columns
            )
        return self.append(name, new_df)

    def output(
        self, location: str | None, job_name: str, in_place: bool = False
    ) -> Warehouse:
        """Return the output warehouse for a job that reads this one, at `location` or a new shared path.

        The output location may only match this warehouse's location if the job merges `in_place`.
        """
        if location is None:
            location = folders.new_shared_path(self.spark, job_name)
        elif not in_place and folders.is_same_path(self.spark, location, self.location):
            raise WarehouseError(
                f"{job_name} cannot write to {location}: it would replace the tables it reads"
            )
        log.info("%s writes to %s", job_name, location)
        return Warehouse(self.spark, location)

    def superseded_folders(self) -> list[str]:
        """List directories the release does not reference. They are safe to delete when no reader or writer is active."""
        unreferenced_dirs = []
        for name in folders.list_subdirs(self.spark, f"{self.location}/{VERSIONS_DIR}"):
            root = self.versions_path(name)
            write_dirs = folders.list_subdirs(self.spark, root)
            data_dirs = {
                f"{root}/{path}"
                for write_dir in write_dirs
                for path in _list_partition_dirs(self.spark, root, write_dir)
            }
            unreferenced_dirs += sorted(data_dirs - set(self.paths(name)))
        return unreferenced_dirs

    def _overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> DataFrame:
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        df.write.options(**options).partitionBy(*partition_by).parquet(
            self.path(name), mode="overwrite"
        )
        return self.read_as(name, df.schema)

    def _problems(self, table: TableSpec) -> list[str]:
        path = self.path(table.name)
        if self.is_published(table.name):
            stored_schema = StructType.fromDDL(self.release.tables[table.name].schema)
        elif not self.has(table.name):
            return [f"{table.name} is missing"]
        elif folders.exists(self.spark, f"{path}/_temporary") and not self.is_complete(
            table.name
        ):
            return [f"{table.name} is unfinished"]
        else:
            try:
                stored_schema = _read_stored_schema(
                    self.spark, path, folders.get_path_fingerprint(self.spark, path)
                )
            except AnalysisException as error:
                return [
                    f"{table.name} is unfinished or unreadable ({error.getCondition()})"
                ]
        actual_types = {
            column.name: column.dataType.simpleString() for column in stored_schema
        }
        return [
            f"{table.name}.{name} should be {dtype.simpleString()} but is {actual_types.get(name, 'missing')}"
            for name, dtype in table.columns.items()
            if actual_types.get(name) != dtype.simpleString()
        ]


class Revision:
    """A multi-table transaction on `target`, whose changes become visible atomically on `publish`.

    Tables in `PARTITION_DATE_COLUMNS` are partitioned by month. A table not yet published in the target is
    initialized from `source`, which defaults to the target. Separate threads may modify different tables.
    """

    def __init__(self, target: Warehouse, source: Warehouse | None = None) -> None:
        self.target = target
        self._origin = source or target
        self._tables = dict(target.release.tables)
        # View of the pending release, for reading this transaction's uncommitted writes.
        self.draft = Warehouse(target.spark, target.location)
        self.draft.release = Release(target.release.number + 1, self._tables)

    def holder(self, name: str) -> Warehouse:
        """Return the warehouse that holds a table's existing rows.

        An auxiliary table, named `<table>_<purpose>`, resolves to the same warehouse as its parent table.
        """
        is_in_target = any(
            name == table or name.startswith(f"{table}_")
            for table in self.target.release.tables
        )
        return self.target if is_in_target else self._origin

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a full overwrite of a table. Like the other write methods, return the full staged table."""
        return self._add(name, df, [])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        if name in self._tables:
            return self._add(name, df, self._tables[name].folders)
        return self.replace(
            name, self.holder(name).read_if_present(name, df.schema).unionByName(df)
        )

    def replace_months(
        self, name: str, df: DataFrame, months: Collection[str]
    ) -> DataFrame:
        """Overwrite the given monthly partitions with `df`; other partitions keep their files."""
        if name in self._tables:
            return self._add(
                name,
                df,
                [
                    path
                    for path in self._tables[name].folders
                    if parse_partition_month(path) not in months
                ],
            )
        is_replaced = to_partition_month(PARTITION_DATE_COLUMNS[name]).isin(
            list(months)
        )
        existing_df = self.holder(name).read_if_present(name, df.schema)
        return self.replace(name, existing_df.filter(~is_replaced).unionByName(df))

    def withdraw(self, name: str) -> None:
        self._tables.pop(name, None)

    def publish(self) -> None:
        try:
            self.draft.release.save(self.target.spark, self.target.location)
        except FileExistsError as error:
            raise WarehouseError(
                f"another job changed {self.target.location} meanwhile; run this one again"
            ) from error
        self.target.release = self.draft.release

    def _add(self, name: str, df: DataFrame, retained_dirs: Sequence[str]) -> DataFrame:
        release_number = self.draft.release.number
        root = self.target.versions_path(name)
        write_dir = f"{WRITE_ID_COLUMN}=r{release_number}-{secrets.token_hex(6)}"
        if date_col := PARTITION_DATE_COLUMNS.get(name):
            # Rebalancing coalesces small partitions and splits large ones, so the file count scales with data volume.
            rebalanced_df = df.withColumn(
                MONTH_COLUMN, to_partition_month(date_col)
            ).hint("rebalance", MONTH_COLUMN)
            rebalanced_df.sortWithinPartitions(
                MONTH_COLUMN, date_col
            ).write.partitionBy(MONTH_COLUMN).parquet(f"{root}/{write_dir}")
            new_dirs = [
                path
                for path in _list_partition_dirs(df.sparkSession, root, write_dir)
                if parse_partition_month(path)
            ]
            if not new_dirs and not retained_dirs:
                # SQL queries over these directories need at least one file to infer the schema.
                new_dirs = [f"{write_dir}/{MONTH_COLUMN}={UNDATED_PARTITION}"]
                df.limit(0).write.parquet(f"{root}/{new_dirs[0]}")
        else:
            df.write.parquet(f"{root}/{write_dir}")
            new_dirs = [write_dir]
        previous = self._tables.get(name)
        append_only_since = (
            previous.grown_since
            if previous and len(retained_dirs) == len(previous.folders)
            else release_number
        )
        self._tables[name] = TableVersion(
            df.schema.toNullable().toDDL(),
            [*retained_dirs, *new_dirs],
            append_only_since,
        )
        return self.draft.read_as(name, df.schema)


def to_partition_month(date_col: str) -> Column:
    """Return a row's partition month as yyyy-MM, or `UNDATED_PARTITION` if its date is null."""
    return F.coalesce(periods.month_label(date_col), F.lit(UNDATED_PARTITION))


def read_tables(
    spark: SparkSession, location: str | Warehouse, *tables: TableSpec
) -> list[DataFrame]:
    """Read multiple tables from the same warehouse release, in the order given."""
    warehouse = (
        location if isinstance(location, Warehouse) else Warehouse(spark, location)
    )
    return [warehouse.read(table) for table in tables]


def _in_months(date_col: str, months: Collection[str]) -> Column:
    """Build a filter for rows in `months`. The lower bound enables predicate pushdown on unpartitioned tables."""
    min_date = F.array_min(
        F.lit([month for month in months if month != UNDATED_PARTITION]).cast(
            "array<date>"
        )
    )
    date_filter = (F.col(date_col) >= min_date) & to_partition_month(date_col).isin(
        list(months)
    )
    return (
        date_filter | F.isnull(date_col) if UNDATED_PARTITION in months else date_filter
    )


def _list_partition_dirs(spark: SparkSession, root: str, write_dir: str) -> list[str]:
    """List the monthly partition directories under `write_dir`, or `write_dir` itself if there are none."""
    month_dirs = [
        name
        for name in folders.list_subdirs(spark, f"{root}/{write_dir}")
        if name.startswith(f"{MONTH_COLUMN}=")
    ]
    return [f"{write_dir}/{month_dir}" for month_dir in month_dirs] or [write_dir]


@functools.lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, path: str, change_mark: tuple[int, int]
) -> StructType:
    """Read the Parquet schema. This triggers a Spark job, so it is cached until the path's fingerprint changes."""
    return spark.read.parquet(path).schema
