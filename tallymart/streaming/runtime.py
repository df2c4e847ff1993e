"""Shared streaming utilities: file source readers, query execution, and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallymart.operators.grouping import first_per_group
from tallymart.operators.lineage import cached, materialize, release
from tallymart.sources import folders
from tallymart.sources.literals import create_literal_df
from tallymart.sources.schemas import BIGINT, TableSpec
from tallymart.sources.warehouse import Revision, Warehouse

# Approximate input limit per micro-batch, so little work is lost if the stream stops while processing a backlog.
MAX_BATCH_BYTES = 32 * 1024**3


def read_stream(
    source: Warehouse, table: TableSpec, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the files of a table as a stream, with its declared schema.

    A plain table is monitored for new files. A published table is pinned to its current release, so the stream
    only picks up later releases on restart.
    """
    path = source.path(table.name)
    if source.is_published(table.name):
        path = f"{source.versions_path(table.name)}/{{{','.join(source.release.tables[table.name].folders)}}}"
    elif folders.is_file(source.spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = source.path(f"{{{table.name}}}")
    reader = source.spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path).select(*table.columns)


def get_checkpoint_name(name: str, source: Warehouse, table: TableSpec) -> str:
    """Return a checkpoint name that changes when published rows are replaced, as streams only support appends."""
    return (
        f"{name}-{source.release.tables[table.name].grown_since}"
        if source.is_published(table.name)
        else name
    )


def run_stream(
    writer: DataStreamWriter,
    target: Warehouse,
    checkpoint_name: str,
    every: str | None = None,
) -> None:
    """Run a streaming query from its checkpoint in the target directory.

    By default, process the files available at startup and return. If `every` is a trigger interval such as
    "1 minute", keep polling for new files until stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option(
            "checkpointLocation", f"{target.location}/_checkpoints/{checkpoint_name}"
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class PartitionMergeSink:
    """Merges each micro-batch into a partitioned table exactly once, rewriting only the affected partitions.

    Partition overwrites are not atomic, so the full new contents are first written to a staging table, tagged
    with the batch ID. If Spark replays that batch after a restart, the staged rows are republished instead of
    being merged a second time.
    """

    target: Warehouse
    name: str
    partition: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]

    def __call__(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self._start_afresh(changes_df)
            return
        if self._is_staged(batch_id):
            # A stateful stream only commits its state when the batch is consumed.
            changes_df.write.format("noop").mode("overwrite").save()
        else:
            self._stage(changes_df, batch_id)
        staged_df = self.target.read_as(self._staging, changes_df.schema)
        self.target.write_partitions(self.name, staged_df, [self.partition])

    @property
    def _staging(self) -> str:
        return f"{self.name}_staging"

    def _start_afresh(self, changes_df: DataFrame) -> None:
        """Truncate the staging table and overwrite the target, since a new checkpoint restarts batch IDs at 0."""
        if self.target.has(self._staging):
            self.target.write(self._staging, changes_df.limit(0))
        self.target.write(self.name, changes_df, [self.partition])

    def _stage(self, changes_df: DataFrame, batch_id: int) -> None:
        with cached(changes_df):
            affected_partitions = [
                row[0] for row in changes_df.select(self.partition).distinct().collect()
            ]
            existing_df = self.target.read_as(self.name, changes_df.schema).filter(
                F.col(self.partition).isin(affected_partitions)
            )
            merged_df = self.merge(existing_df, changes_df)
            self.target.write(
                self._staging,
                merged_df.withColumn("batch_id", F.lit(batch_id).cast(BIGINT)),
            )

    def _is_staged(self, batch_id: int) -> bool:
        if not self.target.is_complete(self._staging):
            return False
        staged_row = self.target.read_as(
            self._staging, StructType().add("batch_id", BIGINT)
        ).first()
        return staged_row is not None and staged_row.batch_id == batch_id


@dataclass(frozen=True)
class UpsertSink:
    """Upserts each micro-batch by `key` exactly once, writing only the changed rows.

    `merge` takes the current rows for the changed keys and the changes, and returns the updated rows. These are
    appended with the batch ID, and `get_current_rows` selects the latest per key. After `max_folders` appends, the
    table is compacted to drop superseded rows. The last batch ID is published with the rows to detect replays.
    """

    target: Warehouse
    name: str
    key: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    max_folders: int = 32

    def __call__(self, changes_df: DataFrame, batch_id: int) -> None:
        progress_table = f"{self.name}_progress"
        transaction = Revision(self.target)
        # A stateful stream only commits its state when the batch is consumed, so materialize it even on a replay.
        changes_df = materialize(changes_df)
        if batch_id == 0:
            # A new checkpoint restarts batch IDs at 0, so data from any previous checkpoint must be discarded.
            transaction.replace(
                self.name, self._numbered(changes_df.limit(0), changes_df, batch_id)
            )
        elif self.target.table(progress_table).first().batch_id != batch_id:
            existing_df = self.target.table(self.name).join(
                changes_df, self.key, "left_semi"
            )
            table_df = transaction.append(
                self.name,
                self._numbered(
                    get_current_rows(existing_df, self.key), changes_df, batch_id
                ),
            )
            if len(transaction.draft.paths(self.name)) > self.max_folders:
                transaction.replace(
                    self.name,
                    first_per_group(table_df, [self.key], [F.desc("batch_id")]),
                )
        transaction.replace(
            progress_table,
            create_literal_df(
                changes_df.sparkSession, [(batch_id,)], "batch_id bigint"
            ),
        )
        transaction.publish()
        release(changes_df)

    def _numbered(
        self, existing_df: DataFrame, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        return self.merge(existing_df, changes_df).withColumn(
            "batch_id", F.lit(batch_id).cast(BIGINT)
        )


def get_current_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key from a table written by `UpsertSink`."""
    return first_per_group(df, [key], [F.desc("batch_id")]).drop("batch_id")
