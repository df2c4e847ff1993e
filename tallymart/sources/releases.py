"""Release manifests: point-in-time snapshots of the Parquet directories that make up each warehouse table.

A job writes new directories under `versions/<table>`, then commits by adding a small numbered manifest to
`releases` that lists the directories of every table. Readers use the latest manifest, so commits are atomic and
a failed job leaves the warehouse unchanged. Data directories are immutable and are reused by later releases.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tallymart.sources import folders

RELEASES_DIR = "releases"
VERSIONS_DIR = "versions"
# A table's directories are named `<WRITE_ID_COLUMN>=<id>`. Partitioned tables have
# `<MONTH_COLUMN>=<yyyy-MM or UNDATED_PARTITION>` subdirectories under them.
WRITE_ID_COLUMN = "stored_write"
MONTH_COLUMN = "stored_month"
UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class TableVersion:
    """A table's DDL schema, its data directories, and the release since which it has been append-only."""

    schema: str
    folders: Sequence[str]
    grown_since: int


@dataclass(frozen=True)
class Release:
    number: int = 0
    tables: Mapping[str, TableVersion] = field(default_factory=dict)

    @classmethod
    def newest(cls, spark: SparkSession, location: str) -> Release:
        """Load the latest release at `location`, or return an empty release 0 if nothing has been published."""
        if not folders.exists(spark, _get_release_path(location, 1)):
            return cls()
        # Release numbers are contiguous, so exponential search finds the latest without listing the directory.
        number, step = 1, 1
        while step:
            found = folders.exists(spark, _get_release_path(location, number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        tables = json.loads(
            folders.read_bytes(spark, _get_release_path(location, number))
        )["tables"]
        return cls(
            number, {name: TableVersion(**version) for name, version in tables.items()}
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Commit this release. Raises `FileExistsError` if another job already committed the same number."""
        folders.write_bytes(
            spark,
            _get_release_path(location, self.number),
            json.dumps(asdict(self)).encode(),
        )


def parse_partition_month(path: str) -> str:
    """Return the partition month of a data directory, or an empty string if the table is unpartitioned."""
    return path.partition(f"/{MONTH_COLUMN}=")[2]


def _get_release_path(location: str, number: int) -> str:
    return f"{location}/{RELEASES_DIR}/{number:010}.json"
