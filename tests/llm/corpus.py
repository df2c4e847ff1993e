"""Small test corpora. All texts, words and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ba", "do", "fi", "gu", "ka", "le", "mi", "no", "pe", "ra", "so", "tü"]
VOCABULARY = SYLLABLES + [first + second for first in SYLLABLES for second in SYLLABLES]

# Names that collide with the operators' internal columns, plus one that requires quoting.
COLLIDING_COLUMNS = [
    "_result",
    "_keys",
    "_doc_id",
    "_item",
    "_seed",
    "_source",
    "_range",
    "_place",
    "_score",
    "row",
    "key",
]
COLLIDING_COLUMNS += [
    "keys",
    "node",
    "bucket",
    "weight",
    "label",
    "features",
    "suffix",
    "running_total",
    "item",
    "a.b c",
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents(first_id: int = 9000) -> list[Doc]:
    """Return documents covering nulls in every column, empty text, unusual characters, duplicates and text over 1 MB."""
    rng = random.Random(99)
    duplicate_doc = Doc(first_id + 4, random_text(rng, 40))
    return [
        Doc(first_id, None),
        Doc(first_id + 1, "", None, None),
        Doc(first_id + 2, " \t\r\n\x0b\x0c "),
        Doc(
            first_id + 3,
            "É\u00a0x \x00 \x1c 😀\u2028y <|endoftext|> e\u0301 " + "z" * 5000,
            None,
            None,
        ),
        duplicate_doc,
        duplicate_doc,
        Doc(first_id + 5, " ".join(f"{rng.getrandbits(144):x}" for _ in range(30_000))),
        Doc(None, random_text(rng, 30)),
        Doc(None, None, None, None),
    ]


def write_table(
    directory: Path,
    name: str,
    rows: Iterable[Sequence],
    schema: pa.Schema,
    num_files: int = 3,
) -> str:
    """Write rows round-robin across Parquet files so that Spark reads them as multiple partitions."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = directory / f"{name}.parquet"
    path.mkdir()
    for i in range(num_files):
        pq.write_table(
            pa.Table.from_pylist(records[i::num_files], schema), path / f"{i}.parquet"
        )
    return str(path)


def documents(spark: SparkSession, directory: Path, docs: Iterable[Doc]) -> DataFrame:
    """Return the documents as a Parquet-backed DataFrame with `COLLIDING_COLUMNS` added."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    return with_colliding_columns(
        spark.read.parquet(write_table(directory, "documents", docs, schema))
    )


def labels(
    spark: SparkSession, directory: Path, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    return spark.read.parquet(write_table(directory, "labels", rows, schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def collect_and_check_columns(df: DataFrame) -> list:
    """Collect the rows, asserting that column names are unique and `COLLIDING_COLUMNS` are present and unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    assert set(COLLIDING_COLUMNS) <= set(df.columns)
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows
