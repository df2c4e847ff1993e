"""Small DataFrames built from driver-side values, such as a manifest or model weights."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame of numbers and strings.

    Unlike `createDataFrame`, this does not start Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )
