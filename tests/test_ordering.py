"""Tests that RangePartitionedWindow matches a standard Spark window regardless of range boundaries."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymart.operators.ordering import (
    RANGE_COLUMN,
    RangePartitionedWindow,
    ntile_from_position,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def numbers(spark):
    """Return rows with a hot key, many null keys, many small groups, tied and null sort keys, and offsetting values."""
    return spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 41) END AS key",
        "nullif(pmod(hash(id), 7), 3) AS sort",
        "pmod(hash(id, 1), 3) - 1 AS value",
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_totals_lag_and_lead_match_standard_window(numbers, group):
    window = RangePartitionedWindow(group, ["sort", "id"])
    result = window.with_totals(window.split(numbers), F.col("value"))
    result = window.with_next(
        window.with_previous(result, F.col("id"), "previous"), F.col("id"), "next"
    )

    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("sort", "id")
    expected = numbers.select(
        "id",
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
        F.lag("id").over(ordered_window),
        F.lead("id").over(ordered_window),
    )
    assert collect_sorted_rows(
        result, "id", "running_total", "group_total", "previous", "next"
    ) == collect_sorted_rows(expected)


def test_hot_key_is_split_across_ranges(numbers):
    ranges = RangePartitionedWindow(["key"], ["sort", "id"]).split(numbers)
    sizes = [
        size
        for _, size in ranges.filter("key = 'hot'")
        .groupBy(RANGE_COLUMN)
        .count()
        .collect()
    ]
    assert len(sizes) >= 4
    assert max(sizes) <= 100


def test_ntile_from_position_matches_ntile_for_every_group_size(spark):
    positions = spark.range(1, 24).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS place"
    )
    expected = F.ntile(5).over(Window.partitionBy("size").orderBy("place"))
    assert {
        matches
        for (matches,) in positions.select(
            ntile_from_position("place", "size", 5) == expected
        ).collect()
    } == {True}
