"""Tests that the Voronoi top-k join matches brute force and replicates fewer rows when vectors are clustered."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.nearest import PartitionConfig, replicate, top_k_join
from tests.llm.corpus import with_colliding_columns, write_table

SMALL_TASK_LAYOUT = PartitionConfig(cell_size=20, group_size=8, block_size=50)


def table(spark, directory, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return with_colliding_columns(
        spark.read.parquet(write_table(directory, "embeddings", rows, schema))
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-60, 60, (12, 8))
    return (
        centroids[rng.integers(12, size=count)] + rng.integers(-3, 4, (count, 8))
    ).tolist()


def brute_force_top_k(vectors, query_ids, k, exclude_self):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(
            entry for entry in scores if entry[1] != query_id or not exclude_self
        )[:k]
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    ("k", "exclude_self", "layout"),
    [(5, True, SMALL_TASK_LAYOUT), (1000, False, PartitionConfig())],
)
def test_matches_brute_force_with_ties_skew_and_invalid_rows(
    spark, tmp_path, k, exclude_self, layout
):
    rng = random.Random(2)
    valid_vectors = (
        make_clustered_vectors(300)
        + [[9] * 8] * 150
        + [[rng.randint(-99, 99) for _ in range(8)] for _ in range(30)]
    )
    rng.shuffle(valid_vectors)
    vectors = dict(enumerate(valid_vectors)) | {
        -7: [0] * 8,
        -14: [],
        -21: [5, -5],
        -28: [1] * 11,
    }
    invalid_rows = [
        (700, None),
        (707, [1, None]),
        (714, [math.nan] * 8),
        (721, [math.inf] * 8),
        (None, [99] * 8),
    ]
    embeddings_df = table(
        spark, tmp_path, [*vectors.items(), (7, vectors[7]), *invalid_rows]
    )

    result_df = top_k_join(
        embeddings_df.filter("vec_id % 7 = 0"),
        embeddings_df,
        k,
        exclude_self=exclude_self,
        layout=layout,
    )

    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 7 == 0], k, exclude_self
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_clustered_data_has_low_replication_and_bounded_block_sizes(spark, tmp_path):
    vectors_df = table(
        spark, tmp_path, enumerate(make_clustered_vectors(1200))
    ).selectExpr("vec_id AS id", "embedding AS vector")

    queries_df, candidates_df = replicate(
        vectors_df.filter("id % 10 = 0"), vectors_df, 5, SMALL_TASK_LAYOUT
    )

    block_sizes = [
        row["count"]
        for row in candidates_df.groupBy("group", "part", "block").count().collect()
    ]
    assert (
        sum(block_sizes)
        < 0.25 * 1200 * queries_df.select("group", "part").distinct().count()
    )
    assert max(block_sizes) < 2 * SMALL_TASK_LAYOUT.block_size


def test_returns_no_rows_when_candidates_are_empty(spark, tmp_path):
    queries_df = table(spark, tmp_path, [(1, [1.0, 2.0])])
    assert top_k_join(queries_df, queries_df.limit(0), 3).isEmpty()
