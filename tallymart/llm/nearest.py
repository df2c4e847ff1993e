"""Exact top-k search by inner product as a Voronoi join (Lu, Shen, Chen and Ooi, "Efficient Processing of k
Nearest Neighbor Joins using MapReduce", 2012).

Data and queries are assigned to the cell of their nearest pivot. Cell summaries give every query a score lower
bound (`floor`) that k vectors are known to reach. Since `2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2`, this limits
how far a result can be from the query, and therefore how close to another cell's pivot. Each group of nearby
queries receives only the vectors that satisfy this bound, and scores them by matrix multiplication in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import flatten_lists, parent_indices, local_indices
from tallymart.llm.tasks import prepare_workers, materialize_and_cleanup
from tallymart.operators.grouping import first_per_group, top_per_group
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import release

SAMPLE_PER_PIVOT = 16
# Number of rows per matrix multiplication.
QUERY_CHUNK_SIZE = 128
# Bounds are relaxed by this fraction of the squared norms involved, well above any floating-point error.
EPSILON = 1e-9


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for the join; none of them affects the result.

    There is one pivot per `cell_size` vectors, up to `max_pivots`. At most `k + 2` vectors per pivot are broadcast.
    A task compares at most about `group_size` queries with `block_size` vectors, regardless of cell skew.
    """

    cell_size: int = 256
    max_pivots: int = 2048
    group_size: int = 512
    block_size: int = 16_384


@dataclass(frozen=True)
class _CellSummary:
    """The pivot, radius and maximum vector norm of each cell, and the vectors nearest each pivot (`witnesses`)."""

    pivots: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    witness_ids: np.ndarray
    witnesses: np.ndarray


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each query's top `k` matches by inner product: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Ties go to the smaller id. If there are fewer than `k` candidates, all are returned. `exclude_self` skips the
    vector with the query's own id. Scores are doubles, and exact for integer vectors up to 2**53. Rows with a null
    id or vector, or a null or non-finite component, are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df, candidate_df = replicate(
        _clean_vectors(queries, id_col, vector_col),
        _clean_vectors(data, id_col, vector_col),
        k,
        layout,
    )

    def search_block(block_queries: pa.Table, block_data: pa.Table) -> pa.Table:
        return _block_top_k(block_queries, block_data, k, exclude_self)

    task_keys = ["group", "part", "block"]
    matches = query_df.groupBy(*task_keys).cogroup(candidate_df.groupBy(*task_keys))
    matches = matches.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    top_matches = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def replicate(
    queries: DataFrame, data: DataFrame, k: int, layout: PartitionConfig
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and their candidate vectors to tasks keyed by `group`, `part` and `block`.

    Both inputs must have `id` and `vector` columns.
    """
    sc = data.sparkSession.sparkContext
    prepare_workers(data.sparkSession)
    vectors = materialize_and_cleanup(data)
    pivots = sc.broadcast(_choose_pivots(vectors, layout))
    assigned_df = materialize_and_cleanup(_place(vectors, pivots))
    release(vectors)
    cell_stats = assigned_df.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance"), F.max("length")
    )
    cell_stats = materialize_and_cleanup(
        cell_stats.toDF("cell", "size", "radius", "longest")
    )
    summary = sc.broadcast(_summarize_cells(assigned_df, cell_stats, pivots.value, k))

    query_schema = "id long, vector array<double>, cell int, floor double"
    query_df = materialize_and_cleanup(
        _place(queries, pivots).mapInArrow(
            partial(_add_score_lower_bounds, summary, k), query_schema
        )
    )
    groups = _group_cells(
        pivots.value,
        dict(query_df.groupBy("cell").count().collect()),
        layout.group_size,
    )
    query_df = query_df.withColumn(
        "group", F.get(F.expr(f"array({', '.join(map(str, groups))})"), "cell")
    )

    bounds = query_df.mapInArrow(
        partial(_compute_cell_bounds, summary), "group int, cell int, least double"
    )
    bounds = materialize_and_cleanup(
        bounds.groupBy("group", "cell").agg(F.min("least").alias("least"))
    )
    part_counts = query_df.groupBy("group").agg(
        F.ceil(F.count("*") / layout.group_size).alias("parts")
    )
    block_counts = (
        bounds.join(cell_stats, "cell")
        .groupBy("group")
        .agg(F.ceil(F.sum("size") / layout.block_size).alias("blocks"))
    )
    # Safe to broadcast: there are no more groups than pivots.
    split_counts = F.broadcast(
        materialize_and_cleanup(part_counts.join(block_counts, "group"))
    )

    def assign_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    filtered_df = (
        lookup(assigned_df, bounds, "cell")
        .filter("distance >= least")
        .join(split_counts, "group")
    )
    query_df = query_df.join(split_counts, "group").select(
        "group",
        assign_bucket("parts"),
        explode_buckets("blocks"),
        "id",
        "vector",
        "floor",
    )
    candidate_df = filtered_df.select(
        "group", explode_buckets("parts"), assign_bucket("blocks"), "id", "vector"
    )
    output_cols = ["group", "part", "block", "id", "vector"]
    return query_df.toDF(*output_cols, "floor"), candidate_df.toDF(*output_cols)


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return first_per_group(
        vectors.filter(F.isnotnull("id") & is_finite), ["id"], ["vector"]
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Components beyond `dim` would be multiplied by zero, so are dropped."""
    lengths, values = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), dim or 0)))
    matrix[parent_indices(lengths), local_indices(lengths)] = values
    return matrix[:, :dim]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + QUERY_CHUNK_SIZE]
        for batch in batches
        for start in range(0, len(batch), QUERY_CHUNK_SIZE)
    )


def _nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots**2).sum(axis=1) - 2 * points @ pivots.T, axis=1)


def _choose_pivots(vectors: DataFrame, layout: PartitionConfig) -> np.ndarray:
    """Choose pivots with a few k-means iterations on a sample of `SAMPLE_PER_PIVOT` vectors per pivot."""
    num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if num_vectors == 0:
        return np.zeros((1, 1))
    num_pivots = min(num_vectors // layout.cell_size + 1, layout.max_pivots)
    sample_table = (
        vectors.orderBy(F.xxhash64("id"), "id")
        .limit(SAMPLE_PER_PIVOT * num_pivots)
        .toArrow()
    )
    sample = _to_matrix(sample_table["vector"], max(dim, 1))
    pivots = np.unique(sample[:num_pivots], axis=0)
    for _ in range(4):
        cells = np.concatenate(
            [
                _nearest_pivot(chunk, pivots)
                for chunk in np.array_split(sample, len(sample) // QUERY_CHUNK_SIZE + 1)
            ]
        )
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _place(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            points = _to_matrix(batch["vector"], pivots.value.shape[1])
            cells = _nearest_pivot(points, pivots.value)
            distances, norms = (
                np.linalg.norm(matrix, axis=1)
                for matrix in (points - pivots.value[cells], points)
            )
            yield pa.record_batch(
                [*batch.columns, cells.astype(np.int32), distances, norms], output_cols
            )

    output_cols = ["id", "vector", "cell", "distance", "length"]
    return vectors.mapInArrow(
        assign_batches,
        "id long, vector array<double>, cell int, distance double, length double",
    )


def _summarize_cells(
    assigned_df: DataFrame, cell_stats: DataFrame, pivots: np.ndarray, k: int
) -> _CellSummary:
    radii = np.full(len(pivots), -np.inf)
    max_norms = np.zeros(len(pivots))
    for row in cell_stats.collect():
        radii[row.cell], max_norms[row.cell] = row.radius, row.longest
    witnesses = (
        top_per_group(assigned_df, ["cell"], ["distance", "id"], k + 1)
        .select("id", "vector")
        .toArrow()
    )
    return _CellSummary(
        pivots,
        radii,
        max_norms,
        witnesses["id"].to_numpy(),
        _to_matrix(witnesses["vector"], pivots.shape[1]),
    )


def _add_score_lower_bounds(
    summary: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add `floor`, each query's k-th highest score among the witness vectors, excluding its own id."""
    cell_summary: _CellSummary = summary.value
    for batch in _split_batches(batches):
        points = _to_matrix(batch["vector"], cell_summary.pivots.shape[1])
        scores = np.where(
            batch["id"].to_numpy()[:, None] == cell_summary.witness_ids,
            -np.inf,
            points @ cell_summary.witnesses.T,
        )
        lower_bounds = (
            _kth_best(scores, k)
            - EPSILON * np.linalg.norm(points, axis=1) * cell_summary.longest.max()
        )
        yield batch.select(["id", "vector", "cell"]).append_column(
            "floor", pa.array(lower_bounds)
        )


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(scores, -k, axis=1)[:, -k]
        if scores.shape[1] >= k
        else np.full(len(scores), -np.inf)
    )


def _group_cells(
    pivots: np.ndarray, query_counts: dict[int, int], group_size: int
) -> list[int]:
    """Return the group id of each cell.

    Greedily merges the unassigned cell with the most queries with its nearest unassigned neighbours, as long as
    their combined query count fits in `group_size`.
    """
    groups, unassigned = [0] * len(pivots), sorted(
        query_counts, key=lambda cell: (-query_counts[cell], cell)
    )
    while unassigned:
        nearest_cells = np.array(unassigned)[
            np.argsort(
                np.linalg.norm(pivots[unassigned] - pivots[unassigned[0]], axis=1),
                kind="stable",
            )
        ]
        num_cells = np.sum(
            np.cumsum([query_counts[cell] for cell in nearest_cells]) <= group_size
        )
        members = set(nearest_cells[: max(num_cells, 1)].tolist())
        for cell in members:
            groups[cell] = unassigned[0]
        unassigned = [cell for cell in unassigned if cell not in members]
    return groups


def _compute_cell_bounds(
    summary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each group's candidate cells with `least`, a lower bound on a result's distance from the cell's pivot."""
    cell_summary: _CellSummary = summary.value
    bounds_by_group: dict[int, np.ndarray] = {}
    for batch in _split_batches(batches):
        points = _to_matrix(batch["vector"], cell_summary.pivots.shape[1])
        score_bounds = batch["floor"].to_numpy()[:, None]
        groups = batch["group"].to_numpy()
        query_sq_norms = (points**2).sum(axis=1, keepdims=True)
        pivot_sq_norms = (cell_summary.pivots**2).sum(axis=1)
        tolerance = EPSILON * (
            query_sq_norms + pivot_sq_norms + cell_summary.longest**2
        )
        pivot_scores = points @ cell_summary.pivots.T

        sq_search_radii = (
            query_sq_norms + cell_summary.longest**2 - 2 * score_bounds + tolerance
        )
        pivot_distances = np.sqrt(
            np.maximum(
                query_sq_norms + pivot_sq_norms - 2 * pivot_scores - tolerance, 0
            )
        )
        triangle_bound = np.where(
            sq_search_radii < 0,
            np.inf,
            pivot_distances - np.sqrt(np.maximum(sq_search_radii, 0)),
        )
        # Cauchy-Schwarz: a vector scores at most its pivot's score plus the query norm times its distance to the pivot.
        cauchy_schwarz_bound = (score_bounds - pivot_scores - tolerance) / np.where(
            query_sq_norms > 0, np.sqrt(query_sq_norms), 1
        )
        min_distances = np.maximum(np.maximum(triangle_bound, cauchy_schwarz_bound), 0)
        for group in np.unique(groups).tolist():
            bounds_by_group[group] = np.minimum(
                min_distances[groups == group].min(axis=0),
                bounds_by_group.get(group, np.inf),
            )
    for group, min_distances in bounds_by_group.items():
        cells = np.flatnonzero(min_distances <= cell_summary.radii).astype(np.int32)
        yield pa.record_batch(
            {
                "group": np.full_like(cells, group),
                "cell": cells,
                "least": min_distances[cells],
            }
        )


def _block_top_k(
    queries: pa.Table, data: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top `k` matches within one block, dropping scores below its lower bound."""
    data = data.sort_by("id")
    ids = data["id"].to_numpy()
    vectors = _to_matrix(data["vector"])
    result_batches = [
        pa.record_batch({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
    ]
    for batch in _split_batches(queries.to_batches()):
        query_ids = batch["id"].to_numpy()
        scores = _to_matrix(batch["vector"], vectors.shape[1]) @ vectors.T
        if exclude_self:
            scores[query_ids[:, None] == ids] = -np.inf
        thresholds = np.maximum(_kth_best(scores, k), batch["floor"].to_numpy()).clip(
            np.finfo(float).min
        )
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        sort_indices = np.lexsort((-scores[rows, columns], rows))
        top_indices = sort_indices[local_indices(np.bincount(rows)) < k]
        rows = rows[top_indices]
        columns = columns[top_indices]
        result_batches.append(
            pa.record_batch(
                [query_ids[rows], ids[columns], scores[rows, columns]],
                result_batches[0].schema,
            )
        )
    return pa.Table.from_batches(result_batches)
