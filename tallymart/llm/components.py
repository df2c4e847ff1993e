"""Connected components of the duplicate graph, contracted locally in each task before a distributed merge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.tasks import prepare_workers, materialize_and_cleanup
from tallymart.operators.graph import connected_components
from tallymart.operators.lineage import release

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the (`first`, `second`) edges with `component`, the smallest node in its component.

    The edges are hash-partitioned into tasks of bounded size, and each task contracts its partition to star graphs.
    Results from multiple tasks are then merged by distributed star contraction. The result is materialized.
    """
    prepare_workers(edges.sparkSession)
    num_partitions = edges.count() // edges_per_task + 1
    partitioned_edges = edges.repartitionById(
        num_partitions, F.pmod(F.hash("first", "second"), F.lit(num_partitions))
    )
    local_components = materialize_and_cleanup(
        partitioned_edges.mapInArrow(_contract_edges, "node long, component long")
    )
    if num_partitions == 1:
        return local_components
    components = materialize_and_cleanup(
        connected_components(components_to_edges(local_components))
    )
    release(local_components)
    return components


def components_to_edges(components: DataFrame) -> DataFrame:
    """Return an edge from each component's root to each of its other nodes."""
    return components.filter("node != component").selectExpr(
        "component AS first", "node AS second"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.zeros((2, 0), np.int64),
        *([batch["first"].to_numpy(), batch["second"].to_numpy()] for batch in batches),
    ]
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
