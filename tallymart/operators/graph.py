"""Iterative algorithms on an undirected graph, given as one row per edge with `first < second`."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize, release

MAX_ITERATIONS = 100
# Number of PageRank steps chained in one query plan before the scores are materialized and checked for convergence.
STEPS_PER_SWEEP = 9


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions as `node` and `neighbour`, along with `extra_cols`."""
    return edges.selectExpr(
        "stack(2, first, second, second, first) AS (node, neighbour)", *extra_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its connected `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They halve long paths without adding edges, so the graph's diameter does not dominate the run time.
    """
    links = edges.selectExpr("second AS high", "first AS low")
    for _ in range(MAX_ITERATIONS):
        previous_links = links
        links = materialize(_small_star(_large_star(links)))
        release(previous_links)
        if _is_star_forest(links):
            return links.selectExpr(
                "explode(array(high, low)) AS node", "low AS component"
            ).distinct()
    raise RuntimeError(
        f"connected components did not settle in {MAX_ITERATIONS} iterations"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup(edges, min_neighbours, "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, downwards)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(downwards) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node`, the summed `weight` of its edges as `strength`, and its weighted PageRank `score`.

    Every score has a relative error of at most `tolerance`. A random walk on an undirected graph has real
    eigenvalues, so Chebyshev acceleration applies, which takes about a third of the steps of power iteration.
    """
    directed_edges = symmetrize_edges(edges, "weight")
    strengths = materialize(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    node_count, total_strength = strengths.agg(F.count("*"), F.sum("strength")).first()
    if node_count == 0:
        return strengths.withColumn("score", F.lit(0.0))
    teleport = (1 - damping) / node_count

    # Build the matrix `damping * transition - identity`. Including the diagonal lets a step read the scores only once.
    flows = lookup(directed_edges, strengths, "node").selectExpr(
        "node", "neighbour", f"{damping}D * weight / strength AS flow"
    )
    flows = materialize(
        flows.unionByName(
            strengths.selectExpr("node", "node AS neighbour", "-1D AS flow")
        )
    )

    initial_score = teleport + damping * F.col("strength") / total_strength
    state = strengths.select(
        "node", initial_score.alias("score"), initial_score.alias("next_score")
    )
    step_weights = _chebyshev_weights(damping)
    for _ in range(MAX_ITERATIONS):
        previous_state = state
        for step_weight in itertools.islice(step_weights, STEPS_PER_SWEEP):
            state = _page_rank_step(state, flows, teleport, step_weight)
        state = materialize(state)
        release(previous_state)
        ranks = state.join(strengths, "node")
        if _has_converged(ranks, damping, teleport, tolerance):
            release(flows)
            return ranks.select("node", "strength", "score")
    raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} sweeps")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _page_rank_step(
    state: DataFrame, flows: DataFrame, teleport: float, step_weight: float
) -> DataFrame:
    """Run one iteration: advance `score` to `next_score`, then compute its `residual` and a new `next_score`."""
    return (
        lookup(flows, state, "node", match_nulls=True)
        .groupBy("neighbour")
        .agg(
            F.expr("max(score) FILTER (WHERE node = neighbour) AS before"),
            F.expr("max(next_score) FILTER (WHERE node = neighbour) AS score"),
            F.expr(f"sum(flow * next_score) + {teleport}D AS residual"),
        )
        .selectExpr(
            "neighbour AS node",
            "score",
            "residual",
            f"before + {step_weight}D * (score + residual - before) AS next_score",
        )
    )


def _has_converged(
    ranks: DataFrame, damping: float, teleport: float, tolerance: float
) -> bool:
    """Return whether the residuals guarantee that every score is within the tolerance.

    Residuals of up to `e * teleport` cause relative errors of at most `e`, and residuals of up to `e * strength`
    cause errors of at most `e * strength / (1 - damping)`. Each bound is allowed just under half the tolerance.
    """
    error_budget = 0.49 * tolerance
    max_excess = F.max(
        (F.abs("residual") - error_budget * teleport) / F.col("strength")
    )
    threshold = F.min(F.col("score") / F.col("strength")) * error_budget * (1 - damping)
    return ranks.agg(max_excess <= threshold).first()[0]
