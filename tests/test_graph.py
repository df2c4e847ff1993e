import itertools
import random

import numpy as np
import pytest

from tallymart.operators import graph
from tallymart.plans import queries
from tests.support import rows


def exact_page_rank(edges, damping=0.85):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    system = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes))),
            strict=True,
        )
    )


def test_connected_components_of_long_chains_star_and_clique(spark):
    shuffled = random.Random(2).sample(range(1000), 1000)
    chain = shuffled[:900]
    star = shuffled[900:990]
    clique = shuffled[990:]
    sorted_chain = range(1000, 1300)
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(sorted_chain),
        *itertools.combinations(clique, 2),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "first int, second int"
    )

    expected = [
        (node, min(component))
        for component in (chain, star, clique, sorted_chain)
        for node in component
    ]
    assert sorted(graph.connected_components(edges_df).collect()) == sorted(expected)


def test_page_rank_of_hub_path_and_isolated_pair(spark):
    edges = [(0, leaf, 1 + leaf**2) for leaf in range(1, 300)]
    edges += [(node, node + 1, 5) for node in range(299, 340)] + [(500, 501, 7)]
    edges_df = spark.createDataFrame(edges, "first int, second int, weight long")

    scores = dict(graph.page_rank(edges_df).select("node", "score").collect())

    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-3)


def test_product_centrality_on_sample_tables(spark, sample_folder):
    rules = rows(
        queries.cross_sell_rules(spark, sample_folder),
        "antecedent_id",
        "consequent_id",
        "together",
    )

    ranked = queries.product_centrality(spark, sample_folder).collect()

    assert {row.product_id: row.score for row in ranked} == pytest.approx(
        exact_page_rank(rules), rel=1e-3
    )
    assert all(
        row.link_weight == sum(n for a, _, n in rules if a == row.product_id)
        for row in ranked
    )


def test_product_centrality_is_empty_without_edges(spark, empty_folder):
    assert queries.product_centrality(spark, empty_folder).isEmpty()
