"""Tests that mixture targets match an iterative redistribution reference and sampled copies approximate them."""

import math
import random
from collections import Counter

import pytest

from tallymart.llm.mixing import emit_mix, plan_mix
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    make_edge_case_documents,
    random_text,
    split_words,
)


def reference_mixture_targets(sizes, weights, word_budget):
    targets = {}
    while remaining_weights := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        words_per_weight = (word_budget - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in remaining_weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight
            for source, weight in remaining_weights.items()
        }
    return targets


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    sources = (
        ["web"] * 1500
        + ["Books"] * 400
        + ["code"] * 300
        + ["Ärzte"] * 160
        + ["tiny"] * 5
        + [None] * 200
    )
    random_docs = [
        Doc(i, random_text(rng, rng.randint(1, 60)), "en", source)
        for i, source in enumerate(sources)
    ]
    return [
        *random_docs,
        Doc(8000, "", "en", "blank"),
        *(doc._replace(source="odd") for doc in make_edge_case_documents()),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cyclic_weights_with_capped_sources_match_reference(spark, tmp_path, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = dict(
        zip(
            ["Books", "blank", "code", "odd", "tiny", "web", "Ärzte", None],
            [1, 2, 3] * 3,
        )
    )
    targets = reference_mixture_targets(sizes, weights, sizes.total())

    plan_df = plan_mix(
        documents(spark, tmp_path, docs).selectExpr(
            "*", "'old' AS rate", "'old' AS size"
        ),
        (1, 2, 3),
    )

    rows = collect_and_check_columns(plan_df)
    assert Counter(row[:4] for row in rows) == Counter(docs)
    for row in rows:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    for source in set(weights) - {"odd"}:
        sampled_words = sum(
            row.size * row.copies for row in rows if row.source == source
        )
        assert sampled_words == pytest.approx(targets[source], 0.02)
    emitted = Counter(emit_mix(plan_df).select("doc_id", "copy").collect())
    assert emitted == Counter(
        (row.doc_id, copy) for row in rows for copy in range(row.copies)
    )


def test_single_seed_sampling_matches_rates_and_is_independent_of_partitioning(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "'one word' AS text", "string(id % 3) AS source"
    )
    weights = {"0": 0.3, "1": 1.7}

    rows, repartitioned_rows = (
        plan_mix(df, weights, 2 / 3, seeds=[7]).collect()
        for df in (docs_df, docs_df.repartition(5))
    )

    assert sorted(rows) == sorted(repartitioned_rows)
    expected = {
        ("0", 0): 2100,
        ("0", 1): 900,
        ("1", 1): 900,
        ("1", 2): 2100,
        ("2", 0): 3000,
    }
    assert Counter((row.source, row.copies) for row in rows) == pytest.approx(
        expected, abs=80
    )
