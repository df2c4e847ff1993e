"""Tests that PartEnum has no false negatives and near-duplicate clusters match a brute-force comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest

from tallymart.llm import jaccard as join
from tallymart.llm.components import find_connected_components
from tallymart.llm.jaccard import find_near_duplicates
from tallymart.llm.signatures import PartEnum
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    make_edge_case_documents,
    random_text,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(shingle_sets, threshold_pct):
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            min_id, max_id = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return components


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["uno", "due"])
    return " ".join(words)


def make_numbered_text(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20), Fraction(1)]
)
def test_sets_at_the_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(1)
    scheme = PartEnum(threshold)
    for overlap in [*range(1, 60), 300, 2000] * 8:
        num_differences = int(overlap / threshold) - overlap
        num_left_only = rng.choice(
            [0, num_differences // 2, rng.integers(num_differences + 1)]
        )
        features = rng.integers(-(2**63), 2**63, overlap + num_differences)
        doc_freqs = rng.integers(2, 5, len(features))
        spans = (slice(overlap + num_left_only), slice(num_left_only, None))
        left_sigs, right_sigs = (
            scheme.signatures(len(features[span]), features[span], doc_freqs[span])
            for span in spans
        )
        assert set(left_sigs) & set(right_sigs)

        shared = slice(num_left_only, num_left_only + overlap)
        left_sigs, right_sigs = (
            scheme.signatures(len(features[span]), features[shared], doc_freqs[shared])
            for span in spans
        )
        assert set(left_sigs) & set(right_sigs)


def test_sets_that_are_half_boilerplate_share_no_signature():
    rng = np.random.default_rng(2)
    scheme = PartEnum(Fraction(4, 5))
    boilerplate = rng.integers(2**63, size=100)
    doc_freqs = np.repeat([500, 2], 100)
    feature_sets = [
        np.append(boilerplate, rng.integers(2**63, size=100)) for _ in range(500)
    ]
    signatures = [
        scheme.signatures(200, features, doc_freqs) for features in feature_sets
    ]
    assert max(Counter(np.concatenate(signatures).tolist()).values()) == 1


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 60)])
def test_components_match_brute_force(spark, tmp_path, width, percent):
    rng = random.Random(width)
    base = random_text(rng, 150)
    short_base = random_text(rng, 30)
    boilerplate = random_text(rng, 70)
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(200)]
    texts += [apply_random_edits(rng, short_base, rng.randint(1, 6)) for _ in range(40)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 30))}" for _ in range(40)
    ]
    texts += [
        make_numbered_text("chain", start, start + 60) for start in range(0, 100, 5)
    ]
    texts += [
        make_numbered_text("at", 0, 84),
        make_numbered_text("at", 0, 104),
        make_numbered_text("below", 0, 83),
        make_numbered_text("below", 0, 103),
    ]
    texts += [
        "One two",
        "ONE\tTWO ",
        "one two three",
        "Ärger",
        "ärger",
        "la " * 5,
        "la " * 90,
        "la " * 4,
    ]
    rng.shuffle(texts)
    docs = [
        Doc(i - 3, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents()

    result = find_near_duplicates(
        documents(spark, tmp_path, docs), width, percent / 100
    )

    shingle_sets = {
        doc.doc_id: shingles(doc.text, width) for doc in docs if doc.doc_id is not None
    }
    components = brute_force_components(shingle_sets, percent)
    expected = {
        doc_id: (len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components.items()
    } | {None: (None, None)}
    rows = collect_and_check_columns(result.documents)
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in rows
    ) == Counter((doc.doc_id, *expected[doc.doc_id]) for doc in docs)
    for left_id, right_id, jaccard in result.links.collect():
        assert (
            jaccard
            == len(shingle_sets[left_id] & shingle_sets[right_id])
            / len(shingle_sets[left_id] | shingle_sets[right_id])
            >= percent / 100
        )


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, tmp_path):
    base = random_text(random.Random(3), 120)
    docs = [Doc(i, f"{base} {i % 1500}") for i in range(3000)]

    result = find_near_duplicates(documents(spark, tmp_path, docs))

    assert result.documents.groupBy("component_id").count().collect() == [(0, 3000)]
    assert result.links.count() < 3000


def test_candidates_beyond_probe_limit_are_compared_in_later_passes(
    spark, tmp_path, monkeypatch
):
    top_per_group_spy = Mock(wraps=join.top_per_group)
    monkeypatch.setattr(join, "top_per_group", top_per_group_spy)
    monkeypatch.setattr(join, "MAX_PROBES", 2)
    # All twelve documents are close to the similarity threshold, but only those sharing `pair` tokens are linked.
    texts = [
        f"{make_numbered_text('all', 0, 84)} {make_numbered_text(f'pair{i // 2}-', 0, 10)} own{i}"
        for i in range(12)
    ]

    result = find_near_duplicates(
        documents(spark, tmp_path, [Doc(*fields) for fields in enumerate(texts)])
    )

    assert dict(result.documents.select("doc_id", "component_id").collect()) == {
        n: n - n % 2 for n in range(12)
    }
    assert [call.args[-1] for call in top_per_group_spy.call_args_list][:3] == [1, 2, 2]


@pytest.mark.parametrize("links_per_task", [25, 1000])
def test_connected_components_are_independent_of_partitioning(spark, links_per_task):
    nodes = random.Random(4).sample(range(-20, 70), 90)
    chains = [nodes[:60], nodes[60:88], nodes[88:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]

    components_df = find_connected_components(
        spark.createDataFrame(edges, "first long, second long"), links_per_task
    )

    assert sorted(components_df.collect()) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )
