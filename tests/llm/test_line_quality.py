"""Tests that CRF marginals match brute-force enumeration and the model learns line quality from document labels."""

import itertools
import random

import numpy as np
import pytest

from tallymart.llm.fitting import sample_examples
from tallymart.llm.line_quality import Lines, forward_backward, train_quality_model
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    labels,
    make_edge_case_documents,
    random_text,
)


def sentence(chance):
    return random_text(chance, chance.randint(8, 30)).capitalize() + "."


def junk(chance):
    """Generate a deliberately garbled line."""
    words = random_text(chance, chance.randint(8, 30)).split()
    return chance.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
    )


@pytest.mark.parametrize("coupling", [0.0, 1.7, -0.8])
def test_forward_backward_matches_brute_force(coupling):
    line_counts = np.array([3, 0, 1, 5, 0])
    unary_scores = np.random.default_rng(1).normal(size=line_counts.sum()) * 2
    marginals, agreements, log_partition = [], 0, 0
    for doc_scores in np.split(unary_scores, np.cumsum(line_counts)[:-1]):
        label_sequences = np.array(
            list(itertools.product([0, 1], repeat=len(doc_scores)))
        )
        agreement_counts = (label_sequences[:, 1:] == label_sequences[:, :-1]).sum(
            axis=1
        )
        weights = np.exp(label_sequences @ doc_scores + coupling * agreement_counts)
        marginals += list(weights @ label_sequences / weights.sum())
        agreements += weights @ agreement_counts / weights.sum()
        log_partition += np.log(weights.sum())

    result = forward_backward(
        Lines(line_counts, np.ones(9), np.zeros((9, 0))), unary_scores, coupling
    )

    assert result[0] == pytest.approx(marginals)
    assert result[1:] == pytest.approx((agreements, log_partition))


def test_learns_line_quality_from_document_labels_and_scores_edge_cases(
    spark, tmp_path
):
    rng = random.Random(2)
    line_generators = {1: [sentence] * 5, 0: [sentence, junk, junk, junk, junk]}
    docs = [
        Doc(i, "\n".join(make_line(rng) for make_line in line_generators[i % 2]))
        for i in range(300)
    ]
    good_text, bad_text = (
        "\n".join(make_line(rng) for _ in range(3000)) for make_line in (sentence, junk)
    )
    docs += [
        Doc(400, f"{good_text}\n \n{bad_text}"),
        Doc(401, docs[1].text, None, None),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, tmp_path, docs)
    label_rows = [(i, i % 2) for i in range(200)] + [
        (0, 0),
        (250, None),
        (None, 1),
        (9000, 1),
        (9001, 0),
    ]

    model = train_quality_model(docs_df, labels(spark, tmp_path, "quality", label_rows))

    rows = collect_and_check_columns(
        model.score(docs_df.selectExpr("*", "'old' AS score"))
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs)
    assert all(0 <= row.score <= 1 for row in rows)
    assert all((rows_by_id[i].score >= 0.3) == i % 2 for i in range(200, 300))
    assert (
        np.mean(np.round(rows_by_id[400].line_quality) == [1] * 3000 + [0] * 3000)
        > 0.99
    )
    assert rows_by_id[400].good_share == pytest.approx(
        len(good_text) / (len(good_text) + len(bad_text)), abs=0.02
    )
    assert rows_by_id[401].score == rows_by_id[1].score
    assert [rows_by_id[doc_id].score for doc_id in (9000, 9001, 9002)] == [0, 0, 0]


def test_sample_respects_limits_and_weights_restore_class_distribution(spark, tmp_path):
    docs = [Doc(i, "x" * (100 if i < 20 else 10)) for i in range(200)]
    labels_df = labels(
        spark, tmp_path, "quality", [(i, int(i < 20)) for i in range(200)]
    )

    examples = sample_examples(
        documents(spark, tmp_path, docs * 2),
        labels_df,
        "quality",
        max_documents=30,
        max_bytes=550,
    )

    assert np.bincount(examples.labels).tolist() == [30, 5]
    assert np.average(examples.labels, weights=examples.weights) == pytest.approx(0.1)
