"""Test that two-dictionary compression detects sparse toxic words in ordinary text. The insults are synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.fitting import Examples
from tallymart.llm.toxicity import (
    fit_toxicity_model,
    train_toxicity_model,
    window_savings,
)
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    labels,
    make_edge_case_documents,
    random_text,
)

INSULTS = ["grumblewort", "snivvelpox", "quaxhead", "wretchling"]


def make_text_with_words(rng, injected_words):
    words = random_text(rng, rng.randint(40, 200)).split() + injected_words
    return " ".join(rng.sample(words, len(words)))


def test_scores_holdout_documents_hard_negatives_and_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    injected_words = [
        rng.sample(INSULTS, 2) if doc_id % 4 == 0 else ["grumbler", "wretched"]
        for doc_id in range(400)
    ]
    docs = [
        Doc(doc_id, make_text_with_words(rng, words))
        for doc_id, words in enumerate(injected_words)
    ]
    docs += [
        Doc(500, random_text(rng, 200_000) + " QUAXHEAD, you!"),
        Doc(501, docs[0].text, None, None),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, tmp_path, docs)
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (0, 1),
        (350, None),
        (None, 1),
        (9000, 1),
    ]

    model = train_toxicity_model(docs_df, labels(spark, tmp_path, "toxic", label_rows))

    rows = collect_and_check_columns(
        model.score(docs_df.selectExpr("*", "'old' AS score"))
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs)
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        (rows_by_id[doc_id].score >= 0.7) == (doc_id % 4 == 0)
        for doc_id in range(300, 400)
    )
    assert rows_by_id[500].toxic_windows == [200_000 // model.window]
    assert rows_by_id[501].score == rows_by_id[0].score
    assert [rows_by_id[doc_id].score for doc_id in (9000, 9001, 9002)] == [0, 0, 0]


def test_generalizes_to_unseen_variants_of_toxic_stem(spark, tmp_path):
    rng = random.Random(2)

    def make_variants(stem):
        return [
            stem + "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(3)
        ]

    injected_words = [
        make_variants("snivvel" if doc_id % 4 == 0 else "snivvo")
        for doc_id in range(400)
    ]
    assert len({word for words in injected_words for word in words}) == 1200
    docs_df = documents(
        spark,
        tmp_path,
        [
            Doc(doc_id, make_text_with_words(rng, words))
            for doc_id, words in enumerate(injected_words)
        ],
    )
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]

    model = train_toxicity_model(docs_df, labels(spark, tmp_path, "toxic", label_rows))

    flagged_df = model.score(docs_df).filter("doc_id >= 300 AND score >= 0.7")
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(300, 400, 4)
    )


def test_window_compresses_better_with_matching_dictionary():
    texts = pa.array(
        ["what a quaxhead", None, "what a lovely morning nothing known here"]
    )
    counts, savings = window_savings(
        texts, b"xxxxxxxx quaxhead xxxxxxxx", b"xxxxxxxx lovely morning xxxxxxxx", 4
    )
    assert counts.tolist() == [1, 0, 2]
    assert np.sign(savings).tolist() == [1, -1, 0]


@pytest.mark.parametrize(
    ("marks", "low", "high"), [([], 0.5, 0.5), ([0, 0], 0, 0.3), ([1, 1], 0.7, 1)]
)
def test_score_favors_observed_class_when_other_is_missing(spark, marks, low, high):
    examples = Examples(
        pa.array(["some words"] * len(marks), pa.string()),
        np.array(marks, int),
        np.ones(len(marks)),
    )
    assert (
        low
        <= fit_toxicity_model(examples, 5)
        .score(spark.sql("SELECT 'other words' AS text"))
        .first()
        .score
        <= high
    )
