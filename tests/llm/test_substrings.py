"""Test that anchor-based substring deduplication removes the same words as a brute-force n-gram comparison."""

import itertools
import random

import pytest

from tallymart.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    make_edge_case_documents,
    random_text,
    split_words,
)


def find_first_doc_per_ngram(docs, window):
    first_doc_ids = {}
    for doc in sorted(
        (doc for doc in docs if doc.doc_id is not None), key=lambda doc: doc.doc_id
    ):
        words = split_words(doc.text)
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc.doc_id)
    return first_doc_ids


def expected_removed_positions(doc, first_doc_ids, window):
    words = split_words(doc.text) if doc.doc_id is not None else []
    source_ids = [
        first_doc_ids[tuple(words[start : start + window])]
        for start in range(len(words) - window + 1)
    ]
    return {
        start + offset
        for start, source_id in enumerate(source_ids)
        if source_id < doc.doc_id
        for offset in range(window)
    }


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 40])
def test_difference_cover_has_common_shift_for_every_position_pair(period):
    cover = difference_cover(period)
    for i, j in itertools.product(range(period), repeat=2):
        assert any(
            (i + shift) % period in cover and (j + shift) % period in cover
            for shift in range(period)
        )
    assert len(cover) <= 2 * period**0.5


@pytest.mark.parametrize(("window", "period"), [(13, 7), (3, 3)])
def test_matches_brute_force_at_every_alignment(spark, tmp_path, window, period):
    rng = random.Random(window)
    texts, shared_text = [], random_text(rng, 60)
    for prefix_len, other_prefix_len, passage_len in itertools.product(
        range(period), range(period), (window - 1, window)
    ):
        passage = random_text(rng, passage_len)
        texts += [
            f"{random_text(rng, prefix_len)} {passage}",
            f"{random_text(rng, other_prefix_len)}\n{passage}\t{random_text(rng, 2)}",
        ]
    texts += [
        f"{random_text(rng, prefix_len)} {shared_text} {random_text(rng, 5)} {shared_text}"
        for prefix_len in range(40)
    ]
    texts += ["la " * 50, "la " * 20, shared_text]
    docs = (
        [Doc(i - 7, text) for i, text in enumerate(texts)]
        + make_edge_case_documents()
        + [Doc(None, shared_text)]
    )
    docs.append(Doc(10_000, max((doc.text or "" for doc in docs), key=len)[100:-100]))

    rows = collect_and_check_columns(
        remove_repeated_passages(documents(spark, tmp_path, docs), window, period)
    )

    first_doc_ids = find_first_doc_per_ngram(docs, window)
    expected = []
    for doc in docs:
        words, removed = split_words(doc.text), expected_removed_positions(
            doc, first_doc_ids, window
        )
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        expected.append(
            (doc.doc_id, len(words), len(removed), remaining_words, sorted(removed))
        )
    span_positions = [
        [
            start + offset
            for start, length in row.removed_spans
            for offset in range(length)
        ]
        for row in rows
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text), positions)
        for row, positions in zip(rows, span_positions)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {row.text for row in rows if row.n_removed == 0} <= {
        doc.text for doc in docs
    }
    assert [row.text for row in rows if row.doc_id == 9000] == [None]


def test_preserves_whitespace_in_remaining_text(spark, tmp_path):
    docs = [Doc(1, "x a b c y"), Doc(2, " Größe\n\na  b\tc end \n"), Doc(3, "a b c")]
    result_df = remove_repeated_passages(
        documents(spark, tmp_path, docs), window=3, period=2
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "x a b c y",
        2: " Größe\n\nend \n",
        3: "",
    }


def test_rejects_period_longer_than_window(spark, tmp_path):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, tmp_path, []), window=5, period=6)
