"""Tests that sequence packing keeps every token exactly once, is near-optimal, and has valid lower bounds."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallymart.llm import tokens
from tallymart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
)
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    make_edge_case_documents,
    random_text,
    with_colliding_columns,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    choices = {
        (*loads[:n], load + lengths[0], *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(lengths[1:], capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 11, 24])
def test_optimum_is_between_lower_bound_and_best_fit(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(200):
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 8))
        loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
        assert loads.max() <= capacity
        optimum = brute_force_min_bins(list(lengths), capacity)
        assert (
            sum(lengths) / capacity
            <= lower_bound(lengths, capacity)
            <= optimum
            <= len(loads)
        )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(10, 34), 100) == 5
    assert lower_bound(np.array([70] * 4 + [31] * 6), 100) == 6


def test_best_fit_selects_tightest_bin():
    assert best_fit_decreasing(np.array([1, 4, 5, 7]), 10).tolist() == [1, 1, 1, 0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 500)
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokens.Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    fragments = [
        *" \t\n\r\x0b\x0c\x00\x1c\x85\u00a0\u0301aJΣİ7.,😀",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(5)
        ]
        token_counts, token_ids = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(token_ids, np.cumsum(token_counts)[:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark, tmp_path):
    rng = random.Random(2)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    docs = [
        Doc(i, random_text(rng, rng.randint(1, 90))) for i in range(150)
    ] + make_edge_case_documents()
    docs += [Doc(200 + delta, "a " * (127 + delta)) for delta in (-1, 0, 1)]

    packed_df = pack(
        tokens.tokenize_and_split(
            documents(spark, tmp_path, docs), tokenizer_path, length=128
        ),
        capacity=128,
    )

    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous_packing(rows, 128) == len(sequences)
    actual, expected = Counter(), Counter()
    for row in rows:
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(token_ids.tolist())] += 1
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc in docs:
        token_ids = [
            *reference_tokenizer.encode(doc.text or "", add_special_tokens=False).ids,
            0,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), 128)):
            expected[
                doc.doc_id, chunk_index, start, tuple(token_ids[start : start + 128])
            ] += 1
    assert actual == expected


def test_exchanges_reduce_sequence_count_and_invalid_lengths_get_nulls(spark):
    length_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN 0 WHEN 2 THEN 101 ELSE 1 + pmod(hash(id), 100) END AS length"
    chunks_df = with_colliding_columns(
        spark.range(900, numPartitions=3).selectExpr(
            "id", length_expr, "'old' AS offset"
        )
    )
    sequence_counts = defaultdict(int)

    for exchanges in (0, 2):
        rows = sorted(
            collect_and_check_columns(
                pack(chunks_df, 100, partition_size=20, exchanges=exchanges)
            )
        )
        assert [row.id for row in rows] == list(range(900))
        assert [(row.sequence_id, row.offset) for row in rows[:3]] == [(None, None)] * 3
        sequence_counts[exchanges] = assert_contiguous_packing(rows[3:], 100)

    assert (
        lower_bound(np.array([row.length for row in rows[3:]]), 100)
        <= sequence_counts[2]
        < sequence_counts[0]
    )
