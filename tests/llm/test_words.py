"""Test byte-level word tokenization against a regex, and shared key detection against Python sets."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.exchange import COMPACTION_THRESHOLD, HashedKeys, find_shared_keys
from tallymart.llm.words import Words
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aab \t\n\r\x0b\x0c\x00\x08\x0e\x1c\u00a0é😀", max_size=60),
    max_size=6,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None, derandomize=True)
def test_tokenization_matches_regex_and_hashes_identify_words(texts):
    words = Words(pa.array(["before", *texts, "after"], pa.string())[1:-1])

    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert tokens == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes, strict=True)))
    )
    assert words.starts_window(3).sum() == sum(
        max(count - 2, 0) for count in words.counts
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = {"a" * i + "b" + "a" * (40 - i) for i in range(41)} | {
        "a" * length for length in range(1, 42)
    }
    assert len(set(Words(pa.array([" ".join(variants)])).hashes)) == len(variants)


@pytest.mark.parametrize("later_only", [False, True])
def test_bucket_compaction_preserves_shared_keys(spark, later_only):
    rng = random.Random(1)
    keys_by_doc = {
        doc_id: [0, *rng.choices(range(1, 60), k=10)] for doc_id in range(-2, 4)
    }
    num_padding_keys = COMPACTION_THRESHOLD // 4

    def extract_keys(batch):
        (doc_id,) = batch["doc_id"].to_pylist()
        hashes = np.append(
            keys_by_doc[doc_id],
            np.arange(num_padding_keys) + (doc_id + 3) * num_padding_keys,
        )
        return HashedKeys(np.zeros(len(hashes), np.int64), hashes, hashes)

    docs_df = spark.range(-2, 4, numPartitions=6).selectExpr(
        "1 - id AS doc_id", "'' AS text"
    )
    actual = {
        doc_id: sorted(keys)
        for doc_id, keys in find_shared_keys(
            docs_df, extract_keys, 1, later_only
        ).collect()
    }

    expected = defaultdict(set)
    for doc_id, keys in keys_by_doc.items():
        for other_id in keys_by_doc:
            if other_id < doc_id or (other_id > doc_id and not later_only):
                expected[doc_id] |= set(keys) & set(keys_by_doc[other_id])
    assert actual == {doc_id: sorted(keys) for doc_id, keys in expected.items()}
