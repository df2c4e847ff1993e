"""Test distributed language model perplexities and quality rule counts against reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallymart.llm.language_model import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_language_model,
)
from tallymart.llm.quality_rules import Rules, apply_quality_rules, text_counts
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    make_edge_case_documents,
    random_text,
    split_words,
)


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = estimate_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: word_counts.total()
            for context, word_counts in self.followers.items()
        }
        self.claimed = {
            context: sum(
                self.discounted(context, count) for count in word_counts.values()
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [" begin"] * (self.order - 1) + split_words(text) + [" end"]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def discounted(self, context, count):
        min_count = self.min_count if len(context) + 1 == self.order else 1
        return (
            count - self.discounts[len(context) + 1][min(count, 3) - 1]
            if count >= min_count
            else 0
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        backoff_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return backoff_prob
        discounted_count = self.discounted(context, self.followers[context][ngram[-1]])
        return (
            discounted_count
            + (self.totals[context] - self.claimed[context]) * backoff_prob
        ) / self.totals[context]

    def log_perplexity(self, text):
        return -sum(
            math.log(self.probability(ngram)) for ngram in self.grams(text)
        ) / len(self.grams(text))


def make_skewed_text(rng, num_words, prefix="w"):
    return " ".join(f"{prefix}{int(rng.paretovariate(0.6))}" for _ in range(num_words))


def reference_text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert estimate_discounts({1: 100, 3: 20, 4: 10}) == FALLBACK_DISCOUNTS
    assert estimate_discounts({1: 9, 2: 1, 3: 9, 4: 1}) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    ("order", "min_count", "passes", "broadcast_entries"), [(2, 3, 2, 40), (3, 1, 1, 0)]
)
def test_perplexities_match_reference_model(
    spark, tmp_path, order, min_count, passes, broadcast_entries
):
    rng = random.Random(order)
    docs = [
        Doc(doc_id, make_skewed_text(rng, rng.randint(0, 80))) for doc_id in range(200)
    ] + make_edge_case_documents()
    docs_df = documents(spark, tmp_path, docs)
    reference = ReferenceKneserNeyModel(
        [doc.text for doc in docs[20:]], order, min_count
    )
    context = ("w1",) * (order - 1)
    vocabulary = [*reference.followers[()], "unseen"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    train_df = docs_df.filter("doc_id >= 20 OR doc_id IS NULL")
    model = train_language_model(train_df, order, min_count, passes, broadcast_entries)

    expected = {
        doc.doc_id: reference.log_perplexity(doc.text)
        for doc in docs
        if doc.doc_id is not None
    }
    assert dict(model.log_perplexities(docs_df, passes).collect()) == pytest.approx(
        expected, abs=1e-5
    )
    assert len(model.frequent.value[0]) <= broadcast_entries
    assert all(row["keys"] == sorted(row["keys"]) for row in model.shards.collect())


def test_text_counts_match_python_reference(spark, tmp_path):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a ", "a ", "é#\t", "\n", "\n", " \n", "<b>\r\n", "\u00a0"]
    docs = [
        Doc(i, "".join(rng.choices(fragments, k=i))) for i in range(120)
    ] + make_edge_case_documents()

    for row in collect_and_check_columns(text_counts(documents(spark, tmp_path, docs))):
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_text_counts(row.text)


def test_perplexity_thresholds_are_computed_per_language(spark, tmp_path):
    rng = random.Random(5)
    docs = [Doc(doc_id, make_skewed_text(rng, 150), "en") for doc_id in range(150)]
    docs += [Doc(doc_id, random_text(rng, 150), None) for doc_id in range(150, 200)]
    boilerplate = " ".join(f"stock{i}" for i in range(40))
    docs += [Doc(doc_id, boilerplate, "en") for doc_id in range(300, 310)]
    docs += [
        Doc(400, random_text(rng, 150), "en"),
        Doc(401, make_skewed_text(rng, 19)),
        Doc(402, f"{make_skewed_text(rng, 30)} " * 2),
    ]
    docs += [doc._replace(lang="odd") for doc in make_edge_case_documents()]
    docs_df = documents(spark, tmp_path, docs)
    rules = Rules(low_quantile=0.25, low_margin=1.0, high_margin=1.0)

    rows = apply_quality_rules(
        docs_df, rules, train_language_model(docs_df, passes=1)
    ).collect()

    rows_by_id = {row.doc_id: row for row in rows}
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in docs)
    assert all(rows_by_id[doc_id].kept for doc_id in range(200))
    assert rows_by_id[300].perplexity < rows_by_id[300].min_perplexity
    assert (
        rows_by_id[400].max_perplexity
        < rows_by_id[400].perplexity
        < rows_by_id[150].max_perplexity
    )
    verdicts = [
        (rows_by_id[doc_id].base_failed, rows_by_id[doc_id].kept)
        for doc_id in (300, 400, 401, 402, 9000, 9001)
    ]
    assert verdicts == [(False, False)] * 2 + [(True, False)] * 4
    assert {
        (row.n_words, row.perplexity, row.kept) for row in rows if row.doc_id is None
    } == {
        (30, None, True),
        (0, None, False),
    }
