"""Document quality from a linear-chain conditional random field over lines (Lafferty, McCallum and Pereira, 2001).

Each line is labelled good or bad. Its unary score depends on its own shape features and those of the adjacent
lines, and a pairwise term couples adjacent labels. With two labels, every forward or backward message is a single
log-odds value.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymart.llm.arrays import (
    to_list_array,
    count_per_segment,
    lengths_to_offsets,
    distinct_mask,
    parent_indices,
    local_indices,
    find_runs,
    salt_hashes_by_row,
)
from tallymart.llm.fitting import (
    Examples,
    fit_logistic,
    minimise,
    sample_examples,
    sigmoid,
)
from tallymart.llm.tasks import text_slices, with_text_columns
from tallymart.llm.words import Words

# Character classes whose byte fractions are line features. Two more classes cover other ASCII and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "|",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_index
                for class_index, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES) + (byte > 127),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_SENTENCE_ENDS = list(b".?\"'")


@dataclass(frozen=True)
class Lines:
    """The lines of a batch of texts, excluding lines without words.

    Holds the line `counts` per text, and the `sizes` in bytes and `features` per line.
    """

    counts: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        line_lists = pc.split_pattern(texts.cast(pa.binary()).fill_null(b""), b"\n")
        words = Words(line_lists.flatten())
        has_words = words.counts > 0
        counts = count_per_segment(
            has_words, lengths_to_offsets(line_lists.value_lengths().to_numpy())
        )
        line_features = _extract_shape_features(words)[has_words]
        is_first = (local_indices(counts) == 0)[:, None]
        is_last = np.roll(is_first, -1)
        prev_features, next_features = (
            np.where(is_boundary, line_features, np.roll(line_features, shift, axis=0))
            for is_boundary, shift in ((is_first, 1), (is_last, -1))
        )
        features = np.hstack(
            [
                np.ones_like(is_first),
                is_first,
                is_last,
                line_features,
                prev_features,
                next_features,
            ]
        )
        return cls(counts, np.diff(words.text_offsets)[has_words], features)

    @cached_property
    def rows(self) -> np.ndarray:
        return parent_indices(self.counts)

    @cached_property
    def shares(self) -> np.ndarray:
        """Each line's length as a fraction of the total for its text."""
        return self.sizes / self.total(self.sizes)[self.rows]

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Line indices grouped by position, starting at the second line, to vectorize each step across texts."""
        positions = local_indices(self.counts)
        sort_indices = np.argsort(positions, kind="stable")
        return np.split(sort_indices, find_runs(positions[sort_indices])[0])[2:]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(float)


@dataclass(frozen=True)
class QualityModel:
    """A fitted line quality CRF.

    `weights` are the feature weights for the good label, and `coupling` is the pairwise score for equal adjacent
    labels. `calibration` holds the intercept and slope that map a document's `good_share` to a probability.
    """

    weights: np.ndarray
    coupling: float
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the `line_quality`, `good_share` and `score` columns.

        `line_quality` holds the marginal probability that each line with words is good, and `good_share` is their
        length-weighted mean. `score` is the probability that the document is good, and increases with `good_share`.

        Reads only `text`, without truncation, and needs no shuffle. A text that is null or has no words scores 0.
        """
        score_schema = "line_quality array<float>, good_share double, score double"
        return with_text_columns(docs, self._score_texts, score_schema, "text")

    def _score_texts(self, texts: pa.Array) -> dict[str, object]:
        lines = Lines.of(texts)
        marginals = forward_backward(
            lines, (lines.features * self.weights).sum(axis=1), self.coupling
        )[0]
        good_share = np.minimum(lines.total(marginals * lines.shares), 1)
        return {
            "line_quality": to_list_array(lines.counts, marginals.astype(np.float32)),
            "good_share": good_share,
            "score": np.where(
                lines.counts > 0,
                sigmoid(self.calibration[0] + self.calibration[1] * good_share),
                0,
            ),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 2000,
    max_bytes: int = 8 << 20,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Train the CRF on a sample of documents that `labels` marks as good (1) or bad (0).

    Samples up to `max_documents` and `max_bytes` of whole texts per label. Line labels are inferred from document
    labels: all lines of a good document are good. In a bad document, a line is bad if it resembles lines from bad
    documents more than lines from good ones, and the lowest-scoring line is always bad. With no training
    examples, every score is 0.5.
    """
    return fit_quality_model(
        sample_examples(docs, labels, label_col, max_documents, max_bytes), l2_penalty
    )


def fit_quality_model(examples: Examples, l2_penalty: float) -> QualityModel:
    batches = [
        Lines.of(examples.texts[rows])
        for rows in (slice(0), *text_slices(examples.texts))
    ]
    lines = Lines(
        *map(
            np.concatenate,
            zip(
                *((batch.counts, batch.sizes, batch.features) for batch in batches),
                strict=True,
            ),
        )
    )
    line_labels = _infer_line_labels(lines, examples.labels, l2_penalty)
    successor_indices = np.flatnonzero(local_indices(lines.counts) > 0)
    observed = np.append(
        line_labels @ lines.features,
        np.sum(line_labels[successor_indices] == line_labels[successor_indices - 1]),
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, agreements, log_partition = forward_backward(
            lines, lines.features @ parameters[:-1], parameters[-1]
        )
        expected = np.append(marginals @ lines.features, agreements)
        loss = (
            log_partition
            - observed @ parameters
            + l2_penalty / 2 * parameters @ parameters
        )
        return loss, expected - observed + l2_penalty * parameters

    parameters, _ = minimise(objective, np.zeros(len(observed)))
    weights = parameters[:-1]
    coupling = float(parameters[-1])
    good_share = lines.total(
        forward_backward(lines, lines.features @ weights, coupling)[0] * lines.shares
    )
    predictors = np.column_stack([np.ones(len(good_share)), good_share])
    calibration, _ = fit_logistic(
        predictors,
        examples.labels,
        examples.weights * (lines.counts > 0),
        l2_penalty / 20,
    )
    return QualityModel(weights, coupling, calibration)


def forward_backward(
    lines: Lines, unary_scores: np.ndarray, coupling: float
) -> tuple[np.ndarray, float, float]:
    """Return P(good) per line, the expected number of equal adjacent label pairs, and the log partition function.

    A label sequence scores the sum of its good lines' `unary_scores`, plus `coupling` per equal adjacent pair.
    """

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    forward = unary_scores.copy()
    backward = unary_scores.copy()
    for step in lines.steps:
        forward[step] += compute_message(forward[step - 1])
    for step in reversed(lines.steps):
        backward[step - 1] += compute_message(backward[step])

    has_prev = local_indices(lines.counts) > 0
    has_next = np.roll(has_prev, -1)
    left = forward[has_next]
    right = backward[has_prev]
    agreements = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    ).sum()
    log_partition = np.logaddexp(forward, np.where(has_next, coupling, 0)).sum()
    return sigmoid(forward + backward - unary_scores), agreements, log_partition


def _infer_line_labels(
    lines: Lines, doc_labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    weak_labels = doc_labels[lines.rows]
    class_weights = len(doc_labels) / np.bincount(doc_labels, minlength=2)[weak_labels]
    coefficients, _ = fit_logistic(
        lines.features, weak_labels, lines.shares * class_weights, l2_penalty
    )
    logits = lines.features @ coefficients
    min_logits = np.full(len(doc_labels), np.inf)
    np.minimum.at(min_logits, lines.rows, logits)
    return (
        (weak_labels == 1) | (logits > np.maximum(min_logits[lines.rows], 0))
    ).astype(float)


def _extract_shape_features(words: Words) -> np.ndarray:
    """Return a feature vector for each tokenized line, scaled to roughly unit magnitude."""
    sizes = np.diff(words.text_offsets)
    word_counts = np.maximum(words.counts, 1)
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * _NUM_CHAR_CLASSES, sizes)
        + _CHAR_CLASS_BY_BYTE[words.data]
    )
    char_class_counts = np.bincount(
        flat_indices, minlength=len(sizes) * _NUM_CHAR_CLASSES
    ).reshape(-1, _NUM_CHAR_CLASSES)

    salted_hashes = salt_hashes_by_row(words.rows, words.hashes)
    distinct_counts = np.bincount(
        words.rows[distinct_mask(salted_hashes)], minlength=len(sizes)
    )
    run_counts = np.bincount(
        words.rows[find_runs(salted_hashes)[0]], minlength=len(sizes)
    )
    word_lengths = words.ends - words.starts
    starts_uppercase = np.zeros(len(sizes))
    ends_sentence = np.zeros(len(sizes))
    has_words = words.counts > 0
    starts_uppercase[has_words] = (
        _CHAR_CLASS_BY_BYTE[words.data[words.starts[words.offsets[:-1][has_words]]]]
        == 1
    )
    ends_sentence[has_words] = np.isin(
        words.data[words.ends[words.offsets[1:][has_words] - 1] - 1], _SENTENCE_ENDS
    )
    return np.column_stack(
        [
            3 * np.sqrt(char_class_counts / np.maximum(sizes, 1)[:, None]),
            np.log(word_counts) / 2,
            np.log1p(np.bincount(words.rows, word_lengths, len(sizes)) / word_counts),
            3 * (1 - distinct_counts / word_counts),
            3 * (1 - run_counts / word_counts),
            3 * count_per_segment(word_lengths <= 3, words.offsets) / word_counts,
            starts_uppercase,
            ends_sentence,
        ]
    )
