"""Toxicity scoring by compression distance: each text window is compressed with two zstandard dictionaries.

Toxic documents consist mostly of ordinary words, so zstandard's built-in trainer, which selects the most frequent
content, produces similar dictionaries for both classes. These dictionaries are trained discriminatively instead.
The toxic dictionary holds the words and prefixes that distinguish toxic texts. The ordinary dictionary holds
similar substrings from non-toxic texts, so a benign partial match compresses equally well with both. Neither has
entropy tables, so every matched byte counts in full.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import to_list_array, parent_indices, local_indices
from tallymart.llm.fitting import Examples, fit_logistic, sample_examples, sigmoid
from tallymart.llm.tasks import text_slices, with_text_columns
from tallymart.llm.words import Words

MIN_MATCH = 6
# Maximum length in bytes of a word prefix considered as a stem. Whole words have no length limit.
MAX_STEM = 16
DICTIONARY_BYTES = 110 << 10
# Candidate thresholds for flagging a window, in bytes saved. Calibration selects the best one.
THRESHOLDS = range(1, 9)
# Minimum toxic-to-ordinary frequency ratio for a term to enter the toxic dictionary.
MIN_ODDS = 16
# A toxic text is covered once the dictionary matches one in this many of its words, and at least two words.
WORDS_PER_MARKER = 100

_ZSTD_PARAMETERS = {
    "window_log": 18,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 5,
    "min_match": MIN_MATCH,
}
# Zstandard stores a block raw unless compression saves several bytes; this padding ensures it always compresses.
_PADDING = " " + "\x01" * 24
_NORMALIZATION_TABLE = np.array(
    [
        0x20 if byte < 0x20 or chr(byte) in string.punctuation else byte
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with two dictionaries, a `window` size in words, a `threshold` in bytes that the toxic
    dictionary must save to flag a window, and logistic `calibration` weights mapping flagged windows to a probability.
    """

    toxic: bytes
    ordinary: bytes
    window: int
    threshold: int
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `toxic_windows` (indices of the flagged windows) and `score` (toxicity probability).

        Uses only the full `text` column, ignoring case and ASCII punctuation. Null texts and texts with no words
        score 0. Does not shuffle.
        """
        output_schema = "toxic_windows array<long>, score double"
        return with_text_columns(
            docs, self._score_texts, output_schema, F.make_valid_utf8("text")
        )

    def _score_texts(self, texts: pa.Array) -> dict[str, object]:
        counts, savings = window_savings(texts, self.toxic, self.ordinary, self.window)
        flagged = savings >= self.threshold
        log_odds = (
            _calibration_features(counts, savings, self.threshold) * self.calibration
        ).sum(axis=1)
        flags_per_text = np.bincount(
            parent_indices(counts)[flagged], minlength=len(counts)
        )
        return {
            "toxic_windows": to_list_array(
                flags_per_text, local_indices(counts)[flagged]
            ),
            "score": np.where(counts > 0, sigmoid(log_odds), 0),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    window: int = 5,
    max_documents: int = 4000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train and calibrate a model on a sample of documents that `labels` marks toxic (1) or non-toxic (0).

    Samples whole texts, up to `max_documents` and `max_bytes` per label. Selects the window threshold with
    the lowest calibration loss. With no training examples, every score is 0.5.
    """
    utf8_docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return fit_toxicity_model(
        sample_examples(utf8_docs, labels, label_col, max_documents, max_bytes), window
    )


def fit_toxicity_model(examples: Examples, window: int) -> ToxicityModel:
    ordinary_doc_freqs = Counter(
        word
        for words in _word_sets(examples.texts.filter(examples.labels == 0))
        for word in words
    )
    markers = _select_toxic_markers(
        examples.texts.filter(examples.labels == 1), ordinary_doc_freqs
    )
    marker_set = set(markers)
    confusables = _find_confusable_substrings(
        markers,
        (
            word
            for word in ordinary_doc_freqs
            if marker_set.isdisjoint(_word_prefixes(word))
        ),
    )
    toxic_dict, ordinary_dict = (
        b"\0".join([bytes(8), *entries, bytes(8)])
        for entries in (markers[::-1], confusables)
    )

    slices = (slice(0), *text_slices(examples.texts))
    batch_results = [
        window_savings(examples.texts[rows], toxic_dict, ordinary_dict, window)
        for rows in slices
    ]
    counts, savings = (
        np.concatenate(arrays) for arrays in zip(*batch_results, strict=True)
    )
    fits = {
        threshold: fit_logistic(
            _calibration_features(counts, savings, threshold),
            examples.labels,
            examples.weights,
            penalty=0.1,
        )
        for threshold in THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][1])
    return ToxicityModel(
        toxic_dict, ordinary_dict, window, best_threshold, fits[best_threshold][0]
    )


def window_savings(
    texts: pa.Array, toxic_dict: bytes, ordinary_dict: bytes, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window count per text and the bytes saved per window by the toxic vs. the ordinary dictionary."""
    words = Words(_normalize_texts(texts))
    offsets = np.append(
        words.starts[words.positions % window == 0], len(words.data)
    ).astype(np.int32)
    windows = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data)
    )
    padded = pc.binary_join_element_wise(
        " ", pc.ascii_rtrim_whitespace(windows), _PADDING, ""
    )
    payloads = padded.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ordinary_sizes, toxic_sizes = (
        np.fromiter(
            map(len, map(_build_compressor(dictionary).compress, payloads)),
            np.int64,
            len(payloads),
        )
        for dictionary in (ordinary_dict, toxic_dict)
    )
    return -(-words.counts // window), ordinary_sizes - toxic_sizes


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, **_ZSTD_PARAMETERS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _calibration_features(
    counts: np.ndarray, savings: np.ndarray, threshold: int
) -> np.ndarray:
    """Build per-text features: intercept, flagged window count, excess savings, window count and flagged ratio."""
    flagged = savings >= threshold
    rows = parent_indices(counts)[flagged]
    flagged_counts = np.bincount(rows, minlength=len(counts))
    excess = np.bincount(rows, savings[flagged] - threshold + 1, len(counts))
    flagged_ratio = flagged_counts / np.maximum(counts, 1)
    return np.column_stack(
        [
            np.ones(len(counts)),
            *np.log1p([flagged_counts, excess, counts]),
            4 * np.sqrt(flagged_ratio),
        ]
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace ASCII punctuation and control characters with spaces."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    _, offsets, data = lowered.buffers()
    normalized = _NORMALIZATION_TABLE[np.frombuffer(data or b"", np.uint8)]
    return pa.StringArray.from_buffers(len(lowered), offsets, pa.py_buffer(normalized))


def _word_sets(texts: pa.Array) -> Iterator[set[bytes]]:
    """Yield the distinct words of each text, padded with a space on both sides."""
    return (
        {b" %b " % word for word in text.as_py().split()}
        for text in _normalize_texts(texts).cast(pa.binary())
    )


def _word_prefixes(word: bytes) -> list[bytes]:
    """Return the prefixes long enough for zstandard to match, followed by the whole word."""
    return [
        *(word[:end] for end in range(MIN_MATCH, min(len(word), MAX_STEM + 1))),
        word,
    ]


def _count_prefixes(word_counts: Mapping[bytes, int]) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for word, count in word_counts.items():
        for prefix in _word_prefixes(word):
            counts[prefix] += count
    return counts


def _find_significant_terms(
    toxic_doc_freqs: Mapping[bytes, int], ordinary_doc_freqs: Mapping[bytes, int]
) -> list[bytes]:
    """Return words and prefixes overrepresented in toxic texts, by descending significance and then length."""
    if not toxic_doc_freqs or not ordinary_doc_freqs:
        return []
    toxic_counts = _count_prefixes(toxic_doc_freqs)
    ordinary_counts = _count_prefixes(ordinary_doc_freqs)
    toxic_total = sum(toxic_doc_freqs.values())
    toxic_prior = toxic_total / (toxic_total + sum(ordinary_doc_freqs.values()))

    def log_likelihood_ratio(term: bytes) -> float:
        counts_and_priors = (
            (toxic_counts[term], toxic_prior),
            (ordinary_counts[term], 1 - toxic_prior),
        )
        total = toxic_counts[term] + ordinary_counts[term]
        return sum(
            count * math.log(count / total / prior)
            for count, prior in counts_and_priors
            if count
        )

    min_ratio = MIN_ODDS * toxic_prior / (1 - toxic_prior)
    candidates = [
        term
        for term, count in toxic_counts.items()
        if count > max(1, min_ratio * ordinary_counts[term])
    ]
    # Scale the cutoff with the number of terms tested; a few dozen still reach it by chance.
    min_score = math.log(len(toxic_counts) / 50)
    ranked = sorted(
        ((log_likelihood_ratio(term), len(term), term) for term in candidates),
        reverse=True,
    )
    return [term for score, _, term in ranked if score > min_score]


def _select_toxic_markers(
    toxic_texts: pa.Array, ordinary_doc_freqs: Mapping[bytes, int]
) -> list[bytes]:
    """Greedily select toxic words and prefixes, most significant first, up to the dictionary size limit.

    A prefix pools the counts of its inflected and compound forms and also matches unseen ones. No marker is a
    prefix of another. A candidate is skipped if at least 90% of its texts are already covered, which excludes
    rare words that only happen to occur in a heavily duplicated toxic text.
    """
    word_postings: dict[bytes, list[int]] = defaultdict(list)
    distinct_word_counts = []
    for text_index, words in enumerate(_word_sets(toxic_texts)):
        distinct_word_counts.append(len(words))
        for word in words:
            word_postings[word].append(text_index)

    candidates = _find_significant_terms(
        {word: len(postings) for word, postings in word_postings.items()},
        ordinary_doc_freqs,
    )
    marker_postings: dict[bytes, list[int]] = {marker: [] for marker in candidates}
    for word, postings in word_postings.items():
        for marker in marker_postings.keys() & _word_prefixes(word):
            marker_postings[marker] += postings

    matches_needed = np.maximum(2, np.array(distinct_word_counts) / WORDS_PER_MARKER)
    selected = set()
    selected_prefixes = set()
    remaining_bytes = DICTIONARY_BYTES
    for marker, postings in marker_postings.items():
        is_new = marker not in selected_prefixes and selected.isdisjoint(
            _word_prefixes(marker)
        )
        if (
            is_new
            and len(marker) < remaining_bytes
            and len(set(postings)) > 1
            and np.mean(matches_needed[postings] > 0) > 0.1
        ):
            selected.add(marker)
            selected_prefixes.update(_word_prefixes(marker))
            remaining_bytes -= len(marker) + 1
            matches_needed[postings] -= 1
    return [marker for marker in candidates if marker in selected]


def _find_confusable_substrings(
    toxic_entries: list[bytes], ordinary_words: Iterable[bytes]
) -> list[bytes]:
    """Return the maximal substrings of ordinary words that zstandard could also match in a toxic entry."""
    content = b"\0".join(toxic_entries)
    ngrams = {content[start : start + MIN_MATCH] for start in range(len(content))}
    substrings = set()
    for word in ordinary_words:
        last_match_end = 0
        for start in range(len(word) - MIN_MATCH + 1):
            if word[start : start + MIN_MATCH] in ngrams:
                end = max(start + MIN_MATCH, last_match_end)
                while end < len(word) and word[start : end + 1] in content:
                    end += 1
                if end > last_match_end:
                    substrings.add(word[start:end])
                    last_match_end = end
    return sorted(substrings)
