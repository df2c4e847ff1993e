"""Filter documents with count-based heuristics and per-language perplexity bounds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import count_per_segment, find_runs, salt_hashes_by_row
from tallymart.llm.language_model import LanguageModel, train_language_model
from tallymart.llm.tasks import join_lookup, materialize_and_cleanup, with_text_columns
from tallymart.llm.words import Words
from tallymart.operators.lineage import release

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of its words are in repeated n-grams.

    Log perplexity bounds are computed per language over the documents that pass the base rules: `low_quantile`
    minus `low_margin`, and `high_quantile` plus `high_margin`. Margins are in nats per word. Without them, the
    quantiles would reject documents even from a uniformly clean corpus. The lower bound is lenient because the
    model was trained on these documents and assigns very low perplexity to heavily duplicated text.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    low_quantile: float = 0.01
    low_margin: float = 1.0
    high_quantile: float = 0.75
    high_margin: float = 1.25


def text_counts(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics, all of which are 0 for null or empty text.

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: number of symbol characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a `REPEAT_WINDOW`-word n-gram that repeats within the text.
    """
    return with_text_columns(docs, _compute_text_counts, _COUNTS_SCHEMA, "text")


def apply_quality_rules(
    docs: DataFrame, rules: Rules = Rules(), model: LanguageModel | None = None
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns `doc_id`, `lang`, the `text_counts` columns, `base_failed`, `perplexity`, the language's
    `min_perplexity` and `max_perplexity`, and `kept`. Other input columns are dropped.

    If `model` is omitted, one is trained on all documents. Bounds use exact quantiles over the whole corpus,
    rounded to 0.01 nats; a null language forms its own group. Null and empty texts fail the base rules. Duplicate
    rows are all counted and get the same result. Rows with a null id have no perplexity, so only the base rules
    apply to them.
    """
    language_model = model or train_language_model(docs)
    perplexities_df = language_model.log_perplexities(docs)
    if model is None:
        release(language_model.shards)
        language_model.frequent.unpersist()

    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    counts_df = text_counts(docs.select("doc_id", "lang", "text")).drop("text")
    metrics_df = materialize_and_cleanup(
        join_lookup(
            counts_df.withColumn("base_failed", is_too_short | is_repetitive),
            perplexities_df,
            "doc_id",
        )
    )
    release(perplexities_df)

    # Spark's exact percentile keeps one counter per distinct value, so rounding bounds its memory use.
    rounded_log_perplexity = F.round("log_perplexity", 2)
    min_perplexity = F.exp(
        F.percentile(rounded_log_perplexity, rules.low_quantile) - rules.low_margin
    ).alias("min_perplexity")
    max_perplexity = F.exp(
        F.percentile(rounded_log_perplexity, rules.high_quantile) + rules.high_margin
    ).alias("max_perplexity")
    bounds_df = materialize_and_cleanup(
        metrics_df.filter("NOT base_failed")
        .groupBy("lang")
        .agg(min_perplexity, max_perplexity)
    )
    is_in_bounds = F.coalesce(
        F.col("perplexity").between(F.col("min_perplexity"), F.col("max_perplexity")),
        F.lit(True),
    )
    joined_df = join_lookup(
        metrics_df.withColumn("perplexity", F.exp("log_perplexity")).drop(
            "log_perplexity"
        ),
        bounds_df,
        "lang",
    )
    return joined_df.withColumn("kept", ~F.col("base_failed") & is_in_bounds)


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    window_starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    window_hashes = salt_hashes_by_row(
        words.rows[window_starts], words.window_hashes(window_starts, REPEAT_WINDOW)
    )
    order = np.argsort(window_hashes)
    _, occurrences = find_runs(window_hashes[order])
    repeated_starts = window_starts[order[np.repeat(occurrences > 1, occurrences)]]
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.offsets]
    )
    return {
        "n_words": words.counts,
        "word_chars": word_bytes
        - count_per_segment(words.data & 0xC0 == 0x80, words.text_offsets),
        "n_symbols": count_per_segment(_IS_SYMBOL[words.data], words.text_offsets),
        "n_dup_lines": np.fromiter(
            map(
                _count_duplicate_lines,
                texts.cast(pa.binary()).fill_null(b"").to_pylist(),
            ),
            np.int64,
        ),
        "n_repeat_words": count_per_segment(
            words.covered(repeated_starts, REPEAT_WINDOW), words.offsets
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
