"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.tasks import join_lookup, materialize_and_cleanup, unique_column_name
from tallymart.operators.lineage import release

# Smoothing pseudo-count: each suffix's block rate includes this many extra URLs at the base rate.
PRIOR_URLS = 20
# Training examples use out-of-fold suffix rates to avoid target leakage.
FOLDS = 5

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block `verdict` for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """URL classifier with a base block rate, a GBT model (None if a class had no examples), and target-encoded
    `rates` per `kind` and `suffix`: one out-of-fold rate per fold, followed by the rate over all folds.
    """

    base_rate: float
    suffix_rates: DataFrame
    trees: GBTClassificationModel | None

    def score(self, pages: DataFrame) -> DataFrame:
        """Add `block_score`, the probability that `url` should be blocked, or the base rate if `trees` is None."""
        if self.trees is None:
            return pages.withColumn("block_score", F.lit(self.base_rate))
        packed = pages.select(F.struct("*").alias("row"), "url")
        features_df = _with_features(
            packed, self.suffix_rates, self.base_rate, F.lit(FOLDS)
        )
        score_col = unique_column_name(pages, "score")
        scored = self.trees.transform(features_df).select(
            "row.*", vector_to_array("probability")[1].alias(score_col)
        )
        return scored.withColumn("block_score", F.col(score_col)).drop(score_col)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `match_rules` columns and `block_score`; unmatched URLs scoring at least `threshold` are marked block.

    If no `model` is given, one is trained on the URLs labelled by the rules. Null and malformed URLs are scored
    like any other. With no training examples, all unmatched URLs are allowed.
    """
    with_rules = match_rules(pages, rules)
    model = model or train_url_model(
        with_rules.select("url", (F.col("verdict") == "block").alias("blocked"))
    )
    predicted_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    return model.score(with_rules).withColumn(
        "verdict", F.coalesce("verdict", predicted_verdict)
    )


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `host` and `path` parsed from `url`, plus the longest matching `rule` and its `verdict` (null if none).

    Host and path are empty for a null URL or one without `://`. Block rules take precedence when lengths tie.
    """
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict, rule.name),
            reverse=True,
        )
    ]
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    return pages.withColumns({"host": _host(), "path": _path()}).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    trees: int = 15,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on rows with a `url` and a `blocked` label, ignoring null labels.

    Suffix statistics use all distinct examples. The trees are fitted on a hash-based sample of up to `max_examples`.
    """
    examples = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).filter("label IS NOT NULL")
    examples = materialize_and_cleanup(examples.distinct())
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    fold = F.pmod(F.hash("url"), F.lit(FOLDS))

    def out_of_fold_rate(held_out_fold: int) -> Column:
        is_included = fold != held_out_fold
        blocked_count = F.count_if(is_included & (F.col("label") == 1))
        return (blocked_count + PRIOR_URLS * base_rate) / (
            F.count_if(is_included) + PRIOR_URLS
        )

    suffixes = examples.select(
        "url", "label", F.posexplode(F.array(*_suffixes())).alias("kind", "suffix")
    )
    rates = F.array(*map(out_of_fold_rate, range(FOLDS + 1))).alias("rates")
    suffix_rates = materialize_and_cleanup(
        suffixes.groupBy("kind", "suffix").agg(rates)
    )

    gbt_model = None
    if 0 < base_rate < 1:
        sample_df = examples.orderBy(F.xxhash64("url"), "url", "label").limit(
            max_examples
        )
        features_df = _with_features(sample_df, suffix_rates, base_rate, fold)
        # Sort the bounded sample in a single partition so training is deterministic on any cluster.
        train_df = materialize_and_cleanup(
            features_df.repartition(1).sortWithinPartitions("url", "label")
        )
        gbt_model = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.2,
            minInstancesPerNode=3,
            seed=0,
        ).fit(train_df)
        release(train_df)
    release(examples)
    return UrlModel(base_rate, suffix_rates, gbt_model)


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions for the `url` column, treating null as an empty string."""
    url, host, path = _url(), _host(), _path()
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(url, character)) / F.length(url)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(url, F.lit("(?s)."), 0))
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "parameters": count_matches(query, "[^&;]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_hyphens": count_matches(host, "-"),
        "symbol_ratio": match_ratio(url, "[^0-9A-Za-z./:]"),
        "entropy": F.aggregate(characters, F.lit(0.0), add_entropy_term),
        "is_https": F.lower(url).startswith("https://"),
    }


def _url() -> Column:
    return F.coalesce(F.make_valid_utf8("url"), F.lit(""))


def _host() -> Column:
    return F.translate(
        F.regexp_extract(_url(), _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _path() -> Column:
    return F.regexp_extract(_url(), _HOST_AND_PATH, 2)


def _suffixes() -> list[Column]:
    """Return the host's top-level domain, its last two labels, and the path's file extension."""
    host_suffixes = [F.substring_index(_host(), ".", -count) for count in (1, 2)]
    return [*host_suffixes, F.lower(F.regexp_extract(_path(), r"\.([0-9A-Za-z]+)$", 1))]


def _with_features(
    urls: DataFrame, suffix_rates: DataFrame, base_rate: float, fold: Column
) -> DataFrame:
    features = list(lexical_features().values())
    for kind, suffix in enumerate(_suffixes()):
        rates = suffix_rates.filter(F.col("kind") == kind).select(
            "suffix", F.col("rates").alias(f"rates{kind}")
        )
        urls = join_lookup(urls.withColumn("suffix", suffix), rates, "suffix")
        features.append(F.coalesce(F.get(f"rates{kind}", fold), F.lit(base_rate)))
    return urls.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )
