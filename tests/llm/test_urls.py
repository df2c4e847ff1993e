"""Test rule-based URL filtering and the fallback tree model trained on lexical features. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest

from tallymart.llm import urls
from tallymart.llm.queries import URL_RULES
from tests.llm.corpus import (
    collect_and_check_columns,
    with_colliding_columns,
    write_table,
)

URL_RULE_CASES = {
    "https://A.Example.ORG/es/x?y#z": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
    "http://É.com/fr/\nx": ("É.com", "/fr/\nx", "com/fr/", "allow"),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?next=/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "http://example.net/"
    + "x" * 100_000: ("example.net", "/" + "x" * 100_000, None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def table(spark, folder, name, rows):
    schema = pa.schema({"url": pa.string(), "blocked": pa.bool_()})
    return with_colliding_columns(
        spark.read.parquet(write_table(folder, name, rows, schema))
    )


def generate_labelled_urls(rng, count):
    for _ in range(count):
        name = "".join(rng.choices("aeilmnrst", k=rng.randint(4, 9)))
        yield rng.choice(
            [
                (f"https://{name}.example/news/{name}.html", False),
                (f"http://www.{name}.test/{name}?page={rng.randint(1, 9)}", False),
                (
                    f"http://{rng.getrandbits(40)}.example/{rng.getrandbits(64):x}?a=1&b=2&c=3",
                    True,
                ),
                (f"https://{name}.invalid/news/{name}.html", True),
            ]
        )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, tmp_path):
    pages_df = table(
        spark, tmp_path, "pages", [(url, None) for url in URL_RULE_CASES] * 2
    ).selectExpr("*", "'old' AS host")

    rows = collect_and_check_columns(urls.filter_urls(pages_df, URL_RULES))

    assert len(rows) == 2 * len(URL_RULE_CASES)
    for row in rows:
        *expected_fields, verdict = URL_RULE_CASES[row.url]
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ("block" if row.block_score >= 0.5 else "allow")
        )


def test_holdout_accuracy(spark, tmp_path):
    rng = random.Random(1)
    model = urls.train_url_model(
        table(
            spark, tmp_path, "known", [*generate_labelled_urls(rng, 400), (None, True)]
        ),
        300,
        trees=3,
    )

    predictions_df = urls.filter_urls(
        table(spark, tmp_path, "unseen", generate_labelled_urls(rng, 300)), [], model
    )

    assert predictions_df.filter("blocked = (verdict = 'block')").count() >= 0.97 * 300


def test_extracts_lexical_features(spark):
    features = [column.alias(name) for name, column in urls.lexical_features().items()]
    pages_df = spark.sql(
        "SELECT explode(array('https://a-1.test/x/y/?p=1&q#f?g', 'aabc')) AS url"
    )
    full, plain = pages_df.select(features).collect()

    assert (
        full.length,
        full.host_depth,
        full.path_depth,
        full.parameters,
        full.host_hyphens,
    ) == (31, 2, 2, 2, 1)
    assert (full.digit_ratio, full.host_digit_ratio, full.is_https) == (
        2 / 31,
        1 / 8,
        True,
    )
    assert plain.entropy == pytest.approx(1.5)


def test_allows_unmatched_urls_without_training_examples(spark, tmp_path):
    result_df = urls.filter_urls(
        table(spark, tmp_path, "pages", [("http://example.net/", None)]), URL_RULES
    )
    assert result_df.select("rule", "verdict").collect() == [(None, "allow")]
