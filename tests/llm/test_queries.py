"""Test the corpus queries and pipeline against sample data, synthetic cases and empty tables."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymart.llm import queries
from tallymart.llm.statements import sql_statement
from tallymart.llm.tasks import materialize_and_cleanup
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    labels,
    make_edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql, connect_duckdb

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.packed_pieces: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.quality_scores: PREDICTIONS_SCHEMA,
    queries.rule_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.toxicity_scores: PREDICTIONS_SCHEMA,
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    corpus_pipeline.run: "doc_id bigint, piece int, start bigint, length bigint, ids binary",
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_folder):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_folder}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert ", ".join(" ".join(column) for column in result_df.dtypes).startswith(
        EXPECTED_SCHEMAS[query]
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.repeated_passages,
        queries.near_duplicate_groups,
    ],
)
def test_exact_queries_match_reference_sql(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder), sql_statement(query.__name__), sample_folder
    )


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [(queries.quality_scores, "quality", 0.9), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_classifiers_meet_holdout_recall_without_label_leakage(
    spark, sample_folder, tmp_path, query, column, least
):
    connection = connect_duckdb(sample_folder)
    true_labels = dict(
        connection.execute(f"SELECT doc_id, {column} FROM labels").fetchall()
    )

    rows = sorted(query(spark, sample_folder).collect())

    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= least * len(is_correct) > 0
    holdout_ids = ", ".join(str(row.doc_id) for row in rows if row.held_out)
    flip_labels_sql = f"SELECT doc_id, if(doc_id IN ({holdout_ids}), 1 - {column}, {column}) AS {column} FROM labels"
    connection.execute(f"COPY ({flip_labels_sql}) TO '{tmp_path}/labels.parquet'")
    shutil.copyfile(
        Path(sample_folder, "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert sorted(query(spark, str(tmp_path)).collect()) == rows


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        Doc(n, random_text(rng, 120).capitalize() + ".", "en", "ab"[n % 2])
        for n in range(60)
    ]
    low_quality = [
        Doc(n, " | ".join(random_text(rng, 50).upper().split()))
        for n in range(100, 130)
    ]
    passage = " ".join(clean[3].text.split()[20:80])
    duplicates = [
        clean[1]._replace(doc_id=200),
        clean[2]._replace(doc_id=201, text=f"{clean[2].text} So do."),
        Doc(
            202,
            f"{random_text(rng, 60).capitalize()} xx {passage} yy {random_text(rng, 60)}.",
            None,
            None,
        ),
        clean[4],
    ]
    labels(
        spark,
        tmp_path,
        "quality",
        [(doc.doc_id, int(doc in clean)) for doc in clean[:40] + low_quality[:20]],
    )
    docs_df = documents(
        spark, tmp_path, clean + low_quality + duplicates + make_edge_case_documents()
    )
    docs_df = docs_df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'own' AS score", "'own' AS size"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize_and_cleanup(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            [
                row
                for row in collect_and_check_columns(docs_df)
                if row.doc_id in range(1000)
            ]
        )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()

    filtered, deduplicated, passages_removed, mixed = stage_outputs
    assert sorted(row.doc_id for row in filtered) == sorted(
        [*range(60), 4, 200, 201, 202]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 202]
    expected = {doc.doc_id: doc.text for doc in clean} | {
        202: duplicates[2].text.replace(f"{passage} ", "")
    }
    assert {row.doc_id: row.text for row in passages_removed} == expected
    assert all(
        row.n_chars == len(row.text) and row.score == row.size == "own" for row in mixed
    )
    word_counts = {
        source: sum(len(split_words(row.text)) for row in mixed if row.source == source)
        for source in "ab"
    }
    assert word_counts["b"] > 1.2 * word_counts["a"]
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in docs_df.collect()
    )
