"""Convert raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import queries
from tallymart.llm.jaccard import find_near_duplicates
from tallymart.llm.mixing import emit_mix, plan_mix
from tallymart.llm.packing import pack
from tallymart.llm.substrings import remove_repeated_passages
from tallymart.llm.tasks import materialize_and_cleanup
from tallymart.operators.lineage import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Text that is null or has no words is dropped."""
    scored_df = queries.score_quality(
        _mask_passthrough_columns(docs), queries.read_table(spark, sf_dir, "labels")
    )
    return _restore_column_names(
        scored_df.filter(F.col("score") >= queries.MIN_QUALITY), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate group. Rows with a null ID are deduplicated by exact text."""
    grouped_df = find_near_duplicates(_mask_passthrough_columns(docs)).documents
    return _restore_column_names(
        grouped_df.filter("doc_id <=> component_id").dropDuplicates(["doc_id", "text"]),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop documents that lose every word, and recompute `n_chars`."""
    cleaned_df = remove_repeated_passages(_mask_passthrough_columns(docs))
    result_df = _restore_column_names(
        cleaned_df.filter("n_removed = 0 OR n_removed < n_words"), docs
    )
    return (
        result_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else result_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero or more times, and copies keep the original ID."""
    return _restore_column_names(
        emit_mix(plan_mix(_mask_passthrough_columns(docs), queries.SOURCE_WEIGHTS)),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and positions in the packed training sequences."""
    return pack(queries.document_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _mask_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator output columns with the same name cannot overwrite them."""
    input_cols = ("doc_id", "text", "source")
    return docs.toDF(
        *(
            name if name in input_cols else f"carried{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_mask_passthrough_columns(docs).columns).toDF(*docs.columns)
