"""Report queries that run the corpus operators with default settings on a directory of tables.

The directory contains `documents`, `labels`, `pages` and `embeddings`; each query requires only the tables it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.jaccard import find_near_duplicates
from tallymart.llm.line_quality import train_quality_model
from tallymart.llm.mixing import plan_mix
from tallymart.llm.nearest import top_k_join
from tallymart.llm.packing import pack
from tallymart.llm.quality_rules import apply_quality_rules
from tallymart.llm.sharding import assign_shards, shard_for_key
from tallymart.llm.substrings import remove_repeated_passages
from tallymart.llm.tokens import tokenize_and_split
from tallymart.llm.toxicity import train_toxicity_model
from tallymart.llm.urls import Rule, filter_urls
from tallymart.llm.words import SPACES

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_LENGTH = 2048
TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Return the top `k` neighbours by inner product for each vector whose id is a multiple of `every`.

    Components are first quantized to integer units of 1/64.
    """

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * 64)
        )

    vectors_df = read_table(spark, source, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    neighbours_df = top_k_join(
        vectors_df.filter(F.col("vec_id") % every == 0), vectors_df, k
    )
    return neighbours_df.withColumn("score", F.col("score").try_cast("long"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents; return word counts and a hash of each remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, source, "documents"))
    text_hash = F.sha2(
        F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")), 256
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard if the shard count grew by one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest_df, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = document_pieces(read_table(spark, source, "documents"), tokenizer_file)
    return pack(pieces.drop("ids"), SEQUENCE_LENGTH)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a tree model trained on the pages they match."""
    classified_df = filter_urls(
        read_table(spark, source, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of the labels for evaluation."""
    scored_df = score_quality(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )
    return _predictions(scored_df, _assign_fold(5) == 0, MIN_QUALITY)


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and perplexity, and whether it passes the quality rules."""
    results_df = apply_quality_rules(read_table(spark, source, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a third of the labels for evaluation."""
    docs = read_table(spark, source, "documents")
    is_held_out = _assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, source, "labels").filter(~is_held_out)
    )
    return _predictions(model.score(docs), is_held_out, MIN_TOXICITY)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, cycling source weights through 1, 2, 3."""
    plan_df = plan_mix(read_table(spark, source, "documents"), SOURCE_WEIGHTS)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard threshold of 0.8 on five-word shingles."""
    clustered_df = find_near_duplicates(
        read_table(spark, source, "documents")
    ).documents
    return clustered_df.select("doc_id", "n_shingles", "component_id")


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on all labels except the held-out fifth, and score the documents."""
    return train_quality_model(docs, labels.filter(_assign_fold(5) != 0)).score(docs)


def document_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add `ids_crc32`. The default tokenizer is read from `$TOKENIZER_DIR`."""
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_and_split(docs, tokenizer_path, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    prediction = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )
