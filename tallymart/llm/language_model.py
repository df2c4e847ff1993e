"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), trained and stored in Spark.

In backoff form, the log probability of a text is a sum with one term for each occurrence of a stored n-gram of
any order: its gain over backing off, plus its own backoff weight (Heafield, Koehn and Lavie, "Language Model
Rest Costs and Space-Efficient Storage", 2012). The model is therefore a set of sorted arrays of n-gram hashes
with one weight each. They grow with the corpus and stay distributed; only the most frequent n-grams, up to a
fixed limit, are also broadcast, which keeps the hot keys out of the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    MIX_MULTIPLIER_2,
    mix64,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from tallymart.llm.exchange import (
    Columns,
    estimate_bucket_count,
    hash_to_bucket,
    pack_buckets,
    unpack_buckets,
    reduce_parts,
    concat_parts,
)
from tallymart.llm.tasks import select_texts_with_id, map_texts, materialize_and_cleanup
from tallymart.llm.words import Words
from tallymart.operators.grouping import union_all
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import release

# Weights are stored as integer millionths of a nat, so sums do not depend on summation order.
FIXED_POINT_SCALE = 1_000_000
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BEGIN, _END = MIX_MULTIPLIER_1, MIX_MULTIPLIER_2
# An n-gram's own count, then its statistics as a context: the total count of all its successors, that of the
# pruned ones, and the number of stored successors with a count of 1, 2 and 3+.
_COUNT_COLUMNS = ("count", "total", "pruned", "once", "twice", "more")
_PARTIAL_SUM_COLUMNS = ("ids", "weights", "words")


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram language model.

    `shards` has one row per `bucket` with sorted `keys` and their `weights`; `frequent` broadcasts the same two
    arrays for the most frequent n-grams. `unseen` is the base weight of every predicted word.
    """

    order: int
    unseen: int
    frequent: Broadcast
    shards: DataFrame
    shard_count: int

    def log_perplexities(self, docs: DataFrame, passes: int = 3) -> DataFrame:
        """Return each `doc_id` with its `log_perplexity` in nats per word, counting the end token as a word.

        The texts are scanned `passes` times, each time for a subset of the shards, to reduce peak scratch space.
        Null text is treated as empty. Rows with the same id are aggregated, and rows with a null id are dropped.
        """
        texts = select_texts_with_id(docs)
        num_tasks = -(-self.shard_count // passes)
        partial_sums = []
        for pass_index in range(passes):
            build_requests = partial(
                _build_lookup_requests,
                self.order,
                self.frequent,
                self.shard_count,
                passes,
                pass_index,
            )
            requests = map_texts(
                texts,
                build_requests,
                _lists_schema(["ids", "keys", "weights", "words"]),
            )
            requests_and_shards = union_all(
                [requests, self.shards.filter(F.col("bucket") % passes == pass_index)]
            )
            by_shard = requests_and_shards.repartitionById(
                num_tasks, F.expr(f"int(bucket div {passes})")
            )
            by_shard = by_shard.sortWithinPartitions(F.isnotnull("ids"))
            responses = by_shard.mapInArrow(
                partial(_serve_lookup_requests, num_tasks),
                _lists_schema(_PARTIAL_SUM_COLUMNS),
            )
            by_document = responses.repartitionById(num_tasks, "bucket")
            partial_sums.append(
                materialize_and_cleanup(
                    by_document.mapInArrow(
                        _merge_partial_sums, "doc_id long, weight long, words long"
                    )
                )
            )
        log_perplexity = (
            -(F.sum("weight") / F.sum("words") + self.unseen) / FIXED_POINT_SCALE
        )
        result = materialize_and_cleanup(
            union_all(partial_sums)
            .groupBy("doc_id")
            .agg(log_perplexity.alias("log_perplexity"))
        )
        release(*partial_sums)
        return result


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    min_count: int = 5,
    passes: int = 5,
    broadcast_entries: int = 1_000_000,
) -> LanguageModel:
    """Count n-grams and estimate the model, treating each full `text` as one sentence.

    Highest-order n-grams that occur fewer than `min_count` times contribute to all statistics but are pruned;
    their probability mass goes to the backoff. Counting scans the texts `passes` times, each time for a subset of
    the n-grams. Neither `passes` nor `broadcast_entries` (16 bytes per entry) affects the probabilities.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    texts = docs.select("text")
    num_buckets = estimate_bucket_count(texts)
    count_tables, discounts = _count_all_orders(
        texts, order, min_count, passes, -(-num_buckets // passes)
    )
    weights_df, unseen_log_prob = _estimate_weights(count_tables, discounts)

    frequent = (
        _most_frequent(weights_df, broadcast_entries)
        .select("key", "weight")
        .toArrow()
        .sort_by("key")
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )

    def sort_shard(table: pa.Table) -> pa.Table:
        shard = table.sort_by("key")
        columns = {
            "keys": shard["key"].to_numpy(),
            "weights": shard["weight"].to_numpy(),
        }
        return pa.Table.from_batches(
            [pack_buckets(shard["bucket"].to_numpy(), **columns)]
        )

    bucketed_df = weights_df.select(
        "key", "weight", F.pmod("key", F.lit(num_buckets)).cast("int").alias("bucket")
    )
    shards = materialize_and_cleanup(
        bucketed_df.groupBy("bucket").applyInArrow(
            sort_shard, _lists_schema(["keys", "weights"])
        )
    )
    release(weights_df)
    return LanguageModel(
        order,
        round(unseen_log_prob * FIXED_POINT_SCALE),
        broadcast,
        shards,
        num_buckets,
    )


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen one to four times."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    discounts = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _ngram_columns(order: int) -> list[str]:
    """Return the column names of an n-gram, last word first."""
    return [f"back{distance}" for distance in range(order)]


def _lists_schema(names: Sequence[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} array<long>" for name in names)])


def _rows_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` long" for name in names)


def _token_histories(words: Words, order: int) -> Columns:
    """Return the tokens of each text, including begin and end markers, at lags 0 to `order - 1`."""
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[np.arange(len(words.rows)) + 2 * words.rows + 1] = words.hashes
    columns = []
    for _ in range(order):
        tokens[offsets[:-1]] = _BEGIN
        columns.append(tokens.view(np.int64))
        tokens = np.roll(tokens, 1)
    return columns


def _keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the word hashes of each n-gram into a 63-bit key."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys += column.view(np.uint64)
        keys *= GOLDEN_GAMMA
    return (keys >> 1).view(np.int64)


def _sum_by_key(width: int, columns: Columns) -> Columns:
    """Group by the first `width` columns and sum the rest."""
    keys = _keys(columns[:width])
    sort_indices = np.argsort(keys)
    starts, _ = find_runs(keys[sort_indices])
    first_indices = sort_indices[starts]
    sums = (
        np.add.reduceat(column[sort_indices], starts, dtype=np.int64)
        for column in columns[width:]
    )
    return [*(column[first_indices] for column in columns[:width]), *sums]


def _build_count_records(
    order: int, words: Columns, width: int, **counts: np.ndarray
) -> Columns:
    """Build count records: the `order`, the words padded to `width` columns, and `_COUNT_COLUMNS` summed per n-gram."""
    num_rows = len(next(iter(counts.values())))
    orders, *aggregated = _sum_by_key(
        len(words) + 1, [np.full(num_rows, order), *words, *counts.values()]
    )
    zeros = np.zeros(len(orders), np.int64)
    sums_by_name = dict(zip(counts, aggregated[len(words) :], strict=True))
    padding = [zeros] * (width - len(words))
    return [
        orders,
        *aggregated[: len(words)],
        *padding,
        *(sums_by_name.get(name, zeros) for name in _COUNT_COLUMNS),
    ]


def _lower_order_records(words: Columns, counts: np.ndarray, min_count: int) -> Columns:
    """Derive the next lower order's records from distinct n-grams: suffix continuation counts and context statistics."""
    order, is_stored = len(words), counts >= min_count
    count_flags = {
        "once": is_stored & (counts == 1),
        "twice": is_stored & (counts == 2),
        "more": is_stored & (counts > 2),
    }
    suffix_records = _build_count_records(
        order - 1, words[:-1], order, count=counts > 0
    )
    context_records = _build_count_records(
        order - 1,
        words[1:],
        order,
        total=counts,
        pruned=counts * ~is_stored,
        **count_flags,
    )
    return _sum_by_key(order + 1, concat_parts([suffix_records, context_records]))


def _count_highest_order(
    texts: DataFrame,
    order: int,
    min_count: int,
    passes: int,
    turn: int,
    num_buckets: int,
) -> DataFrame:
    """Count the highest-order n-grams that hash to the pass with index `turn`.

    Returns count records for the unpruned n-grams and for the contributions of all n-grams to the next lower
    order. Order 0 records hold the count-of-counts for 1 to 4, with the count value in the first word column.
    """
    ngram_count_cols = [*_ngram_columns(order), "count"]
    record_cols = ["order", *_ngram_columns(order), *_COUNT_COLUMNS]

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns = _token_histories(Words(batch["text"]), order)
        pass_rows = np.flatnonzero(
            ((_keys(columns) >> 31) * passes >> 32 == turn)
            & (columns[0].view(np.uint64) != _BEGIN)
        )
        partial_counts = _sum_by_key(
            order,
            [*(column[pass_rows] for column in columns), np.ones(len(pass_rows), bool)],
        )
        yield pack_buckets(
            hash_to_bucket(_keys(partial_counts[:-1]), num_buckets),
            **dict(zip(ngram_count_cols, partial_counts, strict=True)),
        )

    def build_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *words, counts in reduce_parts(
            (unpack_buckets(batch, *ngram_count_cols) for batch in batches),
            partial(_sum_by_key, order),
        ):
            is_stored, count_values = counts >= min_count, np.arange(1, 5)
            stored_records = _build_count_records(
                order,
                [column[is_stored] for column in words],
                order,
                count=counts[is_stored],
            )
            count_of_counts = _build_count_records(
                0,
                [count_values],
                order,
                count=(counts == count_values[:, None]).sum(axis=1),
            )
            records = concat_parts(
                [
                    stored_records,
                    _lower_order_records(words, counts, min_count),
                    count_of_counts,
                ]
            )
            yield pack_buckets(
                hash_to_bucket(_keys(records[: order + 1]), num_buckets),
                **dict(zip(record_cols, records, strict=True)),
            )

    def merge_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in reduce_parts(
            (unpack_buckets(batch, *record_cols) for batch in batches),
            partial(_sum_by_key, order + 1),
        ):
            yield from pa.table(records, record_cols).sort_by("order").to_batches(
                1 << 16
            )

    return (
        map_texts(texts, count_batch, _lists_schema(ngram_count_cols))
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(build_records, _lists_schema(record_cols))
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(merge_records, _rows_schema(record_cols))
    )


def _count_all_orders(
    texts: DataFrame, order: int, min_count: int, passes: int, num_buckets: int
) -> tuple[dict[int, DataFrame], dict[int, tuple[float, ...]]]:
    """Return a table of `_COUNT_COLUMNS` and the discounts for each order. Lower orders count distinct predecessors."""
    pass_results = [
        materialize_and_cleanup(
            _count_highest_order(
                texts, order, min_count, passes, pass_index, num_buckets
            )
        )
        for pass_index in range(passes)
    ]
    records = union_all(pass_results)
    count_tables = {
        order: materialize_and_cleanup(records.filter(F.col("order") == order)),
        order
        - 1: materialize_and_cleanup(
            _sum_by_ngram(records.filter(F.col("order") == order - 1), order - 1)
        ),
    }
    count_of_counts = {
        order: records.filter(F.col("order") == 0)
        .groupBy(*_ngram_columns(1))
        .sum("count")
    }
    for lower_order in range(order - 1, 0, -1):
        count_of_counts[lower_order] = (
            count_tables[lower_order]
            .filter("count BETWEEN 1 AND 4")
            .groupBy("count")
            .agg(F.count("*"))
        )
        count_tables[lower_order - 1] = materialize_and_cleanup(
            _count_lower_order(count_tables[lower_order], lower_order)
        )
    discounts = {
        ngram_order: estimate_discounts(dict(counts.collect()))
        for ngram_order, counts in count_of_counts.items()
    }
    release(*pass_results)
    return count_tables, discounts


def _count_lower_order(ngrams: DataFrame, order: int) -> DataFrame:
    record_cols = ["order", *_ngram_columns(order), *_COUNT_COLUMNS]

    def build_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *words, counts = (column.to_numpy() for column in batch.columns)
            yield pa.record_batch(_lower_order_records(words, counts, 1), record_cols)

    return _sum_by_ngram(
        ngrams.select(*_ngram_columns(order), "count").mapInArrow(
            build_records, _rows_schema(record_cols)
        ),
        order - 1,
    )


def _sum_by_ngram(ngrams: DataFrame, order: int) -> DataFrame:
    return ngrams.groupBy(*_ngram_columns(order)).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _estimate_weights(
    count_tables: dict[int, DataFrame], discounts: dict[int, tuple[float, ...]]
) -> tuple[DataFrame, float]:
    """Return the `key`, `weight` and `frequency` of each stored n-gram, and the log probability of an unseen word."""

    def compute_backoff_weight(order: int) -> Column:
        if order + 1 not in discounts:
            return F.lit(1.0)
        d1, d2, d3_plus = discounts[order + 1]
        total_discount = (
            F.col("once") * d1 + F.col("twice") * d2 + F.col("more") * d3_plus
        )
        return F.coalesce(
            F.try_divide(total_discount + F.col("pruned"), "total"), F.lit(1.0)
        )

    @F.arrow_udf("long")
    def hash_ngrams_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(_keys([column.to_numpy() for column in columns]))

    vocab_size, total, backoff_mass = (
        count_tables[0]
        .select("count", "total", compute_backoff_weight(0))
        .fillna(0)
        .first()
    )
    unseen_prob = backoff_mass / (vocab_size + 1)
    weight_tables = []
    for order in sorted(discounts):
        ngram_cols = _ngram_columns(order)
        if order == 1:
            ngrams = count_tables[1].withColumns(
                {"context_total": F.lit(total), "backed_off": F.lit(unseen_prob)}
            )
        else:
            contexts = (
                count_tables[order - 1]
                .filter("total > pruned")
                .select(*ngram_cols[:-1], "total", compute_backoff_weight(order - 1))
            )
            ngrams = lookup(
                count_tables[order],
                contexts.toDF(*ngram_cols[1:], "context_total", "share"),
                ngram_cols[1:],
            )
            ngrams = lookup(
                ngrams,
                weight_tables[-1].select(*ngram_cols[:-1], "probability"),
                ngram_cols[:-1],
            )
            ngrams = ngrams.withColumn(
                "backed_off", F.col("share") * F.col("probability")
            )
        discount = F.get(
            F.lit([0.0, *discounts[order]]), F.least("count", F.lit(3)).cast("int")
        )
        probability = (F.col("count") - discount) / F.col("context_total") + F.col(
            "backed_off"
        )
        weight = F.rint(
            F.log(probability / F.col("backed_off") * compute_backoff_weight(order))
            * FIXED_POINT_SCALE
        ).cast("long")
        frequency = F.greatest("count", "total")
        weight_tables.append(
            ngrams.withColumns(
                {"probability": probability, "weight": weight, "frequency": frequency}
            )
        )

    keyed_df = union_all(
        table.withColumn("key", hash_ngrams_udf(*_ngram_columns(order)))
        for order, table in enumerate(weight_tables, 1)
    )
    weights_df = materialize_and_cleanup(keyed_df.select("key", "weight", "frequency"))
    release(*count_tables.values())
    return weights_df, math.log(unseen_prob)


def _most_frequent(weights_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent n-grams, taking only whole frequency bins (four per doubling)."""
    frequency_bin = F.floor(4 * F.log2("frequency"))
    min_bin, remaining = math.inf, limit
    for bin_index, count in sorted(
        weights_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if count > remaining:
            break
        min_bin, remaining = bin_index, remaining - count
    return weights_df.filter(frequency_bin >= min_bin)


def _lookup_weights(
    keys: np.ndarray, sorted_keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` in `sorted_keys`, returning a match mask and the weights (0 for missing keys)."""
    if len(sorted_keys) == 0:
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    positions = np.minimum(
        np.searchsorted(sorted_keys, unique_keys), len(sorted_keys) - 1
    )
    found = sorted_keys[positions] == unique_keys
    return found[inverse], (weights[positions] * found)[inverse]


def _build_lookup_requests(
    order: int,
    frequent: Broadcast,
    shards: int,
    passes: int,
    turn: int,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Build lookup requests to this pass's shards for the n-grams that are not broadcast.

    One extra entry per text, with the sentinel key -1, carries the sum of its broadcast weights and its word count.
    """
    words = Words(batch["text"])
    ids = batch["doc_id"].to_numpy()
    columns = _token_histories(words, order)
    doc_indices = parent_indices(words.counts + 2)
    broadcast_sums = np.zeros(len(ids), np.int64)
    misses = []
    for ngram_order in range(1, order + 1):
        keys = _keys(columns[:ngram_order])
        pass_rows = np.flatnonzero(hash_to_bucket(keys, shards) % passes == turn)
        found, weights = _lookup_weights(keys[pass_rows], *frequent.value)
        np.add.at(broadcast_sums, doc_indices[pass_rows], weights)
        misses.append([doc_indices[pass_rows[~found]], keys[pass_rows[~found]]])

    rows, keys = concat_parts(misses)
    zeros = np.zeros(len(keys), np.int64)
    yield pack_buckets(
        np.append(
            hash_to_bucket(keys, shards),
            hash_to_bucket(ids, -(-shards // passes)) * passes + turn,
        ),
        ids=np.append(ids[rows], ids),
        keys=np.append(keys, np.full(len(ids), -1)),
        weights=np.append(zeros, broadcast_sums),
        words=np.append(zeros, (words.counts + 1) * (turn == 0)),
    )


def _serve_lookup_requests(
    tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve requests against the shard row that precedes them in the partition, and sum the results per document."""
    shard = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        if batch["ids"].null_count:
            shard = unpack_buckets(batch[:1], "keys", "weights")
            batch = batch[1:]
        ids, keys, weights, word_counts = unpack_buckets(
            batch, "ids", "keys", "weights", "words"
        )
        sums = _sum_per_document(
            [ids, weights + _lookup_weights(keys, *shard)[1], word_counts]
        )
        yield pack_buckets(
            hash_to_bucket(mix64(sums[0]), tasks),
            **dict(zip(_PARTIAL_SUM_COLUMNS, sums, strict=True)),
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sums in reduce_parts(
        (unpack_buckets(batch, *_PARTIAL_SUM_COLUMNS) for batch in batches),
        _sum_per_document,
    ):
        yield pa.record_batch(sums, ["doc_id", "weight", "words"])


def _sum_per_document(columns: Columns) -> Columns:
    ids, *value_columns = columns
    sort_indices = np.argsort(ids, kind="stable")
    starts, _ = find_runs(ids[sort_indices])
    return [
        ids[sort_indices[starts]],
        *(np.add.reduceat(values[sort_indices], starts) for values in value_columns),
    ]
