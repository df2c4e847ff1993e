"""Test weighted shard assignment, minimal data movement on resharding, and contiguous slot numbering."""

from collections import Counter

import pytest

from tallymart.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpus import (
    Doc,
    collect_and_check_columns,
    documents,
    make_edge_case_documents,
)

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *layouts):
    return (
        spark.range(NUM_KEYS)
        .select(*(shard_for_key("id", layout) for layout in layouts))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in collect_shard_assignments(spark, {0: 1, 5: 2, 9: 5})
    )
    assert counts == pytest.approx(
        {0: NUM_KEYS / 8, 5: NUM_KEYS * 2 / 8, 9: NUM_KEYS * 5 / 8}, 0.06
    )


def test_resharding_only_moves_rows_to_or_from_changed_shard(spark):
    equal_weights = dict.fromkeys(range(8), 1)
    rows = collect_shard_assignments(
        spark,
        8,
        9,
        {shard: 1 for shard in equal_weights if shard != 3},
        equal_weights | {2: 3},
    )

    assert all(after_add in (before, 8) for before, after_add, _, _ in rows)
    assert sum(after_add == 8 for _, after_add, _, _ in rows) == pytest.approx(
        NUM_KEYS / 9, 0.08
    )
    assert all(
        (after_remove == before) == (before != 3) for before, _, after_remove, _ in rows
    )
    assert all(after_reweight in (before, 2) for before, _, _, after_reweight in rows)


def test_int_and_bigint_keys_map_to_same_shard(spark):
    keys_df = spark.range(200).selectExpr("id", "int(id) AS narrow")
    assert keys_df.filter(
        shard_for_key("id", 8) != shard_for_key("narrow", 8)
    ).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_slots_are_contiguous_in_key_order_and_output_is_partitioned_by_shard(
    spark, tmp_path
):
    docs = (
        [Doc(doc_id, "text") for doc_id in range(300)]
        + [Doc(5, "hot")] * 150
        + make_edge_case_documents()
    )

    sharded_df = assign_shards(
        documents(spark, tmp_path, docs).selectExpr(
            "*", "'old' AS shard", "'old' AS slot"
        ),
        3,
    )

    rows = sorted(collect_and_check_columns(sharded_df), key=lambda row: row.slot)
    assert Counter(row[:4] for row in rows) == Counter(docs)
    for shard in range(3):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        keys = [-1 if row.doc_id is None else row.doc_id for row in shard_rows]
        assert keys == sorted(keys)

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    expected = {row.slot: row.doc_id for row in rows if row.shard == 1}
    assert sorted(written_df.select("slot", "doc_id").collect()) == list(
        expected.items()
    )


@pytest.mark.parametrize("shards", [0, {1: 0.0}])
def test_rejects_invalid_shard_config(shards):
    with pytest.raises(ValueError, match="shard"):
        shard_for_key("id", shards)
