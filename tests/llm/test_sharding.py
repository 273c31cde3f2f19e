"""Tests for jump consistent hashing against the published algorithm, and for slot numbering."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import array, col

from lendprint.llm import queries, sharding
from lendprint.llm.sharding import assign_shards, jump_hash, shard_moves
from lendprint.session import MAX_GROUP_ROWS
from tests.llm.support import DOC_SCHEMA, documents, uses_python_udf
from tests.support import collect_by_key, make_df, collect_rows, settings, write_parquet

KEYS = [
    0,
    1,
    -1,
    2**63 - 1,
    -(2**63),
    *(random.Random(n).getrandbits(64) - 2**63 for n in range(300)),
]


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_matches_reference(spark, shard_counts):
    keys_df = make_df(spark, [(key,) for key in KEYS], {"key": "bigint"})
    rows = collect_rows(
        keys_df.select(
            "key",
            array(*(jump_hash(col("key"), n) for n in shard_counts)).alias("shards"),
        )
    )
    assert all(
        row["shards"] == [reference_jump_hash(row["key"], n) for n in shard_counts]
        for row in rows
    )


def assert_contiguous(rows):
    sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected
    return sizes


def test_jump_hash_matches_published_algorithm(spark):
    assert_matches_reference(spark, [1, 16, 1000, 2**31 - 1])
    with pytest.raises(ValueError, match="shards"):
        jump_hash(col("key"), 0)


def test_jump_hash_handles_keys_needing_extra_iterations(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_USUAL_STEPS", 2)
    assert_matches_reference(spark, [200])


def test_shards_are_balanced_and_slots_are_independent_of_partitioning(spark):
    ids_df = spark.range(4000).toDF("doc_id")
    rows = collect_by_key(assign_shards(ids_df, 8), "doc_id")
    assert all(420 < size < 580 for size in assert_contiguous(rows.values()).values())
    with settings(spark, {"spark.sql.shuffle.partitions": 17}):
        assert collect_by_key(assign_shards(ids_df.repartition(3), 8), "doc_id") == rows


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moves = collect_rows(shard_moves(spark.range(4000).toDF("doc_id"), 8, 10))
    assert {row["new_shard"] for row in moves} == {8, 9} and 700 < len(moves) < 900


@pytest.mark.parametrize("id_col", ["doc_id", None])
def test_handles_null_duplicate_and_hot_keys_and_conflicting_columns(spark, id_col):
    schema = {
        "source": "string",
        "doc_id": "bigint",
        **dict.fromkeys(["given", "part", "Slot"], "string"),
    }
    rows = [("hot", n % 40) for n in range(90)] + [
        (None, None),
        (None, None),
        ("", None),
    ]
    df = make_df(spark, [(*row, "a", "b", "c") for row in rows], schema)
    with settings(spark, {MAX_GROUP_ROWS: 4}):
        sharded = collect_rows(assign_shards(df, 4, key_col="source", id_col=id_col))
    assert (
        sum(assert_contiguous(sharded).values()) == len(rows)
        and len({(r["source"], r["shard"]) for r in sharded}) == 3
    )
    assert Counter(tuple(row.values())[:-2] for row in sharded) == Counter(
        (*row, "a", "b") for row in rows
    )
    assert collect_rows(assign_shards(documents(spark, []), 4)) == []


def test_query_returns_size_checksum_and_shard_for_every_document(spark, tmp_path):
    texts = [None, "", "é" * 400_000, *(f"text {n % 50}" for n in range(400))]
    write_parquet(tmp_path / "documents.parquet", list(enumerate(texts)), DOC_SCHEMA)
    result = queries.document_shards(spark, str(tmp_path))
    rows = collect_by_key(result, "doc_id")
    assert not uses_python_udf(result) and set(assert_contiguous(rows.values())) == set(
        range(16)
    )
    for doc_id, text_bytes in enumerate((text or "").encode() for text in texts):
        row = rows[doc_id]
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 16)
