"""Tests for SimHash grouping against brute-force fingerprints and pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lendprint.llm import queries
from lendprint.llm.buckets import partition_into_tiles
from lendprint.llm.kernels.simhash import fingerprints
from lendprint.llm.simhash import (
    find_near_duplicate_links,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lendprint.session import MAX_GROUP_ROWS
from lendprint.sources.tables import read_table
from tests.llm.support import (
    DOC_SCHEMA,
    documents,
    random_text,
    random_words,
    brute_force_components,
)
from tests.support import collect_by_key, make_df, collect_rows, settings


def plain_fingerprint(text):
    lowered = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def assert_matches_brute_force(result_df, texts):
    simhashes = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    groups = brute_force_components(
        simhashes, lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= 4
    )
    group_ids = list(groups.values())
    assert {
        doc_id: tuple(row.values())[1:]
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    } == {
        doc_id: (f"{simhashes[doc_id]:016x}", group_id, group_ids.count(group_id))
        for doc_id, group_id in groups.items()
    }
    return simhashes, groups


def test_shingles_span_window_boundaries_in_long_texts():
    texts = [
        (" " * gap).join(random_words(gap, count))
        for count in (3, 4, 9)
        for gap in (33_330, 99_995, 250_000)
    ]
    texts += ["É" * 70_000 + " b C d e", "a " * 120_000, " " * 200_001]
    actual = fingerprints(pa.array(texts, pa.binary()), shingle_words=4, seed=42)
    assert [value % 2**64 for value in actual.to_pylist()] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", range(5))
def test_masks_cover_all_bit_differences_at_hamming_distance(distance):
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], distance)), np.uint64
    )
    masks = covering_masks(distance)
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert min(mask.bit_count() for mask in masks) >= 32


def test_links_match_brute_force_components_when_buckets_are_split(spark):
    rng, simhashes = random.Random(1), [0, 2**64 - 1]
    for _ in range(160):
        simhashes.append(
            rng.choice(simhashes[:12])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_hashes = {value - (value >> 63 << 64) for value in simhashes}
    df = make_df(
        spark, [(value,) for value in signed_hashes], {"fingerprint": "bigint"}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        links = {
            frozenset(row.values())
            for row in collect_rows(find_near_duplicate_links(df, part_rows=4))
        }
    expected = brute_force_components(
        signed_hashes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    )
    assert (
        brute_force_components(signed_hashes, lambda a, b: {a, b} in links) == expected
    )
    assert 10 < len(set(expected.values())) < 100


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    df = make_df(
        spark,
        [(0 if n < 60 else n, n) for n in range(70)],
        {"bucket": "int", "member": "int"},
    )
    tiles = {}
    for row in collect_rows(partition_into_tiles(df, ["bucket"], "member", 10)):
        tiles.setdefault((row["bucket"], row["low_part"], row["high_part"]), []).append(
            row["member"]
        )
    assert max(map(len, tiles.values())) < 35
    pairs = {pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)}
    assert pairs == set(combinations(range(60), 2))


def test_groups_edited_edge_case_and_long_texts_with_skewed_keys(spark):
    words = random_words(2, 900)
    rng = random.Random(3)
    edited_texts = []
    for _ in range(25):
        words[rng.randrange(len(words))] = "edit"
        edited_texts.append(" ".join(words))
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\r",
        "two words",
        "É\u00a0b c\x1cd e f",
        "é\u00a0b c\x1cd e f",
        "a b c d e",
    ]
    texts = [
        *edited_texts,
        *edge_cases,
        random_text(4, 70_000),
        *["the very same five words"] * 30,
    ]
    with settings(spark, {MAX_GROUP_ROWS: 10}):
        result_df = near_duplicate_groups(documents(spark, texts))
    simhashes, groups = assert_matches_brute_force(result_df, dict(enumerate(texts)))
    assert len(set(groups.values())) < len(set(simhashes.values())) - 10


def test_deduplication_keeps_one_row_per_group_regardless_of_id_and_extra_columns(
    spark,
):
    first, second, third, fourth = (random_text(seed, 30) for seed in range(4))
    rows = [
        (5, first),
        (5, first),
        (7, first.upper()),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
    ]
    rows += [(9, None), (8, ""), (3, fourth)]
    schema = {
        **DOC_SCHEMA,
        **dict.fromkeys(["fingerprint", "_identity", "_rank"], "int"),
    }
    actual = collect_rows(
        drop_near_duplicates(
            make_df(spark, [(*row, 1, 2, None) for row in rows], schema)
        )
    )
    expected = [(5, first), (5, second), (None, third), (8, ""), (3, fourth)]
    assert sorted(actual, key=str) == sorted(
        (dict(zip(schema, (*row, 1, 2, None))) for row in expected), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_rows(read_table(spark, tiny_dir, "documents"))
    }
    _, groups = assert_matches_brute_force(
        queries.simhash_groups(spark, tiny_dir), texts
    )
    assert len(set(groups.values())) < len(texts)
