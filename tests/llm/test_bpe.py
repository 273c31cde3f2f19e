"""Test byte-pair encoding against tiktoken and a brute-force merge implementation."""

import hashlib
import random
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from lendprint.llm import queries
from lendprint.llm.bpe import BytePairEncoding
from lendprint.llm.kernels.bpe import BpeCodec, BpeMerger, RankQueue
from lendprint.llm.kernels.pre_tokens import (
    BYTE_LEVEL_PATTERN,
    character_classes,
    split_byte_level,
)
from lendprint.llm.vocabularies import read_ranks, vocabulary_path
from lendprint.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, DOC_SCHEMA, documents, physical_plan
from tests.support import collect_by_key, make_df, collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def tiktoken_encoder(ranks, pattern=BYTE_LEVEL_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


def queue_merge(pieces, ranks):
    return [
        memoryview(ids).cast("i").tolist()
        for ids in BpeMerger(ranks).packed_ids(pieces)
    ]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(spark, ranks):
    return BytePairEncoding(spark, ranks, cache_size=8)


def test_rank_queue_orders_by_rank_and_position_across_all_levels():
    rng, queue = random.Random(1), RankQueue(300_000)
    entries = [
        (rng.choice([0, 63, 64, 4095, 4096, 299_999, rng.randrange(300_000)]), n)
        for n in range(500)
    ]
    for entry in rng.sample(entries, len(entries)):
        queue.push(*entry)
    assert [(rank, bucket.pop()) for rank, bucket in queue.drain()] == sorted(entries)
    assert list(queue.drain()) == []


def test_merger_matches_reference_when_merge_creates_lower_rank_pair():
    rng = random.Random(2)
    for _ in range(150):
        tokens = sorted(
            {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
        )
        ranks = BYTE_RANKS | dict(
            zip(tokens, rng.sample(range(256, 9000), len(tokens)))
        )
        pieces = [bytes(rng.choices(b"ab", k=rng.randint(1, 40))) for _ in range(10)]
        assert queue_merge(pieces, ranks) == [
            reference_merge(piece, ranks) for piece in pieces
        ]


@pytest.mark.parametrize(
    "pieces", [[], [b""], [b"ba", b"", b"b", b"ba", b"ab", b""], [b"baba"] * 40_000]
)
def test_shared_queue_does_not_merge_across_pre_token_boundaries(pieces):
    ranks = BYTE_RANKS | {b"ab": 256, b"aba": 257, b"abab": 258}
    assert queue_merge(pieces, ranks) == [
        reference_merge(piece, ranks) for piece in pieces
    ]


@pytest.mark.parametrize("window_bytes", [1, 7, 1 << 17])
@examples(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(st.text(" '\n\u00a0stmdrevl1é.🙂", max_size=14), max_size=6))
def test_batch_pre_tokenization_matches_regex(window_bytes, texts):
    with patch("lendprint.llm.kernels.pre_tokens._WINDOW_BYTES", window_bytes):
        pre_tokens = split_byte_level(pa.array(texts, pa.string()), character_classes())
    pieces = pa.ListArray.from_arrays(
        pre_tokens.offsets, pre_tokens.values.cast(pa.string())
    ).to_pylist()
    assert pieces == [regex.findall(BYTE_LEVEL_PATTERN, text) for text in texts]


@examples(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from(" '\nslé1🙂"), st.sampled_from([1, 2, 63, 70, 150])),
        max_size=8,
    )
)
def test_scan_can_restart_inside_long_pre_token(char_runs):
    text = "".join(char * count for char, count in char_runs)
    with patch("lendprint.llm.kernels.pre_tokens._WINDOW_BYTES", 17):
        pre_tokens = split_byte_level(pa.array([text, text]), character_classes())
    assert (
        pre_tokens.values.cast(pa.string()).to_pylist()
        == regex.findall(BYTE_LEVEL_PATTERN, text) * 2
    )


def test_long_pre_token_has_bounded_peak_memory_per_input_byte(ranks):
    codec = BpeCodec(ranks, BYTE_LEVEL_PATTERN, character_classes(), 100)
    text = "".join(random.Random(3).choices("etaoinshr", k=300_000))
    tracemalloc.start()
    ids = codec.encode(pa.array([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 35 * len(text) and codec.decode(ids).to_pylist() == [text.encode()]


def test_custom_vocabulary_and_pattern_match_tiktoken():
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    pattern = r"(\p{L}+)|\p{N}{1,3}|[^\p{L}\p{N}]+"
    encoded = BpeCodec(ranks, pattern, character_classes(), 100).encode(
        pa.array(EDGE_CASE_TEXTS[:6])
    )
    assert encoded.to_pylist() == list(
        map(tiktoken_encoder(ranks, pattern), EDGE_CASE_TEXTS[:6])
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, encoding):
    texts = [*EDGE_CASE_TEXTS, None, "twice", "twice"]
    reference_encode = tiktoken_encoder(ranks)
    docs = make_df(
        spark,
        [(None, text, 1, 2) for text in texts],
        {**DOC_SCHEMA, "token_ids": "int", "_fields": "int"},
    )
    expected = [
        (None, reference_encode(text or ""), 2, (text or "").encode()) for text in texts
    ]
    for result in (encoding.round_trip(docs), encoding.decode(encoding.encode(docs))):
        assert "Exchange" not in physical_plan(result)
        assert [
            tuple(row.values()) for row in collect_rows(result.drop("text"))
        ] == expected


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_characters(
    spark, ranks, encoding
):
    id_lists = [
        None,
        [],
        [ranks[b"\xc3"]],
        [1, None],
        [-1],
        [ranks[b"a"], 99_999],
        [ranks[b"b"]],
    ]
    encoded = spark.createDataFrame(
        pa.table({"token_ids": pa.array(id_lists, pa.list_(pa.int64()))})
    ).coalesce(1)
    assert [row["decoded"] for row in collect_rows(encoding.decode(encoded))] == [
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
        b"b",
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, encoding):
    assert collect_rows(encoding.round_trip(documents(spark, []))) == []
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding(spark, {b"a": 0})


def test_encoding_query_digests_match_tiktoken(spark, tiny_dir, ranks):
    rows = collect_by_key(queries.document_encodings(spark, tiny_dir), "doc_id")
    reference_encode = tiktoken_encoder(ranks)
    for doc in collect_rows(read_table(spark, tiny_dir, "documents")):
        ids = reference_encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        assert tuple(rows[doc["doc_id"]].values())[1:] == (len(ids), *digests)
