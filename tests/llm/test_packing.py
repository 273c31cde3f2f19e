"""Tests for sequence packing, using a list-based best-fit reference and document round trips. Texts are synthetic."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendprint.llm import queries
from lendprint.llm.kernels.best_fit import BestFitPacker
from lendprint.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lendprint.llm.vocabularies import vocabulary_path
from lendprint.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, DOC_SCHEMA, documents
from tests.support import collect_by_key, make_df, collect_rows

VOCABULARY = "word_bpe_49k.json"


def reference_best_fit(sizes, capacity, max_open):
    open_bins, n_bins = [], 0
    for size in sizes:
        if candidates := [
            open_bin for open_bin in open_bins if open_bin[1] + size <= capacity
        ]:
            open_bins.remove(
                placement := max(candidates, key=lambda open_bin: open_bin[1])
            )
        else:
            if size < capacity and len(open_bins) == max_open:
                open_bins.remove(max(open_bins, key=lambda open_bin: open_bin[1]))
            placement, n_bins = (n_bins, 0), n_bins + 1
        if placement[1] + size < capacity:
            open_bins.insert(0, (placement[0], placement[1] + size))
        yield placement


def reference_chunks(docs, max_tokens, eos_id=0):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(VOCABULARY)))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def assert_contiguous_sequences(rows, max_tokens):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and end <= max_tokens
    return sequences


@pytest.mark.parametrize(
    ("capacity", "max_open"), [(1, 1), (10, 1), (10, 2), (100, 5), (2048, 40)]
)
def test_bitset_packer_matches_linear_search_reference(capacity, max_open):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=3000)
    assert list(map(BestFitPacker(capacity, max_open).place, sizes)) == list(
        reference_best_fit(sizes, capacity, max_open)
    )


def test_multi_lane_packing_is_dense_and_independent_of_partitioning(spark):
    length_expr = "least(2048, int(exp(3 + pmod(hash(id), 5000) / 1000))) AS length"
    pieces = spark.range(30_000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    rows = collect_by_key(pack_pieces(pieces, lane_pieces=10_000), "doc_id")
    assert rows == collect_by_key(
        pack_pieces(pieces.repartition(7), lane_pieces=10_000), "doc_id"
    )
    assert (
        len(assert_contiguous_sequences(rows.values(), 2048))
        < 1.001 * sum(row["length"] for row in rows.values()) / 2048
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, None, "a " * 63, "a " * 64]),
        *[(None, "twice")] * 2,
    ]
    df = make_df(
        spark,
        [(*doc, 1, 2) for doc in docs],
        {**DOC_SCHEMA, "id": "int", "tokens": "int"},
    ).coalesce(2)
    packed_df = pack_pieces(
        tokenize_into_pieces(df, vocabulary_path(VOCABULARY), 7, 64),
        64,
        open_sequences=2,
    )
    rows = collect_rows(packed_df)
    assert sorted((tuple(row.values())[:5] for row in rows), key=repr) == sorted(
        reference_chunks(docs, 64, 7), key=repr
    )
    sequences = assert_contiguous_sequences(rows, 64)
    assembled = collect_by_key(assemble_sequences(packed_df, 258, 64), "sequence_id")
    assert assembled.keys() == sequences.keys()
    for sequence_id, pieces in sequences.items():
        tokens = b"".join(piece["tokens"] for piece in pieces)
        padded = tokens + b"\x02\x01\0\0" * (64 - len(tokens) // 4)
        expected = (len(tokens) // 4, [piece["offset"] for piece in pieces], padded)
        assert tuple(assembled[sequence_id].values())[1:] == expected


def test_handles_conflicting_columns_empty_input_and_invalid_lengths(spark):
    schema = dict.fromkeys(
        ["doc_id", "piece", "length", "lane", "given", "Offset"], "int"
    )
    rows = collect_rows(pack_pieces(make_df(spark, [(1, 0, 5, 8, 9, 10)] * 2, schema)))
    assert [tuple(row.values()) for row in rows] == [
        (1, 0, 5, 8, 9, 0, offset) for offset in (0, 5)
    ]
    assert (
        collect_rows(
            pack_pieces(
                tokenize_into_pieces(
                    documents(spark, []), vocabulary_path(VOCABULARY), 0
                )
            )
        )
        == []
    )
    for size in (0, 2049):
        with pytest.raises(ValueError, match="1 to 2048 tokens"):
            BestFitPacker(2048, 1).place(size)


def test_query_packs_every_piece_with_its_checksum(spark, small_dir):
    docs = [
        tuple(doc.values())
        for doc in collect_rows(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    ]
    rows = collect_rows(queries.packed_documents(spark, small_dir))
    expected = [
        (*piece, zlib.crc32(tokens)) for *piece, tokens in reference_chunks(docs, 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        len(assert_contiguous_sequences(rows, 2048))
        < 1.005 * sum(row["length"] for row in rows) / 2048
    )
