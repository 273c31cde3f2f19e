"""Test token alignment against a reference that compares byte offsets of full tokenizations. Texts are synthetic."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendprint.llm import queries
from lendprint.llm.alignment import align_tokens, link_counts, score_links
from lendprint.llm.kernels import token_groups
from lendprint.llm.kernels.pre_tokens import character_classes
from lendprint.llm.vocabularies import read_ranks, read_tokenizer, vocabulary_path
from lendprint.session import MAX_BROADCAST_ROWS
from lendprint.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOC_SCHEMA,
    documents,
    physical_plan,
    random_text,
)
from tests.support import collect_by_key, make_df, collect_rows, settings


def vocabulary_paths():
    return vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


@cache
def libraries():
    hf_tokenizer = Tokenizer.from_file(str(vocabulary_paths()[0]))
    sp_tokenizer = SentencePieceProcessor(model_file=str(vocabulary_paths()[1]))
    hf_tokenizer.encode_special_tokens = True
    id_to_bytes = {
        rank: token
        for token, rank in read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")).items()
    }
    return hf_tokenizer, sp_tokenizer, id_to_bytes


def piece_bytes(piece):
    return (
        bytes.fromhex(piece[3:5])
        if re.fullmatch("<0x..>", piece)
        else piece.replace("▁", " ").encode()
    )


def plain_groups(text):
    hf_tokenizer, sp_tokenizer, id_to_bytes = libraries()
    if not text:
        return []
    ids = hf_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, sp_tokenizer.encode(text)
    tokens = [id_to_bytes[n] for n in ids[0]], [
        piece_bytes(sp_tokenizer.id_to_piece(n)) for n in ids[1]
    ]
    if any(b"".join(side) != f" {text}".encode() for side in tokens):
        return []
    offset_maps = [
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in tokens
    ]
    shared_offsets = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    return [
        tuple(
            side_ids[offset_map[start] : offset_map[end]]
            for side_ids, offset_map in zip(ids, offset_maps)
        )
        for start, end in zip(shared_offsets, shared_offsets[1:])
    ]


def plain_links(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        for (a_id, n_a), (b_id, n_b) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += n_a * n_b
    return links


def reference_scores(groups_per_doc):
    links_per_doc = list(map(plain_links, groups_per_doc))
    doc_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in links.items()),
        )
        for links in links_per_doc
    ]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def test_alignment_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "a ▁ is read as a blank",
        "<s>x</s> <unk>",
        "twice  ",
        "twice  ",
    ]
    docs = make_df(
        spark,
        [(None, text, 1, 2) for text in texts],
        {**DOC_SCHEMA, "_fields": "int", "a_ids": "int"},
    )
    result = align_tokens(docs.coalesce(2), *vocabulary_paths(), cache_size=8)
    assert "Exchange" not in physical_plan(result)
    for text, row in zip(texts, collect_rows(result), strict=True):
        groups = plain_groups(text)
        for n, side in enumerate("ab"):
            assert row[f"{side}_ids"] == [
                token for group in groups for token in group[n]
            ]
            assert row[f"{side}_sizes"] == [len(group[n]) for group in groups]
        assert {
            (link["a_id"], link["b_id"]): link["n"] for link in row["links"]
        } == plain_links(groups)
        assert (row["groups"], row["_fields"]) == (serialize_groups(groups), 1)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS[:7], ["", "▁"]])
def test_small_chunk_size_does_not_change_alignment(monkeypatch, texts):
    monkeypatch.setattr(token_groups, "_AT_ONCE", 3)
    aligner = token_groups.TokenAligner(
        list(map(read_tokenizer, vocabulary_paths())), character_classes(), 8
    )
    sides = aligner.align(pa.array(texts))
    for text, groups, links in zip(
        texts, aligner.write(*sides), token_groups.count_links(*sides).to_pylist()
    ):
        assert groups.as_py() == serialize_groups(plain_groups(text))
        expected = sorted(
            (*pair, n) for pair, n in plain_links(plain_groups(text)).items()
        )
        assert [tuple(link.values()) for link in links] == expected


def test_swapping_tokenizers_swaps_group_sides(spark):
    (row,) = collect_rows(
        align_tokens(documents(spark, [EDGE_CASE_TEXTS[4]]), *vocabulary_paths()[::-1])
    )
    assert row["groups"] == serialize_groups(
        group[::-1] for group in plain_groups(EDGE_CASE_TEXTS[4])
    )


@pytest.mark.parametrize("broadcast_rows", [200_000, 300])
def test_scores_use_document_frequency_and_include_ties_regardless_of_broadcast_limit(
    spark, broadcast_rows
):
    texts = [
        *(random_text(seed, 40, "abcdé") for seed in range(12)),
        "same same",
        "same same",
        None,
        "",
    ]
    schema = {**DOC_SCHEMA, **dict.fromkeys(["_row", "n", "n_best"], "int")}
    docs = make_df(
        spark, [(n, text, None, None, 3) for n, text in enumerate(texts)], schema
    ).coalesce(2)
    with settings(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        rows = collect_by_key(
            score_links(align_tokens(docs, *vocabulary_paths())), "doc_id"
        )
    columns = ["n_links", "n_best", "count_sum", "_row", "n"]
    expected = [
        (*scores, None, None) for scores in reference_scores(map(plain_groups, texts))
    ]
    assert [tuple(map(rows[n].get, columns)) for n in range(len(texts))] == expected


def test_empty_input_has_no_counts_and_unknown_links_score_zero(spark):
    empty_df = align_tokens(documents(spark, []), *vocabulary_paths())
    assert collect_rows(score_links(empty_df)) == []
    (row,) = collect_rows(
        score_links(
            align_tokens(documents(spark, ["the the"]), *vocabulary_paths()),
            link_counts(empty_df),
        )
    )
    assert (row["n_links"], row["n_best"], row["count_sum"]) == (2, 0, 0)


def test_alignment_query_returns_counts_and_digest_per_document(spark, tiny_dir):
    docs = collect_rows(read_table(spark, tiny_dir, "documents"))
    rows = collect_by_key(queries.tokenizer_alignment(spark, tiny_dir), "doc_id")
    groups_per_doc = [plain_groups(doc["text"]) for doc in docs]
    for doc, groups, scores in zip(
        docs, groups_per_doc, reference_scores(groups_per_doc)
    ):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        digest = (
            hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
            if groups
            else ""
        )
        assert tuple(rows[doc["doc_id"]].values())[1:] == (
            *token_counts,
            len(groups),
            *scores,
            digest,
        )
