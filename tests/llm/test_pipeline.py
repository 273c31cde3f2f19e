"""Tests for the corpus pipeline, with one synthetic document for each case a stage handles."""

import hashlib

import corpus_pipeline
from lendprint.llm.vocabularies import read_ranks, vocabulary_path
from lendprint.sources.tables import read_table, write_table
from tests.llm.support import random_text
from tests.support import collect_by_key, collect_rows, write_parquet

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
CONFLICTING_COLUMNS = dict.fromkeys(
    ["score", "fingerprint", "matches", "pii", "token_ids"], "int"
)
BENCHMARK_ITEM = random_text(1, 20)
TEXTS = {
    1: random_text(2, 3000),
    2: random_text(2, 3000).upper() + " more",
    3: None,
    4: "",
    5: "12345 !!!",
    6: f"{random_text(3, 50)} {BENCHMARK_ITEM.title()} {random_text(4, 50)}",
    7: f"{random_text(5, 50)} card 4111 1111 1111 1111 born 3/5/1990",
    8: random_text(6, 60, "äöüßnrt"),
}


def write_inputs(data_dir, texts, schema):
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 7 else "bb" if doc_id == 8 else "aa",
            None,
            text and len(text) or 0,
        )
        for doc_id, text in texts
    ]
    write_parquet(
        data_dir / "documents.parquet",
        [(*row, *range(len(CONFLICTING_COLUMNS))) for row in rows],
        schema,
    )
    write_parquet(
        data_dir / "benchmark.parquet",
        [(1, BENCHMARK_ITEM)],
        {"item_id": "bigint", "text": "string"},
    )
    return str(data_dir)


def test_each_stage_transforms_rows_and_preserves_columns(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, [*TEXTS.items(), (8, TEXTS[8])], DOCUMENT_SCHEMA | CONFLICTING_COLUMNS
    )
    tables = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            write_table(stage(spark, tables[-1], data_dir), str(tmp_path / name))
        )
    doc_ids_by_stage = [
        sorted(row["doc_id"] for row in collect_rows(table.select("doc_id")))
        for table in tables[1:]
    ]
    assert doc_ids_by_stage == [
        [1, 2, 6, 7, 8, 8],
        [1, 6, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    cleaned = collect_by_key(tables[-2], "doc_id")
    encoded = collect_by_key(tables[-1], "doc_id")
    assert [
        doc_id for doc_id in sorted(cleaned) if cleaned[doc_id]["text"] != TEXTS[doc_id]
    ] == [7]
    assert "1111 1111" not in cleaned[7]["text"]
    tokens = {
        rank: token
        for token, rank in read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")).items()
    }
    for doc_id, doc in cleaned.items():
        assert doc["n_chars"] == len(doc["text"]) and [
            doc[name] for name in CONFLICTING_COLUMNS
        ] == list(range(len(CONFLICTING_COLUMNS)))
        assert (
            b"".join(map(tokens.get, encoded[doc_id]["token_ids"])).decode()
            == doc["text"]
        )
        assert (
            encoded[doc_id]["decoded_sha256"]
            == hashlib.sha256(doc["text"].encode()).hexdigest()
        )


def test_handles_empty_corpus_and_cleans_up_intermediate_tables(
    spark, tmp_path, new_scratch_tables
):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_inputs(tmp_path, [], DOCUMENT_SCHEMA))
        )
        == []
    )
    assert new_scratch_tables() == ["byte_bpe"]
