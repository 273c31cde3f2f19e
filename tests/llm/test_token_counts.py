"""Tests for token counts, using the tokenizers library as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendprint.llm import queries, token_counts
from lendprint.llm.kernels.pre_tokens import GenerationalCache, character_classes
from lendprint.llm.kernels.token_lengths import (
    TokenCounter,
    lookup_lengths,
    build_hash_table,
)
from lendprint.llm.token_counts import build_length_table, count_tokens
from lendprint.llm.vocabularies import vocabulary_path
from lendprint.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOC_SCHEMA,
    documents,
    physical_plan,
    random_text,
)
from tests.support import collect_by_key, make_df, collect_rows


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter(path):
    table = build_hash_table(pa.array([b" ", b"'s"]), [1, 1])
    return TokenCounter(
        path.read_text(encoding="utf-8"), character_classes(), table, cache_size=5
    )


@examples(deadline=None, database=None)
@given(
    st.dictionaries(st.binary(min_size=1, max_size=15), st.integers(1, 15)),
    st.lists(st.binary(min_size=1)),
)
def test_hash_table_lookups_match_dict(entries, extra_keys):
    lookup_keys = [
        *entries,
        *(key + suffix for key in entries for suffix in (b"\0", b"\0" * 16)),
        *extra_keys,
    ]
    table = build_hash_table(pa.array(list(entries), pa.binary()), entries.values())
    assert lookup_lengths(table, pa.array(lookup_keys, pa.binary())).tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@examples(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.text(max_size=4) | st.sampled_from([" ", "'s", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_counts_match_library_for_arbitrary_texts(counter, library_count, texts):
    assert counter.count(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(library_count, texts)
    )


def test_cache_is_bounded_and_retains_hot_keys():
    computed_keys = []
    cache = GenerationalCache(
        lambda keys: computed_keys.extend(keys) or map(len, keys), capacity=3
    )
    for n in range(50):
        assert cache.values_of(pa.array([b"%d" % n, b"hot", b"hot"])) == [
            len(str(n)),
            3,
            3,
        ]
        assert len(cache) <= 2 * 3
    assert computed_keys.count(b"hot") == 1


def test_tree_aggregation_keeps_most_frequent_pre_tokens(spark, path, monkeypatch):
    monkeypatch.setattr(token_counts, "_FAN_IN", 2)
    docs_df = documents(
        spark, [random_text(seed, 40) + " often zqzqzq" * 9 for seed in range(12)]
    ).repartition(5)
    table = build_length_table(docs_df, path, size=2)
    assert lookup_lengths(
        table.slots, pa.array([b" often", b" zqzqzq", b" rare"])
    ).tolist() == [1, 6, -1]


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(
    spark, path, library_count
):
    texts = [*EDGE_CASE_TEXTS, None, "twice", "twice"]
    docs_df = make_df(
        spark,
        [(None, text, "old") for text in texts],
        {**DOC_SCHEMA, "n_tokens": "string"},
    )
    counts_df = count_tokens(
        docs_df, build_length_table(docs_df, path, size=20), cache_size=4
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert collect_rows(counts_df.drop("text")) == [
        {"doc_id": None, "n_tokens": library_count(text)} for text in texts
    ]


def test_length_table_from_empty_corpus_is_usable(spark, path):
    table = build_length_table(documents(spark, []), path)
    assert collect_rows(count_tokens(documents(spark, []), table)) == []
    assert (
        collect_rows(count_tokens(documents(spark, ["Hello world"]), table))[0][
            "n_tokens"
        ]
        == 2
    )


def test_rejects_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        build_length_table(documents(spark, []), vocabulary_path("word_bpe_49k.json"))


def test_query_matches_library(spark, tiny_dir, library_count):
    rows = collect_by_key(queries.document_token_counts(spark, tiny_dir), "doc_id")
    for doc in collect_rows(read_table(spark, tiny_dir, "documents")):
        n_tokens = library_count(doc["text"])
        assert tuple(rows[doc["doc_id"]].values())[1:] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 1024,
        )
