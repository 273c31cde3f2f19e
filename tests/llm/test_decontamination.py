"""Test benchmark matching against the full edit-distance matrix. Items and their perturbed copies are synthetic."""

import random
import re
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from lendprint.llm import queries
from lendprint.llm.decontamination import Benchmark, decontaminate, find_contamination
from lendprint.llm.kernels.edit_matching import (
    EditMatcher,
    Normalizer,
    find_best_match_end,
)
from lendprint.sources.tables import read_table
from tests.llm.support import DOC_SCHEMA, documents, physical_plan, random_text
from tests.support import collect_by_key, make_df, collect_rows

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}
QUESTION = "Which große river flows through the old town?"
RIDDLE = "What has many keys but opens no lock at all?"


def normalized(text):
    return " ".join(re.findall(r"[^\W_]+", text.casefold()))


def reference_best_match_end(pattern, text):
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_length, char in enumerate(pattern, 1):
        row = np.append(
            prefix_length, np.minimum(row[1:] + 1, row[:-1] + (chars != char))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min(), row.argmin()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "a" + text[pos]]) + text[pos + 1 :]
    return text


@examples(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match_end(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.25])
def test_finds_all_and_only_matches_within_error_rate(error_rate):
    rng = random.Random(1)
    items = [
        random_text(seed, count, "abcd") for seed, count in enumerate((3, 5, 9, 16, 30))
    ]
    texts = []
    for seed in range(90):
        item = rng.choice(items)
        edited_item = apply_random_edits(
            item, rng.randint(0, int(1.6 * error_rate * len(item)) + 1), rng
        )
        texts.append(
            random_text(seed + 9, rng.randint(0, 3), "abcd")
            + edited_item
            + random_text(seed + 99, rng.randint(0, 3), "abcd")
        )
    matches_per_text = EditMatcher(items, error_rate, 1).find(texts)
    for text, matches in zip(texts, matches_per_text):
        distances = [
            reference_best_match_end(item, normalized(text))[0] for item in items
        ]
        expected = [
            (n, distance)
            for n, distance in enumerate(distances)
            if distance <= error_rate * len(items[n])
        ]
        assert [match[:2] for match in matches] == expected
    assert 15 < sum(map(bool, matches_per_text)) < 90


@pytest.mark.parametrize("window_chars", [1, 2, 5])
def test_window_size_does_not_change_normalized_text_or_spans(window_chars):
    text = f" -- Maße, ﬁne İl;  {QUESTION.upper()} ß {RIDDLE}  "
    matcher = EditMatcher([QUESTION, RIDDLE], 0.1, 20)
    with patch("lendprint.llm.kernels.edit_matching._WINDOW_CHARS", window_chars):
        assert Normalizer()(text) == normalized(text)
        (matches,) = matcher.find([text])
    assert [text[start:end] for _, _, start, end in matches] == [
        QUESTION.upper()[:-1],
        RIDDLE[:-1],
    ]


def test_repetitive_text_and_item_avoid_quadratic_matching():
    assert EditMatcher(["a" * 100 + "b"], 0.1, 20).find(["a" * 20_000]) == [
        [(0, 1, 0, 100)]
    ]


@pytest.mark.parametrize("block_chars", [2_000_000, 60])
def test_match_spans_with_edge_case_rows_and_column_collisions_across_block_sizes(
    spark, block_chars
):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, RIDDLE),
        (None, RIDDLE),
        (3, None),
        (4, ""),
        (5, "the"),
    ]
    uppercase_item = "WHICH GROSSE RIVER -- FLOWS\nTHROUGH THE OLD TOWN"
    edited_item = "what has many keyz but open no lock at all"
    texts = [
        f"Maß: {uppercase_item}!",
        f"{random_text(1, 200_000)} {edited_item}",
        QUESTION[:25],
        None,
        "",
        "the",
        "the",
    ]
    docs = make_df(
        spark,
        [(n, text, 1, 2) for n, text in enumerate(texts)],
        {**DOC_SCHEMA, "_matches": "int", "matches": "int"},
    )
    benchmark = Benchmark(make_df(spark, items, ITEM_SCHEMA), block_chars=block_chars)
    rows = collect_by_key(find_contamination(docs, benchmark), "doc_id")
    spans = [
        [
            (match["item_id"], match["distance"], text[match["start"] : match["end"]])
            for match in rows[n]["matches"]
        ]
        for n, text in enumerate(texts)
    ]
    long_spans = [[span for span in doc_spans if span[0] != 5] for doc_spans in spans]
    assert long_spans == [
        [(1, 0, uppercase_item)],
        [(None, 2, edited_item), (2, 2, edited_item)],
        [],
        [],
        [],
        [],
        [],
    ]
    assert spans[0][-1] == (5, 0, "THE") and spans[2:] == [
        [],
        [],
        [],
        *[[(5, 0, "the")]] * 2,
    ]
    assert collect_by_key(decontaminate(docs, benchmark), "doc_id") == collect_by_key(
        docs.filter("doc_id > 1"), "doc_id"
    )


def test_short_items_match_exactly_at_word_boundaries_and_strict_mode_drops_inconclusive_docs(
    spark,
):
    math_item = "What is 17 * 23 + 5?"
    chinese_item = "哪一条河流经过这座古老的城市中心"
    benchmark = Benchmark(
        make_df(
            spark,
            [(1, math_item), (2, f"{chinese_item}？"), (3, "Paris"), (4, "?!")],
            ITEM_SCHEMA,
        )
    )
    texts = [
        f"Quiz: {math_item}",
        f"问题{chinese_item}呢",
        "What is 17 * 23 + 50?",
        "Parisian comparison?!",
        "去Paris吧",
    ]
    docs = documents(spark, texts)
    rows = collect_by_key(find_contamination(docs, benchmark), "doc_id")
    actual = [
        [
            (text[match["start"] : match["end"]], match["conclusive"])
            for match in rows[n]["matches"]
        ]
        for n, text in enumerate(texts)
    ]
    assert actual == [
        [(math_item[:-1], True)],
        [(chinese_item, True)],
        [],
        [],
        [("Paris", False)],
    ]
    assert collect_by_key(decontaminate(docs, benchmark), "doc_id").keys() == {2, 3, 4}
    assert collect_by_key(
        decontaminate(docs, benchmark, strict=True), "doc_id"
    ).keys() == {2, 3}


@pytest.mark.parametrize(
    ("memory", "error_rate", "n_blocks"),
    [
        ({}, 0.1, 29),
        ({}, 0.4, 43),
        ({"spark.python.worker.memory": "2g"}, 0.1, 8),
        ({"spark.executor.pyspark.memory": "32g", "spark.executor.cores": "4"}, 0.1, 2),
    ],
)
def test_more_worker_memory_reduces_block_count(spark, memory, error_rate, n_blocks):
    benchmark = Benchmark(make_df(spark, [], ITEM_SCHEMA), error_rate=error_rate)
    with patch.object(spark.conf, "get", memory.get):
        assert benchmark.count_blocks(50_000_000) == n_blocks


def test_decontaminate_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, [QUESTION])
    assert collect_rows(
        decontaminate(docs, Benchmark(make_df(spark, [], ITEM_SCHEMA)))
    ) == collect_rows(docs)
    assert (
        collect_rows(
            decontaminate(
                documents(spark, []),
                Benchmark(make_df(spark, [(1, QUESTION)], ITEM_SCHEMA)),
            )
        )
        == []
    )


def test_contamination_query_flags_matching_documents_without_shuffle(spark, small_dir):
    items = {
        row["item_id"]: normalized(row["text"])
        for row in collect_rows(read_table(spark, small_dir, "benchmark"))
    }
    result = queries.benchmark_contamination(spark, small_dir)
    assert (
        "Exchange" not in physical_plan(result)
        and physical_plan(result).count("ArrowEvalPython") == 1
    )
    rows = collect_by_key(result, "doc_id")
    for doc in collect_rows(read_table(spark, small_dir, "documents")):
        text, row = normalized(doc["text"]), rows[doc["doc_id"]]
        expected_ids = [item_id for item_id in sorted(items) if items[item_id] in text]
        assert [match["item_id"] for match in row["matches"]] == expected_ids and row[
            "contaminated"
        ] == bool(expected_ids)
    assert sum(row["contaminated"] for row in rows.values()) > 10
