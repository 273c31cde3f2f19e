"""Tests for periodic run detection against a brute-force search over all periods. Texts are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from lendprint.llm.kernels.maximal_pairs import Words, find_runs, collapse_runs
from lendprint.llm.periodic_runs import find_periodic_runs, most_repeated_run
from tests.llm.support import (
    DOC_SCHEMA,
    documents,
    physical_plan,
    reference_runs,
    random_text,
    random_words,
    uncollapsed_words,
)
from tests.support import collect_by_key, make_df, collect_rows


def assert_runs_are_exact(texts, min_words=24, min_repeats=3):
    values = pa.array(texts, pa.string())
    runs = find_runs(Words.of(values), min_words, min_repeats)
    for i, collapsed in enumerate(
        collapse_runs(values, Words.of(values), runs).to_pylist()
    ):
        words = re.findall(r"[^ \t-\r]+", texts[i])
        expected = reference_runs(words, min_words, min_repeats)
        assert [
            (start, length, period)
            for text_index, start, period, length in runs
            if text_index == i
        ] == expected
        assert re.findall(r"[^ \t-\r]+", collapsed) == uncollapsed_words(
            words, expected
        )
    return len(runs)


@pytest.mark.parametrize(("min_words", "min_repeats"), [(2, 2), (5, 2), (6, 3), (9, 4)])
@examples(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(["a ", "a\n ", "é\t"]), max_size=60).map("".join),
        max_size=4,
    )
)
def test_finds_all_runs_over_small_alphabet(min_words, min_repeats, texts):
    assert_runs_are_exact(texts, min_words, min_repeats)


def test_handles_nested_overlapping_and_near_threshold_runs():
    rng = random.Random(1)

    def make_nested_run(depth):
        if not depth:
            return rng.choices("abc", k=rng.randint(1, 4))
        pattern = make_nested_run(depth - 1) + make_nested_run(rng.randrange(depth))
        return (pattern * 9)[: rng.randint(2 * len(pattern), 3 * len(pattern) + 24)]

    assert (
        assert_runs_are_exact(
            [" ".join(make_nested_run(rng.randint(1, 3))) for _ in range(60)]
        )
        > 200
    )


def test_handles_non_adjacent_repeats_and_runs_at_end_of_text():
    passage = random_text(1, 17)
    non_adjacent_repeats = " ".join(f"{word} {passage}" for word in random_words(2, 30))
    texts = [
        f"{passage} " * 3 + non_adjacent_repeats + f" {passage}" * 3,
        "x " * 23 + "x",
        "x " * 22 + "x",
        "x",
    ]
    assert assert_runs_are_exact(texts) == 3


def test_finds_very_long_runs_with_short_and_long_periods():
    long_pattern = random_text(3, 50_000)
    texts = [
        "a " * 100_000 + "b " + "a " * 100_000,
        f"{long_pattern} " * 3,
        f"{long_pattern} " * 2 + long_pattern[:-9],
    ]
    runs = find_runs(Words.of(pa.array(texts)), 24, 3)
    assert runs.tolist() == [
        [0, 0, 1, 100_000],
        [0, 100_001, 1, 100_000],
        [1, 0, 50_000, 150_000],
    ]


def test_preserves_whitespace_and_extra_columns_in_edge_case_rows(spark):
    repetitive_text = " Dear\tall,\n" + "buy  now\n" * 12 + "buy Bye \r\n"
    texts = [repetitive_text, repetitive_text, None, "", " \n", " ".join("x" * 30)]
    docs = make_df(
        spark,
        [(None, text, 1, 2) for text in texts],
        {**DOC_SCHEMA, "runs": "int", "_searched": "int"},
    )
    result = find_periodic_runs(docs)
    expected = (
        [{"start": 2, "length": 25, "period": 2}],
        2,
        " Dear\tall,\nbuy  now Bye \r\n",
    )
    assert [tuple(row.values())[2:] for row in collect_rows(result)] == [
        expected
    ] * 2 + [([], 2, text) for text in texts[2:]]
    assert "Exchange" not in physical_plan(result)
    assert collect_rows(find_periodic_runs(documents(spark, []))) == []


def test_most_repeated_run_compares_exactly_and_picks_first_on_tie(spark):
    texts = [
        "a b " * 24 + "c " * 24,
        "a b " * 1500 + "c " + "d e f " * 1500 + "d",
        "none",
    ]
    rows = collect_by_key(
        find_periodic_runs(documents(spark, texts)).withColumn(
            "best", most_repeated_run()
        ),
        "doc_id",
    )
    assert [rows[n]["best"] and rows[n]["best"]["period"] for n in range(3)] == [
        2,
        3,
        None,
    ]
