"""Detect spans where a text repeats itself verbatim, as in degenerate model output and templated pages.

A run is a maximal span of words with a smallest ``period``, such that words that far apart are identical. All runs are
found exactly, at any period, as maximal pairs with enough overlap. The cost is about O(n log n) for a text of n words,
however repetitive it is, and no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, make_valid_utf8

from lendprint.functions.sql import quoted
from lendprint.llm.kernels.maximal_pairs import Words, find_runs, collapse_runs
from lendprint.llm.tasks import (
    column,
    map_slices,
    to_struct_array,
    clean_text_column,
    unique_column_name,
)


def find_periodic_runs(
    docs: DataFrame, text_col: str = "text", min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add the ``runs`` found in each full text, and a ``collapsed`` text with each run reduced to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run must have at least ``min_words``
    words and ``min_repeats`` full periods. ``runs`` holds ``(start, length, period)`` in words, ordered by start and
    then period; runs may overlap or be nested. ``collapsed`` omits every word after the first period of any run, along
    with its preceding whitespace, and is otherwise identical to the input.

    A null or empty text has no runs and is left unchanged. All rows are kept, including duplicates, and existing output
    columns are overwritten.
    """
    if min_words < 2 or min_repeats < 2:
        raise ValueError("A run needs at least two words and two periods")

    def detect_runs(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        run_records = find_runs(words, min_words, min_repeats)
        text_index, start, period, length = run_records.T
        runs = to_struct_array(
            {
                "start": pa.array(start),
                "length": pa.array(length),
                "period": pa.array(period),
            }
        )
        offsets = np.searchsorted(text_index, np.arange(len(texts) + 1))
        # Most texts have no runs, so return null for those instead of sending them back to the JVM.
        changed_texts = pc.if_else(
            np.diff(offsets) > 0, collapse_runs(texts, words, run_records), None
        )
        return to_struct_array(
            {"runs": pa.ListArray.from_arrays(offsets, runs), "changed": changed_texts}
        )

    temp_col = unique_column_name(docs, "_searched")
    output_schema = (
        "runs array<struct<start bigint, length bigint, period bigint>>, changed string"
    )
    collapsed = coalesce(
        col(temp_col)["changed"], make_valid_utf8(column(text_col).cast("string"))
    )
    runs_df = docs.withColumn(
        temp_col, map_slices(clean_text_column(text_col), detect_runs, output_schema)
    )
    return runs_df.withColumns(
        {"runs": col(temp_col)["runs"], "collapsed": collapsed}
    ).drop(temp_col)


def most_repeated_run(runs_col: str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there is none. Ties go to the first."""
    runs = quoted(runs_col)
    merge_expr = "IF(run.length * best.period > best.length * run.period, run, best)"
    return expr(f"aggregate({runs}, get({runs}, 0), (best, run) -> {merge_expr})")
