"""Parse CSV files with multiline fields into records in parallel.

A task that starts in the middle of such a file cannot know whether it is inside a quoted field. Each range of the file
is therefore scanned for both initial states, and a prefix scan over one summary row per range then selects the correct
one (Ge et al., 2019).

The scan tracks quote parity, with one extension. A line with an even number of quotes preserves the state and a line
with an odd number toggles it, unless a quote in the middle of an unquoted field makes the end state independent of the
start state. Such a line resets the state. The records therefore match those of a sequential reader for any quoting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendprint.functions.csv_text import (
    split_on_carriage_returns,
    ends_inside_quotes,
    is_strictly_quoted,
)
from lendprint.functions.sql import is_one_of
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize, materialize_result

# Maximum lines per range. This also distributes the lines of a compressed file, which only one task can read.
_RANGE_LINES = 1 << 17
# A larger record is assumed to be multiple records merged by a pair of stray quotes.
MAX_RECORD_BYTES = 1 << 27


def read_records(spark: SparkSession, path: str, files: Sequence[str]) -> DataFrame:
    """Return a materialized ``(file, position, value)`` row for each non-blank record in ``files`` under ``path``.

    Raises a ValueError naming the file if a quote is never closed, or if a multiline field continues after its closing
    quote. In either case, subsequent records could otherwise be parsed as part of that field.
    """

    def assemble_records() -> DataFrame:
        lines_df = _number_records(
            materialize(_scan_ranges(spark, path, files), "csv_lines")
        )
        is_multiline = "starts_inside OR ends_inside"
        _check_quotes(lines_df.filter(is_multiline))
        concat_lines_expr = (
            r"array_join(array_sort(collect_list(struct(line, value))).value, '\n')"
        )
        multiline_df = aggregate(
            lines_df.filter(is_multiline),
            ["file", "record"],
            {"value": concat_lines_expr},
        )
        combined_df = project(
            lines_df.filter(f"NOT ({is_multiline})"), multiline_df.columns
        ).union(multiline_df)
        records_df = combined_df.selectExpr(
            "file",
            "record",
            f"posexplode({split_on_carriage_returns('value')}) AS (part, value)",
        )
        return project(
            records_df.filter("trim(value) != ''"),
            ["file", "value"],
            {"position": "array(record, part)"},
        )

    return materialize_result(spark, assemble_records, "csv_records")


def _scan_ranges(spark: SparkSession, path: str, files: Sequence[str]) -> DataFrame:
    """Return each line with its quote state for both initial states of its range: ``outside`` and ``inside`` quotes."""
    text_df = spark.read.text(path, lineSep="\n").filter(
        is_one_of("_metadata.file_path", files)
    )
    line_exprs = {
        "file": "_metadata.file_path",
        "first_byte": "_metadata.file_block_start",
        "line": "monotonically_increasing_id()",
        "opens": ends_inside_quotes("value"),
        "stays_open": ends_inside_quotes("value", starts_inside=True),
    }
    range_exprs = {"range": f"struct(first_byte, line div {_RANGE_LINES} AS n)"}
    lines_df = with_columns(project(text_df, ["value"], line_exprs), range_exprs)
    order = "PARTITION BY file, range ORDER BY line"
    state_exprs = {
        state: f"""struct(lag(from_{state}, 1, {state == "inside"}) OVER ({order}) AS starts_inside,
            from_{state} AS ends_inside, count_if(NOT from_{state}) {_cumulative_window(order)} AS n_ended)"""
        for state in ("outside", "inside")
    }
    return project(
        _accumulate_quote_state(lines_df, order),
        ["file", "range", "line", "value"],
        state_exprs,
    )


def _accumulate_quote_state(df: DataFrame, order: str) -> DataFrame:
    """Add ``from_outside`` and ``from_inside``: whether a quote is open after each row, for each initial state."""
    parity_df = with_columns(
        df,
        {
            "is_odd": f"count_if(opens AND NOT stays_open) {_cumulative_window(order)} % 2 = 1"
        },
    )
    last_reset_expr = f"last(IF(opens = stays_open, opens != is_odd, NULL), true) {_cumulative_window(order)}"
    state_exprs = {
        "from_outside": "is_odd != nvl(settled, false)",
        "from_inside": "is_odd != nvl(settled, true)",
    }
    return with_columns(
        with_columns(parity_df, {"settled": last_reset_expr}), state_exprs
    )


def _number_records(lines_df: DataFrame) -> DataFrame:
    """Resolve each line's actual quote state and assign its record number within the file."""
    last_state_aggs = {
        state: f"max_by({state}, line)" for state in ("outside", "inside")
    }
    transition_exprs = {
        "opens": "outside.ends_inside",
        "stays_open": "inside.ends_inside",
    }
    order = "PARTITION BY file ORDER BY range"
    ranges_df = _accumulate_quote_state(
        with_columns(
            aggregate(lines_df, ["file", "range"], last_state_aggs), transition_exprs
        ),
        order,
    )
    initial_states_df = with_columns(
        ranges_df, {"entered_inside": f"lag(from_outside, 1, false) OVER ({order})"}
    )
    state_expr = "IF(entered_inside, inside, outside)"
    offset_exprs = {
        "n_before": f"sum({state_expr}.n_ended) {_cumulative_window(order)} - {state_expr}.n_ended"
    }
    record_exprs = {
        "starts_inside": f"{state_expr}.starts_inside",
        "ends_inside": f"{state_expr}.ends_inside",
        "record": f"n_before + {state_expr}.n_ended + int({state_expr}.ends_inside)",
    }
    joined_df = lines_df.join(
        project(initial_states_df, ["file", "range", "entered_inside"], offset_exprs),
        ["file", "range"],
    )
    return project(joined_df, ["file", "line", "value"], record_exprs)


def _check_quotes(parts: DataFrame) -> None:
    balanced_line_expr = (
        """concat(IF(starts_inside, '"', ''), value, IF(ends_inside, '"', ''))"""
    )
    is_valid = f"""bool_or(NOT ends_inside) AND bool_and({is_strictly_quoted(balanced_line_expr)})
        AND sum(octet_length(value) + 1) <= {MAX_RECORD_BYTES}"""
    invalid_df = aggregate(parts, ["file", "record"], {"is_sound": is_valid}).filter(
        "NOT is_sound"
    )
    if first_invalid := invalid_df.selectExpr("min(struct(file, record))").first()[0]:
        raise ValueError(
            f"{first_invalid.file} has an unclosed quote in record {first_invalid.record}"
        )


def _cumulative_window(order: str) -> str:
    return f"OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
