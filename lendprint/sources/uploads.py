"""Parse uploaded target lists from the lines of multiple CSV files, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendprint.functions.csv_text import split_raw_fields, unquote_field
from lendprint.functions.sql import matches
from lendprint.functions.values import blank_to_null, parse_number
from lendprint.operators.frames import project, with_columns
from lendprint.operators.skew import HeavyKeys, skew_join

# SQL expressions that parse each known column from its raw string.
_VALUE_EXPRS = {
    "user_id": "try_cast(substring_index(user_id, '.', 1) AS bigint)",
    "profitable": "CASE trim(profitable) WHEN '0' THEN 0 WHEN '1' THEN 1 END",
    "profit": parse_number("profit"),
    "channel": blank_to_null("channel"),
}
_USER_ID_PATTERN = r" *[0-9]{1,18}(\.0)? *"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse ``(file_name, line_no, line_text)`` into one row per non-empty data line, with ``status`` and typed values.

    The values are null unless the status is 'ok'.
    """
    line_keys = ["file_name", "line_no"]
    split_df = with_columns(uploads, {"fields": split_raw_fields("line_text")})
    records = project(
        split_df,
        [*line_keys, "line_text"],
        {
            "closed": "array_join(fields, ',') = line_text",
            "fields": f"transform(fields, raw -> {unquote_field('raw')})",
        },
    )
    headers = project(
        records.filter("line_no = 1"),
        ["file_name"],
        {
            "width": "size(fields)",
            **{
                f"{name}_at": f"int(array_position(fields, '{name}')) - 1"
                for name in _VALUE_EXPRS
            },
        },
    )
    data_rows = records.filter("line_no > 1 AND line_text != ''")
    joined_df = skew_join(
        data_rows,
        headers,
        ["file_name"],
        HeavyKeys.find(uploads, ["file_name"]),
        "line_no",
    )
    raw_values = with_columns(
        joined_df, {name: f"get(fields, {name}_at)" for name in _VALUE_EXPRS}
    )
    status_expr = f"""CASE
        WHEN coalesce(user_id_at, -1) < 0 THEN 'no_user_id_column'
        WHEN NOT closed OR size(fields) != width THEN 'bad_shape'
        WHEN NOT {matches('user_id', _USER_ID_PATTERN)} THEN 'bad_user_id'
        ELSE 'ok'
    END"""
    value_exprs = {
        name: f"IF(status = 'ok', {expr}, NULL)" for name, expr in _VALUE_EXPRS.items()
    }
    return project(
        with_columns(raw_values, {"status": status_expr}),
        [*line_keys, "line_text", "status"],
        value_exprs,
    )
