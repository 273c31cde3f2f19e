"""CSV I/O for target lists and feature tables, with headers. Every value except '' round-trips unchanged."""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from lendprint import schemas
from lendprint.functions.csv_text import (
    ends_inside_quotes,
    split_raw_fields,
    unquote_field,
)
from lendprint.functions.sql import to_ddl, is_one_of, literal
from lendprint.functions.values import blank_to_null
from lendprint.layout import FEATURE_TABLE
from lendprint.operators.frames import aggregate, project, union_all, with_columns
from lendprint.sources.csv_records import read_records
from lendprint.sources.files import list_names, rename, generate_run_name

# RFC 4180: quotes are escaped by doubling, and backslashes and leading or trailing spaces are literal characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")

_MAX_REPORTED_ERRORS = 5


def read_csv_table(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read CSV files with headers, casting columns by name to the types in ``schema``. Each file needs a ``user_id``.

    Columns and column order may differ between files. Undeclared columns remain strings, and an unnamed index column
    is dropped. To prevent silent data loss, an unclosed quote, a wrong field count or a failed cast raises a
    ValueError that names the file. Large files are split across tasks, even if they contain multiline fields.
    """
    column_types = {name.lower(): sql_type for name, sql_type in schema.items()}
    dfs = [
        _read_layout(layout, read_fields, column_types)
        for layout, read_fields in _iter_layout_readers(spark, path)
    ]
    if not dfs:
        raise ValueError(f"{path} holds no CSV header with the required column user_id")
    df = union_all(dfs)
    errors = (
        df.filter("_problem IS NOT NULL")
        .select("_problem")
        .orderBy("_problem")
        .take(_MAX_REPORTED_ERRORS)
    )
    if errors:
        raise ValueError("Unreadable CSV: " + "; ".join(error for (error,) in errors))
    return df.drop("_problem")


def write_csv_table(df: DataFrame, path: str, append: bool = False) -> DataFrame:
    """Write exactly the columns of ``df`` as CSV with a header, and read the result back.

    Fails if the directory already exists, unless ``append`` is set.
    """
    mode = "append" if append else "errorifexists"
    df.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT).csv(
        path, mode=mode
    )
    return _read_back_csv(df, path)


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, schemas.TARGET)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table with the current or a legacy schema, returning only the columns present."""
    return read_csv_table(spark, path, {**FEATURE_TABLE, "row_id": "bigint"})


def write_features(features: DataFrame, path: str) -> DataFrame:
    """Write the 154-column feature table, replacing any previous output, and read the result back.

    Previous output stays readable until the new table is complete, and is then moved to ``<path>.before-<time>``.
    Raises FileExistsError if the path contains anything other than previous output.
    """
    spark = features.sparkSession
    path = path.rstrip("/")
    output_df = project(features, FEATURE_TABLE)
    existing_names = list_names(spark, path)
    if unexpected_names := [
        name for name in existing_names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not earlier feature output"
        )
    if existing_names:
        run_name = generate_run_name()
        write_csv_table(output_df, f"{path}.incoming-{run_name}")
        rename(spark, path, f"{path}.before-{run_name}")
        rename(spark, f"{path}.incoming-{run_name}", path)
    else:
        write_csv_table(output_df, path, append=True)
    return _read_back_csv(output_df, path)


def _read_back_csv(df: DataFrame, path: str) -> DataFrame:
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, timestampNTZFormat=_TIME_FORMAT
    )
    return reader.schema(df.schema).csv(path)


def _iter_layout_readers(
    spark: SparkSession, path: str
) -> Iterator[tuple[Row, Callable[[Sequence[str]], DataFrame]]]:
    """Yield each layout with a reader that returns the given fields plus ``file`` and ``is_misshapen``."""
    location_exprs = {
        "file": "_metadata.file_path",
        "position": "struct(_metadata.file_block_start, monotonically_increasing_id())",
    }
    lines = project(spark.read.text(path), ["value"], location_exprs).filter(
        "trim(value) != ''"
    )
    layouts = _group_files_by_layout(
        lines, {"spans_lines": f"bool_or({ends_inside_quotes('value')})"}
    )
    for layout in layouts:
        if not layout.spans_lines:
            yield layout, partial(
                _read_line_fields,
                spark,
                path,
                layout.files if len(layouts) > 1 else None,
            )
    if multiline_files := [
        file for layout in layouts if layout.spans_lines for file in layout.files
    ]:
        records = read_records(spark, path, multiline_files)
        for layout in _group_files_by_layout(records, {"header_at": "min(position)"}):
            is_data_row = f"{is_one_of('file', layout.files)} AND position > array{tuple(layout.header_at)}"
            yield layout, partial(_parse_record_fields, records.filter(is_data_row))


def _group_files_by_layout(
    records: DataFrame, extra_aggs: Mapping[str, str]
) -> Sequence[Row]:
    """Group files by ``header`` and the per-file ``extra_aggs``, returning one row per group with its ``files``."""
    file_aggs = {"header": "min_by(value, position)", **extra_aggs}
    files = aggregate(records, ["file"], file_aggs)
    layouts = aggregate(
        files, list(file_aggs), {"files": "sort_array(collect_list(file))"}
    ).collect()
    return sorted(layouts, key=lambda layout: layout.files)


def _read_line_fields(
    spark: SparkSession, path: str, files: Sequence[str] | None, fields: Sequence[str]
) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, columnNameOfCorruptRecord="misshapen")
    records = reader.schema(
        to_ddl(dict.fromkeys([*fields, "misshapen"], "string"))
    ).csv(path)
    if files:
        records = records.filter(is_one_of("_metadata.file_path", files))
    return project(
        records,
        fields,
        {"file": "_metadata.file_path", "is_misshapen": "misshapen IS NOT NULL"},
    )


def _parse_record_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    split_df = with_columns(
        records,
        {
            "texts": f"transform({split_raw_fields('value')}, raw -> {unquote_field('raw')})"
        },
    )
    field_exprs = {
        field: f"get(texts, {position})" for position, field in enumerate(fields)
    }
    return project(
        split_df,
        ["file"],
        {**field_exprs, "is_misshapen": f"size(texts) != {len(fields)}"},
    )


def _read_layout(
    layout: Row,
    read_fields: Callable[[Sequence[str]], DataFrame],
    schema: Mapping[str, str],
) -> DataFrame:
    """Read one layout's files into typed columns, with an error message in ``_problem`` for each invalid record."""
    names = next(csv.reader([layout.header]))
    normalized_names = [name.lower() for name in names if name]
    if "user_id" not in normalized_names:
        raise ValueError(
            f"The CSV header of {layout.files[0]} lacks the required column user_id"
        )
    if len(set(normalized_names)) < len(normalized_names):
        raise ValueError(f"The CSV header of {layout.files[0]} names a column twice")

    fields = [f"field_{position}" for position in range(len(names))]
    columns, cast_errors = {}, []
    for name, field in zip(names, fields):
        sql_type = schema.get(name.lower(), "string")
        if name:
            columns[name] = _cast_expr(field, sql_type)
        if sql_type != "string":
            message_expr = f"concat({literal(f'{name} is no {sql_type}: ')}, {field})"
            cast_errors.append(
                f"IF(trim({field}) != '' AND {columns[name]} IS NULL, {message_expr}, NULL)"
            )
    # Spark only validates the field count when it parses every field. Referencing them all prevents column pruning.
    count_error = f"IF(is_misshapen, concat('not {len(names)} fields: ', concat_ws(',', {', '.join(fields)})), NULL)"
    error_expr = f"concat(file, ': ', left(coalesce({', '.join([count_error, *cast_errors])}), 200))"
    return project(read_fields(fields), [], {**columns, "_problem": error_expr})


def _cast_expr(column: str, sql_type: str) -> str:
    if sql_type == "string":
        return blank_to_null(column)
    if sql_type in ("int", "bigint"):
        # Tools that have no nullable integers write whole numbers as '12.0'.
        return f"try_cast(regexp_replace({column}, '[.]0* *$', '') AS {sql_type})"
    return f"try_cast({column} AS {sql_type})"
