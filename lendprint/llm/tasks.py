"""Helpers for applying Python functions to columns in bounded slices, with state initialized once per worker."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Generic, TypeVar
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from lendprint.functions.sql import quoted
from lendprint.operators.frames import project
from lendprint.sources.files import hadoop_path

# Target number of bytes or list elements per function call. Working memory is a small multiple of this.
SLICE_SIZE = 1 << 20
# A Parquet file in this size range may be a single unsplittable row group, yet large enough to justify several tasks.
_UNSPLIT_FILE_BYTES = range(4 << 20, 128 << 20)

State = TypeVar("State")


class WorkerState(Generic[State]):
    """State that each Python worker builds once from broadcast arguments and caches across tasks.

    Any state that affects results must derive from those arguments alone, so that any task can run on a new worker.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., State], *arguments: object
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> State:
        cache = self._shared.value
        if "state" not in cache:
            cache["state"] = self._build(*cache["arguments"])
        return cache["state"]


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col(quoted(name))


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def spread(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repartition ``df`` if it has fewer input files than cores and the largest is within ``_UNSPLIT_FILE_BYTES``."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return df
    sizes = [
        file_system.getFileStatus(path).getLen()
        for file_system, path in (hadoop_path(spark, unquote(f)) for f in files)
    ]
    return (
        df.repartition(cores, column(id_col))
        if max(sizes) in _UNSPLIT_FILE_BYTES
        else df
    )


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_SIZE``. Values are never split and may exceed it."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SLICE_SIZE, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (batch[bounds] for batch in batches for bounds in slice_bounds(batch))


def map_slices(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of ``values`` in an Arrow UDF."""

    @arrow_udf(return_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_slices(batches))

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for downstream filters.
    return run.asNondeterministic()(values)


def to_struct_array(fields: Mapping[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, evaluating it once per row. Columns with the same name are replaced."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def pack_row(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Nest all input columns in a ``given`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(F.struct("*"), *columns.values()).toDF("given", *columns)


def unpack_row(packed: DataFrame, extra_cols: Mapping[str, str]) -> DataFrame:
    """Restore the columns nested by ``pack_row`` and append ``extra_cols``, replacing columns with the same name."""
    names = [
        name
        for name in packed.schema["given"].dataType.names
        if name.lower() not in extra_cols
    ]
    return project(
        packed, [], {**{name: f"given.{quoted(name)}" for name in names}, **extra_cols}
    )
