"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, allows column pruning, and gives the optimizer accurate
size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendprint.session import is_local
from lendprint.sources.files import hadoop_path

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_scratch_dir_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return an unused path accessible to all executors, in a new directory that is deleted on application exit.

    The directory is created under the shared checkpoint directory by default. Pass ``parent`` to create it there
    instead, when its files will be renamed to a nearby destination.
    """
    scratch_dir = f"{(parent or _get_checkpoint_dir(spark)).rstrip('/')}/lendprint-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (created_dirs := _scoped_scratch_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return f"{scratch_dir}/{label}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so they do not accumulate in long-running jobs."""
    created_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in created_dirs:
            _delete_dir(spark, scratch_dir)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute ``df`` once by writing it as Parquet to the checkpoint directory, and return the reloaded DataFrame.

    Pass ``spark`` to read the result in a different session from that of ``df``, such as outside a streaming query.
    """
    spark = spark or df.sparkSession
    return _write_and_reload(spark, df, scratch_path(spark, label))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch directories it created."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(spark, build(), path)


def is_materialized(df: DataFrame) -> bool:
    return df in _scratch_dir_by_table


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _scratch_dir_by_table.pop(df, None):
            _delete_dir(df.sparkSession, scratch_dir)


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently, so their Spark jobs can use cores that would otherwise be idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    reloaded_df = spark.read.schema(df.schema).parquet(path)
    _scratch_dir_by_table[reloaded_df] = path.rpartition("/")[0]
    return reloaded_df


def _delete_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = hadoop_path(spark, directory)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory in local mode only."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()
