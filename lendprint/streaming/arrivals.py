"""File stream sources and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendprint import schemas
from lendprint.functions.sql import to_ddl
from lendprint.operators.frames import with_columns
from lendprint.scratch import scratch_path, scratch_scope
from lendprint.session import (
    MAX_STATE_STORES_PER_CORE,
    SHUFFLE_PARTITIONS,
    shuffle_partitions,
)
from lendprint.sources.keyed_table import KeyedTable
from lendprint.sources.requests import select_event_columns

# Event IDs never expire from the deduplication state, so it needs an on-disk store with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used in progress metrics, and costs an extra lookup for every new ID.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A stream's partition count is fixed on its first run, which may start before the executors have registered.
_MIN_CORES = 12


@dataclass(frozen=True)
class Arrivals:
    """A directory of incoming Parquet files, with its batch size and trigger settings.

    Without a trigger ``interval`` such as '1 minute', a job processes the available files and then stops.
    """

    path: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        return (
            spark.readStream.schema(to_ddl(schema))
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.path)
        )

    def distinct_events(
        self, spark: SparkSession, columns: Iterable[str], condition: str = "true"
    ) -> DataFrame:
        """Stream deduplicated events matching ``condition``. There is no watermark, so late data is never dropped."""
        events = select_event_columns(
            self.read(spark, schemas.REQUEST), ["event_id", *columns]
        )
        return _deduplicate_within_partitions(events.filter(condition)).dropDuplicates(
            ["event_id"]
        )


def replay(df: DataFrame, arrival_time_col: str, path: str, n_batches: int) -> Arrivals:
    """Write a table as a file stream source, to backfill a streaming job in about ``n_batches`` micro-batches."""
    files_per_batch = -(-shuffle_partitions(df.sparkSession) // n_batches)
    # The position is a tiebreaker that lets range partitioning split rows with the same arrival time.
    indexed_df = with_columns(df, {"_position": "monotonically_increasing_id()"})
    repartitioned_df = indexed_df.repartitionByRange(
        files_per_batch * n_batches, arrival_time_col, "_position"
    )
    repartitioned_df.drop("_position").write.parquet(path)
    return Arrivals(path, files_per_batch)


def backfill(
    spark: SparkSession, table_path: str, arrival_time_col: str, n_batches: int
) -> Arrivals:
    """Return a source that streams a table in about ``n_batches`` micro-batches, for order-independent jobs.

    The table is read in place if it has enough files. Otherwise it is range-partitioned and rewritten.
    """
    df = spark.read.parquet(table_path)
    n_files = len(df.inputFiles())
    if n_files < 2 * n_batches:
        return replay(df, arrival_time_col, scratch_path(spark, "arrivals"), n_batches)
    return Arrivals(table_path, -(-n_files // n_batches))


def start_upsert_stream(
    table: KeyedTable,
    stream: DataFrame,
    source: Arrivals,
    apply_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a query that upserts each batch of new or changed rows into ``table``, or passes it to ``apply_batch``.

    The batch ID is used as the table version, and the checkpoint is stored in the table directory. This makes writes
    idempotent: a batch that Spark replays after a restart is skipped if its version is already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version():
            # The batch must still be consumed, or Spark would not commit its state updates.
            batch_df.write.format("noop").mode("append").save()
        elif apply_batch is None:
            table.upsert(batch_df, version=batch_id)
        else:
            with scratch_scope(table.spark):
                apply_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # Shuffles in ``apply_batch`` inherit the stream's partition count, and their partitions must fit in memory.
    partitions = (
        shuffle_partitions(table.spark)
        if apply_batch
        else _state_partitions(table.spark)
    )
    with _state_settings(table.spark, partitions):
        return writer.option("checkpointLocation", f"{table.path}/_progress").start()


def _deduplicate_within_partitions(events: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by ``event_id`` to limit shuffle skew.

    Spark shuffles a stream before deduplicating it, which would send every duplicate of an event to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["event_id"]), value_set=batch["event_id"])
            )

    return events.mapInArrow(deduplicate_batches, events.schema)


def _state_partitions(spark: SparkSession) -> int:
    """Cap the partition count based on cores, since every batch opens and commits one on-disk store per partition."""
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    return min(shuffle_partitions(spark), MAX_STATE_STORES_PER_CORE.of(spark) * cores)


@contextmanager
def _state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set shuffle partitions and any unset state store options for queries started inside the block."""
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    settings = {**defaults, SHUFFLE_PARTITIONS: partitions}
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
