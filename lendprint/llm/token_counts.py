"""Exact token counting with a two-tier map-side lookup.

A byte-level tokenizer encodes each pre-token independently, so a text's token count is the sum of its pre-tokens'
encoded lengths. Lengths of frequent pre-tokens are broadcast as a compact hash table. Workers encode the rest on first
use and cache the result. Text is never exploded into pre-token rows, and counting requires no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from lendprint.llm.kernels.pre_tokens import character_classes
from lendprint.llm.kernels.token_lengths import (
    ByteLevelTokenizer,
    TokenCounter,
    merge_top_counts,
    build_hash_table,
)
from lendprint.llm.tasks import WorkerState, map_slices, iter_slices, clean_text_column
from lendprint.scratch import materialize, scratch_scope

# Maximum number of pre-tokens in the table, which is collected and broadcast at 34 bytes per entry.
MAX_TABLE_SIZE = 1 << 21
# Number of summaries merged per task.
_FAN_IN = 8


@dataclass(frozen=True)
class TokenLengthTable:
    """A tokenizer's JSON ``definition`` and a hash table mapping frequent pre-tokens to their encoded lengths.

    The table only affects performance, so a table built from one corpus can be reused for any other.
    """

    definition: str
    slots: tuple[np.ndarray, np.ndarray]


def build_length_table(
    docs: DataFrame,
    tokenizer_path: str | Path,
    text_col: str = "text",
    size: int = 1 << 17,
) -> TokenLengthTable:
    """Build a length table for the approximate top ``size`` pre-tokens by frequency. Empty input gives an empty table.

    Each task aggregates its texts into one summary of that size, and the summaries are merged by tree reduction.
    ``tokenizer_path`` must be the JSON file of a byte-level tokenizer; other tokenizer types are rejected.
    """
    if not 1 <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"size must be between 1 and {MAX_TABLE_SIZE}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = ByteLevelTokenizer(definition, character_classes())
    worker_tokenizer = WorkerState(
        docs.sparkSession, ByteLevelTokenizer, definition, character_classes()
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            worker_tokenizer.get().tally(texts)
            for texts in iter_slices(batch[0] for batch in batches)
        )
        return _summary_to_batches(merge_top_counts(counts, size))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summary_to_batches(
            merge_top_counts(_batches_to_summaries(batches), size)
        )

    def materialize_summaries(df: DataFrame, reducer: Callable) -> DataFrame:
        reduced = df.mapInArrow(reducer, "pre_token array<binary>, n array<bigint>")
        return materialize(
            reduced.withColumn("task", spark_partition_id()), "summaries"
        )

    with scratch_scope(docs.sparkSession):
        summaries = materialize_summaries(
            docs.select(clean_text_column(text_col).alias("text")), summarize
        )
        max_partition_id = summaries.agg(F.max("task")).first()[0] or 0
        while max_partition_id >= _FAN_IN:
            max_partition_id //= _FAN_IN
            summaries = materialize_summaries(
                summaries.repartitionById(
                    max_partition_id + 1, expr(f"int(task div {_FAN_IN})")
                ),
                merge,
            )
        top_pre_tokens = merge_top_counts(
            _batches_to_summaries(summaries.toArrow().to_batches()), size
        )["pre_token"].combine_chunks()
    return TokenLengthTable(
        definition,
        build_hash_table(
            top_pre_tokens, map(tokenizer.length, top_pre_tokens.to_pylist())
        ),
    )


def count_tokens(
    docs: DataFrame,
    table: TokenLengthTable,
    text_col: str = "text",
    cache_size: int = 340_000,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text, matching the ``tokenizers`` library.

    No BOS/EOS tokens, truncation or padding are applied. A special token's string counts as that token. Null or empty
    text has a count of 0. All rows are kept, including duplicates. Each worker caches up to twice ``cache_size``
    pre-tokens that are missing from the table.
    """
    counter = WorkerState(
        docs.sparkSession,
        TokenCounter,
        table.definition,
        character_classes(),
        table.slots,
        cache_size,
    )
    counts = map_slices(
        clean_text_column(text_col), lambda texts: counter.get().count(texts), "bigint"
    )
    return docs.withColumn("n_tokens", counts)


def _summary_to_batches(summary: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(summary):
        list_arrays = [
            pa.ListArray.from_arrays([0, len(summary)], values.combine_chunks())
            for values in summary.columns
        ]
        yield pa.record_batch(list_arrays, summary.column_names)


def _batches_to_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for pre_tokens, counts in zip(batch["pre_token"], batch["n"]):
            yield pa.table({"pre_token": pre_tokens.values, "n": counts.values})
