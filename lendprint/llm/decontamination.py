"""Detect benchmark contamination in a corpus, including reformatted or slightly edited items.

An item that allows k edits is split into k + 1 segments, so at least one segment must match exactly. An Aho-Corasick
automaton finds the exact segment matches, and Myers' bit-parallel edit distance verifies the surrounding text. Every
match within the edit budget is found. The index is broadcast to avoid shuffling the corpus.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exists, length, sort_array

from lendprint.llm.kernels.arrays import lengths_to_offsets
from lendprint.llm.kernels.edit_matching import EditMatcher
from lendprint.llm.memory import get_worker_memory_bytes
from lendprint.llm.positions import PositionedRows
from lendprint.llm.tasks import (
    WorkerState,
    column,
    map_slices,
    to_struct_array,
    clean_text_column,
    unique_column_name,
)
from lendprint.operators.frames import aggregate, union_all
from lendprint.scratch import materialize, release

# Peak index memory on a worker, in bytes per item character and per allowed edit.
_BYTES_PER_CHAR, _BYTES_PER_EDIT = 130, 250


@dataclass(frozen=True)
class Benchmark:
    """A table of benchmark ``items`` and the settings for matching them against documents.

    Items and documents are normalized by case folding and collapsing everything between words to a single space. An
    item of n normalized characters matches a substring within ``error_rate`` * n insertions, deletions and
    substitutions. Items that are null or contain no letter or digit never match. Duplicate rows count once.

    An item shorter than ``min_chars`` must match exactly, on word boundaries. If it also has fewer than ``min_words``
    words, it can appear in clean text by chance, so its matches are reported as not ``conclusive``.

    Workers index about ``block_chars`` characters at a time, by default as many as fit in half of
    ``get_worker_memory_bytes``. A larger benchmark requires one corpus scan per block. Each scan materializes only the
    positions and matches of the matching rows.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    error_rate: float = 0.1
    min_chars: int = 20
    block_chars: int | None = None
    min_words: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 0.5 or self.min_chars < 1:
            raise ValueError(
                "error_rate must be at least 0 and below 0.5, and min_chars at least 1"
            )

    def count_blocks(self, n_chars: int) -> int:
        """Return the number of index blocks (corpus scans) needed for items totaling ``n_chars`` characters."""
        bytes_per_char = _BYTES_PER_CHAR + round(_BYTES_PER_EDIT * self.error_rate)
        return (
            n_chars
            // (
                self.block_chars
                or get_worker_memory_bytes(self.items.sparkSession)
                // 2
                // bytes_per_char
            )
            + 1
        )


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    text_col: str = "text",
    output_col: str = "matches",
) -> DataFrame:
    """Add an array column with each benchmark item's best match in the document, sorted by item id.

    A match is ``(item_id, distance, start, end, conclusive)``. Positions are zero-based character offsets into the
    original text, and ``end`` is exclusive. Ties go to the match that ends first. Null or empty text has no matches.
    All rows are preserved, including duplicates, and an existing ``output_col`` is overwritten.
    """
    selected_items = benchmark.items.select(
        column(benchmark.id_col), clean_text_column(benchmark.text_col)
    ).toDF("item_id", "text")
    items = materialize(selected_items.distinct(), "benchmark_items")
    n_blocks = benchmark.count_blocks(
        items.agg(F.sum(length("text") + 1)).first()[0] or 0
    )
    if n_blocks == 1:
        result_df = docs.withColumn(
            output_col, sort_array(_matches(items, benchmark, text_col))
        )
    else:
        blocks = (
            items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}")
            for block_id in range(n_blocks)
        )
        result_df = _run_search_passes(
            docs, (_matches(block, benchmark, text_col) for block in blocks), output_col
        )
    release(items)
    return result_df


def decontaminate(
    docs: DataFrame, benchmark: Benchmark, text_col: str = "text", strict: bool = False
) -> DataFrame:
    """Filter out rows where ``find_contamination`` finds a conclusive match, or any match if ``strict`` is set."""
    matches_col = unique_column_name(docs, "_found")
    is_contaminated = exists(matches_col, lambda match: match["conclusive"] | strict)
    return (
        find_contamination(docs, benchmark, text_col, matches_col)
        .filter(~is_contaminated)
        .drop(matches_col)
    )


def _run_search_passes(
    docs: DataFrame, match_exprs: Iterable[Column], output_col: str
) -> DataFrame:
    """Run each search on the materialized corpus, then attach all matches by row position to avoid shuffling text."""
    corpus, block_matches = PositionedRows(docs), []
    for match_expr in match_exprs:
        matches_df = corpus.rows.select(corpus.position, match_expr).toDF(
            "position", "matches"
        )
        block_matches.append(
            materialize(
                matches_df.filter("size(matches) > 0").select("position.*", "matches"),
                "block_hits",
            )
        )
    matches_by_row = aggregate(
        union_all(block_matches),
        ["file", "row"],
        {"value": "sort_array(flatten(collect_list(matches)))"},
    )
    result_df = corpus.with_column(output_col, matches_by_row)
    release(*block_matches)
    return result_df.withColumn(output_col, coalesce(column(output_col), array()))


def _matches(block: DataFrame, benchmark: Benchmark, text_col: str) -> Column:
    spark = block.sparkSession
    items = block.toArrow()
    min_words = benchmark.min_words
    broadcast_ids = spark.sparkContext.broadcast(items["item_id"].combine_chunks())
    matcher = WorkerState(
        spark,
        EditMatcher,
        items["text"].to_pylist(),
        benchmark.error_rate,
        benchmark.min_chars,
    )

    def find_matches(texts: pa.Array) -> pa.Array:
        matches_per_doc = matcher.get().find(texts.to_pylist())
        flat_matches = np.array(
            [match for matches in matches_per_doc for match in matches], np.int32
        ).reshape(-1, 4)
        item_index, distance, start, end = map(pa.array, flat_matches.T)
        fields = {
            "item_id": broadcast_ids.value.take(item_index),
            "distance": distance,
            "start": start,
            "end": end,
        }
        fields["conclusive"] = pa.array(
            matcher.get().are_conclusive(flat_matches[:, 0], min_words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(matches) for matches in matches_per_doc]),
            to_struct_array(fields),
        )

    id_type = block.schema["item_id"].dataType.simpleString()
    match_type = f"struct<item_id {id_type}, distance int, start int, end int, conclusive boolean>"
    return map_slices(clean_text_column(text_col), find_matches, f"array<{match_type}>")
