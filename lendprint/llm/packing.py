"""Pack documents into fixed-length training sequences, splitting only those that exceed the length.

Pieces are hash-partitioned into buckets ("lanes") of bounded size, and each lane streams through an online best-fit bin
packer with a fixed number of open sequences. Pieces arrive in small batches sorted by descending length, so that short
pieces fill the gaps in sequences that are still open. Hashing mixes sources and lengths in every batch, and makes the
result deterministic regardless of input partitioning and task retries.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit, pmod, xxhash64

from lendprint.llm.kernels.arrays import (
    to_binary_array,
    expand_ranges,
    lengths_to_offsets,
)
from lendprint.llm.kernels.best_fit import BestFitPacker
from lendprint.llm.kernels.pre_tokens import character_classes
from lendprint.llm.kernels.token_ids import open_tokenizer
from lendprint.llm.tasks import (
    WorkerState,
    column,
    pack_row,
    slice_bounds,
    clean_text_column,
    unpack_row,
)
from lendprint.llm.vocabularies import read_tokenizer
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize

_PIECE_SCHEMA = "piece int, start bigint, length bigint, tokens binary"
# Batch size per open sequence. In a larger batch, the long pieces would close sequences that still have free space.
_BATCH_PIECES_PER_OPEN_BIN = 2


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    max_tokens: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    cache_size: int = 200_000,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the token ids into pieces of at most ``max_tokens``.

    The tokenizer is a ``tokenizers`` JSON file or a SentencePiece ``.model``, and adds no special tokens of its own.
    Each output row has the document id, the zero-based ``piece`` index, its ``start`` token offset in the document, its
    ``length``, and its ``tokens`` as little-endian 32-bit integers. Other columns are ignored. A null or empty text
    yields one piece containing only ``eos_id``, and duplicate rows yield duplicate pieces.
    """
    if max_tokens < 1 or eos_id < 0:
        raise ValueError("max_tokens must be positive and end_id must not be negative")
    tokenizer_args = (
        read_tokenizer(tokenizer_path),
        character_classes(),
        False,
        cache_size,
    )
    tokenizer = WorkerState(docs.sparkSession, open_tokenizer, *tokenizer_args)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[bounds] for batch in batches for bounds in slice_bounds(batch["text"])
        ):
            encoded = tokenizer.get().encode(batch_slice["text"])
            token_ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
            ).astype("<u4")
            n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            row_indices, piece_indices = expand_ranges(
                np.zeros_like(n_tokens), -(-n_tokens // max_tokens)
            )
            lengths = np.minimum(
                n_tokens[row_indices] - piece_indices * max_tokens, max_tokens
            )
            tokens = to_binary_array(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths) * token_ids.itemsize,
            )
            position = {
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "id": batch_slice["id"].take(row_indices),
                    **position,
                    "tokens": tokens,
                }
            )

    texts_df = docs.select(column(id_col), clean_text_column(text_col)).toDF(
        "id", "text"
    )
    pieces_df = texts_df.mapInArrow(
        tokenize_partition,
        f"id {texts_df.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
    )
    return pieces_df.withColumnRenamed("id", id_col)


def pack_pieces(
    pieces_df: DataFrame,
    max_tokens: int = 2048,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
    open_sequences: int = 1024,
    lane_pieces: int = 50_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0 up to ``max_tokens``.

    Pieces are hashed on ``key_cols`` and length into lanes of about ``lane_pieces`` pieces, each with at most
    ``open_sequences`` sequences open. All rows are kept, including those with null or duplicate keys; rows with the
    same key and length may swap positions between runs. Existing output columns are overwritten. A length that is null,
    below 1 or above ``max_tokens`` is an error. The pieces are materialized once, to count them, and shuffled once.
    """
    if min(max_tokens, open_sequences, lane_pieces) < 1:
        raise ValueError("max_tokens, open_sequences and lane_pieces must be positive")
    length = coalesce(column(length_col).cast("bigint"), lit(0))
    hashed_df = pack_row(
        pieces_df, {"length": length, "draw": xxhash64(*map(column, key_cols), length)}
    )
    materialized_df = materialize(hashed_df, "pieces")
    n_pieces = materialized_df.count()
    n_lanes = max(round(n_pieces / lane_pieces), 1)
    batches_per_lane = max(
        round(n_pieces / n_lanes / (_BATCH_PIECES_PER_OPEN_BIN * open_sequences)), 1
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = packer = None
        for batch in batches:
            assignments = []
            for lane, size in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = BestFitPacker(max_tokens, open_sequences)
                bin_index, offset = packer.place(size)
                assignments.append((bin_index * n_lanes + lane, offset))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "given": batch["given"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    partitioned_df = with_columns(
        materialized_df, {"lane": f"pmod(draw, {n_lanes})"}
    ).repartition("lane")
    output_schema = f"{materialized_df.select('given').schema.toDDL()}, sequence_id bigint, offset bigint"
    sorted_df = partitioned_df.sortWithinPartitions(
        "lane", pmod("draw", n_lanes * batches_per_lane), desc("length"), "draw"
    )
    packed_df = sorted_df.mapInArrow(pack_partition, output_schema)
    return unpack_row(packed_df, {"sequence_id": "sequence_id", "offset": "offset"})


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, ready for a training data loader.

    ``tokens`` holds exactly ``max_tokens`` little-endian 32-bit ids, padded with ``pad_id`` from index ``n_tokens`` on.
    ``borders`` lists the start offset of each piece, so that attention across pieces can be masked.
    """
    aggregations = {
        "parts": "array_sort(collect_list(struct(offset, tokens)))",
        "n_tokens": "sum(length)",
    }
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({max_tokens} - n_tokens)))"
    concatenated = (
        "aggregate(parts.tokens, X'', (so_far, part) -> concat(so_far, part))"
    )
    columns = {
        "borders": "parts.offset",
        "tokens": f"concat({concatenated}, {padding})",
    }
    return project(
        aggregate(packed_df, ["sequence_id"], aggregations),
        ["sequence_id", "n_tokens"],
        columns,
    )
