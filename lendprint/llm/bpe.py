"""Byte-level byte-pair encoding (BPE) and decoding, without a shuffle.

Merges are ordered by a bucket queue indexed by a hierarchical bitmap, so the per-byte cost is the same for a
million-byte pre-token as for a single word.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from lendprint.llm.kernels.bpe import BpeCodec
from lendprint.llm.kernels.pre_tokens import BYTE_LEVEL_PATTERN, character_classes
from lendprint.llm.tasks import (
    WorkerState,
    column,
    map_slices,
    to_struct_array,
    clean_text_column,
    with_struct_fields,
)

# Maximum token rank, which bounds the size of the broadcast vocabulary.
MAX_RANK = 2_000_000


class BytePairEncoding:
    """BPE tokenizer over ranked byte strings. Like tiktoken, it encodes each match of ``pattern`` separately.

    Special tokens are not supported. Each worker caches the ids of up to ``2 * cache_size`` pre-tokens. The methods
    preserve all rows, including duplicates, and all columns except those overwritten by their output.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = BYTE_LEVEL_PATTERN,
        cache_size: int = 340_000,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) <= MAX_RANK
        ):
            raise ValueError(f"Ranks must be distinct and between 0 and {MAX_RANK}")
        self._codec = WorkerState(
            spark, BpeCodec, dict(ranks), pattern, character_classes(), cache_size
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode the full text into a ``token_ids`` column. Null or empty text yields no tokens."""
        return docs.withColumn(
            "token_ids",
            self._apply(BpeCodec.encode, clean_text_column(text_col), "array<int>"),
        )

    def decode(self, encoded_df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Decode token ids into a binary ``decoded`` column. Null if the array is null or has a null or unknown id."""
        return encoded_df.withColumn(
            "decoded", self._apply(BpeCodec.decode, column(ids_col), "binary")
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run ``encode`` and then ``decode`` in one Python worker instead of two."""
        return with_struct_fields(
            docs,
            self._apply(
                _round_trip,
                clean_text_column(text_col),
                "token_ids array<int>, decoded binary",
            ),
        )

    def _apply(
        self,
        func: Callable[[BpeCodec, pa.Array], pa.Array],
        values: Column,
        return_type: str,
    ) -> Column:
        codec = self._codec
        return map_slices(values, lambda batch: func(codec.get(), batch), return_type)


def _round_trip(codec: BpeCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    return to_struct_array({"token_ids": ids, "decoded": codec.decode(ids)})
