"""A single-hash Bloom filter for pre-filtering a large table, without a shuffle, by a key set too large to broadcast.

Each key sets one bit of a fixed-size bitmap, which is broadcast as a table of 64-bit words. There are no false
negatives, but hash collisions cause false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize

# At this many keys per word, the false positive rate is about 40%.
MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a set of values of the column ``key``."""

    key: str
    n_words: int
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, n_words: int) -> KeyFilter:
        bits = project(
            keys_df.filter(f"{key} IS NOT NULL"), [], _bitmap_position(key, n_words)
        )
        return cls(
            key,
            n_words,
            materialize(
                aggregate(bits, ["_word"], {"_bits": "bit_or(_bit)"}), "key_filter"
            ),
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Flag rows whose key may be in the filter. Nulls never match, and the key type must match the filter's."""
        joined = with_columns(df, _bitmap_position(self.key, self.n_words)).join(
            broadcast(self.words), "_word", "left"
        )
        return project(
            joined,
            df.columns,
            {flag_col: f"{self.key} IS NOT NULL AND (coalesce(_bits, 0) & _bit) != 0"},
        )


def _bitmap_position(key: str, n_words: int) -> dict[str, str]:
    return {
        "_word": f"pmod(shiftright(xxhash64({key}), 6), {n_words})",
        "_bit": f"shiftleft(1L, int(xxhash64({key}) & 63))",
    }
