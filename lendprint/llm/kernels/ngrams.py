"""Vectorized feature hashing of character n-grams, with naive Bayes counting and scoring."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lendprint.llm.kernels.arrays import to_code_points, lengths_to_offsets

_WINDOW_CHARS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map non-letter ASCII to spaces, since it carries little signal for language identification.
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of lengths 1 to ``max_order`` into ``2 ** bucket_bits`` features.

    N-grams that contain only spaces map to feature 0.
    """

    max_order: int = 3
    bucket_bits: int = 17

    def __post_init__(self) -> None:
        if self.max_order < 1 or not 1 <= self.bucket_bits <= 24:
            raise ValueError(
                "max_order must be at least 1 and bucket_bits between 1 and 24"
            )

    @property
    def n_features(self) -> int:
        return 1 << self.bucket_bits

    def sparse_rows(
        self, texts: list[str]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield CSR blocks of ``(row slice, row starts, feature indices)`` that sum to the feature count matrix."""
        pad = b" " * self.max_order
        padded = [
            (pad + text.lower().encode().translate(_NON_LETTERS_TO_SPACE)).decode()
            for text in texts
        ]
        offsets = lengths_to_offsets([len(text) for text in padded])
        joined = "".join([*padded, pad.decode()])
        for start in range(0, offsets[-1], _WINDOW_CHARS):
            size = min(_WINDOW_CHARS, offsets[-1] - start)
            rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + size),
            )
            symbols = to_code_points(
                joined[start : start + size + self.max_order]
            ) - np.uint32(ord(" "))
            hashes = np.zeros(size, np.uint32)
            non_space_bits = np.zeros(size, np.uint32)
            for order in range(self.max_order):
                non_space_bits |= symbols[order : order + size]
                hashes = (
                    hashes + symbols[order : order + size] + np.uint32(1)
                ) * _HASH_MULTIPLIER
                hashes ^= hashes >> np.uint32(15)
                features = (hashes >> np.uint32(32 - self.bucket_bits)) * (
                    non_space_bits != 0
                )
                yield rows, np.maximum(offsets[rows] - start, 0), features.astype(
                    np.intp
                )

    def add_counts(self, counts: np.ndarray, texts: list[str]) -> None:
        for _, _, features in self.sparse_rows(texts):
            np.add.at(counts, features, 1)

    def scores(self, weights: np.ndarray, texts: list[str]) -> np.ndarray:
        """Return the dot product of each text's feature counts with each row of ``weights``."""
        totals = np.zeros((len(texts), len(weights)))
        for rows, starts, features in self.sparse_rows(texts):
            for label, label_weights in enumerate(weights):
                totals[rows, label] += np.add.reduceat(
                    label_weights.take(features), starts, dtype=np.float64
                )
        return totals
