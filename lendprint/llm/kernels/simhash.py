"""SimHash fingerprinting and near-duplicate search by Hamming distance within tiles."""

import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from lendprint.kernels.graph import union_components

# Matches a chunk of text that ends on a word boundary and has too few words to overflow a 16-bit counter.
_WINDOW = re.compile(rb".{1,100000}\S*", re.DOTALL)


def fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Return the SimHash fingerprint of each UTF-8 text as a signed 64-bit integer."""
    simhash_bits = [
        _compute_simhash_bits(text, shingle_words, seed) for text in texts.to_pylist()
    ]
    return pa.array(np.packbits(simhash_bits, bitorder="little").view("<i8"))


def _compute_simhash_bits(text: bytes, shingle_words: int, seed: int) -> np.ndarray:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for window in _WINDOW.finditer(text):
        words += window[0].lower().split()
        bits = _hash_bits(
            zip(*(words[offset:] for offset in range(shingle_words))), seed
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
        words = words[len(bits) :]
    if words and not n_shingles:
        return _hash_bits([words], seed)[0] > 0
    return 2 * bit_counts > n_shingles


def _hash_bits(shingles: Iterable[Iterable[bytes]], seed: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)


def find_spanning_links(
    simhashes: np.ndarray, offsets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of each tile's near-duplicates."""
    bits = simhashes.view(np.uint64)
    positions = np.arange(len(bits))
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    roots = left = positions
    for gap in range(1, np.diff(offsets).max()):
        left = left[left + gap < tile_end[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance]
        roots = union_components(roots, matches, matches + gap)
    is_linked = roots != positions
    return simhashes[is_linked], simhashes[roots[is_linked]]
