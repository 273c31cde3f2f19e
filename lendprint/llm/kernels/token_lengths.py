"""Count tokens per pre-token using a compact hash table, falling back to a cache and then to the tokenizer."""

import json
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendprint.llm.kernels.arrays import flatten_bytes, lengths_to_offsets
from lendprint.llm.kernels.pre_tokens import (
    BYTE_TO_CODE_POINT,
    PreTokens,
    GenerationalCache,
    split_byte_level,
)

# A key is two 64-bit words holding the pre-token's bytes, with the byte length stored in the last byte.
MAX_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_hash_table(
    pre_tokens: pa.Array, lengths: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the key and value arrays of an open-addressing hash table with a load factor of at most 0.5.

    Pre-tokens must be no longer than ``MAX_KEY_BYTES``.
    """
    n_slots = 2 << max(len(pre_tokens) - 1, 1).bit_length()
    keys = np.zeros((n_slots, 2), np.uint64)
    values = np.zeros(n_slots, np.uint8)
    pending_keys, lengths = _keys(pre_tokens), np.fromiter(lengths, np.uint8)
    slots = _hash_to_slots(pending_keys, n_slots)
    while len(pending_keys):
        _, first_indices = np.unique(slots, return_index=True)
        inserted = first_indices[keys[slots[first_indices], 1] == 0]
        keys[slots[inserted]], values[slots[inserted]] = (
            pending_keys[inserted],
            lengths[inserted],
        )
        pending_keys, lengths, slots = (
            np.delete(arr, inserted, axis=0) for arr in (pending_keys, lengths, slots)
        )
        slots = (slots + 1) % n_slots
    return keys, values


def lookup_lengths(
    table: tuple[np.ndarray, np.ndarray], pre_tokens: pa.Array
) -> np.ndarray:
    """Return each pre-token's stored length, or -1 if absent. Comparing full keys rules out false positives."""
    (keys, values), queries = table, _keys(pre_tokens)
    lengths = np.full(len(queries), -1)
    rows = np.arange(len(queries))
    slots = _hash_to_slots(queries, len(keys))
    while len(rows):
        stored_keys = keys.take(slots, axis=0)
        is_hit = (stored_keys[:, 0] == queries[rows, 0]) & (
            stored_keys[:, 1] == queries[rows, 1]
        )
        lengths[rows[is_hit]] = values[slots[is_hit]]
        is_collision = ~is_hit & (stored_keys[:, 1] != 0)
        rows = rows[is_collision]
        slots = (slots[is_collision] + 1) % len(keys)
    return lengths


def _keys(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(pre_tokens)
    sizes = np.diff(offsets)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 16)), 16)
    keys = windows[offsets[:-1]].view("<u8")
    keys[:, 0] &= _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    keys[:, 1] &= _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    keys[:, 1] |= np.minimum(sizes, MAX_KEY_BYTES + 1).astype(np.uint64) << np.uint64(
        56
    )
    return keys


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    hashes = keys[:, 0] * _HASH_MULTIPLIER + keys[:, 1]
    hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(65 - n_slots.bit_length())).astype(np.intp)


def merge_top_counts(partial_counts: Iterable[pa.Table], capacity: int) -> pa.Table:
    """Sum ``(pre_token, n)`` tables, periodically pruning to the ``capacity`` most frequent pre-tokens."""

    def aggregate_and_prune(pending: pa.Table) -> pa.Table:
        totals = pending.group_by("pre_token", use_threads=False).aggregate(
            [("n", "sum")]
        )
        if len(totals) > capacity:
            totals = totals.take(
                np.argpartition(-totals["n_sum"].to_numpy(), capacity)[:capacity]
            )
        return totals.rename_columns({"n_sum": "n"})

    pending = pa.schema({"pre_token": pa.binary(), "n": pa.int64()}).empty_table()
    for counts in partial_counts:
        pending = pa.concat_tables([pending, counts])
        if len(pending) > 6 * capacity:
            pending = aggregate_and_prune(pending)
    return aggregate_and_prune(pending)


class ByteLevelTokenizer:
    """Wraps a byte-level ``tokenizers`` tokenizer, exposing pre-tokenization and the model as separate steps."""

    def __init__(self, definition: str, classes: np.ndarray):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or config["model"].get("dropout")
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(
                "Expected a byte-level tokenizer that does not alter a text before it splits it"
            )
        self._model = Tokenizer.from_str(definition).model
        self._classes = classes
        added_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = "|".join(
            "".join(f"\\x{{{ord(char):x}}}" for char in token)
            for token in added_strings
        )

    def split(self, texts: pa.Array) -> tuple[PreTokens, np.ndarray]:
        """Return the pre-tokens and the number of added tokens (such as end-of-text) in each text."""
        if not self._added:
            return split_byte_level(texts, self._classes), np.zeros(
                len(texts), np.int64
            )
        segments = pc.split_pattern_regex(texts, self._added)
        pre_tokens = split_byte_level(segments.values, self._classes)
        offsets = segments.offsets.to_numpy()
        return (
            PreTokens(pre_tokens.values, pre_tokens.offsets[offsets]),
            np.diff(offsets) - 1,
        )

    def length(self, pre_token: bytes) -> int:
        return len(
            self._model.tokenize(
                pre_token.decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
        )

    def tally(self, texts: pa.Array) -> pa.Table:
        """Return ``(pre_token, n)`` frequency counts for pre-tokens short enough to be hash table keys."""
        pre_tokens, counts = pc.value_counts(self.split(texts)[0].values).flatten()
        fits_in_key = pc.less_equal(pc.binary_length(pre_tokens), MAX_KEY_BYTES)
        return pa.table(
            {
                "pre_token": pre_tokens.filter(fits_in_key),
                "n": counts.filter(fits_in_key),
            }
        )


class TokenCounter:
    """Counts tokens per text using a two-tier lookup: a precomputed hash table, then a tokenizer-backed cache."""

    def __init__(
        self,
        definition: str,
        classes: np.ndarray,
        table: tuple[np.ndarray, np.ndarray],
        cache_size: int,
    ):
        self._tokenizer = ByteLevelTokenizer(definition, classes)
        self._table = table
        self._cache = GenerationalCache(
            partial(map, self._tokenizer.length), cache_size
        )

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, n_added = self._tokenizer.split(texts)
        dict_encoded = pre_tokens.values.dictionary_encode()
        lengths = lookup_lengths(self._table, dict_encoded.dictionary)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._cache.values_of(dict_encoded.dictionary.take(misses))
        cumulative_counts = lengths_to_offsets(
            lengths.take(dict_encoded.indices.to_numpy())
        )
        return pa.array(np.diff(cumulative_counts[pre_tokens.offsets]) + n_added)
