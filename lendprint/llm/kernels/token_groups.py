"""Align two tokenizations of the same bytes into minimal token groups that end at the same byte offset."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendprint.llm.kernels.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
)
from lendprint.llm.kernels.memo import BatchMemoizer
from lendprint.llm.kernels.token_ids import open_tokenizer

# A text index and two token ids are packed into one 64-bit integer.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
# Delimiters that follow a serialized id: within a side, between sides and between groups.
_SEPARATORS = ",|;"
# Number of windows or groups per batch. Bounds memory usage for very long texts.
_AT_ONCE = 1 << 19
# Caching more windows than this would cost more than realigning the rare ones.
_MAX_WINDOWS = 1 << 16


@dataclass(frozen=True)
class Side:
    """One side of an alignment: the concatenated token ids of a batch of texts.

    ``texts`` and ``groups`` hold the start offset of each text or group in ``ids``, followed by the total token count.
    """

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray

    def groups_of_texts(self) -> np.ndarray:
        return np.searchsorted(self.groups, self.texts)

    def stretches(self) -> Iterator["Side"]:
        """Yield one or more bounded batches of consecutive groups, with all text offsets clipped to each batch."""
        for batch_start in range(0, max(len(self.groups) - 1, 1), _AT_ONCE):
            groups = self.groups[batch_start : batch_start + _AT_ONCE + 1]
            start, end = groups[0], groups[-1]
            yield Side(
                self.ids[start:end], self.texts.clip(start, end) - start, groups - start
            )

    def id_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.texts, self.ids)

    def size_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.groups_of_texts(), np.diff(self.groups).astype(np.int32)
        )

    def distinct_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and occurrence count for each distinct id in each group."""
        group_indices = np.repeat(np.arange(len(self.groups) - 1), np.diff(self.groups))
        keys, counts = np.unique(
            group_indices << _ID_BITS | self.ids, return_counts=True
        )
        return keys >> _ID_BITS, keys & _ID_MASK, counts


class TokenAligner:
    """Aligns two tokenizations window by window, caching the alignment of each pair of id sequences."""

    def __init__(
        self, files: list[tuple[str, bytes]], classes: np.ndarray, cache_size: int
    ):
        self._tokenizers = [
            open_tokenizer(file, classes, True, cache_size) for file in files
        ]
        self._spellings = [
            pa.array(tokenizer.token_bytes(), pa.binary())
            for tokenizer in self._tokenizers
        ]
        if (n_ids := max(map(len, self._spellings))) > _ID_MASK:
            raise ValueError(f"A vocabulary may have at most {_ID_MASK} ids")
        self._lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        self._is_space_marked = pc.starts_with(self._spellings[0], " ").to_numpy(
            zero_copy_only=False
        )
        self._written = pa.array(
            f"{token_id}{separator}"
            for token_id in range(n_ids)
            for separator in _SEPARATORS
        )
        self._windows = BatchMemoizer(
            self._align_windows, min(cache_size, _MAX_WINDOWS)
        )

    def align(self, texts: pa.Array) -> tuple[Side, Side]:
        (a_ids, a_offsets), (b_ids, b_offsets) = self._tokenize(texts)
        a_anchors, b_anchors = self._anchors(a_ids, b_ids)
        a_ends = np.ones(len(a_ids) + 1, bool)
        b_ends = np.ones(len(b_ids) + 1, bool)
        for start in range(0, len(a_anchors) - 1, _AT_ONCE):
            a = a_anchors[start : start + _AT_ONCE + 1]
            b = b_anchors[start : start + _AT_ONCE + 1]
            # A window's ids form its cache key. The second side's ids are bitwise inverted to distinguish the sides.
            sides = (a_ids[a[0] : a[-1]], a - a[0]), (~b_ids[b[0] : b[-1]], b - b[0])
            key_parts = [
                to_binary_array(ids.view(np.uint8), offsets * ids.itemsize)
                for ids, offsets in sides
            ]
            windows = pc.binary_join_element_wise(*key_parts, b"")
            ends_group, _ = flatten_bytes(self._windows.values_of(windows))
            in_b = flatten_bytes(windows)[0].view(np.int32) < 0
            a_ends[a[0] + 1 : a[-1] + 1], b_ends[b[0] + 1 : b[-1] + 1] = (
                ends_group[~in_b],
                ends_group[in_b],
            )
        return Side(a_ids, a_offsets, np.flatnonzero(a_ends)), Side(
            b_ids, b_offsets, np.flatnonzero(b_ends)
        )

    def write(self, a: Side, b: Side) -> pa.Array:
        """Serialize the groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        return pc.ascii_rtrim(
            pc.binary_join_element_wise(
                *map(self._write, a.stretches(), b.stretches()), ""
            ),
            ";",
        )

    def _write(self, a: Side, b: Side) -> pa.Array:
        a_positions = np.arange(len(a.ids)) + np.repeat(
            b.groups[:-1], np.diff(a.groups)
        )
        b_positions = np.arange(len(b.ids)) + np.repeat(a.groups[1:], np.diff(b.groups))
        indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        indices[a_positions], indices[b_positions] = a.ids * len(
            _SEPARATORS
        ), b.ids * len(_SEPARATORS)
        indices[a_positions[a.groups[1:] - 1]] += _SEPARATORS.index("|")
        indices[b_positions[b.groups[1:] - 1]] += _SEPARATORS.index(";")
        data, offsets = flatten_bytes(self._written.take(indices))
        return to_binary_array(data, offsets[a.texts + b.texts]).view(pa.string())

    def _tokenize(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each side's token ids and text offsets. A text gets no ids unless it round-trips on both sides."""
        expected = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
        encoded = [
            tokenizer.encode_after_space(texts) for tokenizer in self._tokenizers
        ]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for id_lists, token_bytes in zip(encoded, self._spellings):
            data, offsets = flatten_bytes(token_bytes.take(id_lists.values))
            decoded = to_binary_array(data, offsets[id_lists.offsets.to_numpy()])
            is_valid &= pc.equal(decoded, expected).to_numpy(zero_copy_only=False)
        token_counts = [id_lists.value_lengths().to_numpy() for id_lists in encoded]
        return [
            (
                id_lists.values.to_numpy()[np.repeat(is_valid, counts)],
                lengths_to_offsets(counts * is_valid),
            )
            for id_lists, counts in zip(encoded, token_counts)
        ]

    def _anchors(
        self, a_ids: np.ndarray, b_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each side's indices of space-prefixed tokens that start at a shared boundary, plus the end index."""
        a_starts, b_starts = (
            np.cumulative_sum(lengths[ids], dtype=np.int32, include_initial=True)
            for lengths, ids in zip(self._lengths, (a_ids, b_ids))
        )
        a_candidates = np.flatnonzero(np.append(self._is_space_marked[a_ids], True))
        b_candidates = np.searchsorted(b_starts, a_starts[a_candidates])
        is_shared = b_starts[b_candidates] == a_starts[a_candidates]
        return a_candidates[is_shared], b_candidates[is_shared]

    def _align_windows(self, windows: pa.Array) -> pa.Array:
        """Return a mask for each window, with one byte per token indicating whether it ends a group."""
        data, offsets = flatten_bytes(windows)
        ids = data.view(np.int32)
        in_b = ids < 0
        ends_group = np.empty(len(ids), np.uint8)
        a_ends = np.cumsum(self._lengths[0][ids[~in_b]])
        b_ends = np.cumsum(self._lengths[1][~ids[in_b]])
        ends_group[~in_b], ends_group[in_b] = np.isin(a_ends, b_ends), np.isin(
            b_ends, a_ends
        )
        return to_binary_array(ends_group, offsets // ids.itemsize)


def count_links(a: Side, b: Side) -> pa.ListArray:
    """Return ``(a_id, b_id, n)`` structs per text, where ``n`` counts token pairs with those ids in the same group.

    Ids are pre-aggregated within each group, so the cost stays linear for a group of thousands of identical tokens.
    """
    partial_counts = list(map(_count_linked_pairs, a.stretches(), b.stretches()))
    pairs, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        order = np.argsort(pairs)
        pairs, run_starts = np.unique(pairs[order], return_index=True)
        counts = np.add.reduceat(counts[order], run_starts)
    fields = [
        (pairs >> _ID_BITS & _ID_MASK).astype(np.int32),
        (pairs & _ID_MASK).astype(np.int32),
        counts,
    ]
    offsets = np.searchsorted(pairs, np.arange(len(a.texts)) << 2 * _ID_BITS)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["a_id", "b_id", "n"])
    )


def _count_linked_pairs(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, packed ``(text index, a_id, b_id)`` keys and the link count for each key."""
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct_ids(),
        b.distinct_ids(),
    )
    b_ids_per_group = np.bincount(b_groups)
    left, right = expand_ranges(
        lengths_to_offsets(b_ids_per_group)[a_groups], b_ids_per_group[a_groups]
    )
    group_to_text = np.repeat(np.arange(len(a.texts) - 1), np.diff(a.groups_of_texts()))
    keys = ((group_to_text[a_groups] << _ID_BITS | a_ids) << _ID_BITS)[left] | b_ids[
        right
    ]
    pairs, counts = np.unique(keys, return_counts=True)
    extra_counts = a_counts[left] * b_counts[right] - 1
    np.add.at(
        counts,
        np.searchsorted(pairs, keys[extra_counts > 0]),
        extra_counts[extra_counts > 0],
    )
    return pairs, counts
