"""Detection of runs (maximal repetitions) in word sequences, using maximal pairs in the LCP interval tree.

Two occurrences of a word sequence form a maximal pair if both their preceding and their following words differ. If
they start q words apart and overlap, they form a span with period q that cannot be extended in either direction.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lendprint.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Maximum number of pending positions to insert individually. Above this, the whole list is re-sorted.
_MAX_INSERTED = 32


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts. Text i spans ``values[offsets[i]:offsets[i + 1]]``; ``ends`` are byte offsets."""

    values: pa.Array
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        in_word = ~_IS_SPACE[data]
        after_separator = np.append(True, ~in_word)
        after_separator[text_offsets] = True
        is_word_start = in_word & after_separator[:-1]
        starts = np.flatnonzero(is_word_start)
        offsets = np.flatnonzero(np.append(is_word_start[in_word], True))
        return cls(
            to_binary_array(data[in_word], offsets),
            starts + np.diff(offsets),
            np.searchsorted(starts, text_offsets),
        )


def find_runs(words: Words, min_length: int, min_repeats: int) -> np.ndarray:
    """Return sorted ``(text, start, period, length)`` rows for runs that meet ``min_length`` and ``min_repeats``."""
    n_words = np.diff(words.offsets)
    symbols = words.values.dictionary_encode().indices.to_numpy()
    # Give each text a disjoint alphabet and terminate it with a unique sentinel.
    per_text_symbols = np.repeat(np.arange(len(n_words)), n_words) << 32 | symbols
    sequence = np.insert(
        per_text_symbols, words.offsets[1:], -1 - np.arange(len(n_words))
    )

    # The LCP of a run's maximal pair is the run length minus one period.
    min_lcp = min_length - min_length // min_repeats
    suffixes, interval_ids = _find_left_diverse_suffixes(
        sequence, 1 << min_lcp.bit_length() - 1
    )
    periods: dict[tuple[int, int], int] = {}
    enumerator = _MaximalPairEnumerator(sequence.data, min_repeats - 1)
    for first, second, lcp in enumerator.pairs(
        suffixes.data, _compute_lcp_array(sequence.data, suffixes, interval_ids).data
    ):
        # Multiples of a period produce the same span, so keep the smallest.
        span = (first, second + lcp - first)
        if span[1] >= min_length:
            periods[span] = min(second - first, periods.get(span, second))

    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    start, period, length = np.array(runs, np.int64).reshape(-1, 3).T
    text_starts = lengths_to_offsets(n_words + 1)
    text_index = np.searchsorted(text_starts, start, "right") - 1
    return np.column_stack(
        [text_index, start - text_starts[text_index], period, length]
    )


def collapse_runs(texts: pa.Array, words: Words, runs: np.ndarray) -> pa.Array:
    """Collapse each run to its first period, removing the repeated words and the whitespace before them."""
    (data, text_offsets), (text_index, start, period, length) = (
        flatten_bytes(texts),
        runs.T,
    )
    keep_mask = np.ones(len(data), bool)
    prev_word = words.offsets[text_index] + start - 1
    for low, high in zip(
        words.ends[prev_word + period], words.ends[prev_word + length]
    ):
        keep_mask[low:high] = False
    sizes = [
        np.count_nonzero(keep_mask[low:high]) for low, high in pairwise(text_offsets)
    ]
    return to_binary_array(data[keep_mask], lengths_to_offsets(sizes)).view(pa.string())


def _find_left_diverse_suffixes(
    sequence: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array entries that can form a maximal pair of ``min_depth`` symbols, with their interval ids.

    These are the LCP intervals of that depth whose suffixes are not all preceded by the same symbol. Suffixes are
    sorted by prefix doubling, which skips those whose rank is already unique. ``min_depth`` must be a power of two.
    """
    order = np.arange(len(sequence))
    ranks = np.zeros(len(sequence), np.int64)
    tied, keys, depth = order.copy(), sequence, 1
    indices = interval_ids = order[:0]
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if depth == min_depth:
            indices, interval_ids = tied, ranks[order[tied]]
            preceding = sequence[order[tied] - 1]
            is_diverse = np.isin(
                interval_ids,
                interval_ids[1:][
                    (np.diff(interval_ids) == 0) & (np.diff(preceding) != 0)
                ],
            )
            indices = indices[is_diverse]
            interval_ids = interval_ids[is_diverse]
        keys = ranks[order[tied]] << 32 | ranks[order[tied] + depth]
        depth = 2 * depth
    return order[indices], interval_ids


def _compute_lcp_array(
    sequence: memoryview, suffixes: np.ndarray, interval_ids: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix and the next in its interval, in linear time (Kasai et al., 2001)."""
    lcp_array = np.zeros(len(suffixes), np.int64)
    starts = suffixes.data
    pair_indices = np.flatnonzero(np.diff(interval_ids) == 0)
    match_end = 0
    for index in pair_indices[np.argsort(suffixes[pair_indices])].data:
        start = starts[index]
        next_start = starts[index + 1]
        lcp = max(match_end - start, 0)
        while sequence[start + lcp] == sequence[next_start + lcp]:
            lcp += 1
        lcp_array[index], match_end = lcp, start + lcp
    return lcp_array


class _ClassList:
    """Positions in an LCP interval that share the same preceding word, sorted lazily on neighbor lookup."""

    __slots__ = ("_ordered", "_added")

    def __init__(self, position: int):
        self._ordered, self._added = [position], []

    def positions(self) -> list[int]:
        return self._ordered + self._added

    def absorb(self, other: "_ClassList") -> None:
        self._added += other.positions()

    def beside(self, position: int) -> list[int]:
        """Return the predecessor and successor, if any, of a position that is not in the list."""
        if len(self._added) > _MAX_INSERTED:
            self._ordered, self._added = sorted(self.positions()), []
        while self._added:
            insort(self._ordered, self._added.pop())
        index = bisect_left(self._ordered, position)
        return self._ordered[max(index - 1, 0) : index + 1]


@dataclass(slots=True)
class _LcpInterval:
    """A set of ``size`` suffixes with a common prefix, grouped by preceding word."""

    classes: dict[int, _ClassList]
    size: int


class _MaximalPairEnumerator:
    """Enumerates maximal pairs whose LCP length is at least ``min_overlap`` times their distance.

    Only the nearest neighbors in each class are paired. No occurrence can lie between two that are one smallest
    period apart, so this skips only multiples of that period.
    """

    def __init__(self, sequence: memoryview, min_overlap: int):
        self._sequence = sequence
        self._overlap = min_overlap

    def pairs(
        self, suffixes: memoryview, lcp_array: memoryview
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(first, second, LCP length)`` in a bottom-up traversal, using a stack of open intervals."""
        stack: list[tuple[int, _LcpInterval]] = []
        for position, lcp in zip(suffixes, lcp_array):
            current = _LcpInterval(
                {self._sequence[position - 1]: _ClassList(position)}, 1
            )
            while stack and stack[-1][0] >= lcp:
                depth, sibling = stack.pop()
                small, current = (
                    (sibling, current)
                    if sibling.size < current.size
                    else (current, sibling)
                )
                yield from self._across(small, current, depth)
                _merge(small, current)
            if lcp:
                stack.append((lcp, current))

    def _across(
        self, small: _LcpInterval, large: _LcpInterval, depth: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield maximal pairs across siblings, which diverge after ``depth`` words, so only the class must differ."""
        max_distance = depth // self._overlap
        for word, class_list in small.classes.items():
            for position in class_list.positions():
                for other_word in self._classes_in_reach(
                    large, position, max_distance
                ) - {word}:
                    for neighbor in large.classes[other_word].beside(position):
                        if abs(neighbor - position) <= max_distance:
                            yield min(position, neighbor), max(
                                position, neighbor
                            ), depth

    def _classes_in_reach(
        self, interval: _LcpInterval, position: int, radius: int
    ) -> Set[int]:
        """Return the classes to search, pruned to the words near ``position`` if the interval has many classes."""
        if len(interval.classes) <= radius or position <= radius:
            return interval.classes.keys()
        return {
            word
            for word in self._sequence[position - radius - 1 : position + radius]
            if word in interval.classes
        }


def _merge(small: _LcpInterval, large: _LcpInterval) -> None:
    large.size += small.size
    for word, class_list in small.classes.items():
        if (existing := large.classes.setdefault(word, class_list)) is not class_list:
            existing.absorb(class_list)
