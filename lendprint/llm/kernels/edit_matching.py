"""Approximate substring matching of test items against texts, bounded by edit distance."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np

from lendprint.llm.kernels.arrays import (
    to_code_points,
    expand_ranges,
    lengths_to_offsets,
)
from lendprint.llm.scripts import UNSPACED_SCRIPT_RANGES, is_unspaced

_WORD_BITS = 64
_PIECES_PER_GROUP = 4
_HIT_BATCH_SIZE = 8192
# Number of distinct symbols in the group prefilter. Collisions between characters can only add false positives.
_ALPHABET_SIZE = 64
_NUM_CODE_POINTS = 0x110000
# Number of characters converted to code points at a time.
_WINDOW_CHARS = 1 << 16
# In scripts written without spaces, two characters count as one word.
_WORD = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]{{1,2}}|[^ {UNSPACED_SCRIPT_RANGES}]+")


class Normalizer:
    """Case-folds text and collapses each run of non-alphanumeric characters between words to a single space."""

    def __init__(self) -> None:
        codes = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
        self._or_blank = np.where(
            np.strings.isalnum(codes.view("U1")), codes, np.uint32(ord(" "))
        )

    def __call__(self, text: str) -> str:
        return "".join(
            str(codes[keep_mask], "utf-32-le")
            for _, codes, keep_mask in self._scan(text)
        ).rstrip()

    def sources(self, text: str, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` in the normalized text back to positions in the original ``text``."""
        source_positions = np.zeros_like(positions)
        n_read = 0
        n_emitted = 0
        for window, _, keep_mask in self._scan(text):
            folded_lengths = (
                1
                if len(keep_mask) == len(window)
                else [len(char.casefold()) for char in window]
            )
            offset_map = np.repeat(np.arange(len(window)), folded_lengths)[keep_mask]
            in_window = (n_emitted <= positions) & (
                positions < n_emitted + len(offset_map)
            )
            source_positions[in_window] = (
                n_read + offset_map[positions[in_window] - n_emitted]
            )
            n_read = n_read + len(window)
            n_emitted = n_emitted + len(offset_map)
        return source_positions

    def _scan(self, text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield each window of the text, its case-folded code points and a mask of the code points to keep."""
        prev_char = " "
        for window in _windows(text):
            codes = self._or_blank.take(to_code_points(prev_char + window.casefold()))
            in_word = codes != ord(" ")
            prev_char = chr(codes[-1])
            yield window, codes[1:], in_word[1:] | in_word[:-1]


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such match's end.

    Uses the bit-parallel algorithm of Myers (1999): bit i of ``v_pos`` and ``v_neg`` indicates whether the distance
    increases or decreases between rows i and i + 1 of the current column of the dynamic programming matrix.
    """
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            char_masks[char], v_pos, v_neg, full_mask
        )
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        if distance < best[0]:
            best = (distance, end)
            if not distance:
                break
    return best


def _myers_step(match_mask, v_pos, v_neg, full_mask):
    """Compute the next column's vertical and horizontal deltas. Accepts integers or arrays of machine words."""
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | (full_mask ^ (diag_zero | v_pos))
    h_neg = v_pos & diag_zero
    shifted = h_pos << 1
    return (
        ((h_neg << 1) | (full_mask ^ (diag_zero | shifted))) & full_mask,
        shifted & diag_zero & full_mask,
        h_pos,
        h_neg,
    )


class EditMatcher:
    """Index of normalized test items that matches each with up to ``error_rate`` edits per character.

    An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle one must match exactly.
    Likewise, some group of g adjacent pieces must match with fewer than g edits. A vectorized, bit-parallel prefilter
    checks the group around each exact hit, and only the candidates that pass are verified against the full item.

    Items shorter than ``min_chars`` must match exactly and on word boundaries, because approximate matches and
    matches inside longer words would occur by chance.
    """

    def __init__(self, texts: list[str], error_rate: float, min_chars: int):
        self._normalize = Normalizer()
        self._items = [self._normalize(text) for text in texts]
        self._budgets = [int(len(item) * error_rate + 1e-9) for item in self._items]
        self._is_short = np.array([len(item) < min_chars for item in self._items], bool)
        self._n_words = np.array(
            [len(_WORD.findall(item)) for item in self._items], np.int64
        )
        occurrences = defaultdict(list)
        groups = []
        short_items = defaultdict(list)
        for item_id, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            if self._is_short[item_id]:
                short_items[item].append(item_id)
                continue
            offsets = _even_split_offsets(len(item), max_edits + 1)
            pieces_per_group = min(
                _PIECES_PER_GROUP,
                max(1, _WORD_BITS // (len(item) // (max_edits + 1) + 1)),
            )
            for first, last in pairwise(
                _even_split_offsets(
                    max_edits + 1, -(-(max_edits + 1) // pieces_per_group)
                )
            ):
                for start, end in pairwise(offsets[first : last + 1]):
                    occurrences[item[start:end]].append(
                        (item_id, end, len(groups), end - offsets[first])
                    )
                groups.append(
                    (
                        item[offsets[first] : offsets[last]][:_WORD_BITS],
                        last - first - 1,
                    )
                )

        self._find_pieces = _build_searcher(
            {piece: piece_id for piece_id, piece in enumerate(occurrences)}
        )
        self._find_short_items = _build_searcher(
            {item: item_ids for item, item_ids in short_items.items() if item}
        )
        self._first_occurrence = lengths_to_offsets(
            [len(entries) for entries in occurrences.values()]
        )
        self._occurrences = np.array(list(chain.from_iterable(occurrences.values())))
        self._index_groups(groups)

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, return ``(item index, distance, start, end)`` for the best match of every item found."""
        normalized = [self._normalize(text) for text in texts]
        results = list(map(self._short_matches, normalized))
        for (row, item_id), starts in sorted(self._candidates(normalized).items()):
            if match := self._verify(item_id, normalized[row], sorted(starts)):
                results[row].append(match)
        for text, matches in zip(texts, results):
            if matches:
                spans = self._normalize.sources(
                    text, np.array([(start, end - 1) for *_, start, end in matches])
                )
                matches[:] = [
                    (*match[:2], first, last + 1)
                    for match, (first, last) in zip(matches, spans)
                ]
        return results

    def are_conclusive(self, item_ids: np.ndarray, min_words: int) -> np.ndarray:
        """Return whether each item has enough characters or words not to match uncontaminated text by chance."""
        return ~self._is_short[item_ids] | (self._n_words[item_ids] >= min_words)

    def _short_matches(self, text: str) -> list[tuple[int, int, int, int]]:
        matches = {}
        for last, item_ids in self._find_short_items(text):
            start, end = last + 1 - len(self._items[item_ids[0]]), last + 1
            if (
                item_ids[0] not in matches
                and _is_word_boundary(text, start)
                and _is_word_boundary(text, end)
            ):
                matches |= {item_id: (item_id, 0, start, end) for item_id in item_ids}
        return list(matches.values())

    def _index_groups(self, groups: list[tuple[str, int]]) -> None:
        codes = to_code_points("".join(text for text, _ in groups))
        alphabet, counts = np.unique(codes, return_counts=True)
        self._symbols = np.zeros(_NUM_CODE_POINTS, np.uint8)
        self._symbols[alphabet[np.argsort(-counts)]] = (
            np.arange(len(alphabet)) % (_ALPHABET_SIZE - 1) + 1
        )
        self._group_sizes = np.array([len(text) for text, _ in groups], np.int64)
        self._group_budgets = np.array([max_edits for _, max_edits in groups], np.int64)
        group_ids, positions = expand_ranges(
            np.zeros_like(self._group_sizes), self._group_sizes
        )
        self._places = np.zeros(len(groups) * _ALPHABET_SIZE, np.uint64)
        np.bitwise_or.at(
            self._places,
            group_ids * _ALPHABET_SIZE + self._symbols[codes],
            np.uint64(1) << positions.astype(np.uint64),
        )

    def _candidates(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets for each (text, item) pair, assuming no edits before the exact hit."""
        joined = "".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        symbols = np.frombuffer(
            b"".join(
                self._symbols.take(to_code_points(window))
                for window in _windows(joined)
            ),
            np.uint8,
        )
        candidates = defaultdict(set)
        for ends, (item_ids, end_in_item, group_ids, end_in_group) in self._piece_hits(
            joined
        ):
            passed = self._groups_occur(symbols, group_ids, ends - end_in_group)
            rows = np.searchsorted(offsets, ends[passed]) - 1
            starts = ends[passed] - end_in_item[passed] - offsets[rows]
            for row, item_id, start in zip(
                rows.tolist(), item_ids[passed].tolist(), starts.tolist()
            ):
                candidates[row, item_id].add(start)
        return candidates

    def _piece_hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield exact piece hits in bounded batches, as end offsets and the corresponding piece occurrence records."""
        hits = self._find_pieces(text)
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, _HIT_BATCH_SIZE)), np.int64
            )
        ):
            ends = batch[0::2] + 1
            occurrence_starts = self._first_occurrence[batch[1::2]]
            counts = self._first_occurrence[batch[1::2] + 1] - occurrence_starts
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(counts) // (4 * _HIT_BATCH_SIZE))) + 1
            )
            for chunk in np.split(np.arange(len(ends)), split_points):
                hit_indices, occurrence_indices = expand_ranges(
                    occurrence_starts[chunk], counts[chunk]
                )
                yield ends[chunk][hit_indices], self._occurrences[occurrence_indices].T

    def _groups_occur(
        self, symbols: np.ndarray, group_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        sizes = self._group_sizes[group_ids]
        max_edits = self._group_budgets[group_ids]
        full_mask = ~np.uint64(0)
        v_pos = np.full(len(group_ids), full_mask)
        v_neg = np.zeros(len(group_ids), np.uint64)
        min_distance = distance = sizes.astype(np.uint64)
        last_bit = distance - 1
        row_offsets = group_ids * _ALPHABET_SIZE
        starts = starts - max_edits
        for step in range((sizes + 2 * max_edits).max()):
            match_mask = self._places.take(
                row_offsets + symbols.take(starts + step, mode="clip")
            )
            v_pos, v_neg, h_pos, h_neg = _myers_step(
                match_mask, v_pos, v_neg, full_mask
            )
            distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= max_edits

    def _verify(
        self, item_id: int, text: str, starts: list[int]
    ) -> tuple[int, int, int, int] | None:
        item = self._items[item_id]
        max_edits = self._budgets[item_id]
        windows = []
        for start in starts:
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + len(item) + max_edits
        window_matches = (
            (low, *find_best_match_end(item, text[low:high])) for low, high in windows
        )
        distance, end = min(
            (distance, low + end) for low, distance, end in window_matches
        )
        if distance > max_edits:
            return None
        _, length = find_best_match_end(
            item[::-1], text[max(end - len(item) - distance, 0) : end][::-1]
        )
        return item_id, distance, end - length, end


def _build_searcher(
    patterns: dict[str, object],
) -> Callable[[str], Iterator[tuple[int, object]]]:
    """Build an Aho-Corasick search function that yields the inclusive end index and value of every key match."""
    automaton = ahocorasick.Automaton()
    for key, value in patterns.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton.iter if patterns else lambda text: iter(())


def _is_word_boundary(text: str, index: int) -> bool:
    return index in (0, len(text)) or any(
        char == " " or is_unspaced(char) for char in text[index - 1 : index + 1]
    )


def _windows(text: str) -> Iterator[str]:
    return (
        text[start : start + _WINDOW_CHARS]
        for start in range(0, len(text), _WINDOW_CHARS)
    )


def _even_split_offsets(length: int, n_parts: int) -> list[int]:
    return [length * part // n_parts for part in range(n_parts + 1)]
