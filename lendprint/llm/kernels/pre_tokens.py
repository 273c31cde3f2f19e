"""Split texts into pre-tokens, the input units of a byte-pair encoder, and cache results per pre-token."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from lendprint.llm.kernels.arrays import to_code_points, to_binary_array, flatten_bytes

# The split pattern used by byte-level tokenizers, and the contractions it matches.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = {
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
}
BYTE_TO_CODE_POINT = {
    byte: 0x100 + n for n, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}

OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode has no letters, numbers or whitespace at or above this code point.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000
# Number of text bytes classified per window.
_WINDOW_BYTES = 1 << 17
# A pre-token this long is a run of a single character class, so a scan can safely resume in the middle of it.
_LONG_PRE_TOKEN_BYTES = 64


@dataclass(frozen=True)
class PreTokens:
    """Pre-tokens of a batch of texts in one binary array. Text i spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, pre_token_lists: list[list[str]]) -> "PreTokens":
        list_array = pa.array(pre_token_lists, pa.list_(pa.string()))
        return cls(list_array.values.cast(pa.binary()), list_array.offsets.to_numpy())


def classified_characters() -> str:
    return "".join(
        map(chr, [*range(0xD800), *range(0xE000, _NUM_CLASSIFIED_CODE_POINTS)])
    )


@cache
def character_classes() -> np.ndarray:
    """Return the character class of each code point, derived from ``tokenizers`` to match its Unicode version."""
    characters = classified_characters()
    char_classes = np.full(_NUM_CLASSIFIED_CODE_POINTS, OTHER, np.uint8)
    for class_id, complement in {
        LETTER: r"\P{L}+",
        NUMBER: r"\P{N}+",
        SPACE: r"\S+",
    }.items():
        char_classes[
            to_code_points(
                normalizers.Replace(Regex(complement), "").normalize_str(characters)
            )
        ] = class_id
    return char_classes


def split_byte_level(texts: pa.Array, char_classes: np.ndarray) -> PreTokens:
    """Split texts into ``BYTE_LEVEL_PATTERN`` matches, vectorized over the batch and without copying the texts."""
    data, text_offsets = flatten_bytes(texts)
    starts = np.concatenate(
        [
            part.astype(np.int32)
            for part in _iter_starts_by_window(data, text_offsets, char_classes)
        ]
    )
    return PreTokens(
        to_binary_array(data, starts),
        np.searchsorted(starts, text_offsets.astype(np.int32)),
    )


def _iter_starts_by_window(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> Iterator[np.ndarray]:
    """Run ``_find_pre_token_starts`` per window, rescanning the last two pre-tokens, which truncation can affect."""
    offset, window_size, n_skip = 0, _WINDOW_BYTES, 0
    while offset + window_size < len(data):
        end = _find_character_start(data, offset + window_size)
        starts = offset + _find_pre_token_starts(
            data[offset:end], text_offsets.clip(offset, end) - offset, char_classes
        )
        if len(starts) > 3:
            yield starts[n_skip:-3]
            offset = starts[-3]
            window_size = _WINDOW_BYTES
            n_skip = 0
        elif len(starts) > 1 and end - starts[-2] >= _LONG_PRE_TOKEN_BYTES:
            yield starts[n_skip:-1]
            offset = _find_character_start(data, end - _LONG_PRE_TOKEN_BYTES // 2)
            n_skip = 1
        else:
            window_size *= 2
    yield offset + _find_pre_token_starts(
        data[offset:], text_offsets.clip(offset) - offset, char_classes
    )[n_skip:]


def _find_character_start(data: np.ndarray, position: int) -> int:
    while data[position] & 0xC0 == 0x80:
        position -= 1
    return position


def _find_pre_token_starts(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each pre-token, followed by the end offset of the last one."""
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    codes = to_code_points(str(data, "utf-8") + "\0\0\0")
    class_ids = char_classes.take(codes, mode="clip")
    is_text_start = np.zeros(len(codes), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True

    # Split where the character class changes, and split off the last character of a whitespace run before a word.
    is_start = is_text_start.copy()
    is_start[1:] |= (class_ids[1:] != class_ids[:-1]) & (codes[:-1] != ord(" "))
    is_start[:-1] |= (
        (class_ids[:-1] == SPACE) & (class_ids[1:] != SPACE) & ~is_text_start[1:]
    )
    apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(contraction, 1):
            matches = matches[
                (codes[matches + step] == ord(letter)) & ~is_text_start[matches + step]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(contraction)] = True

    return char_offsets[np.flatnonzero(is_start[: len(char_offsets)])]


class GenerationalCache:
    """Caches computed values for short pre-tokens in two generations of up to ``capacity`` entries each."""

    MAX_KEY_BYTES = 64

    def __init__(self, compute: Callable[[list[bytes]], Iterable], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._recent = {}
        self._older = {}

    def __len__(self) -> int:
        return len(self._recent) + len(self._older)

    def values_of(self, pre_tokens: pa.Array) -> list:
        """Return the value for each pre-token, computing those missing from both generations in a single call."""
        keys = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._recent.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        entries = {keys[index]: self._older.get(keys[index]) for index in miss_indices}
        uncached_keys = [key for key, value in entries.items() if value is None]
        entries.update(zip(uncached_keys, self._compute(uncached_keys)))
        for index in miss_indices:
            values[index] = entries[keys[index]]
        self._remember(entries)
        return values

    def _remember(self, entries: dict) -> None:
        for key, value in entries.items():
            if len(key) <= self.MAX_KEY_BYTES:
                if len(self._recent) >= self._capacity:
                    self._recent, self._older = {}, self._recent
                self._recent[key] = value
