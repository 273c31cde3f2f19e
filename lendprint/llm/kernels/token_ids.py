"""Batch-encode texts into token ids that exactly match the output of the underlying tokenizer library."""

import json
import re
import unicodedata
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from lendprint.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from lendprint.llm.kernels.memo import BatchMemoizer
from lendprint.llm.kernels.pre_tokens import (
    BYTE_TO_CODE_POINT,
    NUMBER,
    SPACE,
    classified_characters,
    split_byte_level,
)

# Normalizer and pre-tokenizer configs of the two tokenizer types that this module pre-tokenizes itself.
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
}
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_SENTENCEPIECE_SPACE = "▁"
# Number of words per SentencePiece call. Memory usage and time per word grow with the input size.
_PIECE_WINDOW_WORDS = 64


class JsonTokenizer:
    """Wraps a ``tokenizers`` tokenizer to encode without adding special tokens, truncating or padding.

    With ``special_as_text``, special token strings are encoded as plain text instead of as their special ids.
    Byte-level and lowercasing word-level tokenizers run the model only once per distinct pre-token, which is several
    times faster. All other tokenizers fall back to encoding full texts.
    """

    def __init__(
        self,
        definition: bytes,
        classes: np.ndarray,
        special_as_text: bool,
        cache_size: int,
    ):
        config = json.loads(definition)
        self._classes = classes
        self._library = Tokenizer.from_buffer(definition)
        self._library.encode_special_tokens = special_as_text
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model

        added_tokens = [
            token
            for token in config["added_tokens"]
            if not (special_as_text and token["special"])
        ]
        added_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_strings)) or '(?!)'})"
        )
        self._added_ids = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in added_tokens
        }

        steps = {step: config[step] for step in _BYTE_LEVEL_CONFIG}
        has_flags = any(
            t[flag]
            for t in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        self._by_pre_token = steps in (_BYTE_LEVEL_CONFIG, _WORD_LEVEL_CONFIG) and not (
            has_flags or config["model"].get("dropout")
        )
        self._is_word_level = steps == _WORD_LEVEL_CONFIG
        self._lowered_otherwise = _lowered_otherwise() if self._is_word_level else None
        self._spells_bytes = (config["decoder"] or {}).get("type") == "ByteLevel"
        self._memo = BatchMemoizer(self._ask_model, cache_size)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_pre_token:
            encoded = (
                self._library.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            return pa.array(encoded, pa.list_(pa.int32()))
        splits = [
            self._added_pattern.split(text) if self._added_ids else [text]
            for text in texts.to_pylist()
        ]
        segments = list(chain.from_iterable(splits))
        added_ids = pa.array(map(self._added_ids.get, segments), pa.binary())
        return _unpack_token_ids(
            pc.coalesce(added_ids, self._packed_ids(segments)),
            lengths_to_offsets(list(map(len, splits))),
        )

    def encode_after_space(self, texts: pa.Array) -> pa.ListArray:
        return self.encode(pc.utf8_replace_slice(texts, 0, 0, " "))

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token, indexed by token id."""
        if not self._spells_bytes:
            raise ValueError(
                "Only the tokens of a byte-level tokenizer spell the bytes of a text"
            )
        byte_decoder = {
            BYTE_TO_CODE_POINT.get(byte, byte): bytes([byte]) for byte in range(256)
        }
        tokens = (
            self._library.id_to_token(i) or ""
            for i in range(max(self._library.get_vocab().values()) + 1)
        )
        return [
            b"".join(byte_decoder.get(ord(char)) or char.encode() for char in token)
            for token in tokens
        ]

    def _packed_ids(self, segments: list[str]) -> pa.Array:
        normalized = (
            map(self._as_byte_level, segments) if self._is_word_level else segments
        )
        pre_tokens = split_byte_level(pa.array(normalized, pa.string()), self._classes)
        data, offsets = flatten_bytes(self._memo.values_of(pre_tokens.values))
        return to_binary_array(data, offsets[pre_tokens.offsets])

    def _ask_model(self, pre_tokens: pa.Array) -> pa.Array:
        encode_fn = self._word_ids if self._is_word_level else self._model_ids
        return pa.array(
            map(encode_fn, pre_tokens.to_numpy(zero_copy_only=False)), pa.binary()
        )

    def _as_byte_level(self, text: str) -> str:
        """Normalize text for byte-level pre-tokenization.

        A space before an apostrophe becomes a newline, as only there would the byte-level pattern split differently.
        """
        use_fast_path = unicodedata.is_normalized(
            "NFC", text
        ) and not self._lowered_otherwise.search(text)
        return (
            text.lower()
            if use_fast_path
            else self._library.normalizer.normalize_str(text)
        ).replace(" '", "\n'")

    def _word_ids(self, pre_token: bytes) -> bytes:
        """Encode a byte-level pre-token with word-level rules: drop whitespace and encode each digit separately."""
        word = pre_token.lstrip(b" ")
        char_class = self._classes[
            min(ord(word.decode()[:1] or " "), len(self._classes) - 1)
        ]
        if char_class == NUMBER:
            return b"".join(self._model_ids(digit.encode()) for digit in word.decode())
        return b"" if char_class == SPACE else self._model_ids(word)

    def _model_ids(self, pre_token: bytes) -> bytes:
        model_input = pre_token.decode("latin-1").translate(BYTE_TO_CODE_POINT)
        return array(
            "i", [token.id for token in self._model.tokenize(model_input)]
        ).tobytes()


class SentencePieceTokenizer:
    """Wraps a SentencePiece model, which encodes special token strings as plain text.

    If normalization changes no characters and no piece spans a word and the spaces after it, only distinct words are
    encoded. All other models fall back to encoding full texts.
    """

    def __init__(self, definition: bytes, cache_size: int):
        self._library = SentencePieceProcessor(model_proto=definition)
        self._pieces = self._library.id_to_piece(
            list(range(self._library.get_piece_size()))
        )
        probe = f"  {classified_characters()}  "
        preserves_text = self._library.normalize(probe) == f" {probe}".replace(
            " ", _SENTENCEPIECE_SPACE
        )
        self._by_word = preserves_text and not any(
            _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE)
            for piece in self._pieces
        )
        self._starts_blank = np.array(
            [piece.startswith(_SENTENCEPIECE_SPACE) for piece in self._pieces]
        )
        self._is_blank = np.array(
            [piece.endswith(_SENTENCEPIECE_SPACE) for piece in self._pieces]
        )
        self._memo = BatchMemoizer(self._ask_model, cache_size)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                map(self._library.encode, texts.to_pylist()), pa.list_(pa.int32())
            )
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SENTENCEPIECE_SPACE, " "), 0, 0, " "
        )
        data, text_offsets = flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        starts = np.flatnonzero(is_word_start)
        return _unpack_token_ids(
            self._memo.values_of(to_binary_array(data, starts)),
            np.searchsorted(starts, text_offsets),
        )

    def encode_after_space(self, texts: pa.Array) -> pa.ListArray:
        """Delegate to ``encode``, since the model already adds a prefix space to each text."""
        return self.encode(texts)

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes of each token, indexed by token id."""
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(i)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for i, piece in enumerate(self._pieces)
        ]

    def _ask_model(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, including its leading spaces.

        A text's trailing spaces are encoded separately, as they would merge with the next word's leading spaces.
        """
        is_trailing = pc.ends_with(words, " ")
        regular_words = words.filter(pc.invert(is_trailing)).to_numpy(
            zero_copy_only=False
        )
        ids = array("i")
        for start in range(0, len(regular_words), _PIECE_WINDOW_WORDS):
            ids.fromlist(
                self._library.encode(
                    b"".join(regular_words[start : start + _PIECE_WINDOW_WORDS])[1:]
                )
            )
        ids = np.asarray(ids)
        is_word_start = self._starts_blank[ids] & ~np.roll(self._is_blank[ids], 1)
        word_ids = to_binary_array(
            ids.view(np.uint8),
            np.flatnonzero(np.append(is_word_start, True)) * ids.itemsize,
        )
        trailing_ids = pa.array(
            map(self._trailing_ids, words.filter(is_trailing).to_pylist()), pa.binary()
        )
        return pa.concat_arrays([word_ids, trailing_ids]).take(
            pc.rank(is_trailing).to_numpy() - 1
        )

    def _trailing_ids(self, spaces: bytes) -> bytes:
        return array(
            "i", self._library.encode(b"a" + spaces)[len(self._library.encode(b"a")) :]
        ).tobytes()


def open_tokenizer(
    file: tuple[str, bytes], classes: np.ndarray, special_as_text: bool, cache_size: int
) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a tokenizer from a ``(suffix, content)`` pair, selecting the implementation by file suffix."""
    suffix, definition = file
    if suffix == ".model":
        return SentencePieceTokenizer(definition, cache_size)
    return JsonTokenizer(definition, classes, special_as_text, cache_size)


def _unpack_token_ids(packed: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
    """Unpack the binary int32 ids of text segments into one list of token ids per text."""
    data, offsets = flatten_bytes(packed)
    ids = data.view(np.int32)
    return pa.ListArray.from_arrays(offsets[text_offsets] // ids.itemsize, ids)


def _lowered_otherwise() -> re.Pattern:
    """Build a regex for characters ``tokenizers`` and Python lowercase differently: newer ones and word-final sigma."""
    characters = classified_characters().replace("\n", "")
    lowercased = (
        normalizers.Lowercase().normalize_str("\n".join(characters)).split("\n")
    )
    mismatched = [
        char for char, lower in zip(characters, lowercased) if char.lower() != lower
    ]
    # A regex character class checks non-BMP characters one by one, so cover them with a single range.
    non_bmp = [char for char in mismatched if char > "\uffff"]
    bmp = "".join(mismatched[: len(mismatched) - len(non_bmp)])
    return re.compile(f"[Σ{bmp}{f'{non_bmp[0]}-{non_bmp[-1]}' if non_bmp else ''}]")
