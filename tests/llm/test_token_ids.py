"""Tests for the batch tokenizers against their reference libraries, using synthetic texts."""

import json
from functools import cache
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendprint.llm.kernels.pre_tokens import character_classes, classified_characters
from lendprint.llm.kernels.token_ids import open_tokenizer
from lendprint.llm.vocabularies import read_tokenizer, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS

TOKENIZERS = [
    ("byte_bpe_50k.json", False),
    ("byte_bpe_50k.json", True),
    ("word_bpe_49k.json", False),
    ("word_bpe_49k.json", True),
    ("piece_bpe_32k.model", True),
]
CHARACTERS = " \n\xa0\x1c\x85'sSre12½.ΣσİẞJé🙂▁\u030c\u0301\u1100\u1161\u11a8"
FRAGMENTS = [*CHARACTERS, "  ", "<|endoftext|>", "<|ENDOFTEXT|>", "<s>"]


@cache
def encoders(name, special_as_text):
    """Return the batch encoder and the single-text reference encoder for a vocabulary file."""
    path = vocabulary_path(name)
    batch_encode = open_tokenizer(
        read_tokenizer(path), character_classes(), special_as_text, 50
    ).encode
    if path.suffix == ".model":
        return batch_encode, SentencePieceProcessor(model_file=str(path)).encode
    reference_tokenizer = Tokenizer.from_file(str(path))
    reference_tokenizer.encode_special_tokens = special_as_text
    return (
        batch_encode,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def assert_same_ids(tokenizer, texts):
    batch_encode, reference_encode = encoders(*tokenizer)
    assert batch_encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("tokenizer", TOKENIZERS)
def test_ids_match_library_for_edge_case_and_long_texts(tokenizer):
    assert_same_ids(tokenizer, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("tokenizer", TOKENIZERS)
@examples(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_ids_match_library_for_mixed_whitespace_marks_digits_and_special_tokens(
    tokenizer, texts
):
    with patch("lendprint.llm.kernels.token_ids._PIECE_WINDOW_WORDS", 3):
        assert_same_ids(tokenizer, texts)


def test_character_normalization_matches_library():
    assert_same_ids(
        ("word_bpe_49k.json", False),
        [f"A{char}" for char in classified_characters()[:0x1F000]],
    )


def test_fallback_tokenizer_encodes_whole_texts_without_truncation():
    config = json.loads(vocabulary_path("word_bpe_49k.json").read_bytes()) | {
        "normalizer": {"type": "NFKD"}
    }
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [reference_tokenizer.encode(text).ids for text in EDGE_CASE_TEXTS[:6]]
    reference_tokenizer.enable_truncation(2)
    batch_tokenizer = open_tokenizer(
        (".json", reference_tokenizer.to_str().encode()), character_classes(), False, 50
    )
    assert batch_tokenizer.encode(pa.array(EDGE_CASE_TEXTS[:6])).to_pylist() == expected
    with pytest.raises(ValueError, match="byte-level"):
        batch_tokenizer.token_bytes()
