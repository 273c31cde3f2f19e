"""Helpers for locating and reading tokenizer vocabulary files."""

import base64
import os
from pathlib import Path


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the TOKENIZER_DIR environment variable.

    Only the driver reads the file; executors receive its contents by broadcast.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_tokenizer(path: str | Path) -> tuple[str, bytes]:
    """Return the extension and contents of a Hugging Face tokenizers ``.json`` or SentencePiece ``.model`` file."""
    if Path(path).suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return Path(path).suffix, Path(path).read_bytes()
