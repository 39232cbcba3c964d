"""Token ids of whole texts, from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizer files of this kind cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if visible in Latin-1, else the next free one from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of the `tokenizers` library for the same file, at a sixth of the time.

    Kept for the life of the process. The file's special tokens count as such in a text.
    """
    file = json.loads(Path(path).read_text(encoding="utf-8"))
    letters = _byte_letters()
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a whole text, of any length."""
    try:
        return encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the faster encoder gives up on very long runs of white space
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
