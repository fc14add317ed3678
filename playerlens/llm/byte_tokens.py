"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import tiktoken

# How GPT-2 style vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """The vocabulary file's pieces and ids. ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function from a text to its ids, each as 4 little-endian bytes.

    The text of a special token gives that token, wherever it stands."""
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
