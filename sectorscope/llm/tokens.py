"""Byte-level BPE token ids from a rank file."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

# The published split pattern of the vocabularies in the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
# Texts may hold this literal; ``encode_with_marks`` makes one token of it, as the vocabulary's
# JSON form does, while ``encode_ordinary`` spells it.
MARKS = {"<|endoftext|>": 50256}


def tokenizer_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once in each Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=MARKS)


def encode_with_marks(path: str, text: str) -> list[int]:
    """Token ids of ``text``, where each mark is a single token."""
    return encoding(path).encode(text, allowed_special="all")
