"""Two public tokenizer formats whose tokens stand for exact runs of bytes.

Both give the ids of a text and the bytes of every id, so that tokens of different
tokenizers can be laid over one another.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import sentencepiece
import tiktoken

#: Where the byte-level vocabulary's own split pattern cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer(NamedTuple):
    encode: Callable[[str], list[int]]  #: ids of a text, in which nothing is special
    token_bytes: list[bytes]            #: what each id stands for


def byte_characters() -> dict[str, int]:
    """The visible characters by which a byte-level vocabulary writes the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(path: str) -> ByteTokenizer:
    """The tokenizer of a byte-level BPE file (JSON), whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    of_byte = byte_characters()
    vocabulary = {bytes(map(of_byte.__getitem__, token)): i
                  for token, i in content["model"]["vocab"].items() if token not in special}
    merged = [vocabulary[bytes(map(of_byte.__getitem__, "".join(pair)))] for pair in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids of {path} do not follow its merges")
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        token_bytes[i] = token
    return ByteTokenizer(tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary, token_bytes)


@lru_cache(maxsize=2)
def byte_fallback(path: str) -> ByteTokenizer:
    """The tokenizer of a SentencePiece model; it puts a space before every text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return ByteTokenizer(
        lambda text: model.encode(text, num_threads=1),
        [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
