"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a printable letter: itself where it
    is printable, else the next letter from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file, built once per process. A special token
    that is written out in a text gets its own id, as it does from the tokenizer."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    letters = _byte_of_letter()
    ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(tokenizer_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, tokenizer_file: str) -> np.ndarray:
    return encoder(tokenizer_file).encode_to_numpy(text or "", allowed_special="all").astype(np.uint32, copy=False)
