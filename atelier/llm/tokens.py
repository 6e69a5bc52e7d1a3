"""Byte-level BPE token ids for whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
MODEL_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 0
PART_CHARS = 1 << 20
# tiktoken fails at runs of white space of about a million characters.
MAX_WHITE_SPACE = 500_000

# The pattern always begins a new piece at a space before anything but white space.
_PIECE_START = re.compile(r" (?=\S)")


def _parts(text: str) -> Iterator[str]:
    """A very long text in parts that are tokenised alike alone and together."""
    at = 0
    while len(text) - at > PART_CHARS and (cut := _PIECE_START.search(text, at + PART_CHARS)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def _has_long_white_space(part: str) -> bool:
    return len(part) > MAX_WHITE_SPACE and any(
        run.end() - run.start() > MAX_WHITE_SPACE for run in re.finditer(r"\s+", part))


class TokenEncoder:
    """Encodes texts with the vocabulary of a tokenizer folder. Names of special tokens
    in a text are ordinary text. Both libraries give the same ids; the slower one takes
    the parts at which the faster one fails."""

    def __init__(self, folder: str):
        self._folder = folder
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    @cached_property
    def _patient(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.join(self._folder, MODEL_FILE))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _ids(self, part: str) -> list[int]:
        if _has_long_white_space(part):
            return self._patient.encode(part, add_special_tokens=False).ids
        return self._encode(part)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(array("I", self._ids(part)).tobytes() for part in _parts(text or ""))


@lru_cache(maxsize=2)
def token_encoder(folder: str) -> TokenEncoder:
    """One encoder per worker process and folder."""
    return TokenEncoder(folder)


def tokenizer_folder(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]
