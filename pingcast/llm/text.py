"""Words, hashes and token ids of whole texts, for use inside tasks."""

import functools
import json
import re
import struct
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
import xxhash

#: How a byte-level BPE vocabulary splits text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Every kind of white space, each followed by a space.
_SPACE_AFTER_SPACE = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
_LONE_SPACE = re.compile(r"(?<!\s) ")
_CACHED_CHARS = 48


class WordHashes(dict):
    """64-bit XXH3 hashes of words, remembered up to ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit and len(word) <= _CACHED_CHARS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class ChunkIds(dict):
    """Token ids of a byte-level BPE, looked up by the text between two spaces.

    No pre-token reaches across a space that follows a character other than
    white space, so text can be cut there and each part encoded alone. Ids
    are little-endian unsigned 32-bit integers. ``encode_part`` encodes a
    part that has not been seen; up to ``limit`` short parts are remembered.
    """

    def __init__(self, encode_part: Callable[[str], bytes], limit: int = 700_000):
        super().__init__()
        self.encode_part = encode_part
        self.limit = limit

    def __missing__(self, part: str) -> bytes:
        ids = self.encode_part(" " + part)
        if len(self) < self.limit and self.keeps(part):
            self[part] = ids
        return ids

    def keeps(self, part: str) -> bool:
        return len(part) <= _CACHED_CHARS

    def make_room(self) -> None:
        """Forget all parts once there are more than ``limit``."""
        if len(self) >= self.limit:
            self.clear()

    def encode(self, text: str) -> bytes:
        cut = _LONE_SPACE.split if any(pair in text for pair in _SPACE_AFTER_SPACE) else _by_space
        first, *rest = cut(text)
        head = self.encode_part(first) if first else b""
        return head + b"".join(map(self.__getitem__, rest))


def _by_space(text: str) -> list[str]:
    return text.split(" ")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Tokens with ids, merges in order, and special tokens of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    raw = lambda token: bytes(alphabet[c] for c in token)
    tokens = {raw(t): i for t, i in saved["model"]["vocab"].items() if t not in special}
    return tokens, [(raw(a), raw(b)) for a, b in saved["model"]["merges"]], special


@functools.lru_cache(maxsize=2)
def _library_encoder(path: str) -> Callable[[str], bytes]:
    tokens, _, special = read_vocabulary(path)
    encoding = tiktoken.Encoding("file", pat_str=PRE_TOKEN, mergeable_ranks=tokens, special_tokens=special)

    def encode_part(part: str) -> bytes:
        ids = encoding.encode(part, allowed_special="all") if any(s in part for s in special) else encoding.encode_ordinary(part)
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode_part


def library_ids(path: str) -> ChunkIds:
    """Token ids of the vocabulary at ``path``, with tiktoken encoding new parts.

    Every process loads a vocabulary once. The parts seen go with the result,
    so that an idle process does not hold them.
    """
    return ChunkIds(_library_encoder(path))


pre_tokens = regex.compile(PRE_TOKEN).findall
each_pre_token = regex.compile(PRE_TOKEN).finditer
