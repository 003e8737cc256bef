"""SimHash signatures: 64-bit fingerprints from the votes of hashed terms."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: For each byte value, its eight bits spread over the eight bytes of a number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_VOTERS = 8192


def shingle_hashes(text: str, width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``width`` words, A-Z in lower case, joined by spaces.

    A text of fewer words gives the hash of all its words; one without words, none.
    """
    words = text.encode("utf-8").lower().split()
    joined = b" ".join(words)
    if len(words) <= width:
        return np.array([xxhash.xxh64_intdigest(joined, seed)] if words else [], np.uint64)
    ends = np.fromiter(map(len, words), np.int64, len(words))
    ends = (ends + 1).cumsum() - 1
    starts = [0, *(ends[:-width] + 1).tolist()]
    runs = map(joined.__getitem__, map(slice, starts, ends[width - 1 :].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64, len(starts))


def majority(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of ``hashes``; 0 for none."""
    if not len(hashes):
        return 0
    spread = _SPREAD[hashes.view(np.uint8)].reshape(-1, 8)
    counts = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    votes = counts.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(_BITS[2 * votes > len(hashes)].sum(dtype=np.uint64))


def weighted_majority(hashes: np.ndarray, weights: np.ndarray) -> int:
    """As ``majority``, each hash voting with its weight, to the nearest 64th.

    Whole 64ths of a few thousand hashes add up exactly in 32-bit floats, so
    ties are seen as such, and memory stays level however many hashes there are.
    """
    shares, votes = np.rint(64 * weights).astype(np.float32), np.zeros(64)
    for at in range(0, len(hashes), _VOTERS):
        bits = np.unpackbits(hashes[at : at + _VOTERS].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += shares[at : at + _VOTERS] @ bits
    return int(_BITS[2 * votes > shares.sum(dtype=np.float64)].sum(dtype=np.uint64))


def signed(value: int) -> int:
    """An unsigned 64-bit number as the long with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def hex_text(fingerprint: Column) -> Column:
    """A fingerprint held in a long as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def distance(left: Column, right: Column) -> Column:
    """How many bits differ."""
    return F.bit_count(left.bitwiseXOR(right))
