"""Words of many texts at once, found and hashed in their UTF-8 bytes.

A word is a run of ASCII letters, digits and characters beyond ASCII, or of anything
but white space; A-Z count as a-z. Working on bytes with array operations costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from ridegrid.llm.corpus import mixed

# Bytes that most slices of texts have at most.
USUAL_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Which bytes words are made of. Zero stands between texts.
LETTERS_AND_DIGITS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
NO_WHITE_SPACE = np.array([b not in b"\0 \t\n\v\f\r" for b in range(256)])
# One random number a byte: a word's hash is a polynomial of them, modulo 2^64.
_VALUE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


@dataclass
class Words:
    """``hashes`` of all words in order; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word, side="right") - 1


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base, and those of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for texts of usual size, which a worker process keeps."""
    return _powers(USUAL_BYTES)


def words(texts: Sequence[str], made_of: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\0" + b"\0".join(encoded) + b"\0", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(made_of[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _usual_powers() if len(data) <= USUAL_BYTES else _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * power[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    bounds = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return Words(hashes, np.searchsorted(starts, bounds))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive entries of ``hashes``."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        out = mixed(out + hashes[i : i + size] + np.uint64(i + 1))
    return out
