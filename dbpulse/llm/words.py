"""64-bit hashes of words, for operators that count and compare word shingles in numpy."""

from __future__ import annotations

import functools

import numpy as np

_RANDOM = np.random.default_rng(11)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1 << 62)) * 2 + 1
_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.full(count, n, np.uint64).cumprod(dtype=np.uint64) for n in (_BASE, pow(_BASE, -1, 1 << 64)))


def _run_hashes(between: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place before, last place and hash of every run of characters that are not ``between`` words.

    The first and the last character must be between words.  A run's hash is a
    polynomial in its characters' values, taken from running sums over the
    whole text, so no word becomes a Python object.
    """
    powers, inverse = _powers(1 << max(16, len(values).bit_length()))
    edges = np.flatnonzero(between[1:] != between[:-1])
    before, last = edges[::2], edges[1::2]
    sums = (values * powers[:len(values)]).cumsum(dtype=np.uint64)
    hashes = (sums[last] - sums[before]) * inverse[before]
    return before, last, (hashes ^ hashes >> np.uint64(32)) * _MIX


def words_by_line(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of every word of the lower-case text; words are runs of anything but ASCII blanks."""
    data = np.frombuffer(f"\n{text.lower()}\n".encode("utf-8", "replace"), np.uint8)
    before, _, hashes = _run_hashes(_IS_BLANK[data], _BYTE_VALUES[data])
    lines = np.searchsorted(np.flatnonzero(data == 10), before, side="right") - 1
    return lines.astype(np.int32), hashes


@functools.cache
def _between_words() -> np.ndarray:
    """For each code point whether it is no letter, digit or underscore."""
    return np.array([not (chr(c).isalnum() or c == ord("_")) for c in range(0x110000)])


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a text; words are what ``\\w+`` finds."""
    codes = np.frombuffer(f"\n{text}\n".encode("utf-32-le", "surrogatepass"), np.uint32)
    before, last, hashes = _run_hashes(_between_words().take(codes), (codes + np.uint64(1)) * _MIX)
    return before, last, hashes


def shingle_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of every run of so many words, from the hashes of the words."""
    n = max(0, len(hashes) - words + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(words if n else 0):
        shingles = (shingles ^ shingles >> np.uint64(29)) * _MIX + hashes[k:k + n]
    shingles = (shingles ^ shingles >> np.uint64(32)) * _MIX
    return shingles ^ shingles >> np.uint64(32)
