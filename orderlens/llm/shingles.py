"""Distinct five-word shingles of many texts at once, as 64-bit hashes.

A-Z is lower-cased and words end at ASCII white space.  A text with fewer than
five words has one shingle, its whole word sequence; a text without words has
none.  The texts of a batch are hashed together with array operations: a
word's hash is a difference of two prefix sums of a polynomial over its bytes.
"""

from __future__ import annotations

import re

import numpy as np

from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
_BLOCK = 1 << 18
_SPACE = re.compile(rb"[ \t-\r]")
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64, endpoint=False)
_CODES[[9, 10, 11, 12, 13, 32]] = 0
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def fold(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per position of equally long arrays, depending on their order."""
    total = columns[0].copy()
    for column in columns[1:]:
        total = total * np.uint64(_BASE) + column
    return mix(total)


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = 1 << max(n, 2 * _BLOCK).bit_length()
        _POWERS[:] = [
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return _POWERS


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start position of every word of a byte string."""
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        gap = _SPACE.search(data, at + _BLOCK)
        end = gap.start() if gap else len(data)
        codes = _CODES[np.frombuffer(data, np.uint8, end - at, at)]
        filled = np.zeros(len(codes) + 2, np.int8)
        filled[1:-1] = codes != 0
        edges = np.flatnonzero(np.diff(filled))
        power, inverse = _powers(len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=sums[1:])
        first, last = edges[::2], edges[1::2]
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and where each text's begin (with the end)."""
    texts = [t or b"" for t in texts]
    words, starts = word_hashes(b"\n".join(texts).lower())
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, text_starts)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    # Blanks after each text let a short text's only shingle end in zeros.
    padded = np.zeros(len(words) + (SHINGLE_WORDS - 1) * (len(texts) + 1), np.uint64)
    place = np.arange(len(words)) + (SHINGLE_WORDS - 1) * owner
    padded[place] = words
    n_shingles = np.where(n_words > 0, np.maximum(1, n_words - SHINGLE_WORDS + 1), 0)
    used = place[np.arange(len(words)) - first[owner] < n_shingles[owner]]
    found = fold([padded[used + i] for i in range(SHINGLE_WORDS)])
    bounds = np.cumsum([0, *n_shingles])
    for start, end in zip(bounds, bounds[1:]):
        found[start:end].sort()
    of = np.repeat(np.arange(len(texts)), n_shingles)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.cumsum([0, *np.bincount(of[new], minlength=len(texts))])
