"""Words of many texts as arrays of numbers, for counting them with array operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlens.llm.shingles import word_hashes
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

WHITE_SPACE = b" \t\n\v\f\r"
FLUSH = 1 << 21


@dataclass
class CodedWords:
    """All words of some texts in order.

    ``codes`` index ``distinct`` (byte strings) and ``hashes`` (64 bits, the
    same in every task); ``text`` is the number of each word's text, and
    ``joined`` tells whether the next word follows in the same piece.
    """

    codes: np.ndarray
    distinct: pa.Array
    hashes: np.ndarray
    text: np.ndarray
    joined: np.ndarray


def byte_table(breaks: bytes) -> bytes:
    """Translation that lower-cases A-Z, and turns white space into blanks and ``breaks`` into line ends."""
    table = bytearray(bytes(range(256)).lower())
    for codes, by in ((WHITE_SPACE, 32), (breaks, 10)):
        for code in codes:
            table[code] = by
    return bytes(table)


def coded_words(texts: list[bytes | None], table: bytes) -> CodedWords:
    """Words of texts whose bytes are translated by a :func:`byte_table`; a null text has none."""
    texts = [text or b"" for text in texts]
    data = np.frombuffer(b"\n".join(texts).translate(table), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & (data != 10)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    letters = data[inside[1:-1]]
    offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(data == 10), first)
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    joined = np.zeros(len(first), bool)
    joined[:-1] = piece[1:] == piece[:-1]
    hashes, _ = word_hashes(b"\n".join(words.dictionary.to_pylist()))
    return CodedWords(words.indices.to_numpy().astype(np.int64), words.dictionary, hashes, np.searchsorted(starts, first, "right") - 1, joined)


def tallies(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct numbers and how often each occurs, for a few million numbers at a time."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= FLUSH:
            yield _counted(held)
            size = 0
    if size:
        yield _counted(held)


def _counted(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Count the numbers of several arrays, and empty the list to free its memory early."""
    every = np.concatenate(held)
    held.clear()
    every.sort()
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[starts], np.diff(starts, append=len(every))
