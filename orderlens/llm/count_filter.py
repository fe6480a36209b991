"""A log-frequency Bloom filter: approximate counts of hashed keys in a few bits each.

A count c is stored as 1 + floor(log2 c) memberships, (key, 1), (key, 2) and so
on.  A lookup asks for one after another until one is missing; so a count is
never read too low, and seldom too high.  The bits lie in blocks, chosen by the
first bits of a key and each sized by its own keys, so the filter grows with
what it holds.  Spark tasks build the blocks side by side; they reach the
workers as shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shingles import mix
from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

BITS_PER_MEMBERSHIP = 10
PROBES = 7
SHARD_BYTES = 128 << 20
_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: np.ndarray) -> Iterator[np.ndarray]:
    """The bits that stand for a membership in a block of ``size`` bits, one probe after another."""
    place = mix(keys + np.uint64(level * _STEP % 2**64))
    step = mix(place) | np.uint64(1)
    for _ in range(PROBES):
        yield (place % size).astype(np.int64)
        place = place + step


def block_of(keys: np.ndarray, prefix: int) -> np.ndarray:
    """Number of the block of each key: its first ``prefix`` bits."""
    return (keys >> np.uint64(64 - prefix)).astype(np.int64) if prefix else np.zeros(len(keys), np.int64)


def block_bytes(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """One block with distinct keys and their counts."""
    levels = np.frexp(counts.astype(float))[1]
    size = max(1, -(-int(levels.sum()) * BITS_PER_MEMBERSHIP // 64)) * 64
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(keys[levels >= level], level, np.uint64(size)):
            bits[place] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class Shard:
    """Neighbouring blocks: the number of the first, where each starts (in bits, with the end), and their bytes."""

    first: int
    starts: np.ndarray
    data: bytes

    def levels(self, keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Memberships found for each key."""
        data, levels = np.frombuffer(self.data, np.uint8), np.zeros(len(keys), np.int64)
        start = self.starts[blocks - self.first]
        size = (self.starts[blocks - self.first + 1] - start).astype(np.uint64)
        left, level = np.arange(len(keys)), 0
        while len(left):
            level += 1
            for number, place in enumerate(_places(keys[left], level, size[left])):
                at = start[left] + place
                held = (data[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                found = held if number == 0 else found & held
            left = left[found]
            levels[left] = level
        return levels


@dataclass
class CountFilter:
    """The shards of a filter, and how many first bits of a key name its block."""

    shards: list[Broadcast]
    firsts: list[int]
    prefix: int

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts; 0 for a key that was never added, but for rare errors."""
        order = np.argsort(keys)
        keys = keys[order]
        blocks = block_of(keys, self.prefix)
        cuts = [*np.searchsorted(blocks, self.firsts), len(keys)]
        levels = np.zeros(len(keys), np.int64)
        for shard, start, end in zip(self.shards, cuts, cuts[1:]):
            if start < end:
                levels[order[start:end]] = shard.value.levels(keys[start:end], blocks[start:end])
                if len(self.shards) > 1:
                    # A worker keeps every value it has read; one shard at a time bounds its memory.
                    vars(shard).pop("_value")
        # Mean of the counts that share a logarithm, if a doubled count is a quarter as frequent.
        return np.where(levels > 1, 1.386 * 2.0 ** (levels - 1), levels)


def share_filter(blocks: DataFrame, prefix: int) -> CountFilter:
    """Broadcast a stored table of ``block`` and ``bits`` (from :func:`block_bytes`) shard by shard."""
    sizes = {row["block"]: row["size"] for row in blocks.select("block", F.octet_length("bits").alias("size")).collect()}
    firsts, held = [0], 0
    for block in sorted(sizes):
        if held and held + sizes[block] > SHARD_BYTES:
            firsts.append(block)
            held = 0
        held += sizes[block]
    shards = []
    for first, end in zip(firsts, [*firsts[1:], 1 << prefix]):
        found = {row["block"]: row["bits"] for row in blocks.where(F.col("block").between(first, end - 1)).collect()}
        parts = [bytes(found.get(block, bytes(8))) for block in range(first, end)]
        starts = np.cumsum([0, *(8 * len(part) for part in parts)])
        shards.append(blocks.sparkSession.sparkContext.broadcast(Shard(first, starts, b"".join(parts))))
    return CountFilter(shards, firsts, prefix)
