"""Elias-Fano coding of non-decreasing integers.

The low bits of every value are stored as they are; the high bits are counted
in unary, one set bit per value.  That takes about 2 + log2(largest / count)
bits per value.  The positions of every 256th set bit are kept, so that one
value is found without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

SAMPLED = 256
HEAD = "<QQQ"


class EliasFano:
    """Read access to an encoded sequence."""

    def __init__(self, data: bytes, at: int = 0) -> None:
        self.count, self.low_bits, high_bytes = struct.unpack_from(HEAD, data, at)
        low_bytes = (self.count * self.low_bits + 7) // 8
        at += struct.calcsize(HEAD)
        self.samples = np.frombuffer(data, "<u8", -(-self.count // SAMPLED), at)
        at += self.samples.nbytes
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        self.end = at + low_bytes + high_bytes

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode non-negative, non-decreasing integers."""
        values = np.asarray(values, np.int64)
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
        places = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1 if len(values) else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        packed = [np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high)]
        return struct.pack(HEAD, len(values), low_bits, len(packed[1])) + places[::SAMPLED].astype("<u8").tobytes() + b"".join(packed)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """The value at position ``i``, from the nearest sampled bit on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        byte, skip = divmod(int(self.samples[i // SAMPLED]), 8)
        wanted, size = i % SAMPLED, SAMPLED
        while True:
            bits = np.unpackbits(self.high[byte : byte + size], bitorder="little")
            bits[:skip] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > wanted:
                place = byte * 8 + int(ones[wanted])
                return (place - i) << self.low_bits | self._low(i)
            size *= 2

    def _low(self, i: int) -> int:
        first, bits = divmod(i * self.low_bits, 8)
        held = int.from_bytes(self.low[first : first + (bits + self.low_bits + 7) // 8].tobytes(), "little")
        return held >> bits & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every value."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        low = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return (places - np.arange(self.count) << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
