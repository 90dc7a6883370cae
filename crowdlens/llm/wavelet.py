"""Wavelet matrix of a token sequence: bit planes with rank and select.

The sequence is stored one bit of the identifiers at a time, the highest
first; after each plane the tokens are reordered, those with a 0 bit before
those with a 1 bit. One copy of the data in ``bits`` bits per token then
answers which token stands somewhere, how often a token occurs before a place
and where it occurs for the k-th time, each in ``bits`` steps.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512  # bits between two stored ranks


class WaveletMatrix:
    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> "WaveletMatrix":
        n, size = len(tokens), -(-max(len(tokens), 1) // BLOCK) * BLOCK // 8
        planes, zeros = np.zeros((bits, size), np.uint8), np.zeros(bits, np.int64)
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits):
            one = ((tokens >> (bits - 1 - level)) & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            planes[level, :len(packed)] = packed
            # Places take half the time of a mask where bits alternate.
            low, high = np.flatnonzero(~one), np.flatnonzero(one)
            zeros[level] = len(low)
            tokens = np.concatenate([tokens.take(low), tokens.take(high)])
        return cls(n, zeros, planes, cls._ranks(planes))

    @staticmethod
    def _ranks(planes: np.ndarray) -> np.ndarray:
        """1 bits before each block of each plane."""
        ones = np.bitwise_count(planes).reshape(len(planes), -1, BLOCK // 8).sum(2, dtype=np.int64)
        return np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, 1)], 1)

    def to_bytes(self) -> bytes:
        head = np.array([self.length, len(self.zeros)], "<i8").tobytes()
        return head + self.zeros.astype("<i8").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        length, bits = (int(x) for x in np.frombuffer(data, "<i8", 2))
        zeros = np.frombuffer(data, "<i8", bits, 16)
        planes = np.frombuffer(data, np.uint8, offset=16 + 8 * bits).reshape(bits, -1)
        return cls(length, zeros, planes, cls._ranks(planes))

    def _rank(self, level: int, at: int) -> int:
        """1 bits before position ``at`` of a plane."""
        block, rest = divmod(at, BLOCK)
        ones = int(self.ranks[level, block])
        if rest:
            part = self.planes[level, block * BLOCK // 8:(at + 7) // 8]
            ones += int(np.unpackbits(part, bitorder="little", count=rest).sum())
        return ones

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at >> 3] >> (at & 7)) & 1

    def token(self, at: int) -> int:
        """The token at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._rank(level, at)
            value = value << 1 | bit
            at = int(zeros) + ones if bit else at - ones
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end`` (default: all)."""
        low, high = 0, self.length if end is None else end
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, low), self._rank(level, high)
            one = token >> (len(self.zeros) - 1 - level) & 1
            low, high = (int(zeros) + a, int(zeros) + b) if one else (low - a, high - b)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of a token; -1 if there are fewer."""
        if not 0 <= k < self.count(token):
            return -1
        at = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            at = int(zeros) + ones if token >> (len(self.zeros) - 1 - level) & 1 else at - ones
        at += k
        for level in range(len(self.zeros) - 1, -1, -1):
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = self._select(level, at - int(self.zeros[level]) if one else at, one)
        return at

    def _select(self, level: int, k: int, one: int) -> int:
        """Position of the k-th 1 (or 0) bit of a plane."""
        before = self.ranks[level] if one else np.arange(self.ranks.shape[1]) * BLOCK - self.ranks[level]
        block = int(np.searchsorted(before, k, "right")) - 1
        part = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(part == one)[k - int(before[block])])

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        values = np.zeros(self.length, kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            one = np.unpackbits(self.planes[level], bitorder="little", count=self.length).astype(bool)
            zeros, placed = int(self.zeros[level]), np.empty_like(values)
            placed[np.flatnonzero(~one)] = values[:zeros]
            placed[np.flatnonzero(one)] = values[zeros:] | kind(1 << (len(self.zeros) - 1 - level))
            values = placed
        return values
