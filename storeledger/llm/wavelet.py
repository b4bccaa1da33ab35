"""A wavelet matrix: a sequence of ids as bit planes that answer queries in place.

Plane k holds bit k, highest first, of every id, after the ids have been dealt
stably by the bits above: zeros first, then ones.  Ranks over the planes lead
from a position to its id, and from an id to its positions.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: Bytes of a plane between two stored ranks; the ranks take an eighth of the planes' size.
BLOCK = 32


class WaveletMatrix:
    """``size`` ids over a sorted ``alphabet``, as packed bit ``planes``."""

    def __init__(self, alphabet: np.ndarray, planes: np.ndarray, size: int):
        self.alphabet, self.planes, self.size = alphabet, planes, size

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        present = np.bincount(ids, minlength=1) > 0
        alphabet = np.flatnonzero(present)
        rank = (np.cumsum(present) - 1).astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        level = rank[ids]
        depth = max(1, int(len(alphabet) - 1).bit_length())
        planes = np.zeros((depth, (len(ids) + 7) // 8), np.uint8)
        for k in range(depth):
            ones = (level >> (depth - 1 - k)) & 1 != 0
            planes[k] = np.packbits(ones)
            level = np.concatenate([level.take(np.flatnonzero(~ones)), level.take(np.flatnonzero(ones))])
        return cls(alphabet.astype(np.uint32), planes, len(ids))

    @classmethod
    def load(cls, alphabet: bytes, planes: bytes, size: int) -> WaveletMatrix:
        bits = np.frombuffer(planes, np.uint8)
        return cls(np.frombuffer(alphabet, "<u4"), bits.reshape(-1, (size + 7) // 8) if size else bits.reshape(1, 0), size)

    def dump(self) -> tuple[bytes, bytes]:
        return self.alphabet.astype("<u4").tobytes(), self.planes.tobytes()

    def ids(self) -> np.ndarray:
        """The whole sequence, undealt from the lowest plane up."""
        rank = np.zeros(self.size, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.size).view(bool)
            zeros = self.size - np.count_nonzero(ones)
            above = np.empty_like(rank)
            above[np.flatnonzero(~ones)] = rank[:zeros]
            above[np.flatnonzero(ones)] = rank[zeros:] | rank.dtype.type(1 << (len(self.planes) - 1 - k))
            rank = above
        return self.alphabet[rank]

    @cached_property
    def _ranks(self) -> np.ndarray:
        """Per plane, the ones before each block, and at last all ones."""
        counts = np.bitwise_count(self.planes)
        blocks = np.add.reduceat(counts, np.arange(0, counts.shape[1], BLOCK), axis=1, dtype=np.int64)
        return np.concatenate([np.zeros((len(counts), 1), np.uint32), np.cumsum(blocks, axis=1).astype(np.uint32)], axis=1)

    def _bytes(self, plane: int, block: np.ndarray) -> np.ndarray:
        """The bytes of some blocks, a row each; 0 beyond the plane's end."""
        at, held = block[:, None] * BLOCK + np.arange(BLOCK), self.planes[plane]
        return np.where(at < len(held), held[np.minimum(at, len(held) - 1)], 0)

    def _ones_before(self, plane: int, at: np.ndarray) -> np.ndarray:
        block, bit = np.divmod(at, 8 * BLOCK)
        counted = np.clip(bit[:, None] - 8 * np.arange(BLOCK), 0, 8)  # leading bits of each byte
        ones = np.bitwise_count(self._bytes(plane, block) & (0xFF00 >> counted & 0xFF).astype(np.uint8))
        return self._ranks[plane][block] + ones.sum(axis=1, dtype=np.int64)

    def _select(self, plane: int, bit: int, order: np.ndarray) -> np.ndarray:
        """Where the zeros or ones of the given order, from 0, stand in a plane."""
        before = self._ranks[plane].astype(np.int64)
        before = before if bit else np.arange(len(before)) * 8 * BLOCK - before
        block = np.searchsorted(before, order, side="right") - 1
        read, row = np.unique(block, return_inverse=True)
        counts = before[read + 1] - before[read]
        found = np.flatnonzero(np.unpackbits(self._bytes(plane, read)) == bit)
        row, at = np.divmod(found[(np.cumsum(counts) - counts)[row] + order - before[block]], 8 * BLOCK)
        return read[row] * 8 * BLOCK + at

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at, rank = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for k, plane in enumerate(self.planes):
            bit = plane[at >> 3] >> (7 - (at & 7)) & 1
            before = self._ones_before(k, at)
            zeros = self.size - int(self._ranks[k][-1])
            at = np.where(bit == 1, zeros + before, at - before)
            rank = rank << 1 | bit
        return self.alphabet[rank]

    def _range(self, id: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``id`` before ``end`` lie below the last plane."""
        rank = int(np.searchsorted(self.alphabet, id))
        if rank == len(self.alphabet) or self.alphabet[rank] != id:
            return 0, 0
        span = np.array([0, end], np.int64)
        for k in range(len(self.planes)):
            before = self._ones_before(k, span)
            one = rank >> (len(self.planes) - 1 - k) & 1
            span = self.size - int(self._ranks[k][-1]) + before if one else span - before
        return int(span[0]), int(span[1])

    def count(self, id: int, end: int | None = None) -> int:
        """How often ``id`` occurs before position ``end``."""
        first, last = self._range(id, self.size if end is None else end)
        return last - first

    def locate(self, id: int) -> np.ndarray:
        """The positions of ``id``, ascending: selects from the lowest plane up."""
        at = np.arange(*self._range(id, self.size))
        rank = int(np.searchsorted(self.alphabet, id))
        for k in range(len(self.planes) - 1, -1, -1):
            if not len(at):
                break
            bit = rank >> (len(self.planes) - 1 - k) & 1
            at = self._select(k, bit, at - (self.size - int(self._ranks[k][-1])) * bit)
        return at
