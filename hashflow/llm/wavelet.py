"""A wavelet matrix: a sequence of token ids as one bit plane per bit of an id.

Each plane holds one bit of every id, most significant first, after the ids were
stably parted by the bits above it. With counts of set bits at every 512th place, any
id can be read, counted or looked up in about as many steps as an id has bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes of a plane between two stored counts.
BLOCK = 64
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.int64)


@dataclass
class WaveletMatrix:
    n: int
    planes: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, counts = [], []
        for shift in reversed(range(bits)):
            ones = (ids >> ids.dtype.type(shift)) & ids.dtype.type(1) > 0
            plane = np.packbits(ones)
            planes.append(plane)
            starts = np.arange(0, len(plane) + 1, BLOCK)
            total = np.concatenate([[0], np.cumsum(ONES[plane])])
            counts.append(total[starts].astype(np.uint32))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, counts)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        out = np.zeros(self.n, np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            zeros = self.n - int(np.count_nonzero(ones))
            level = np.empty_like(out)
            level[~ones] = out[:zeros]
            level[ones] = out[zeros:] | np.uint32(1 << shift)
            out = level
        return out

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before place ``at``."""
        plane, block = self.planes[level], at // (8 * BLOCK)
        full = int(self.counts[level][block]) + int(ONES[plane[block * BLOCK: at // 8]].sum())
        return full + (int(ONES[plane[at // 8] >> (8 - at % 8)]) if at % 8 else 0)

    def _step(self, level: int, at: int, bit: int) -> int:
        """Where place ``at`` goes on the next plane if its bit is ``bit``."""
        ones = self._ones(level, at)
        return self.n - self._ones(level, self.n) + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            value = value << 1 | bit
            at = self._step(level, at, bit)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        low, high = 0, end
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            low, high = self._step(level, low, bit), self._step(level, high, bit)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before place ``end`` (the sequence's end by default)."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def _find(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th (from 0) ``bit`` on a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def select(self, token: int, k: int) -> int:
        """The place of a token's k-th occurrence, counted from 0."""
        if not 0 <= k < self.rank(token):
            raise IndexError(k)
        at = self._range(token, 0)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._find(level, bit, at - (self.n - self._ones(level, self.n)) * bit)
        return at
