"""A static approximate set of 64-bit keys: the 3-wise binary fuse filter with 16-bit prints.

Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters", 2022. A member is
always found; any other key is found with a chance of 1 in 65,536. It takes about 18 bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewlake.llm.common import mixed


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment: int
    segments: int
    prints: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots of each key, in neighbouring segments, and its print."""
        h = mixed(keys + np.uint64(self.seed))
        first = (h >> np.uint64(40)) * np.uint64(self.segments) >> np.uint64(24)
        inside = np.uint64(self.segment - 1)
        more = mixed(h)
        slots = np.stack([(first + np.uint64(i)) * np.uint64(self.segment)
                          + (more >> np.uint64(20 * i) & inside) for i in range(3)])
        return slots.astype(np.int64), (h & np.uint64(0xFFFF)).astype(np.uint16)

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key], np.uint64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys may be members."""
        (a, b, c), prints = self._places(keys)
        return prints == self.prints[a] ^ self.prints[b] ^ self.prints[c]

    @staticmethod
    def build(keys: np.ndarray) -> FuseFilter:
        """Make the filter of some keys; repeated keys count once."""
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        segments = max(1, int(np.ceil(room / segment)) - 2)
        for seed in range(1, 1000):
            empty = FuseFilter(seed * 0x9E3779B9, segment, segments,
                               np.zeros((segments + 2) * segment, np.uint16))
            if empty._fill(keys):
                return empty
            segments += seed % 8 == 0
        raise RuntimeError("no seed gave a binary fuse filter")

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys that are alone in a slot, layer by layer; then set their slots backwards."""
        slots, prints = self._places(keys)
        left = np.arange(len(keys))
        layers = []
        while len(left):
            own = slots[:, left]
            alone = np.bincount(own.ravel(), minlength=len(self.prints))[own] == 1
            peeled = alone.any(axis=0)
            if not peeled.any():
                return False
            layers.append((left[peeled], alone[:, peeled].argmax(axis=0)))
            left = left[~peeled]
        for ids, which in reversed(layers):
            places = slots[:, ids]
            target = places[which, np.arange(len(ids))]
            self.prints[target] = 0
            a, b, c = places
            self.prints[target] = prints[ids] ^ self.prints[a] ^ self.prints[b] ^ self.prints[c]
        return True
