"""Minimal perfect hashing of 128-bit keys in about three bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into the next, smaller level. A key's slot is its rank: the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.functions.randomness import splitmix64
from riskloom.llm.arrays import sizes_to_offsets

# Bits per remaining key at each level. Higher values need fewer levels but more space.
_SLOTS_PER_KEY = 1.5


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(size)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two unsigned 64-bit integers, onto ``range(n)``."""

    bits: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys) or not levels:
            size = 64 * (int(_SLOTS_PER_KEY * len(keys)) // 64 + 1)
            positions = _places(keys, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            levels.append(is_singleton)
            keys = keys[~is_singleton[positions]]
            if (
                len(keys) > 1
                and not is_singleton.any()
                and len(np.unique(keys, axis=0)) < len(keys)
            ):
                raise ValueError("the keys are not distinct")
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(bits, np.array([len(level) for level in levels]))

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            positions = level_offset + _places(keys[pending], level, size)
            prefix_bits = self.bits[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            found = prefix_bits.view(np.int64) < 0
            ranks = self._set_before[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            level_offset = level_offset + size
            if not len(pending):
                break
        return slots
