"""Binary fuse filters: fixed sets of 64-bit keys in little more than one byte a key.

Every key has a slot in each of three neighbouring segments of a table of bytes, and
the three bytes together give the key's fingerprint.  A key of the set always matches;
another one does in one case of 256.  A filter can't be changed once it is built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quoteworks.llm.text_arrays import mix


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_bits: int
    table: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set, false for nearly all others."""
        slots, prints = _places(keys, self.seed, self.segment_bits, len(self.table))
        return self.table[slots[0]] ^ self.table[slots[1]] ^ self.table[slots[2]] == prints


def _places(keys: np.ndarray, seed: int, segment_bits: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key and its fingerprint."""
    hashes = mix(mix(keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))) + np.uint64(seed))
    segments = np.uint64((length >> segment_bits) - 2)
    first = (hashes >> np.uint64(32)) % segments
    within = mix(hashes + np.uint64(1))
    bits, mask = np.uint64(segment_bits), np.uint64((1 << segment_bits) - 1)
    slots = np.stack([((first + np.uint64(i)) << bits) + ((within >> np.uint64(20 * i)) & mask) for i in range(3)])
    return slots.astype(np.int64), (hashes & np.uint64(255)).astype(np.uint8)


def _peel(slots: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers of keys, each with a slot that no key of its own or a later layer has."""
    keys = np.arange(slots.shape[1])
    count = np.bincount(slots.ravel(), minlength=length)
    total = np.bincount(slots.ravel(), weights=np.tile(keys, 3), minlength=length).astype(np.int64)
    alone, layers = np.flatnonzero(count == 1), []
    while len(alone):
        peeled, first = np.unique(total[alone], return_index=True)
        layers.append((peeled, alone[first]))
        touched = slots[:, peeled].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.tile(peeled, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return layers


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of keys (uint64); repeated keys count once."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    # Segment length and table size with which peeling nearly always succeeds.
    segment_bits = min(18, int(math.log(n) / math.log(3.33) + 2.25))
    slots_needed = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    length = (max(1, math.ceil(slots_needed / (1 << segment_bits)) - 2) + 2) << segment_bits
    seed = 1
    while True:
        slots, prints = _places(keys, seed, segment_bits, length)
        layers = _peel(slots, length)
        if sum(len(peeled) for peeled, _ in layers) == len(keys):
            break
        seed += 1
    table = np.zeros(length, np.uint8)
    for peeled, own in reversed(layers):
        table[own] = prints[peeled] ^ table[slots[0, peeled]] ^ table[slots[1, peeled]] ^ table[slots[2, peeled]]
    return FuseFilter(seed, segment_bits, table)
