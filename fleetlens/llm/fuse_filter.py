"""A static filter for sets of 64-bit keys: a binary fuse filter.

Each key has a place in three neighbouring segments of a byte table; the three
bytes there combine to the key's fingerprint. A key of the set is always
recognized, another one in one of 256 cases. The table takes some nine bits a
key and can't be changed once it is built.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np

_HEAD = np.dtype([("seed", "<u4"), ("segment", "<u4"), ("segments", "<u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _hash(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places in the table for each key, and its fingerprint."""
    h = _mix(keys.astype(np.uint64) + _mix(np.array([seed + 1], np.uint64)))
    begin = (h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    places = [(begin + np.uint64(k)) * np.uint64(segment) + (h >> np.uint64(bits) & inside) for k, bits in enumerate((0, 18, 36))]
    return np.stack(places).astype(np.int64), (_mix(h) & np.uint64(0xFF)).astype(np.uint8)


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Take keys away that have a place to themselves, until none is left.
    Returns the keys of each step and those places, or None if keys block
    each other."""
    keys = np.tile(np.arange(places.shape[1]), 3)
    used = np.bincount(places.ravel(), minlength=size)
    total = np.zeros(size, np.int64)  # of the keys at a place; the key itself where there is one
    np.add.at(total, places.ravel(), keys)
    steps, left = [], places.shape[1]
    free = np.flatnonzero(used == 1)
    while len(free):
        alone, at = np.unique(total[free], return_index=True)
        steps.append((alone, free[at]))
        left -= len(alone)
        touched = places[:, alone].ravel()
        np.subtract.at(used, touched, 1)
        np.subtract.at(total, touched, np.tile(alone, 3))
        free = np.unique(touched)
        free = free[used[free] == 1]
    return None if left else steps


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys, repeated or not."""
    keys = np.unique(keys.view(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << min(18, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    size = (segments + 2) * segment
    for seed in count():
        places, prints = _hash(keys, seed, segment, segments)
        steps = _peel(places, size)
        if steps is not None:
            break
    table = np.zeros(size, np.uint8)
    for some, free in reversed(steps):
        a, b, c = places[:, some]
        table[free] = prints[some] ^ table[a] ^ table[b] ^ table[c]
    return np.array([(seed, segment, segments)], _HEAD).tobytes() + table.tobytes()


def may_contain(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter's set."""
    head = np.frombuffer(filter_, _HEAD, 1)[0]
    table = np.frombuffer(filter_, np.uint8, offset=_HEAD.itemsize)
    (a, b, c), prints = _hash(keys.view(np.uint64), *(int(x) for x in head))
    return table[a] ^ table[b] ^ table[c] == prints
