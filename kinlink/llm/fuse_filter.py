"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

A key has one place in each of three neighbouring segments of a byte table, and the three
bytes there XOR to its fingerprint.  A key of the set always passes; another one passes
with a chance of 1 in 256.  Tables are built and read with numpy, many keys at a time.
"""

from __future__ import annotations

import math

import numpy as np

from kinlink.llm.bytetext import mix

_HEAD = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("starts", "<u4")])


def _places(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places (3 x keys) and the fingerprint of each key."""
    h = mix(keys ^ np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    inner = mix(h + np.uint64(0x9E3779B97F4A7C15))
    mask = np.uint64(segment - 1)
    places = np.stack([(first + np.uint64(i)) * np.uint64(segment) + ((inner >> np.uint64(21 * i)) & mask) for i in range(3)])
    return places.astype(np.int64), (h & np.uint64(255)).astype(np.uint8)


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys in an order in which each has a place of its own, in rounds of (key, its place);
    None if some keys never get one."""
    keys = places.shape[1]
    load = np.bincount(places.ravel(), minlength=size)
    held = np.zeros(size, np.int64)  # XOR of the keys at a place: the key itself where it is alone
    for row in places:
        np.bitwise_xor.at(held, row, np.arange(keys))
    rounds, left = [], keys
    free = np.flatnonzero(load == 1)
    while len(free):
        key, at = np.unique(held[free], return_index=True)
        rounds.append((key, free[at]))
        left -= len(key)
        touched = places[:, key]
        np.subtract.at(load, touched.ravel(), 1)
        np.bitwise_xor.at(held, touched.ravel(), np.tile(key, 3))
        free = np.unique(touched)
        free = free[load[free] == 1]
    return rounds if left == 0 else None


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of unsigned 64-bit keys (repeats count once)."""
    keys = np.unique(np.asarray(keys, np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    for seed in range(1, 1000):
        starts = max(1, math.ceil(room / segment) - 2)
        places, prints = _places(keys, seed, segment, starts)
        table = np.zeros((starts + 2) * segment, np.uint8)
        rounds = _peel(places, len(table))
        if rounds is not None:
            for key, own in reversed(rounds):  # the own place is still zero, so it takes what the others lack
                table[own] = prints[key] ^ np.bitwise_xor.reduce(table[places[:, key]], axis=0)
            return np.array([(seed, segment, starts)], _HEAD).tobytes() + table.tobytes()
        room *= 1.03
    raise RuntimeError(f"no filter found for {len(keys)} keys")


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """True for each key that may be in the filter's set, False for one that surely isn't."""
    head = np.frombuffer(filter_bytes, _HEAD, 1)[0]
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEAD.itemsize)
    places, prints = _places(np.asarray(keys, np.uint64), int(head["seed"]), int(head["segment"]), int(head["starts"]))
    return np.bitwise_xor.reduce(table[places], axis=0) == prints
