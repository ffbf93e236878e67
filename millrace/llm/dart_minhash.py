"""Weighted MinHash signatures by throwing darts, in numpy.

An element of weight ``w`` owns the strip ``[0, w]``.  Darts rain on every
strip at a constant rate; where and when they land depends only on the
element, so all documents see the same darts.  Each dart also names one of
the signature's coordinates.  A document keeps, for every coordinate, the
earliest dart that lands inside one of its strips.  Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity.
The work is proportional to the elements plus the darts, not to their product.
"""

from __future__ import annotations

import sys

import numpy as np
import xxhash
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(24)
_LOW = np.uint64(0xFFFFFF)
_TICKS = 2**40


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((x >> _LOW_BITS).astype(np.float64) + 1.0) * 2.0**-40


class _WordHashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct word shingles and how often each occurs.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        joined = joined * _STEP + hashed[k:len(words) - width + 1 + k]
    return np.unique(mix(joined), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle counts; 0 if either is empty."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    at = np.searchsorted(b[0], a[0])
    at[at == len(b[0])] = 0
    same = b[0][at] == a[0]
    shared = int(np.minimum(a[1][same], b[1][at[same]]).sum())
    return shared / (int(a[1].sum()) + int(b[1].sum()) - shared)


def _throw(elements, weights, owner, limit, size):
    """All darts inside the strips up to each owner's time limit: (slot, time left at the hit, dart).

    Times are whole ticks, so that sums over many elements stay exact.
    """
    slots, lefts, darts = [], [], []
    low, high = 0.0, 1.0
    while len(elements):
        # One part of the strips at a time: [0, 1), [1, 2), [2, 4), [4, 8) ...
        part = high - low
        state = mix(elements ^ mix(np.full(1, int(high), np.uint64)))
        left = (limit[owner] * (part * _TICKS)).astype(np.int64)
        who = np.arange(len(elements))
        while len(who):
            # Throw about as many darts at each element as its time allows, then go on where time is left.
            count = 1 + left // _TICKS
            ends = np.cumsum(count)
            of = np.repeat(np.arange(len(who)), count)
            nth = np.arange(1, ends[-1] + 1) - (ends - count)[of]
            dart = mix(state[of] + nth.astype(np.uint64) * _STEP)
            passed = np.cumsum((-np.log(unit(dart)) * _TICKS).astype(np.int64))
            before = np.append(0, passed[ends[:-1] - 1])
            rest = (left + before)[of] - passed
            on = rest >= 0
            if high > 1 or weights.min() < 1:
                hit = on & (low + part * unit(mix(dart)) <= weights[who[of]])
            else:
                hit = on
            # The high bits of a dart are its time, the low ones its coordinate.
            coordinate = (dart[hit] & _LOW) * np.uint64(size) >> _LOW_BITS
            slots.append(owner[who[of[hit]]] * size + coordinate.astype(np.int64))
            lefts.append(rest[hit] / part)
            darts.append(dart[hit])
            more = on[ends - 1]
            state = (state + count.astype(np.uint64) * _STEP)[more]
            left, who = rest[ends - 1][more], who[more]
        low, high = high, 2 * high
        more = weights > low
        elements, weights, owner = elements[more], weights[more], owner[more]
    return np.concatenate(slots), np.concatenate(lefts), np.concatenate(darts)


def expected_darts(size: int) -> float:
    """Darts that leave no coordinate empty for seven sets in eight."""
    return size * (np.log(size) + 2)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """One row of ``size`` dart numbers for each non-empty set of (elements, weights)."""
    out = np.zeros((len(sets), size), np.uint64)
    totals = np.array([s[1].sum() for s in sets], np.float64)
    darts, todo = expected_darts(size), np.arange(len(sets))
    while len(todo):
        # Almost always enough darts for every coordinate; else throw twice as many.
        lengths = [len(sets[i][0]) for i in todo]
        slot, left, dart = _throw(
            np.concatenate([sets[i][0] for i in todo]), np.concatenate([sets[i][1] for i in todo]).astype(np.float64),
            np.repeat(np.arange(len(todo)), lengths), darts / totals[todo], size)
        most = np.full(len(todo) * size, -1.0)
        np.maximum.at(most, slot, left)
        first = left == most[slot]
        part = np.zeros(len(todo) * size, np.uint64)
        part[slot[first]] = dart[first]
        full = (most >= 0).reshape(-1, size).all(axis=1)
        out[todo[full]] = part.reshape(-1, size)[full]
        todo, darts = todo[~full], 2 * darts
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """Hash each of ``bands`` equal parts of the signatures to one signed 64-bit key."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * _STEP + parts[:, :, k])
    return keys.view(np.int64)


def low_bits(signature: np.ndarray) -> np.ndarray:
    """One bit of every coordinate, packed into signed 64-bit integers and padded with zeros."""
    bits = np.packbits((signature & np.uint64(1)).astype(bool), axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.int64)
