"""Whole-column word and shingle hashing over Arrow text batches, without per-word Python work.

Words are maximal runs of bytes other than ASCII white space, with A-Z lower-cased.  A word's
64-bit hash is the mixed sum over its bytes of ``value[byte] * base**position`` (mod 2**64), so a
whole batch is hashed with a few numpy passes over its UTF-8 buffer.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[65:91] = _VALUE[97:123]


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words in each row."""
    rows = len(offsets) - 1
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    inside = ~_SPACE[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] |= inside[firsts]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    place = np.arange(len(raw)) - np.repeat(np.append(0, at), np.diff(np.concatenate(([0], at, [len(raw)]))))
    powers = np.ones(int(place.max()) + 1, np.uint64)
    powers[1:] = np.multiply.accumulate(np.full(len(powers) - 1, _BASE, np.uint64))
    values = np.where(inside, _VALUE[raw] * powers[place], np.uint64(0))
    words = mix(np.add.reduceat(values, at))
    return words, np.diff(np.searchsorted(at, offsets))


def shingle_sets(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingle hashes of every row (sorted within it), and their number.

    A row with fewer words has one shingle, the whole row; a row without words has none.
    """
    rows = len(counts)
    grams = np.maximum(counts - size + 1, (counts > 0).astype(np.int64))
    row = np.repeat(np.arange(rows), grams)
    start = np.repeat(np.cumsum(counts) - counts, grams) + np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams)
    left = np.repeat(np.cumsum(counts), grams) - start
    total = np.zeros(len(row), np.uint64)
    for k in range(size):
        take = left > k
        total[take] = mix(total[take] * _BASE + words[start[take] + k] + np.uint64(k + 1))
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    keep = np.ones(len(row), bool)
    keep[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    return total[keep], np.bincount(row[keep], minlength=rows)
