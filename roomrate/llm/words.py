"""Word and word-window hashes of one text, computed on whole byte arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Hashes are 64-bit and depend on nothing but the word's bytes, so every process
computes the same ones.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    """_BASE ** 0 .. _BASE ** (n - 1), modulo 2 ** 64."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n, 256), _BASE))))
    return _powers


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word, in order. fold_case: A-Z count as a-z."""
    raw = np.frombuffer(data, np.uint8)
    space = (raw == 32) | ((raw - np.uint8(9)) < 5)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    letters = raw[~space]
    if fold_case:
        letters = np.where((letters - np.uint8(65)) < 26, letters + np.uint8(32), letters)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = (letters.astype(np.uint64) + np.uint64(1)) * _powers_to(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of `size` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mix(total)


def prefix_hashes(letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per beginning of every word; the whole word's differs from that of a longer word's beginning.

    letters holds the code points of all words, first the positions where words begin.
    """
    if not len(first):
        return np.zeros(0, np.uint64)
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    sums = np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers_to(int(lengths.max()))[place])
    sums -= np.repeat(np.append(np.uint64(0), sums)[first], lengths)
    sums[first + lengths - 1] += np.uint64(0x5851F42D4C957F2D)
    return mix(sums)
