"""Hashes of words and word sequences, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_tables = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo 2**64."""
    if len(_tables[base]) < n:
        size = max(n, 2 * len(_tables[base]), 1 << 12)
        _tables[base] = np.cumprod(np.append(np.uint64(1), np.full(size - 1, base)))
    return _tables[base][:n]


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`slice_hashes` takes the hash of any slice of the bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(raw)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices from ``starts`` to ``ends``, the same wherever equal slices lie."""
    return scramble((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word of the text, with A to Z in lower case."""
    raw = np.frombuffer(text.encode("utf-8", "replace").translate(_ASCII_LOWER), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return slice_hashes(prefix_sums(raw), starts, ends)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words; of the whole if there are fewer, none for none."""
    n = len(words) - size + 1
    if n < 1:
        size, n = len(words), min(1, len(words))
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + n]
    return scramble(total + np.uint64(size))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct word sequences of a text as sorted hashes."""
    found = sequence_hashes(word_hashes(text or ""), size)
    found.sort()
    return found[np.append(found[1:] != found[:-1], True)] if len(found) else found
