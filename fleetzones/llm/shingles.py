"""Hashes of words and of word shingles, computed on whole texts with numpy.

Words are runs of bytes other than ASCII white space (space and 9 to 13), so
texts are handled as UTF-8 bytes throughout.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time; longer texts are cut at white space.
BLOCK = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A random value for each byte, and an odd base with its inverse modulo 2**64.
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.full(n - 1, base, np.uint64))).cumprod(dtype=np.uint64)


_tables = {"size": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _tables["size"] < n:
        size = max(n, 1 << 16)
        _tables.update(size=size, up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span of ``data``."""
    up, down = _power_tables(len(data) + 1)
    total = np.concatenate(([np.uint64(0)], np.cumsum(_VALUE[data] * up[:len(data)], dtype=np.uint64)))
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def _block_hashes(data: np.ndarray) -> np.ndarray:
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    start, end = edge[::2], edge[1::2]
    return span_hashes(data, start, end) if len(start) else np.empty(0, np.uint64)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order; none for null."""
    data = np.frombuffer(text or b"", np.uint8)
    parts, at = [], 0
    while len(data) - at > BLOCK:
        gap = np.flatnonzero(_IS_SPACE[data[at + BLOCK:]])
        end = at + BLOCK + (int(gap[0]) if len(gap) else len(data))
        parts.append(_block_hashes(data[at:end]))
        at = end
    parts.append(_block_hashes(data[at:]))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, in order; empty
    when there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0 or not length:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i:i + n]) * np.uint64(_BASE)
        out ^= out >> np.uint64(32)
    return mix(out)


def shingle_set(text: bytes | None, length: int, lower: bool = True) -> np.ndarray:
    """The sorted distinct shingle hashes of a text.

    A text with fewer words than a shingle has one shingle, all its words; a
    text without words, or null, has none.  ``lower`` folds A-Z only.
    """
    hashes = word_hashes(text.lower() if text and lower else text)
    return np.unique(runs(hashes, min(length, len(hashes))))
