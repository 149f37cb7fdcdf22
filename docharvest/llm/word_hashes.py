"""Hashes of all words of a text, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_PIECE = 1 << 19
_ODD = 0x9E3779B97F4A7C15
# Words are runs of a-z, 0-9 and all non-ASCII characters; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[ord("0") : ord("9") + 1] = _IN_WORD[ord("a") : ord("z") + 1] = _IN_WORD[128:] = True
_IN_WORD[ord("A") : ord("Z") + 1] = True
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


_known_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse modulo 2^64."""
    if len(_known_powers[0]) < n:
        for k, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            _known_powers[k] = np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)))
    return _known_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of each word in UTF-8 bytes.

    Long texts are hashed piece by piece, cut between words, so that memory
    stays near the size of the text.
    """
    found = []
    first = 0
    while first < len(raw):
        last = first
        gaps = np.zeros(0, np.int64)
        while last < len(raw) and not len(gaps):
            last = min(last + _PIECE, len(raw))
            inside = _IN_WORD[raw[first:last]]
            gaps = np.flatnonzero(~inside)
        if last < len(raw):
            last = first + int(gaps[-1]) + 1
            inside = inside[: last - first]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        starts, ends = edges[::2], edges[1::2]
        up, down = powers(last - first + 1)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[raw[first:last]] * up[: last - first], out=sums[1:])
        found.append((starts + first, ends + first, mix((sums[ends] - sums[starts]) * down[starts])))
        first = last
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words, from the words' hashes."""
    n = max(len(words) - k + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(_ODD) + words[j : j + n]
    return mix(out)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the first smallest hash in each window of ``width`` hashes."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, width).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))
