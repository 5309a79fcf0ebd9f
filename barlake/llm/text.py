"""Words and word shingles of whole texts as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased. Hashes depend on the words alone, so texts that differ in
spacing share them.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
_BASE = 0x9E3779B97F4A7C15
_WORDS_AT_ONCE = 50_000
_random = np.random.default_rng(20)
_LETTER = _random.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of an odd base, and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair, from running sums; it doesn't depend on the place."""
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's words in order, with their first and last byte (exclusive) in UTF-8."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        a, b = starts[at : at + _WORDS_AT_ONCE], ends[at : at + _WORDS_AT_ONCE]
        hashes[at : at + len(a)] = run_hashes(_LETTER[raw[a[0] : b[-1]]], a - a[0], b - a[0])
    return hashes, starts, ends


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words in order; of the whole sequence if it is shorter."""
    width = min(width, len(word_hashes))
    n = len(word_hashes) - width + 1
    out = np.zeros(n if width else 0, np.uint64)
    for k in range(width):
        out += word_hashes[k : k + n] * _PLACE[k]
    return mix(out)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of a text, sorted; empty without words."""
    return np.unique(shingles(words(text)[0], width))
