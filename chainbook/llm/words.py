"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once in numpy.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``, and A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the numpy temporaries.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240926)
_BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = _BYTE_VALUES.copy()
LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class RunHashes:
    """Hashes of arbitrary runs of ``data`` from one pass of prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES, base: int = _BASE):
        self._inverse = powers(pow(base, -1, 2**64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers(base, len(data)), dtype=np.uint64, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as ``(first row, UTF-8 bytes, offsets of the texts in them)``; NULL is empty.

    A slice ends when it reaches ``size`` bytes, so only a longer single text makes a longer slice.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a slice start and end; no word crosses from one text into the next."""
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before, after = np.r_[False, inside], np.r_[inside, False]
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each text, the hashes of its ``width``-word shingles in order, and its number of words.

    A text with fewer words has its whole sequence as the only shingle; one without words has none.
    """
    for _, data, bounds in slices(texts):
        starts, ends = word_spans(data, bounds)
        hashes = RunHashes(data, LOWER_VALUES).of(starts, ends)
        joined = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
        for k in range(width):
            joined = mix(joined * np.uint64(3) + hashes[k : k + len(joined)])
        at = np.searchsorted(starts, bounds)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                yield joined[a : b - width + 1], b - a
            elif b > a:
                whole = np.zeros(1, dtype=np.uint64)
                for k in range(a, b):
                    whole = mix(whole * np.uint64(5) + hashes[k : k + 1])
                yield whole, b - a
            else:
                yield np.zeros(0, dtype=np.uint64), 0
