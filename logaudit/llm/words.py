"""Words of whole texts as numpy hash arrays, for tasks that work on Arrow batches.

A word is a run of bytes other than space and the controls 9 to 13, so cutting
UTF-8 bytes gives the same words as cutting characters. Hashes have 64 bits and
depend on nothing but the word, so all tasks of a job agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Text hashed at once; a single longer text is still taken whole."""

_BASE = 0x9E3779B97F4A7C15
_FIRST_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], dtype=np.uint64)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
"""Bytes between words."""
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
"""Bytes between words where punctuation is to be left out as well."""
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has ``offsets[i]`` up to ``offsets[i + 1]``.

    ``data`` holds the bytes of all texts, text ``i`` those from ``bounds[i]`` on.
    """

    first_text: int
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each range, which may not be empty: eight at a time are mixed into what came before."""
    eight = np.ndarray(len(data), dtype="<u8", buffer=np.append(data, np.zeros(8, dtype=np.uint8)), strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + np.uint64(_BASE))
    at, on = starts, slice(None)
    while len(at):
        hashes[on] = mix(hashes[on] ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        at, left, on = at[more] + 8, left[more] - 8, more if isinstance(on, slice) else on[more]
    return hashes


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the code sequence in each range, equal for equal sequences."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    inverse = pow(_BASE, -1, 2**64)
    return mix((sums[ends] - sums[starts]) * powers(inverse, len(codes) + 1)[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, as far as they fit."""
    starts = np.arange(max(0, len(words) - width + 1))
    return range_hashes(words, starts, starts + width)


def cut_words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE, at_once: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of every text, null as empty, in slices of about ``at_once`` bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + at_once, side="right")) - 1)
        part = data[bounds[first] : bounds[last]]
        yield _cut(first, _TO_LOWER[part] if lower else part, bounds[first : last + 1] - bounds[first], between)
        first = last


def _cut(first: int, data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(between[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    filled = bounds[:-1] < bounds[1:]
    edges = bounds[:-1][filled]
    begins[edges] = inside[1:-1][edges]
    edges = bounds[1:][filled] - 1
    stops[edges] = inside[1:-1][edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(first, np.searchsorted(starts, bounds), starts, ends, data, bounds)
