"""Words of a text column as NumPy arrays.

A word is a run of bytes other than the ASCII blanks (space and \\x09-\\x0D). Words are hashed
for a whole Arrow batch at once: with ``P[i] = r**i`` modulo 2**64, the differences of one
running sum of ``T[byte] * P[i]``, shifted back by the inverse powers, are the polynomial
hashes of all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
#: Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20
_R = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of the texts ``first`` to ``last`` (exclusive) of a column."""

    first: int
    last: int
    data: np.ndarray  # the UTF-8 bytes of these texts
    text_at: np.ndarray  # where each text starts in data, and the end
    hashes: np.ndarray  # one per word
    at: np.ndarray  # first byte of each word in data
    ends: np.ndarray
    text: np.ndarray  # first word of each text, and the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(r: int, n: int) -> np.ndarray:
    out = np.full(n, r, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts (and the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def hashes(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``data[at:ends]``. The stretches follow each other without overlap
    and are taken in pieces that end between two of them."""
    out, done = np.empty(len(at), np.uint64), 0
    while done < len(at):
        upto = max(done + 1, int(np.searchsorted(ends, at[done] + GROUP_BYTES, "right")))
        low, high = at[done], ends[upto - 1]
        size = 1 << max(20, int(high - low).bit_length())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTES[data[low:high]] * _powers(_R, size)[:high - low], out=sums[1:])
        a, b = at[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[b] - sums[a]) * _powers(pow(_R, -1, 1 << 64), size)[a]
        done = upto
    return mix(out)


def words(column: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Groups of consecutive texts with their words."""
    everything, starts = texts(column)
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + GROUP_BYTES, "right")) - 1)
        data, at = everything[starts[first]:starts[last]], starts[first:last + 1] - starts[first]
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~BLANK[data]
        new = np.zeros(len(data) + 1, bool)  # a text starts here, whatever stands before
        new[at] = True
        begin = np.flatnonzero(solid[1:] & (new | ~solid[:-1]))
        end = np.flatnonzero(solid[:-1] & (new | ~solid[1:]))
        yield Words(first, last, data, at, hashes(data, begin, end), begin, end, np.searchsorted(begin, at))
        first = last


def windows(group: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the text (from 0) that it is in."""
    n = max(0, len(group.hashes) - size + 1)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_R) + group.hashes[i:i + n]
    text = np.repeat(np.arange(len(group.text) - 1), np.diff(group.text))
    inside = text[:n] == text[size - 1:]
    return mix(out[inside]), text[:n][inside]
