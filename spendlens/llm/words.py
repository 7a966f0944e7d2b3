"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z are lower-cased. Texts are handled as
the bytes of an Arrow column, so no Python string is made per word: a word's
hash is a polynomial in its bytes, read off one running sum over the column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds the
#: memory of the running sums (a longer text is a slice of its own).
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Words of some texts in order: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i.

    ``data`` holds the texts' bytes and ``offsets`` where they begin; ``starts``
    and ``ends`` are the words' positions there, and ``sums`` the running sums
    that hashes are read from.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes; of the whole word where it is shorter."""
        ends = np.minimum(self.starts + size, self.ends)
        return span_hashes(self.sums, self.starts, ends)

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The chosen words, lower-cased."""
        starts, sizes = self.starts[chosen], (self.ends - self.starts)[chosen]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        data = _LOWER[self.data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]]
        return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(bounds), pa.py_buffer(data))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first text, number of texts, their words), slice by slice."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        bounds = offsets[first : last + 1]
        yield first, last - first, hash_words(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word of the texts whose bytes are ``data``."""
    n = len(data)
    inside = np.zeros(n + 1, bool)  # a word covers this byte; the last entry closes the final word
    inside[:n] = ~_SPACE[data]
    new_text = np.zeros(n + 1, bool)
    new_text[offsets] = True
    before = np.concatenate(([False], inside[:n]))
    starts = np.flatnonzero(inside & (~before | new_text))
    ends = np.flatnonzero(before & (~inside | new_text))
    sums = running_sums(data)
    return Words(span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets, sums)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span of ``data``."""
    up, _ = _POWERS(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``, equal for equal bytes wherever they lie."""
    _, down = _POWERS(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text of fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    if not len(hashes):
        return np.zeros(0, np.uint64)
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[k : len(hashes) - size + 1 + k])
    return np.unique(out)
