"""Which strings of a given length occur more than once in some texts.

The texts are sorted by suffixes, which gives their Burrows-Wheeler transform.
Common prefixes of neighbours in that order are then found by increasing
length: neighbours that differ in their first byte have one of length 0, and
where a boundary of length ``k`` lies between two rows that follow the same
byte, extending both backward by this byte gives one of length ``k + 1``
(Beller et al., "Computing the longest common prefix array based on the
Burrows-Wheeler transform", 2013). The search stops at the wanted length, as
rows without a boundary by then share at least that much.
"""

from __future__ import annotations

import numpy as np

#: A byte that UTF-8 never holds ends every text.
END = 0xFF
_BITS = 20
#: Bytes that can be sorted at once.
MOST = 1 << _BITS


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data``, read as a ring, in their order.

    Suffixes are sorted by beginnings that double in length: a longer one is
    the rank of its first half, then that of the half that follows it. Both
    and the start fit one integer, so plain integers are sorted.
    """
    n = len(data)
    if n > MOST:
        raise ValueError(f"more than {MOST} bytes at once")
    start, low = np.arange(n), (1 << _BITS) - 1
    ring = np.concatenate((data, np.resize(data, 4))).astype(np.int64)
    key = sum(ring[k : n + k] << (8 * (4 - k)) for k in range(5))
    known = 5
    while True:
        key <<= _BITS
        key |= start
        key.sort()
        order = key & low
        key >>= _BITS
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1])
        if known >= n or rank[order[-1]] == n - 1:
            return order
        key = (rank << _BITS) | np.roll(rank, -known)
        known *= 2


def long_prefixes(transform: np.ndarray, length: int) -> np.ndarray:
    """For each row of a Burrows-Wheeler transform, whether it shares ``length`` bytes or more with the row before."""
    n = len(transform)
    # Row r begins with the byte that row follows[r] follows.
    follows = np.argsort(transform, kind="stable")
    first = transform[follows]
    same = np.concatenate(([False], first[1:] == first[:-1]))
    long = same.copy()
    extended = np.empty(n, np.int64)
    extended[follows] = np.arange(n)
    next_to = same & np.concatenate(([False], np.diff(follows) == 1))
    # Rows whose two sources are not neighbours wait until any boundary lies between these.
    apart = np.flatnonzero(same & ~next_to)
    found = np.flatnonzero(~same)
    for _ in range(1, length):
        if not len(found):
            break
        near = extended[found]
        near = near[next_to[near]]
        if len(apart) * 16 > n:
            before = np.zeros(n + 1, np.int64)
            before[found + 1] = 1
            np.cumsum(before, out=before)
            hit = before[follows[apart] + 1] > before[follows[apart - 1] + 1]
        else:
            found.sort()
            hit = np.searchsorted(found, follows[apart], "right") > np.searchsorted(found, follows[apart - 1], "right")
        found = np.concatenate((near, apart[hit]))
        apart = apart[~hit]
        long[found] = False
    return long


def repeated_strings(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position occur elsewhere too.

    ``data`` is a run of texts that each end with ``END``; strings that reach
    beyond the end of their text are not looked at.
    """
    repeated = np.zeros(len(data), bool)
    if len(data):
        order = suffix_array(data)
        long = long_prefixes(data[order - 1], length)
        repeated[order] = long | np.concatenate((long[1:], [False]))
    ends = np.flatnonzero(data == END)
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(data))
    return repeated & (room >= length)
