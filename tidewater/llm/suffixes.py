"""Which positions of a text start with the same bytes, from its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Starts of all suffixes in order, the empty one included, and groups of them by their first bytes.

    The first sort compares as many bytes as fit in a number. Each further
    one doubles the compared length, for the suffixes that are still equal.
    The groups are those of the last sort that compared at most ``least``
    bytes: where each begins, and how many bytes its suffixes share.
    """
    n = len(text) + 1
    used = np.flatnonzero(np.bincount(text, minlength=256))
    bits = len(used).bit_length()
    step = min(63 // max(1, bits), least)
    codes = np.zeros(n + step, np.int64)
    codes[: n - 1] = np.searchsorted(used, np.arange(256))[text] + 1
    key = np.zeros(n, np.int64)
    for i in range(step):
        key = key << bits | codes[i : i + n]
    order, rank, rows = np.arange(n), np.zeros(n, np.int64), np.arange(n)
    apart, begins, shared = np.zeros(n, bool), np.ones(n, bool), 0
    while True:
        by_key = np.argsort(key)
        order[rows], key = order[rows][by_key], key[by_key]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[rows]] = np.maximum.accumulate(np.where(first, rows, 0))
        apart[rows] |= first
        if step <= least:
            begins, shared = apart.copy(), step
        rows = rows[~(first & np.append(first[1:], True))]
        if not len(rows):
            return order, begins, shared
        later = order[rows] + step
        key = rank[order[rows]] * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        step *= 2


def common_starts(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and where a group of suffixes with ``least`` bytes in common begins.

    The groups start as those that sorting found for fewer bytes. Each round
    extends all of them backwards by one byte over the Burrows-Wheeler
    transform, which splits off the neighbours whose common prefix is one byte
    longer. Prefixes so come in order of their length, and the rounds end at
    ``least``.
    """
    order, apart, shared = suffix_order(text, least)
    together = np.flatnonzero(~apart).astype(np.int32)
    if shared == least or not len(together):
        return order, apart
    before = np.concatenate([[0], text.astype(np.uint16) + 1])[order]  # the transform; 0 precedes the whole text
    source = np.argsort(before, kind="stable").astype(np.int32)
    own, neighbour, left = source[together], source[together - 1], len(together)
    for _ in range(least - shared):
        group = np.cumsum(apart, dtype=np.int32)
        same = group[own] == group[neighbour]
        apart[together] = ~same
        before, left = left, int(np.count_nonzero(same))
        if left == before:
            break
        if left < 0.8 * len(together):
            together, own, neighbour = together[same], own[same], neighbour[same]
    return order, apart
