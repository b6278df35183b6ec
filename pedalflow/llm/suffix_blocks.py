"""Sorting chosen suffixes of a byte block with ranks of a difference-cover sample.

Of any 31 consecutive positions the cover holds six, chosen so that any two positions reach the cover
after one common step of at most 30. The suffixes of the cover are ranked first. Others are sorted by
their first 32 bytes; where these tie, the ranks one common step further decide, so a tie costs the
same however long it is, and no more than the block and its ranks is held.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])  # every difference modulo 31 occurs once
HEAD_BYTES = 32

_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
# The first common step that takes two residues into the cover.
_STEP = np.array([[np.flatnonzero(_IN_COVER[i : i + PERIOD] & _IN_COVER[j : j + PERIOD])[0] for j in range(PERIOD)] for i in range(PERIOD)])


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer that sorts like them; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel().astype(np.uint64)


def _dense(keys: list[np.ndarray]) -> np.ndarray:
    """Ranks from 1 of rows by several keys, the first one leading; equal rows share a rank."""
    order = np.lexsort(keys[::-1])
    changed = np.zeros(len(order), dtype=bool)
    for key in keys:
        changed[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(changed) + 1
    return ranks


def cover_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the cover's suffixes by at least their first ``depth`` bytes, at their positions; else 0."""
    n = len(words)
    places = np.flatnonzero(_IN_COVER[np.arange(n) % PERIOD])
    padded = np.concatenate((words, np.zeros(HEAD_BYTES, dtype=np.uint64)))
    ranks = np.zeros(n, dtype=np.int64)
    ranks[places] = _dense([padded[places + at] for at in range(0, HEAD_BYTES, 8)])
    known = PERIOD  # a multiple of the period leads from the cover to the cover
    while known < depth:
        further = np.concatenate((ranks, np.zeros(known, dtype=np.int64)))[places + known]
        ranks[places] = _dense([ranks[places], further])
        known *= 2
    return ranks


def sort_suffixes(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes there, right for at least their first ``depth`` bytes."""
    padded = np.concatenate((words, np.zeros(HEAD_BYTES, dtype=np.uint64)))
    group = _dense([padded[starts + at] for at in range(0, HEAD_BYTES, 8)])
    order = np.argsort(group, kind="stable")
    starts, group = starts[order], group[order]
    ranks = np.concatenate((cover_ranks(words, depth), np.zeros(PERIOD, dtype=np.int64)))
    active = np.arange(len(starts))
    while True:
        # Quicksort of all tied groups at once: compare each suffix with the middle one of its group.
        first = np.concatenate(([True], group[active][1:] != group[active][:-1]))[: len(active)]
        bounds = np.append(np.flatnonzero(first), len(active))
        sizes = np.diff(bounds)
        tied = np.repeat(sizes > 1, sizes)
        pivots = np.repeat(starts[active[(bounds[:-1] + sizes // 2)]] if len(active) else active, sizes)[tied]
        active = active[tied]
        if not len(active):
            return starts
        own = starts[active]
        step = _STEP[own % PERIOD, pivots % PERIOD]
        side = np.sign(ranks[own + step] - ranks[pivots + step])
        place = np.repeat(np.arange(len(sizes)), sizes)[tied]
        key = place * 3 + side + 1
        order = np.argsort(key, kind="stable")
        starts[active] = own[order]
        # A group's new name keeps it apart from its neighbours; suffixes equal to the pivot are done.
        group[active] = key[order]
        active = active[side[order] != 0]


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` equal another one of them."""
    words = eight_bytes(data)
    order = sort_suffixes(words, starts.copy(), length)
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for at in [*range(0, length - 7, 8), length - 8]:
        near = np.flatnonzero(same)
        same[near] = words[order[near] + at] == words[order[near + 1] + at]
    found = np.zeros(len(data), dtype=bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return found[starts]
