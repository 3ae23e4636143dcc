"""Sorting the suffixes of a sequence in linear steps, without recursion.

First, suffixes are grouped by their longest Lyndon prefix.  Groups are handled
from the highest down; each member points at the closest suffix before it that
lies in a lower group, and that suffix, whose prefix grows by the member's, moves
up within its group.  Then the smallest suffix is known, and every suffix, once it
has its place, gives the next free place of their groups to those that it ends.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (small integers), in ascending order."""
    n = len(text)
    first = np.argsort(text, kind="stable")
    starts = np.searchsorted(text[first], text)  # each suffix's group is named by its first place
    order, group = first.tolist(), starts.tolist()
    place = np.empty(n, np.int64)
    place[first] = np.arange(n)
    place = place.tolist()
    sizes = np.bincount(starts, minlength=n).tolist()
    before = [-1] * n

    end = n
    while end:
        low = group[order[end - 1]]
        if end - low == 1:  # most groups have one member in the end
            s = order[low]
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = before[p]
            before[s] = p
            end = low
            if p >= 0 and sizes[group[p]] > 1:
                old = group[p]
                sizes[old] -= 1
                stop = old + sizes[old]
                other, at = order[stop], place[p]
                order[stop], order[at] = p, other
                place[p], place[other] = stop, at
                group[p] = stop
                sizes[stop] = 1
            continue
        pointed = []
        members = order[low:end]
        members.sort()
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = before[p]
            before[s] = p
            if p >= 0:
                pointed.append(p)
        end = low
        if not pointed:
            continue
        levels = {}
        for p, times in Counter(pointed).items():
            levels.setdefault(times, []).append(p)
        for times in sorted(levels, reverse=True):
            # members that grew alike leave their old group together, by its upper end
            tails = {}
            for p in levels[times]:
                old = group[p]
                tails.setdefault(old, []).append(p)
            for old, moved in tails.items():
                size = sizes[old]
                if len(moved) == size:
                    continue
                stop = old + size
                for p in moved:
                    stop -= 1
                    other, at = order[stop], place[p]
                    order[stop], order[at] = p, other
                    place[p], place[other] = stop, at
                for p in moved:
                    group[p] = stop
                sizes[stop] = len(moved)
                sizes[old] = size - len(moved)

    free = list(range(n))  # by group: the next place to give away
    placed, out, t = [False] * n, [0] * n, n
    for i in range(n + 1):
        p = t - 1
        while p >= 0 and not placed[p]:
            out[free[group[p]]] = p
            free[group[p]] += 1
            placed[p] = True
            p = before[p]
        if i < n:
            t = out[i]
    return np.array(out)
