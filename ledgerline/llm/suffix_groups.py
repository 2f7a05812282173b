"""A suffix array built by grouping suffixes by their Lyndon prefixes, in linear time and without renaming the text.

A suffix's Lyndon prefix reaches up to the next smaller suffix. Groups of suffixes with equal Lyndon prefixes are worked
through from the largest to the smallest. Each member points at the nearest smaller suffix before it, whose own Lyndon prefix
therefore takes in the member's: it leaves its group for a new one just above. Once all groups are final, one pass emits the
suffixes in order: whenever a suffix is emitted, those that end their Lyndon prefix where it begins are next in their groups.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def lyndon_groups(text: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix the place in the suffix array at which its group begins, and the previous smaller suffix or -1.

    The text ends with a symbol that is smaller than all others.
    """
    symbols = np.asarray(text)
    order = np.argsort(symbols, kind="stable")
    firsts = np.searchsorted(symbols[order], symbols[order], side="left")
    begins = np.empty(len(text), dtype=np.int64)
    begins[order] = firsts
    place = np.empty(len(text), dtype=np.int64)
    place[order] = np.arange(len(text))
    size = np.bincount(firsts, minlength=len(text)).tolist()
    order, begins, place, previous = order.tolist(), begins.tolist(), place.tolist(), [-1] * len(text)
    end = len(text)
    while end > 0:
        group = begins[order[end - 1]]
        pointed = []
        for suffix in sorted(order[group:end]) if end - group > 1 else order[group:end]:
            before = suffix - 1
            while before >= 0 and begins[before] >= group:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                pointed.append(before)
        end = group
        times = Counter(pointed) if len(set(pointed)) < len(pointed) else None
        for level in sorted(set(times.values()), reverse=True) if times else (1,):
            moved = [p for p, n in times.items() if n == level] if times else pointed
            old = [begins[p] for p in moved]
            for suffix, start in zip(moved, old):  # to the end of its group
                size[start] -= 1
                last, own = start + size[start], place[suffix]
                other = order[last]
                order[own], order[last] = other, suffix
                place[other], place[suffix] = own, last
            for suffix, start in zip(moved, old):
                begins[suffix] = new = start + size[start]
                size[new] = 0
            for suffix in moved:
                size[begins[suffix]] += 1
    return begins, previous


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order. The text ends with a symbol that is smaller than all others."""
    begins, previous = lyndon_groups(text)
    array, free = [len(text) - 1] * len(text), list(range(len(text)))  # free: the next empty place of the group that begins there
    for suffix in array:  # filled while it is read: every suffix is in place before its turn
        at, stop = suffix - 1, previous[suffix]
        while at != stop:
            slot = free[begins[at]]
            free[begins[at]] += 1
            array[slot] = at
            at = previous[at]
    return array
