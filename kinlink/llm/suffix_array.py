"""Suffix arrays by linear grouping.

Suffixes are grouped by the Lyndon word they begin with.  The groups are processed
from the largest down: each suffix of a group points to the nearest earlier suffix of a
smaller group, and those pointed at move up within their group by how many point at
them.  In the end the order within every group follows from the order of the groups
below it, in one pass from the smallest suffix up, without sorting renamed strings again.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order.  The last symbol must be smaller than
    all others."""
    n = len(symbols)
    values = sorted(set(symbols))
    number = {v: k for k, v in enumerate(values)}
    group = [number[v] for v in symbols]
    members: list[list[int]] = [[] for _ in values]
    for i, g in enumerate(group):
        members[g].append(i)
    # the groups as a chain, to put new ones between two others
    lower, higher = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    previous = [-1] * n  # nearest earlier suffix of a smaller group
    skip = list(range(n + 1))  # from a processed suffix towards the nearest one before that isn't; n stands for none

    current, start, left = len(values) - 1, {}, n
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        left -= len(own)
        start[current] = left
        for i in own:
            skip[i] = i - 1 if i else n
        pointed: dict[int, int] = {}
        for i in own:
            j = skip[i]
            while skip[j] != j:
                skip[j] = j = skip[skip[j]]
            skip[i] = j
            if j < n:
                previous[i] = j
                pointed[j] = pointed.get(j, 0) + 1
        # those that more suffixes point at go higher, right above their old group
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moved.setdefault((times, group[j]), []).append(j)
        for key in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            old, new, above = key[1], len(members), higher[key[1]]
            members.append(moved[key])
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
            for j in moved[key]:
                group[j] = new
        current = lower[current]

    # every placed suffix brings the one before it, and those that this one points at
    out, placed = [n - 1] * n, [False] * n
    placed[n - 1] = True
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[start[g]] = j
            start[g] += 1
            placed[j] = True
            j = previous[j]
    return out
