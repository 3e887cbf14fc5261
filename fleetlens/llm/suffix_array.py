"""Suffix sorting by grouping, linear in the length of the text.

The first pass refines groups of suffixes, highest group first. Every suffix
of a finished group extends the nearest suffix to its left that lies in a
lower group (its previous smaller one); suffixes extended equally often leave
their old group together and form a new one directly above it. In the end a
group holds the suffixes that share their longest Lyndon prefix. The second
pass walks the suffix array upwards and writes, for every suffix it meets, the
suffixes whose Lyndon prefix ends there into the next free place of their
group. Nothing is renamed and nothing recurses.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in ascending order.

    Symbols are integers of any size; a suffix that is a prefix of another
    one comes first. An empty text has an empty suffix array.
    """
    n = len(symbols)
    if not n:
        return []
    # Groups are slices of ``order``; a group is named by the index it starts at.
    order = sorted(range(n), key=symbols.__getitem__)
    place = [0] * n
    group = [0] * n
    size = [0] * n
    start, last = 0, None
    for i, s in enumerate(order):
        if symbols[s] != last:
            start, last = i, symbols[s]
        place[s] = i
        group[s] = start
        size[start] += 1
    smaller = [-1] * n  # previous position in a lower group

    top = n - 1
    while top >= 0:
        first = group[order[top]]
        if first == top:  # one suffix: at most one other moves
            s = order[top]
            p = s - 1
            while p >= 0 and group[p] > first:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                g = group[p]
                if size[g] > 1:
                    size[g] -= 1
                    end = g + size[g]
                    q, i = order[end], place[p]
                    order[i], place[q] = q, i
                    order[end], place[p] = p, end
                    group[p] = end
                    size[end] = 1
        else:
            extended: list[int] = []
            for s in sorted(order[first : top + 1]):
                p = s - 1
                while p >= 0 and group[p] >= first:
                    p = smaller[p]
                smaller[s] = p
                if p >= 0:
                    extended.append(p)
            _split(extended, order, place, group, size)
        top = first - 1

    free = list(range(n))  # next free place of the group starting there
    done = [False] * n
    out = [0] * n
    s = n - 1  # the empty suffix comes before all others
    while s >= 0:
        g = group[s]
        out[free[g]] = s
        free[g] += 1
        done[s] = True
        s = smaller[s]
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not done[s]:
            g = group[s]
            out[free[g]] = s
            free[g] += 1
            done[s] = True
            s = smaller[s]
    return out


def _split(extended: list[int], order: list[int], place: list[int], group: list[int], size: list[int]) -> None:
    """Move the suffixes in ``extended`` to the upper end of their groups, those
    in it most often last; equal counts of one group stay together."""
    sets: dict[int, list[int]] = {}
    if len(set(extended)) == len(extended):
        for p in extended:
            g = group[p]
            if g in sets:
                sets[g].append(p)
            else:
                sets[g] = [p]
        _move(sets, order, place, group, size)
        return
    times: dict[int, int] = {}
    for p in extended:
        times[p] = times.get(p, 0) + 1
    ranked: dict[int, dict[int, list[int]]] = {}
    for p, n in times.items():
        ranked.setdefault(n, {}).setdefault(group[p], []).append(p)
    for n in sorted(ranked, reverse=True):
        _move(ranked[n], order, place, group, size)


def _move(sets: dict[int, list[int]], order: list[int], place: list[int], group: list[int], size: list[int]) -> None:
    """Make the suffixes listed for each group a new group directly above it."""
    for g, members in sets.items():
        start = g + size[g] - len(members)
        if start == g:
            continue
        end = g + size[g]
        for p in members:
            end -= 1
            q, i = order[end], place[p]
            order[i], place[q] = q, i
            order[end], place[p] = p, end
            group[p] = start
        size[g] -= len(members)
        size[start] = len(members)
