"""Suffix arrays by grouping suffixes on their Lyndon prefixes, in linear steps.

Each suffix begins with a longest Lyndon word, its Lyndon prefix.  Sorting
suffixes by that prefix first needs no recursion and no renaming of the text:

1. Suffixes are grouped by first byte, and groups are handled from the largest
   down.  When a group's turn comes its Lyndon prefix is complete.  Each member
   points to the nearest earlier suffix that is smaller (whose group hasn't had
   its turn), and that suffix's Lyndon prefix grows by the member's.  So the
   suffixes pointed at split off from their group, upwards, ordered by how
   many members point at them.
2. Members of a group share their Lyndon prefix and are ordered by what follows
   it.  Going through the sorted suffixes from the smallest, the suffix one byte
   earlier, and those reached from it over the pointers, are the next of their
   groups.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of the text's suffixes in ascending order."""
    n = len(text)
    letters = sorted(set(text))
    group_of = {letter: g for g, letter in enumerate(letters)}
    group = [group_of[letter] for letter in text]
    members: list[list[int]] = [[] for _ in letters]
    for position, g in enumerate(group):
        members[g].append(position)
    # The groups' order, as a list that new groups are linked into.
    below = list(range(-1, len(letters) - 1))
    above = list(range(1, len(letters) + 1))  # the topmost group is never split

    smaller = [-1] * n  # nearest earlier suffix that is smaller
    skip = list(range(-1, n - 1))  # next position to look at, leftwards
    done = bytearray(n)
    turns: list[list[int]] = []
    g = len(letters) - 1
    while g >= 0:
        current = [s for s in members[g] if group[s] == g]
        for s in current:
            done[s] = 1
        pointed: dict[int, int] = {}
        for s in current:
            p = skip[s]
            if p >= 0 and done[p]:
                path = [s]
                while p >= 0 and done[p]:
                    path.append(p)
                    p = skip[p]
                for q in path:
                    skip[q] = p
            smaller[s] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        if current:
            turns.append(current)
        split: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            split.setdefault((-times, group[p]), []).append(p)
        for key in sorted(split) if len(split) > 1 else split:
            old, new = key[1], len(members)
            members.append(split[key])
            for p in split[key]:
                group[p] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        g = below[g]

    free = [0] * len(members)  # next free place of each group
    at = 0
    for current in reversed(turns):
        free[group[current[0]]] = at
        at += len(current)
    order = [-1] * n
    placed = bytearray(n)
    for i in range(-1, n):
        s = (order[i] if i >= 0 else n) - 1
        while s >= 0 and not placed[s]:
            placed[s] = 1
            g = group[s]
            order[free[g]] = s
            free[g] += 1
            s = smaller[s]
    return order
