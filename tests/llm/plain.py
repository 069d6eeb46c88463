"""Plain Python versions of what the corpus operators return."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, words):
    own = WORD.findall((text or "").translate(LOWER))
    return {tuple(own[i : i + words]) for i in range(max(len(own) - words + 1, min(len(own), 1)))}


def groups(rows, words, percent):
    """The smallest id that links reach, for each (id, text) with ids that differ."""
    sets = {i: shingle_set(t, words) for i, t in rows}
    of = {}
    for i, own in sets.items():
        for s in own:
            of.setdefault(s, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j in {j for s in own for j in of[s] if j < i}:
            both = len(own & sets[j])
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def targets(sizes, most=3):
    """Water filling by weights 1, 2, 3 over sources in code-point order."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        found = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if found[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else found[s] for s in order}
        full |= above
