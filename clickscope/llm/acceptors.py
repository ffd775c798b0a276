"""Minimised finite-state acceptors of equally long words, and their composition with a one-edit transducer.

Words belong to groups; every group has its own initial state and all groups share the
other states. States lie in levels, one per letter read. Each arc knows how many words
the arcs before it accept, so a path adds up to the number of its word and accepted
pairs come out as pairs of row numbers.
"""

from __future__ import annotations

import numpy as np

Pairs = tuple[np.ndarray, np.ndarray]


def _expand(first: np.ndarray, count: np.ndarray) -> Pairs:
    """For runs ``[first, first + count)`` the run each element belongs to, and the elements."""
    run = np.repeat(np.arange(len(first)), count)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + first[run]


class Acceptor:
    """The minimal acceptor of ``words``, a byte matrix with a word per row, sorted within ``groups`` and free of repeats."""

    def __init__(self, groups: np.ndarray, words: np.ndarray):
        self.width = words.shape[1]
        changed = np.ones(len(words), bool)
        changed[1:] = groups[1:] != groups[:-1]
        starts = [np.flatnonzero(changed)]  # per level, the first row of every distinct prefix
        for letter in words.T:
            changed[1:] |= letter[1:] != letter[:-1]
            starts.append(np.flatnonzero(changed))
        self.starts, states = starts, np.zeros(len(words), np.int64)
        self.labels, self.targets, self.skips, self.first, self.fan, self.keys = ([None] * self.width for _ in range(6))
        self.states = [None] * self.width + [states]
        for level in reversed(range(self.width)):
            children = starts[level + 1]
            parent = np.searchsorted(starts[level], children, "right") - 1
            first = np.searchsorted(children, starts[level])
            fan = np.diff(np.append(first, len(children)))
            place, label = np.arange(len(children)) - first[parent], words[children, level].astype(np.int64)
            # Prefixes with the same arcs are one state: take up one arc after the other.
            seen, used = np.zeros(len(fan), np.int64), 1
            order = np.argsort(place, kind="stable")
            for arcs in np.split(order, np.searchsorted(place[order], np.arange(1, fan.max()))):
                arc = np.unique(label[arcs] + 256 * states[arcs], return_inverse=True)[1]
                known = np.unique(seen[parent[arcs]] * len(children) + arc, return_inverse=True)[1]
                seen[parent[arcs]] = known + used
                used += len(arcs)
            _, example, states = np.unique(seen, return_index=True, return_inverse=True)
            self.states[level], self.fan[level] = states, fan[example]
            state, arcs = _expand(first[example], fan[example])
            self.first[level] = np.cumsum(fan[example]) - fan[example]
            self.labels[level], self.targets[level] = label[arcs], self.states[level + 1][arcs]
            self.skips[level] = children[arcs] - starts[level][example][state]
            self.keys[level] = state * 256 + self.labels[level]
        self.groups = groups[starts[0]]

    def arcs(self, level: int, states: np.ndarray) -> Pairs:
        return _expand(self.first[level][states], self.fan[level][states])


def _together(a: Acceptor, b: Acceptor, level_a: int, level_b: int, at: tuple, but: np.ndarray | None = None) -> tuple:
    """Follow equal letters out of pairs of states ``at`` (states of a and b, rows so far); ``but`` has letters not to take."""
    p, q, i, j = at
    pair, arc = a.arcs(level_a, p)
    keys, key = b.keys[level_b], q[pair] * 256 + a.labels[level_a][arc]
    other = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    both = keys[other] == key
    if but is not None:
        both &= a.labels[level_a][arc] != but[pair]
    pair, arc, other = pair[both], arc[both], other[both]
    return (a.targets[level_a][arc], b.targets[level_b][other], i[pair] + a.skips[level_a][arc], j[pair] + b.skips[level_b][other])


def _finish(a: Acceptor, b: Acceptor, level_a: int, level_b: int, at: tuple) -> Pairs:
    while level_a < a.width and len(at[0]):
        at = _together(a, b, level_a, level_b, at)
        level_a, level_b = level_a + 1, level_b + 1
    return at[2], at[3]


def replaced_pairs(a: Acceptor) -> list[Pairs]:
    """Rows of the words of a group that differ in exactly one letter, each pair once."""
    found = []
    for level in range(a.width):
        prefixes, children = a.starts[level], a.starts[level + 1]
        parent = np.searchsorted(prefixes, children, "right") - 1
        for step in range(1, int(a.fan[level].max())):
            left = np.flatnonzero(parent[step:] == parent[:-step])
            right = left + step
            states = a.states[level + 1]
            found.append(_finish(a, a, level + 1, level + 1, (states[left], states[right], children[left], children[right])))
    return found


def inserted_pairs(a: Acceptor, b: Acceptor, at_end: bool) -> list[Pairs]:
    """Rows of words of ``a`` and of ``b``, one letter longer, that differ by one inserted letter, each pair once.

    An insertion counts at the first letter that differs; ``at_end`` allows it after the last letter of the shorter word.
    """
    groups, i, j = np.intersect1d(a.groups, b.groups, assume_unique=True, return_indices=True)
    at, found = (a.states[0][i], b.states[0][j], a.starts[0][i], b.starts[0][j]), []
    for level in range(a.width + 1):
        p, q, i, j = at
        pair, arc = b.arcs(level, q)
        after = (p[pair], b.targets[level][arc], i[pair], j[pair] + b.skips[level][arc])
        if level < a.width:
            after = _together(a, b, level, level + 1, after, but=b.labels[level][arc])
            found.append(_finish(a, b, level + 1, level + 2, after))
            at = _together(a, b, level, level, at)
        elif at_end:
            found.append((after[2], after[3]))
    return found
