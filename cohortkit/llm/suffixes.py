"""Maximal repeats of a text, from a suffix array and its tree of common-prefix intervals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` (non-negative integers) in order, and the common prefix of each with the one before.

    Ranks by the first 1, 2, 4, ... values are built until all suffixes
    differ.  The ranks of all rounds then give the common prefixes, in steps
    of halving length.
    """
    n = len(text)
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    order = np.argsort(ranks[0])
    step = 1
    while n > 1 and ranks[-1][order[-1]] < n - 1:
        rank = ranks[-1]
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank.astype(np.int64) * (n + 1) + after
        order = np.argsort(key)
        ordered = key[order]
        new = np.empty(n, np.int32)
        new[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        ranks.append(new)
        step *= 2
        if step >= n:
            break
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for i in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) < n)
        same = inside[ranks[i][a[inside]] == ranks[i][b[inside]]]
        common[same] += 1 << i
        a[same] += 1 << i
        b[same] += 1 << i
    return order, np.r_[0, common] if n else common


def maximal_repeats(text: np.ndarray, least: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(length, first, starts) of every repeat of at least ``least`` values that cannot be made longer.

    ``first`` is where ``starts``, which has all occurrences, lies in the
    suffix array.  A repeat comes after those that lie inside it there.

    Values may not repeat where a repeat must not reach across.  A stack holds
    the open intervals of suffixes with a common prefix.  An interval is a
    maximal repeat if the values before its suffixes are not all the same.
    """
    order, common = suffix_array(text)
    before = np.where(order > 0, text[order - 1], -1)
    changes = np.cumsum(np.r_[0, before[1:] != before[:-1]]) if len(order) else order
    # Only stretches with long common prefixes are scanned.
    long = np.flatnonzero(common >= least)
    stack: list[tuple[int, int]] = []  # common prefix and first suffix of the open intervals

    def close(down_to: int, last: int) -> Iterator[tuple[int, int, np.ndarray]]:
        while stack and stack[-1][0] > down_to:
            length, first = stack.pop()
            if changes[last] > changes[first]:
                yield length, first, order[first:last + 1]
            if down_to >= least and (not stack or stack[-1][0] < down_to):
                stack.append((down_to, first))

    previous = -2
    for i, length in zip(long.tolist(), common[long].tolist()):
        if i != previous + 1:
            yield from close(0, previous)
        yield from close(length, i - 1)
        if not stack or stack[-1][0] < length:
            stack.append((length, i - 1))
        previous = i
    yield from close(0, previous)
