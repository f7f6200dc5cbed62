"""Suffix arrays of byte strings in numpy, sorted up to a given depth."""

from __future__ import annotations

import numpy as np


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, highest first; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    pairs = padded[:-1] << np.uint64(8) | padded[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    return fours[:-4] << np.uint64(32) | fours[4:]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes (more than 8), by Larsson and Sadakane.

    Suffixes are sorted by their first eight bytes. Then each group that is still
    equal is refined by the ranks of what follows, which doubles the sorted length
    each time. Suffixes that stand alone already aren't touched again.
    """
    size = len(data)
    first = packed(data)
    order = np.argsort(first, kind="stable")
    starts = np.concatenate([[True], first[order[1:]] != first[order[:-1]]])[:size]
    rank = np.full(size + depth, -1, np.int64)
    width = 8
    while True:
        group = np.maximum.accumulate(np.where(starts, np.arange(size), 0))
        rank[order] = group
        alone = starts & np.append(starts[1:], True)
        unsorted = np.flatnonzero(~alone)
        if width >= depth or not len(unsorted):
            return order
        step = min(width, depth - width)
        suffixes = order[unsorted]
        key = group[unsorted] * (size + 1) + rank[suffixes + step] + 1
        by_key = np.argsort(key, kind="stable")
        key = key[by_key]
        order[unsorted] = suffixes[by_key]
        starts[unsorted] = np.concatenate([[True], key[1:] != key[:-1]])
        width += step


def common_prefixes(data: np.ndarray, order: np.ndarray, strings: np.ndarray, depth: int) -> np.ndarray:
    """For each place in the suffix array, the bytes shared with the suffix before, ``depth`` at most, by Kasai.

    If a suffix shares n bytes with the one before it, the next suffix of the text
    shares n - 1 at least with its own; only what is beyond is compared. The
    strings that make up the data (``strings``: their starts) are gone through side by side. They end
    with a byte that occurs nowhere else in them.
    """
    size, first = len(data), packed(data)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    text = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    words = np.concatenate([first, np.zeros(depth + 8, np.uint64)])
    shared = np.zeros(size, np.int64)
    lengths = np.diff(np.append(strings, size))
    longest_first = np.argsort(-lengths, kind="stable")
    strings, lengths = strings[longest_first], lengths[longest_first]
    having = np.searchsorted(-lengths, -np.arange(lengths[0]) if len(lengths) else [], "left")
    known = np.zeros(len(strings), np.int64)
    for step, count in enumerate(having):
        here = strings[:count] + step
        there = before[here]
        # Suffixes equal to the full depth stand in no certain order, so nothing follows from them.
        known = np.where(known[:count] < depth, np.maximum(known[:count] - 1, 0), 0)
        known[there < 0] = 0
        for unit, values in ((8, words), (1, text)):
            going = np.flatnonzero((there >= 0) & (known < depth))
            while len(going):
                going = going[values[here[going] + known[going]] == values[there[going] + known[going]]]
                known[going] += unit
                going = going[known[going] < depth]
        known = np.minimum(known, depth)
        shared[here] = known
    return shared[order]
