"""Burrows-Wheeler transforms of many short byte strings, and their merging.

Shards are transformed one by one and merged without sorting their suffixes again. The merge
starts from any interleave of the shards and refines it: each pass moves every suffix to the
place that the symbols before it give it, which orders the merged suffixes by that many symbols
more. Where neighbours part before ``depth`` symbols are ordered, their common prefix is shorter
than ``depth``; the runs left are the repeated intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOL_BITS = 9


@dataclass(frozen=True)
class Transform:
    """The sorted suffixes of a shard: the symbol before each (0 before a whole string, else
    the byte plus one), the string it belongs to and where it starts in it."""

    before: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def transform(strings: list[bytes], first: int = 0) -> Transform:
    """Sort all suffixes of strings that are in ascending order, by doubling the sorted length.

    ``first`` is the number of the first string. Each string ends in a mark of its own below
    all bytes; marks are in the order of their strings.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + len(strings)
    symbols[ends - 1] = np.arange(len(strings))
    rank, step, n = symbols, 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[:-step or n] = rank[step:] + 1
        pair = rank * (max(n, len(strings) + 256) + 1) + after
        order = np.argsort(pair)  # equal pairs get the same rank
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        if rank.max(initial=0) == n - 1:
            break
        step *= 2
    string = np.repeat(np.arange(len(strings)), sizes)[order]
    offset = order - (ends - sizes)[string]
    before = np.where(offset > 0, symbols[order - 1] - len(strings) + 1, 0)
    return Transform(before.astype(np.uint16), string + first, offset)


def symbols_before(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(symbols, back, count): for each suffix of the shards in a row, a number in the order of the ``count``
    symbols before it, and the place of the suffix that starts with these. ``count`` divides ``depth``."""
    before = np.concatenate([shard.before for shard in shards])
    one = np.empty(len(before), np.int64)
    start = 0
    for shard in shards:
        one[start + np.argsort(shard.before, kind="stable")] = np.arange(start, start + len(shard.before))
        start += len(shard.before)
    count = max(n for n in range(1, 63 // SYMBOL_BITS + 1) if depth % n == 0)
    symbols, back = before.astype(np.int64), one
    for i in range(1, count):
        symbols += before[back].astype(np.int64) << SYMBOL_BITS * i
        back = one[back]
    symbols = np.unique(symbols, return_inverse=True)[1]
    while depth % (2 * count) == 0:
        symbols = np.unique(symbols[back] << 31 | symbols, return_inverse=True)[1]
        back, count = back[back], 2 * count
    return symbols, back, count


def merge(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, offset, interval) of all suffixes, merged. Suffixes of one interval have their
    first ``depth`` symbols in common, which holds for those of at least that length."""
    symbols, back, count = symbols_before(shards, depth)
    places, interval = np.arange(len(symbols)), np.zeros(len(symbols), np.int32)
    at = places
    for _ in range(depth // count):
        moved = np.sort(symbols[at] << 31 | places)  # equal symbols keep their order
        symbol, order = moved >> 31, moved & (2**31 - 1)
        interval, at = interval[order], back[at[order]]
        parted = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(parted, dtype=np.int32)]).astype(np.int32)[:len(at)]
    return (np.concatenate([shard.string for shard in shards])[at],
            np.concatenate([shard.offset for shard in shards])[at], interval)
