"""Find repeated texts with radix tries.

A compressed trie holds whole texts along its edges, and at the end of each text the smallest
id that has it. Every task first puts its own texts into a trie, so that of many copies only
one goes on. These are dealt out by ranges of the texts' beginnings, as long as it takes to
split them evenly, and merged in one trie per range.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    step = 16
    while a[low:low + step] == b[low:low + step]:
        low, step = low + step, 2 * step
    high = min(high, low + step)
    while high - low > 1:  # the first difference lies in [low, high)
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class RadixTrie:
    """Maps byte strings to the smallest value given for each."""

    def __init__(self):
        # A node is [edge, smallest value or None, children by their edge's first byte].
        self.root = [b"", None, {}]

    def insert(self, text: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[2].get(text[at])
            if child is None:
                node[2][text[at]] = [text[at:], value, {}]
                return
            edge = child[0]
            if text.startswith(edge, at):
                node, at = child, at + len(edge)
                continue
            shared = common_prefix(edge, text[at:at + len(edge)])
            upper = [edge[:shared], None, {edge[shared]: child}]
            child[0], node[2][text[at]] = edge[shared:], upper
            node, at = upper, at + shared
        if node[1] is None or value < node[1]:
            node[1] = value

    def find(self, text: bytes):
        """The smallest value of a text that was inserted."""
        node, at = self.root, 0
        while at < len(text):
            node = node[2][text[at]]
            at += len(node[0])
        return node[1]

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Every text with its smallest value, by a walk through the trie."""
        waiting = [(b"", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node[0]
            if node[1] is not None:
                yield text, node[1]
            waiting += [(text, child) for child in node[2].values()]
