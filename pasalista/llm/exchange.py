"""Exchange clustering: words that keep similar company share a class.

Starting from classes by frequency, each item moves to the class where the likelihood of
the class bigrams is highest, over and over, until few move.
"""

from __future__ import annotations

import numpy as np


def _bits(counts: np.ndarray) -> np.ndarray:
    return counts * np.log2(np.maximum(counts, 1))


def class_bigrams(pairs: np.ndarray, of: np.ndarray, classes: int) -> np.ndarray:
    """Counts of class pairs, from counts of item pairs and the class of each item."""
    member = np.zeros((classes, len(of)))
    member[of, np.arange(len(of))] = 1
    return member @ pairs @ member.T


def class_fit(table: np.ndarray) -> float:
    """What class pair counts add to the log2 likelihood of the words, over that of words alone."""
    return float(_bits(table).sum() - _bits(table.sum(0)).sum() - _bits(table.sum(1)).sum() + _bits(table.sum()))


def cluster(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each item, given how often item i comes before item j.

    Item 0 keeps class 0 for itself. Deterministic; items never seen get the last class.
    """
    pairs = pairs.astype(float)
    weight = pairs.sum(0) + pairs.sum(1)
    of = np.empty(len(pairs), np.int64)
    by_weight = np.argsort(-weight[1:], kind="stable") + 1
    of[0], of[by_weight] = 0, np.arange(len(by_weight)) % (classes - 1) + 1
    table = class_bigrams(pairs, of, classes)
    member = np.zeros((len(pairs), classes))
    member[np.arange(len(pairs)), of] = 1
    for _ in range(rounds):
        moved = 0
        for item in by_weight[weight[by_weight] > 0]:
            old, itself = of[item], pairs[item, item]
            after, before = pairs[item] @ member, pairs[:, item] @ member
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            outgoing, incoming = table.sum(1), table.sum(0)
            gain = (_bits(table + after) - _bits(table)).sum(1) + (_bits(table + before[:, None]) - _bits(table)).sum(0)
            # The pair of a class with itself gets both kinds of neighbours at once.
            own = np.diag(table)
            gain += _bits(own + after + before + itself) - _bits(own + after) - _bits(own + before) + _bits(own)
            gain -= _bits(outgoing + after.sum() + itself) - _bits(outgoing)
            gain -= _bits(incoming + before.sum() + itself) - _bits(incoming)
            gain[0] = -np.inf
            new = old if gain[old] >= gain.max() - 1e-6 else int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            member[item, old], member[item, new] = 0, 1
            of[item], moved = new, moved + (new != old)
        if moved <= len(pairs) // 200:
            break
    of[1:][weight[1:] == 0] = classes - 1
    return of
