"""Source mixing: exponents, budgets and places."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pasalista.llm import mixing


def test_exponent_meets_the_repetition_limit():
    tokens = np.array([1e6, 1e5, 1e4])
    mixture = mixing.choose_mixture(tokens, 3)
    assert mixture.passes.max() == pytest.approx(3, abs=1e-6) and mixture.passes.min() == 1
    assert mixing.choose_mixture(tokens, 1000).exponent == 0
    assert np.allclose(mixing.choose_mixture(tokens, 1000).weights, 1 / 3)


def test_exponent_meets_a_target_entropy():
    tokens = np.array([1e6, 1e5, 1e4])
    mixture = mixing.choose_mixture(tokens, 1e9, target_entropy=0.8)
    assert mixing.entropy(mixture.weights) == pytest.approx(0.8, abs=1e-6)
    assert mixing.choose_mixture(tokens, 1e9, target_entropy=0.01).exponent == 1


def test_budgets_and_places(make_docs):
    rows = [(i, "word " * (i % 7 + 1), "big") for i in range(6000)]
    rows += [(10_000 + i, "word " * 4, "small") for i in range(1000)] + [(20_000 + i, "a b", None) for i in range(500)]
    mixed = mixing.mix_sources(make_docs(rows), max_passes=2.5).collect()
    tokens, copies, early = Counter(), defaultdict(Counter), Counter()
    for r in mixed:
        tokens[r.source] += r.mix_tokens
        copies[r.source][r.doc_id] += 1
        early[r.source] += r.mix_tokens * (r.mix_place < 0.5)
        assert 0 <= r.mix_place < 1
    weight = {r.source: r.mix_weight for r in mixed}
    assert sum(weight.values()) == pytest.approx(1)
    for source in weight:  # within a small part of the budget
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight[source], rel=0.05)
        assert early[source] / tokens[source] == pytest.approx(0.5, abs=0.06)
    assert {len(c) for c in copies.values()} == {6000, 1000, 500}  # every document at least once
    assert set(copies["big"].values()) == {1} and set(copies[None].values()) == {2, 3}


def test_a_part_of_a_pass_takes_a_part_of_equal_rows(make_docs):
    rows = [(i, "word " * 5, "big") for i in range(4000)] + [(-1, "word " * 5, "copies")] * 1000
    mixed = mixing.mix_sources(make_docs(rows), max_passes=1.5).collect()
    taken = Counter(r.source for r in mixed)
    weight = {r.source: r.mix_weight for r in mixed}
    assert taken["big"] == 4000 and taken["copies"] == pytest.approx(1500, rel=0.05)
    assert taken["copies"] / len(mixed) == pytest.approx(weight["copies"], rel=0.05)


def plain_mixture(sizes, max_passes):
    """Passes of each source: the exponent is searched in small steps."""
    for exponent in np.arange(0, 1.0001, 0.0005):
        passes = {s: n ** (exponent - 1) for s, n in sizes.items()}
        least = min(passes.values())
        if max(passes.values()) / least <= max_passes:
            return {s: p / least for s, p in passes.items()}


def test_budgets_equal_a_plain_version(make_docs):
    sizes = {"a": 3000, "b": 900, "c": 400, None: 1500}
    rows = [(10_000 * at + i, "one two", s) for at, (s, n) in enumerate(sizes.items()) for i in range(n)]
    taken = Counter(r.source for r in mixing.mix_sources(make_docs(rows), max_passes=2).collect())
    for source, passes in plain_mixture(sizes, 2).items():
        assert taken[source] == pytest.approx(passes * sizes[source], rel=0.04), source


def test_odd_rows_and_clashing_columns(spark, make_docs, odd_docs):
    assert mixing.mix_sources(make_docs([])).collect() == []
    clash = make_docs([(1, None), (1, None), (None, ""), (2, "x " * 5000)]).selectExpr("*", "1 as total", "2 as mix_copy", "3 as source_2", "4 as mix_ratio", "5 as mix_block", "6 as given_0")
    mixed = mixing.mix_sources(clash)
    assert mixed.count() == 4 and len(mixed.columns) == len(set(mixed.columns))
    assert {(r.mix_ratio, r.mix_block, r.given_0) for r in mixed.collect()} == {(4, 5, 6)}
    ids = lambda df: Counter(r.doc_id for r in df.select("doc_id").collect())
    assert not ids(odd_docs) - ids(mixing.mix_sources(odd_docs))
