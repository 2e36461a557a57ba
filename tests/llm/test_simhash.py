"""SimHash groups against a brute-force version that compares all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from pasalista.llm import simhash
from pasalista.llm.components import connected_components


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, distance=3):
    """{(id, fingerprint): smallest id reachable}; None where no member has an id."""
    prints = [(key, plain_fingerprint(text)) for key, text in rows]
    distinct = sorted({p for _, p in prints})
    root = {p: p for p in distinct}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    array = np.array(distinct, np.uint64)
    for p in distinct:
        for q in array[np.bitwise_count(array ^ np.uint64(p)) <= distance].tolist():
            root[find(q)] = find(p)
    least = {}
    for key, p in prints:
        if key is not None:
            least[find(p)] = min(key, least.get(find(p), key))
    return Counter((key, f"{p:016x}", least.get(find(p))) for key, p in prints)


def rows_of(df):
    return Counter(tuple(row) for row in df.collect())


def test_odd_table_equals_brute_force(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert rows_of(simhash.simhash_groups(odd_docs)) == plain_groups(rows)


def test_built_rows(make_docs):
    words = [f"w{i}" for i in range(400)]
    near = [" ".join(words[:i] + ["x"] + words[i + 1:]) for i in range(0, 400, 9)]
    rows = [(9, None), (3, ""), (4, " \n\t"), (5, "One"), (6, "one"), (None, "one"), (None, "solitary text here"),
            (7, "a b"), (7, "a b"), (8, "É É é")] + [(100 + i, t) for i, t in enumerate(near)]
    assert rows_of(simhash.simhash_groups(make_docs(rows))) == plain_groups(rows)


def test_empty_table(make_docs):
    assert simhash.simhash_groups(make_docs([])).collect() == []


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_large_groups_are_split_and_whole(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)
    random.seed(1)
    values = {random.getrandbits(64) for _ in range(300)}
    for centre in list(values)[:3]:
        values |= {centre ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(100)}
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = dict(connected_components(simhash.close_links(prints, distance)).collect())
    array, expected = np.array(signed), {}
    for v in signed:
        if v not in expected:
            waiting, group = [v], {v}
            while waiting:
                at = waiting.pop()
                new = set(array[np.bitwise_count(array ^ at) <= distance].tolist()) - group
                group |= new
                waiting += new
            expected |= {member: min(group) for member in group if len(group) > 1}
    assert found == expected


@pytest.mark.parametrize("rows", [10, 10**5, 10**9, 10**12])
def test_parts_cover_all_close_pairs(rows):
    both = np.full((64, 64), rows // 4) + np.diag([rows // 4] * 64)
    parts = simhash.choose_parts(rows, both, 3)
    assert sorted(bit for bits, _ in parts for bit in bits) == list(range(64))
    assert sum(tolerance + 1 for _, tolerance in parts) == 4


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}
