"""Removed passages against a brute-force version that looks up every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from pasalista.llm import bwt, repeats


def plain(rows):
    first = {}
    raws = [(-(2**63) if key is None else key, (text or "").encode()) for key, text in rows]
    for key, raw in raws:
        for i in range(len(raw) - 49):
            first[raw[i:i + 50]] = min(key, first.get(raw[i:i + 50], key))
    out = Counter()
    for (key, _), (order, raw) in zip(rows, raws):
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] < order:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[key, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


def found(df):
    return Counter(tuple(r) for r in repeats.remove_repeats(df).collect())


def test_merged_transforms_find_common_windows(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_STRINGS", 7)
    rng = random.Random(5)
    strings = set()
    base = bytes(rng.choice(b"ab\0\xff") for _ in range(300))
    for _ in range(60):
        at = rng.randrange(200)
        strings.add(base[at:at + rng.randrange(50, 100)] if rng.random() < 0.7 else bytes([rng.choice(b"ab")]) * rng.randrange(50, 113))
    strings = sorted(strings, key=lambda s: hashlib.md5(s).digest())
    ids = np.array([rng.randrange(10) for _ in strings])
    expected = [sum(1 << i for i in range(len(s) - 49)
                    if any(s[i:i + 50] in t and ids[k] < own for k, t in enumerate(strings))) for s, own in zip(strings, ids)]
    assert repeats.earlier_windows(strings, ids).view(np.uint64).tolist() == expected


def test_a_merge_pass_orders_many_symbols():
    rng = random.Random(3)
    strings = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(50, 90))) for _ in range(30))
    assert bwt.symbols_before([bwt.transform(strings[at::3]) for at in range(3)], repeats.WINDOW)[2] == 10


def test_texts_judged_together_equal_each_alone():
    rng = random.Random(6)
    raws = [bytes(rng.choice(b"abc") for _ in range(rng.choice((0, 3, 49, 50, 51, 400)))) for _ in range(60)] + [b"a" * 300, b""]
    parts = list(repeats.joined(pa.array(raws)))
    assert len(parts) == 1 and parts[0][0] == slice(0, len(raws))

    def named(raw, bounds):
        grams = repeats.gram_hashes(raw)
        hashes, starts, ends, text = repeats.segments(grams, bounds)
        return list(zip(text.tolist(), hashes.tolist(), (starts - bounds[text]).tolist(), repeats.segment_names(grams, starts, ends).tolist()))

    alone = [(i, *found[1:]) for i, raw in enumerate(raws) for found in named(raw, np.array([0, len(raw)]))]
    assert alone and named(*parts[0][1:]) == alone


def test_transform_sorts_all_suffixes():
    strings = sorted([b"banana", b"ananas", b"", b"nab\0", b"banana"])
    found = bwt.transform(strings)
    suffixes = [strings[s][o:] for s, o in zip(found.string, found.offset)]
    assert suffixes == sorted(suffixes) and len(suffixes) == sum(map(len, strings)) + len(strings)


def test_periodic_and_overlapping_passages(make_docs):
    rng = random.Random(9)
    base = "".join(rng.choice("ab") for _ in range(400)) + "ab" * 90 + "abc" * 60 + "a" * 150
    cut = lambda: base[(at := rng.randrange(len(base) - 60)):at + rng.randrange(30, 160)]
    rows = [(i % 37, "".join(cut() + rng.choice(("", "x", "yz")) for _ in range(rng.randrange(1, 5)))) for i in range(60)]
    assert found(make_docs(rows)) == plain(rows)


def test_built_rows(make_docs):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, other = text(90), text(50)
    rows = [(5, text(40) + passage + text(70)), (3, text(10) + passage), (9, passage + other + passage), (4, other),
            (7, "a" * 500), (6, "b" + "a" * 70), (8, "a" * 49), (1, None), (2, ""), (None, passage[:60]), (9, passage + "tail"),
            (10, passage[:30] + other), (11, "ab" * 400), (12, "x" + "ab" * 90), (13, text(9000)), (5, other)]
    assert found(make_docs(rows)) == plain(rows)


def test_common_phrase_in_changing_surroundings(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_STRINGS", 20)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    phrase, passage = text(40), text(30)
    rows = [(i if i % 3 else None, text(60) + (passage if i % 4 == 0 else "") + phrase + text(60)) for i in range(150)]
    docs = make_docs(rows)
    assert found(docs) == plain(rows)
    # Both ways to compare segments agree.
    distinct = docs.sparkSession.createDataFrame(
        [(1, row[1][60:].encode()[:90], i) for i, row in enumerate(rows)], "hash long, segment binary, id long")
    one, other = (sorted(map(tuple, f(distinct).select("id", "name", "windows").collect()))
                  for f in (repeats._repeated_windows, repeats._repeated_single_windows))
    assert one == other and any(windows for _, _, windows in one)


def test_odd_table_equals_brute_force(odd_docs):
    assert found(odd_docs) == plain([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_empty_table(make_docs):
    assert repeats.remove_repeats(make_docs([])).collect() == []
