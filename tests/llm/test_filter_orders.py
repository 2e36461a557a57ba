"""The filter audit against a plain run of every order, and radix tries against a dict."""

import random
from collections import Counter
from itertools import permutations

from pasalista.llm import filter_orders
from pasalista.llm.text_tries import RadixTrie, common_prefix

WORDS = [f"w{i}" for i in range(90)]


def test_tries_hold_the_smallest_value_of_each_text():
    rng, trie, want = random.Random(4), RadixTrie(), {}
    for i in range(4000):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) * rng.choice((1, 1, 40))
        value = rng.randrange(1000)
        trie.insert(text, value)
        want[text] = min(value, want.get(text, value))
    assert dict(trie.items()) == want and all(trie.find(text) == value for text, value in want.items())
    for _ in range(300):
        a, b = (b"x" * rng.randrange(90) + bytes([rng.randrange(3)]) for _ in range(2))
        n = common_prefix(a, b)
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def made_up_docs():
    rng, rows = random.Random(8), []
    for i in range(160):
        words = rng.sample(WORDS, 60) if rng.random() < .6 else rng.choices(WORDS[:30], k=rng.choice((10, 70)))
        text = " ".join(words) + rng.choice(("", "", " ABCDEFGH IJKLMNOP", " #", "é\n"))
        rows.append((i, text, rng.choice(("web", "books", None))))
    rows += [(200 + i, rows[i % 40][1], "web") for i in range(60)]
    rows += [(None, rows[3][1], "web"), (None, "only here", ""), (None, "only here", ""), (7, rows[7][1], "web"), (300, None, "x"), (301, "", "x"),
             (302, "long " * 30000, "x"), (303, "long " * 30000, "x")]
    return rows


def failures(rows):
    order = lambda key: (key is None, key or 0)
    smallest = {}
    for key, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", order(key)), order(key))
    for key, text, part in rows:
        text = text or ""
        words = text.split()
        yield key, part or "", {name for name, failed in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)), ("D", any(c in "#$%&*|" for c in text)),
            ("E", smallest[text] < order(key))) if failed}


def test_every_order_equals_a_plain_run(spark, make_docs, monkeypatch):
    rows = made_up_docs()
    good, toxic = set(range(0, 250, 3)), set(range(0, 250, 7))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(250)] + [(None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    docs = list(failures(rows))
    want, shapley = {}, Counter()
    for part in {d[1] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[1] == part]
            everything = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                shapley[part, f] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[2] for d in everything) - len(gone), sum(d[2] == {f} for d in everything),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
    monkeypatch.setattr(filter_orders, "TRIE_BYTES", 3000)
    out = filter_orders.audit_filters(make_docs(rows, 4), labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in out} == want and len(out) == len(want)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in out)


def test_empty_table(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_orders.audit_filters(make_docs([(1, "a")]).limit(0), labels).count() == 0
