"""Benchmark passages in documents, planted into built rows."""

import random
from itertools import combinations

from pasalista.llm.decontaminate import SAME_SHARE, benchmark_overlaps, seeds_of_item


def sentence(rng, n):
    return [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(n)]


def found(docs, items):
    return {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, items).collect()}


def test_exact_and_edited_passages(spark, make_docs):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (40, 25, 15, 9, 5)]
    fill = lambda: sentence(rng, 60)
    edited = list(items[0])
    for i in range(3, 40, 8):  # one word in eight replaced
        edited[i] = "changed"
    rows = [
        (1, " ".join(fill() + items[0] + fill())),
        (2, " ".join(fill() + edited + fill())),
        (3, " ".join(w.upper() + "," for w in items[1])),
        (4, " ".join(fill() + items[2])),
        (5, " ".join(items[3] + fill())),
        (6, " ".join(fill() + items[4] + fill())),  # a short item, word for word
        (7, " ".join(fill() + items[0][5:14] + fill())),  # nine words of a long item
        (8, " ".join(fill())), (9, None), (10, ""), (None, " ".join(items[1])), (1, "again"),
        (11, " ".join(items[0][10:30] + fill() + items[1])),
    ]
    table = spark.createDataFrame(
        [(i, " ".join(words), "x") for i, words in enumerate(items)] + [(90, None, "x"), (91, "", "x"), (1, " ".join(items[1]), "x")],
        "item_id long, text string, source string")
    assert found(make_docs(rows), table) == {
        (1, 0), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4), (None, 1), (11, 0), (11, 1)}


def test_any_allowed_replacement_leaves_a_seed_whole():
    for n in range(7, 14):
        placed = [{at + i for i, c in enumerate(seed) if c == "1"} for seed in seeds_of_item(n) for at in range(n - len(seed) + 1)]
        allowed = max(k for k in range(n) if n - k >= SAME_SHARE * n)
        assert all(any(not seed & set(gone) for seed in placed) for gone in combinations(range(n), allowed)), n


def test_short_items_with_replaced_words(spark, make_docs):
    rng = random.Random(6)
    items = [sentence(rng, n) for n in (7, 8, 9, 10)]
    rows = [(100 * i + at, " ".join(sentence(rng, 20) + item[:at] + ["changed"] + item[at + 1:] + sentence(rng, 20)))
            for i, item in enumerate(items) for at in range(len(item))]
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert found(make_docs(rows), table) == {(key, key // 100) for key, _ in rows}


def test_shortest_items_stand_word_for_word(spark, make_docs):
    table = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Tell me why"), (3, "zymurgy"), (4, "one two three four")],
                                  "item_id long, text string")
    rows = [(1, "He asked: what is the capital of france, and left."), (2, "what is the capital of spain"),
            (3, "Zymurgy! " * 3), (4, "tell me, why"), (5, "tell why me"), (6, "one two three for four"), (7, "zero one two three four"),
            (8, "what was the capital of france"), (9, "the capital of france")]
    assert found(make_docs(rows), table) == {(1, 1), (3, 3), (4, 2), (7, 4)}


def plain_overlaps(docs, items):
    """Most equal words of any pair of windows, every document against every item."""
    words = lambda text: "".join(c.lower() if ord(c) > 127 or c.isalnum() else " " for c in text or "").split()
    result = {}
    for doc, text in docs:
        for item, passage in items:
            here, there = words(text), words(passage)
            n = min(13, len(there))
            share = SAME_SHARE if len(there) > 6 else 1
            same = [sum(a == b for a, b in zip(here[i:i + n], there[j:j + n]))
                    for i in range(len(here) - n + 1) for j in range(len(there) - n + 1)]
            if n and same and max(same) >= share * n:
                result[doc, item] = max(same)
    return result


def test_equals_a_plain_version(spark, make_docs):
    rng = random.Random(8)
    items = [(i, " ".join(sentence(rng, rng.choice((3, 6, 8, 12, 13, 14, 30))))) for i in range(25)]
    docs = [(0, "x"), (1, None)]
    for i in range(2, 90):
        text = sentence(rng, 30)
        for _, passage in rng.sample(items, 2):
            words = passage.split()[rng.randrange(3):]
            words = [w if rng.random() > 0.12 else "other" for w in words]
            text += words + sentence(rng, rng.randrange(12))
        docs.append((i, " ".join(text)))
    docs.append((500, docs[5][1] + " filler" * 30_000))  # a long text
    expected = plain_overlaps(docs[:-1], items)
    expected |= {(500, item): same for (doc, item), same in expected.items() if doc == 5}
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_words for r in benchmark_overlaps(make_docs(docs), table).collect()}
    assert len(expected) > 60 and got == expected


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert found(make_docs([(1, "some words")]), none) == set()
    one = spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string")
    assert found(make_docs([]), one) == set()


def test_every_contained_item_is_found(spark, medium_dir):
    docs, items = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    texts = [(r.item_id, r.text) for r in items.collect()]
    whole = {(r.doc_id, i) for r in docs.collect() for i, text in texts if r.text and text in r.text}
    assert whole and whole <= found(docs, items)
