"""The class-based model: exact unigram scores, proper probabilities, held-out gain."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pasalista.llm import class_lm, exchange


def plain_base(rows):
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]
    held_out = lambda key: zlib.crc32(str("" if key is None else key).encode()) % 10 == 0
    counts = Counter(t for key, text in rows if not held_out(key) for t in tokens(text))
    total, bottom = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    return sorted((str(key), held_out(key), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
                   round(sum(math.log10((counts[t] + 0.1) / bottom) for t in tokens(text)), 5)) for key, text in rows)


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    scored = class_lm.score_texts(docs, classes=16).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in scored) == [
        pytest.approx(row) for row in plain_base(rows)]
    return scored


def test_odd_table(odd_docs):
    scored = check(odd_docs)
    unseen = [r for r in scored if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(math.isfinite(r.score) and r.score < 0 for r in scored)


def test_built_rows(make_docs):
    check(make_docs([(i, text) for i, text in enumerate(["a b c", None, "", "É é A a", "a\x0bb c \n"] * 4)] + [(None, "a new"), (3, "a b")]))
    assert class_lm.score_texts(make_docs([])).collect() == []
    only_held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 10 == 0)
    check(make_docs([(only_held_out, "never trained")]))


def test_exchange_separates_two_languages():
    rng = np.random.default_rng(1)
    pairs = np.zeros((41, 41))
    for group in (range(1, 21), range(21, 41)):
        for item in group:
            pairs[item, group] = rng.integers(20, 60, 20)
    pairs[0, 1:] = pairs[1:, 0] = 5
    of = exchange.cluster(pairs, 3)
    assert of[0] == 0 and len(set(of[1:21])) == len(set(of[21:])) == 1 and of[1] != of[21]
    before = exchange.class_bigrams(pairs, of, 3)
    assert before.sum() == pairs.sum()


def test_rare_words_choose_their_classes(spark, make_docs, monkeypatch):
    monkeypatch.setattr(class_lm, "COMMON_SHARE", 2**-8)
    rng = np.random.default_rng(4)
    # Made-up nouns and verbs, each rare and all with the same ending: only their neighbours tell them apart.
    kinds = {"the": [f"n{i}same" for i in range(700)], "to": [f"v{i}same" for i in range(700)]}
    rows = [(i, " ".join(f"{first} {kinds[first][rng.integers(700)]}" for first in rng.choice(["the", "to"], 100))) for i in range(150)]
    texts = class_lm.number_words(class_lm.raw_texts(make_docs(rows), "doc_id", "text"))
    words, table, _ = class_lm.cluster_words(texts, class_lm.count_words(texts), 150 * 201, 5)
    of = {row.word % 2**64: row["class"] for row in words.collect()}
    nouns, verbs = ({of[n] for word in kind if (n := xxh64_intdigest(word.encode())) in of} for kind in kinds.values())
    assert len(of) > 1300 and table.sum() == 150 * 201 and nouns and verbs and not nouns & verbs


def test_neighbours_equal_a_plain_count(make_docs, monkeypatch):
    monkeypatch.setattr(class_lm, "PAIRS_AT_ONCE", 50)
    texts = class_lm.raw_texts(make_docs([(i, f"a b{i % 7} c a") for i in range(90)] + [(91, None)]), "doc_id", "text")
    numbers = class_lm.number_words(texts)
    words = class_lm.count_words(numbers).selectExpr("*", "if(ending < 0, 0, cast(1 + pmod(word, 3) as int)) as class").cache()
    of = {row.word: row["class"] for row in words.collect()}
    number = lambda word: (n := xxh64_intdigest(word.encode())) - (n >> 63 << 64)
    expected = Counter()
    for row in texts.collect():
        tokens = ["\n", *row.raw.decode().split(), "\n"]
        for before, word in zip(tokens, tokens[1:]):
            expected[number(word), of[number(before)]] += 1
            expected[number(before), 4 + of[number(word)]] += 1
    near = class_lm.neighbour_classes(numbers, words, class_lm.known_classes(words, 451, 4)).collect()
    assert len(near) == len(of) and expected == {
        (row.word, cell & 511): cell >> 9 for row in near for cell in row.near}


def test_neighbours_are_gathered_once_for_all_rounds(make_docs, monkeypatch):
    calls = Counter()
    for name in ("neighbour_classes", "class_pairs"):
        monkeypatch.setattr(class_lm, name, lambda *args, name=name, plain=getattr(class_lm, name), **more: calls.update([name]) or plain(*args, **more))
    texts = class_lm.number_words(class_lm.raw_texts(make_docs([(i, f"the n{i % 9} to v{i % 7}") for i in range(60)]), "doc_id", "text"))
    words, table, known = class_lm.cluster_words(texts, class_lm.count_words(texts), 300, 5)
    assert calls["neighbour_classes"] == 1 < calls["class_pairs"] and table.sum() == known.sizes.sum() == 300
    assert words.count() == 19
