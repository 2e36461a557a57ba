"""Quality rules: exact counts, and how well the forest tells poor texts from good ones."""

import re
from collections import Counter

from pasalista.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def check(docs, labels):
    rows = sorted((str(r.doc_id), str(plain(r.text))) for r in docs.collect())
    found = quality.judge_quality(docs, labels).collect()
    assert sorted((str(r.doc_id), str((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)))
                  for r in found) == rows
    assert not any(r.base_failed and r.kept for r in found)
    return found


def test_odd_table(spark, odd_docs, odd_dir):
    check(odd_docs, spark.read.parquet(f"{odd_dir}/labels.parquet"))


def test_forest_keeps_good_and_finds_poor_texts(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    rated = {r.doc_id: r.quality for r in labels.collect()}
    found = [r for r in check(docs, labels) if not r.base_failed and r.doc_id in rated]
    kept = lambda good: [r.kept for r in found if rated[r.doc_id] == good]
    assert sum(kept(1)) >= 0.99 * len(kept(1))
    assert not kept(0) or sum(kept(0)) <= 0.2 * len(kept(0))


def test_built_rows(spark, make_docs):
    texts = [None, "", " \n \x0b", "a b c a b c", "x\n x\nx\n\n", "é " * 60, "<|$|> word " * 9]
    none = spark.createDataFrame([], "doc_id long, quality int")
    check(make_docs([*enumerate(texts), (1, "again"), (None, "y " * 70)]), none)
    assert quality.judge_quality(make_docs([]), none).collect() == []
    odd = spark.createDataFrame([(1, None), (None, 1), (77, 1), (5, 1), (5, 0)], "doc_id long, quality int")
    check(make_docs([*enumerate(texts)]), odd)
