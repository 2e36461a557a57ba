"""License scans against a plain search for the phrases' words."""

import re

from pasalista.llm import licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def check(docs):
    rows = sorted((str(r.doc_id), str(plain(r.text))) for r in docs.collect())
    found = licenses.scan_licenses(docs).collect()
    assert sorted((str(r.doc_id), str((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in found) == rows
    for r in found:
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score == 1 or not r.n_base)
    return found


def test_odd_and_medium_tables(spark, odd_docs, medium_dir):
    check(odd_docs)
    check(spark.read.parquet(f"{medium_dir}/documents.parquet"))


def test_built_rows(make_docs):
    texts = [
        None, "", "!!", "MIT License", "mit-license, MIT\nLICENSE. mit", "a cc by-nc 4.0", "CC  BY CC BY", "gnu general public",
        "the GNU General Public License, Version 3", "mit licenses", "émit license", "x " * 30_000 + "apache license",
        "gnu lesser very general public license", "permission is hereby granted free of charge to any one person obtaining a copy of this software",
        "general public license gnu general public license public",
    ]
    found = {r.doc_id: r.labels for r in check(make_docs([*enumerate(texts), (3, "MIT License"), (None, "mit license")]))}
    assert found[5] == "cc-by,cc-by-nc" and found[8] == "gpl,gpl-3.0" and found[13] == "mit" and found[7] == ""


def test_spans_are_verified(make_docs):
    bsd = "redistribution and use in source and binary forms with or without modification are permitted"
    texts = {"CC BY CC BY": "cc-by", "public license public license": "", bsd: "bsd", bsd.replace("binary", "object"): "bsd",
             "cc by nc": "cc-by,cc-by-nc", "apache license version 1 0": "apache", "apache license version 1 2 0": "apache",
             "cc by cc by sa": "cc-by,cc-by-sa", "gnu general public license version 3": "gpl,gpl-3.0"}
    found = {r.doc_id: r for r in licenses.scan_licenses(make_docs(list(enumerate(texts)))).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert found[1].score < 1


def test_empty_table(make_docs):
    assert licenses.scan_licenses(make_docs([])).collect() == []
