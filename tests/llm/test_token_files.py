"""Token-id files: an exact round trip against the tokenizer itself."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from pasalista.llm import token_files
from pasalista.sources.workspace import new_run_dir


def check(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "") for r in docs.collect()))
    start, expected = 0, []
    for known, key, _, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((key if known else None, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = token_files.write_token_files(docs, new_run_dir(spark, "test"), file)
    found = sorted((tuple(r) for r in token_files.document_digests(spark, files).collect()), key=lambda r: r[1])
    assert found == expected


def test_odd_table(spark, odd_docs):
    check(spark, odd_docs)


def test_built_rows(spark, make_docs):
    check(spark, make_docs([(5, None), (3, ""), (None, "no id"), (3, "It's  Don't\tDON'T"), (3, "It's  Don't\tDON'T"), (9, "a.b, c.. 12.5"),
                            (2, "Éa é x y ß İ ñ. 日本 <|endoftext|> x"), (8, "naïve." * 3000), (-4, "'s 's. x's,y")]))
    check(spark, make_docs([]))


def test_letters_that_become_a_letter_and_a_mark(spark, make_docs):
    check(spark, make_docs([(1, "KADIKÖYİ, x"), (2, "प\u095c, प\u095c. x"), (3, "\u0958, İ. e\u0301, x")]))


def test_plain_words_are_learned_once_and_without_rewriting():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = token_files.WordEncoder(file, "<u2"), Tokenizer.from_file(file)
    texts = ["The cat, THE CAT. the Cat", "Über THE cat, J\u030cx", "don't (the) cat.. 3.5"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.plain.normalizer is None and "The" not in encoder.known and "Cat" not in encoder.known


def test_a_given_order(spark, make_docs):
    docs = make_docs([(i, "word " * i) for i in range(40)])
    files = token_files.write_token_files(
        docs, new_run_dir(spark, "test"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order=-docs["doc_id"])
    found = sorted(token_files.document_digests(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == list(range(39, -1, -1))
