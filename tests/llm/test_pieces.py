"""Pieces against the piece library itself, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from pasalista.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  a  b ", "\n\t", "日本\x00 x▁y", "<s> </s> <unk> <0x41>", "ﬁn ①  ㌔ ｶﾞ", "éé 👩‍👩‍👧", "a" * 3000,
       "word " * 4000, "ॐड़, İ.", "x y　z "]


def test_ids_spans_and_texts_equal_the_library(spark, make_docs):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = make_docs([(i, text) for i, text in enumerate(ODD)] + [(3, "again"), (None, "no id")]).withColumn("ids", F.lit(7))
    encoded = pieces.encode_pieces(docs, MODEL)
    rows = encoded.select("*", pieces.decode_pieces(F.col("ids"), MODEL).alias("text")).collect()
    assert len(rows) == len(ODD) + 2
    texts = {i: [text or ""] for i, text in enumerate(ODD)} | {None: ["no id"]}
    texts[3].append("again")
    for row in rows:
        text = next(t for t in texts[row.doc_id] if library.encode(t, add_bos=True, add_eos=True) == row.ids)
        assert row.text == library.decode(row.ids)
        raw = text.encode()
        spans = list(zip(row.starts, row.ends))
        assert b"".join(raw[a:b] for a, b in spans) == raw and spans[0] == (0, 0) and spans[-1] == (len(raw), len(raw))
        for i, (a, b) in zip(row.ids[1:-1], spans[1:-1]):
            if not library.is_byte(i):
                assert library.id_to_piece(i).replace("▁", " ").lstrip(" ") == raw[a:b].decode().replace("▁", " ").lstrip(" ")


    sha256 = lambda raw: hashlib.sha256(raw).hexdigest()
    checksums = Counter(map(tuple, pieces.piece_checksums(docs, MODEL).collect()))
    assert checksums == Counter((row.doc_id, len(row.ids), sha256(b"".join(i.to_bytes(4, "little") for i in row.ids)),
                                 sha256(row.text.encode())) for row in rows)


def test_empty_table(make_docs):
    assert pieces.piece_checksums(make_docs([(1, "a")]).limit(0), MODEL).count() == 0
    assert pieces.encode_pieces(make_docs([(1, "a")]).limit(0), MODEL).count() == 0


@pytest.mark.parametrize("name", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_normalisation_equals_the_library(name):
    library = SentencePieceNormalizer(rule_name=name)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    rng, letters = random.Random(3), "aB  .ﬁ①㌔ｶﾞｷéÉ 　\t\n한각하👩½ſ"
    for prefix in (True, False):
        for trim in (True, False):
            spec = model.normalizer_spec
            spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = prefix, trim, True
            processor = SentencePieceProcessor(model_file=MODEL)
            whole = sentencepiece_model_pb2.ModelProto()
            whole.ParseFromString(open(MODEL, "rb").read())
            whole.normalizer_spec.CopyFrom(spec)
            processor.LoadFromSerializedProto(whole.SerializeToString())
            own = pieces.PieceEncoder(whole.SerializeToString())
            for _ in range(300):
                text = "".join(rng.choice(letters) for _ in range(rng.randrange(12)))
                normal, starts, ends = own.normalize(text)
                assert normal.decode() == processor.normalize(text), (text, prefix, trim)
                assert own.encode(text)[0].tolist() == processor.encode(text)
                assert len(starts) == len(ends) == len(normal) and (starts <= ends).all() and (starts[1:] >= starts[:-1]).all()


def test_models_that_cannot_be_projected_are_refused():
    with pytest.raises(ValueError):
        pieces.Normalizer(SimpleNamespace(precompiled_charsmap=b""), mark_after_words=True)
