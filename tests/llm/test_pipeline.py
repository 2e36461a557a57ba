"""The corpus pipeline, stage by stage, on the odd rows and on a table without rows."""

from collections import Counter

import corpus_pipeline


def test_stages_keep_what_they_should(spark, odd_dir, odd_docs):
    odd_docs = odd_docs.selectExpr("*", "1 as first", "2 as leaked", "3 as row_key", "4 as component_id", "5 as place")
    docs, left = odd_docs, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.columns == odd_docs.columns, name
        assert docs.where("row_key <> 3 or first <> 1 or place <> 5").isEmpty(), name
        left.append(Counter((r.doc_id, r.text) for r in docs.collect()))
    good, single, clean, mixed = left
    assert len(good) > len(single) > len(clean) > 0
    assert set(single.values()) == {1} and set(mixed) == set(clean)
    assert corpus_pipeline.STAGES[4][1](spark, docs, odd_dir).count() == sum(mixed.values())


def test_empty_documents(spark, odd_dir, odd_docs):
    docs = odd_docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
        assert docs.count() == 0
        docs = docs if "text" in docs.columns else odd_docs.limit(0)
