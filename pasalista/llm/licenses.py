"""License scans: which licenses a text names, and where, by diagonal voting.

Every pair of neighbouring words is joined to the places where it stands in the license
phrases. A hit lies on a diagonal, the place in the text less the place in the phrase, so a
phrase that was copied as it is puts all its hits on one diagonal, and one with a word more
or less on neighbouring ones. A span of such diagonals is verified by the places of the phrase
that it holds, however often each was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 2

#: Short names whose every exact place is reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wordings of particular licenses and versions, which may differ a little in a text.
WORDINGS = {
    "apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution license": "cc-by",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "mozilla public license": "mpl",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
#: Words that tell one license from another. They must follow the same word as in the wording.
TELLING = {"nc", "sa", "nd", "affero", "lesser", "0", "2", "3"}
MAX_DRIFT = 2
MIN_FOUND = 0.85


def phrase_grams(spark: SparkSession) -> DataFrame:
    """(gram, phrase, label, exact, offset, grams, telling): every pair of words of every phrase.

    ``telling`` has a bit for each pair of the phrase that ends in a telling word."""
    rows = []
    for exact, phrases in ((True, PHRASES), (False, WORDINGS)):
        for phrase, label in phrases.items():
            words = phrase.split()
            telling = sum(1 << i for i, word in enumerate(words[GRAM - 1:]) if word in TELLING)
            rows += [(*words[i:i + GRAM], phrase, label, exact, i, len(words) - GRAM + 1, telling)
                     for i in range(len(words) - GRAM + 1)]
    names = [f"word_{i}" for i in range(GRAM)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)
                                  + ", phrase string, label string, exact boolean, offset int, grams int, telling long")
    return table.select(F.xxhash64(*names).alias("gram"), "phrase", "label", "exact", "offset", "grams", "telling")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_IN_WORDS), "")


def diagonal_hits(texts: DataFrame) -> DataFrame:
    """(doc, text_hash, phrase, label, exact, grams, telling, diagonal, places) of (doc, text_hash, text).

    ``places`` has a bit for each place of the phrase, which has fewer than 64 words, so
    repeated rows vote once."""
    words = texts.select("doc", "text_hash", words_of(F.col("text")).alias("words"))
    later = [F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0))) for i in range(1, GRAM)]
    grams = words.select("doc", "text_hash", F.posexplode(F.arrays_zip("words", *later)).alias("place", "gram"))
    hashed = grams.select("doc", "text_hash", "place", F.xxhash64("gram.*").alias("gram"))
    hits = hashed.join(F.broadcast(phrase_grams(texts.sparkSession)), "gram")
    return hits.groupBy("doc", "text_hash", "phrase", "label", "exact", "grams", "telling",
                        (F.col("place") - F.col("offset")).cast("long").alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, offset)")).alias("places"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every row.

    Words are runs of letters, digits and non-ASCII characters, in lower case. ``n_base`` counts
    the places of all PHRASES, ``first_word`` and ``last_word`` are the smallest and largest
    start among them, from 0. ``labels`` adds those of WORDINGS of which MIN_FOUND of the words
    are in pairs on diagonals at most MAX_DRIFT apart, with every telling word. Labels are distinct, sorted and joined by
    commas, empty if there are none. ``score`` is the largest share of a phrase's words found
    together. Null and empty texts have no words; repeated rows are all returned.
    """
    texts = docs.select(docs[id_col].alias("doc"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    group = ["doc", "text_hash", "phrase", "label", "exact", "grams", "telling"]

    # Hits of a wording that drifted by a few words form one span; exact phrases stay on one diagonal.
    in_order = Window.partitionBy(*group).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(in_order) > MAX_DRIFT)
    spans = diagonal_hits(texts).withColumn("span", F.sum(apart.cast("int")).over(in_order)).groupBy(*group, "span").agg(
        F.bit_or("places").alias("places"), F.min("diagonal").alias("start"))
    # A pair found means both its words. Pairs out of order are on diagonals further apart.
    share = F.bit_count(F.col("places").bitwiseOR(F.shiftleft("places", 1))) / (F.col("grams") + GRAM - 1)
    base = F.col("exact") & (F.bit_count("places") == F.col("grams"))
    verified = (share >= MIN_FOUND) & (F.col("places").bitwiseAND(F.col("telling")) == F.col("telling"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = spans.groupBy("doc", "text_hash").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(base | ~F.col("exact") & verified, F.col("label")))).alias("labels"),
        F.max(share).alias("score"))
    found = found.withColumnsRenamed({"doc": "found_doc", "text_hash": "found_hash"})
    counted = texts.select("doc", "text_hash", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(
        found, (F.col("text_hash") == F.col("found_hash")) & F.col("doc").eqNullSafe(F.col("found_doc")), "left",
    ).select(F.col("doc").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word",
             "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
             F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
