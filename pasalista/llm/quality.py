"""Quality rules: plain counts of each text, hard limits on them, and an isolation
forest that finds texts whose counts are unlike those of texts people rated good."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pasalista.llm import isolation
from pasalista.llm.text import ASCII_SPACE, raw_text
from pasalista.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
NOT_IN_WORDS = ASCII_SPACE + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character
UPPER = bytes(range(ord("A"), ord("Z") + 1))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SCORE_BINS = 1000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
SHARES = ("chars_per_word", "symbols_per_word", "repeated_lines", "repeated_words", "upper_letters", "marks_per_word")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i:i + 3] = covered[j:j + 3] = b"\1\1\1"
    return covered.count(1)


def text_counts(raw: bytes) -> tuple[int, ...]:
    """The counts named in COUNTS. Words are runs without ASCII white space."""
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(raw.translate(None, NOT_IN_WORDS)), len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines),
        len(raw) - len(raw.translate(None, UPPER)), len(raw) - len(raw.translate(None, b"!?;:,.")),
    )


def counts_frame(texts: pd.Series) -> pd.DataFrame:
    """The COUNTS of each text, and ``base_failed``: fewer than MIN_WORDS words, or over
    MAX_REPEATED_PERCENT percent of them repeated."""
    found = pd.DataFrame([text_counts(raw) for raw in texts], columns=COUNTS, dtype="int64")
    return found.assign(base_failed=(found.n_words < MIN_WORDS)
                        | (100 * found.n_repeat_words > MAX_REPEATED_PERCENT * found.n_words))


def shares(counts: pd.DataFrame) -> np.ndarray:
    """The SHARES, which do not grow with the length of a text. Square roots spread out the
    small rates, where ordinary and odd texts part."""
    of = {"chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
          "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words"),
          "upper_letters": ("n_upper", "word_chars"), "marks_per_word": ("n_marks", "n_words")}
    return np.stack([np.sqrt(counts[a] / np.maximum(counts[b], 1)) for a, b in map(of.get, SHARES)], 1)


def threshold_from(histogram: list[tuple[int, int, int]], max_good_lost: float) -> float:
    """The lowest score limit that rejects at most this share of good rows.

    ``histogram`` holds (bin, good rows, poor rows). Where the poor rows above the limit do
    not outnumber the good ones lost, a higher limit is better, up to rejecting nothing.
    """
    good_total = sum(good for _, good, _ in histogram)
    best, gain, good_lost, poor_found = float("inf"), 0, 0, 0
    for at, good, poor in sorted(histogram, reverse=True):
        good_lost, poor_found = good_lost + good, poor_found + poor
        if good_lost > max_good_lost * good_total:
            break
        if poor_found - 10 * good_lost > gain:
            best, gain = at / SCORE_BINS, poor_found - 10 * good_lost
    return best


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", trees: int = 100, rows_per_tree: int = 256,
                max_good_lost: float = 0.002) -> Callable[[Column], Column]:
    """Learn from rated documents and return the judge: a function from a text column to a
    struct of the COUNTS, ``base_failed``, ``anomaly`` (the forest's score) and ``kept``.

    The forest grows on ``trees * rows_per_tree`` rated documents at most, those with the
    lowest id hashes: the good ones are its rows, all together span the box it splits. The
    limit on its score comes from all rated documents that pass the base rules and loses at
    most ``max_good_lost`` of the good ones. Labels that are null or of unknown documents
    count for nothing; without good labels only the base rules reject.
    """
    spark, kind = docs.sparkSession, ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{kind}, base_failed boolean, shares array<double>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        counts = counts_frame(texts)
        return counts.assign(shares=list(shares(counts)))

    good = labels.select(labels[id_col].alias("key"), labels[label_col].cast("int").alias("good")).where(
        "good in (0, 1)").groupBy("key").agg(F.min("good").alias("good"))
    # Texts are measured where they are read, so that only their counts meet the ratings.
    measured = docs.select(docs[id_col].alias("key"), measure(raw_text(docs[text_col])).alias("found"))
    measured = measured.select("key", "found.base_failed", "found.shares").where("not base_failed")
    rated = materialize(measured.join(good, "key").select("key", "good", "shares"), spark)
    sample = rated.orderBy(F.xxhash64("key"), "key").limit(trees * rows_per_tree).select("good", "shares").collect()
    rows = np.array([row.shares for row in sample], float).reshape(-1, len(SHARES))
    good_rows = rows[np.array([row.good for row in sample], int) == 1]
    forest, limit = None, float("inf")
    if len(good_rows):
        low, high = np.quantile(rows, [0.005, 0.995], axis=0)
        forest = isolation.grow(good_rows, low, high, trees, rows_per_tree)

        @F.pandas_udf("double")
        def anomaly(found: pd.Series) -> pd.Series:
            return pd.Series(forest.score(np.stack(found)) if len(found) else np.empty(0))

        bins = rated.groupBy(F.floor(anomaly("shares") * SCORE_BINS).alias("bin")).agg(F.sum("good"), F.sum(1 - F.col("good")))
        limit = threshold_from([tuple(row) for row in bins.collect()], max_good_lost)

    @F.pandas_udf(f"{kind}, base_failed boolean, anomaly double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts = counts_frame(texts)
        score = forest.score(shares(counts)) if forest is not None else np.full(len(counts), np.nan)
        return counts.assign(anomaly=score, kept=~counts.base_failed & ~(score >= limit))

    return lambda text: judge(raw_text(text))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """Judge every document: (id, the COUNTS, base_failed, anomaly, kept), one row per row.

    A null text counts as empty. Rows with a null id are judged, but cannot be labelled.
    ``options`` are those of ``fit_quality``.
    """
    judge = fit_quality(docs, labels, id_col, text_col, **options)
    return docs.select(docs[id_col].alias("key"), judge(docs[text_col]).alias("found")).select(
        F.col("key").alias(id_col), "found.*")
