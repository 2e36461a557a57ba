"""The corpus pipeline: documents to token-id files ready for training.

STAGES names the steps in order. Each takes the session, the documents its predecessor kept
and the folder of source tables; its result is written and read again before the next.

Null and empty texts are judged like any other, texts of any length whole. Rows may repeat, share
an id or have none; columns besides those of ``documents`` may have any name and stay until the
last stage. A table without rows gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pasalista.llm import decontaminate, jobs, mixing, quality, simhash, token_files
from pasalista.sources.workspace import materialize, new_run_dir


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart that share an id or have none; equal rows have equal keys."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judge = quality.fit_quality(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.where(judge(F.col("text"))["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = simhash.simhash_groups(docs.select(row_key(docs).alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, row_key(docs) == first["first"], "left_semi").dropDuplicates(["doc_id", "text"])


def keep_benchmarks_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.benchmark_overlaps(
        docs.select(row_key(docs).alias("doc_id"), "text"), jobs.read(spark, sf_dir, "benchmark"))
    leaked = found.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, row_key(docs) == leaked["leaked"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token-id files in a random order, in which sources and copies are spread evenly,
    and return each document's place in them and its checksum."""
    order = F.xxhash64(docs["doc_id"], F.monotonically_increasing_id())
    files = token_files.write_token_files(docs, new_run_dir(spark, "corpus"), jobs.tokenizer_file(), order=order)
    return token_files.document_digests(spark, files)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_benchmarks_out),
    ("source mixing", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark)
    return docs
