"""Jobs over the text tables of one folder (``{dir}/documents.parquet`` and others).

Every job takes the session and that folder, applies one corpus operator to a whole
table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasalista.llm import (chats, class_lm, decontaminate, filter_orders, licenses, mixing, pieces, quality, repeats, simhash,
                           token_files, url_rules, whitening)
from pasalista.sources.workspace import new_run_dir

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

#: Hosts and paths whose pages are always taken or left, whatever their URLs look like.
SITE_RULES = (
    url_rules.SiteRule("block", "net"),
    url_rules.SiteRule("allow", "example.net", "/en/"),
    url_rules.SiteRule("block", "example.com", "/de/"),
    url_rules.SiteRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    found = decontaminate.benchmark_overlaps(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("same_words").alias("same_words"))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token-id files and return each document's place and checksum."""
    files = token_files.write_token_files(
        read(spark, sf_dir, "documents"), new_run_dir(spark, "token-ids"), tokenizer_file())
    return token_files.document_digests(spark, files)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, anomaly score and verdict of every document."""
    return quality.judge_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a training stream with flattened source weights takes, how often and where."""
    mixed = mixing.mix_sources(read(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_tokens", "mix_weight", "mix_copy", "mix_place")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    return repeats.remove_repeats(read(spark, sf_dir, "documents"))


def url_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_rules.judge_urls(read(spark, sf_dir, "pages"), SITE_RULES)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under the class-based model and a unigram model."""
    return class_lm.score_texts(read(spark, sf_dir, "documents"))


def rendered_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training texts of the conversations that are no snapshot of a longer one."""
    return chats.render_conversations(read(spark, sf_dir, "conversations"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.simhash_groups(read(spark, sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in every document, and where."""
    return licenses.scan_licenses(read(spark, sf_dir, "documents"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text decoded from them."""
    return pieces.piece_checksums(read(spark, sf_dir, "documents"), tokenizer_file(PIECE_MODEL))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 16 directions of largest variance, without correlation."""
    return whitening.whiten(read(spark, sf_dir, "embeddings"))


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes, in every order, per source."""
    return filter_orders.audit_filters(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
