"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and normalised: one keeps
the shares, zero makes all sources equal. The exponent is found by bisection, as low as a
repetition limit allows or where the weights reach a target entropy. Weights become a token
budget per source, and the budget is filled with copies of the source's documents, block by
block in a random order: whole passes over the source first, then a part of one more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasalista.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_BLOCKS = 256
ADDED_COLUMNS = ("mix_tokens", "mix_weight", "mix_copy", "mix_place")


@dataclass(frozen=True)
class Mixture:
    """Exponent, and weight and passes of each source in the order of the shares given."""

    exponent: float
    weights: np.ndarray
    passes: np.ndarray


def temperature_weights(shares: np.ndarray, exponent: float) -> np.ndarray:
    powers = shares ** exponent
    return powers / powers.sum()


def entropy(weights: np.ndarray) -> float:
    return float(-(weights * np.log(weights)).sum())


def _bisect(fits: Callable[[float], bool]) -> float:
    """The lowest exponent between 0 and 1 that ``fits``, given that 1 does."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def choose_mixture(tokens: np.ndarray, max_passes: float, target_entropy: float | None = None) -> Mixture:
    """The flattest mixture in which no source is passed over more than ``max_passes`` times.

    With ``target_entropy`` (natural logarithm), it is flattened no further than that. The
    budget is the least that uses every document once, so nothing is lost to the mixing.
    """
    if not len(tokens):
        return Mixture(1.0, tokens, tokens)
    shares = tokens / tokens.sum()

    def passes(exponent: float) -> np.ndarray:
        ratio = temperature_weights(shares, exponent) / shares
        return ratio / ratio.min()

    def fits(exponent: float) -> bool:
        flat = entropy(temperature_weights(shares, exponent))
        return passes(exponent).max() <= max_passes and (target_entropy is None or flat <= target_entropy)

    exponent = _bisect(fits) if target_entropy is None or entropy(shares) < target_entropy else 1.0
    return Mixture(exponent, temperature_weights(shares, exponent), passes(exponent))


def _random(seed: int, *columns: str | Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_passes: float = 1.5, target_entropy: float | None = None, seed: int = 11) -> DataFrame:
    """The documents as often as the mixture wants them, with all their columns and four more:
    ``mix_tokens`` (words, at least one a document), ``mix_weight`` (of the source), ``mix_copy``
    (from 0) and ``mix_place``. Columns of these four names in ``docs`` are replaced.

    Sorting by ``mix_place``, from 0 to 1, gives a stream that has every source at its weight
    throughout. Rows with a null source are one source more. Repeated rows are all used and have
    places of their own, so a part of a pass takes a part of them. A null or empty text counts as
    one word, a text of any length is used whole. Sources may have any size; one row for each is
    read to choose the mixture.
    """
    spark = docs.sparkSession
    kept = {name: f"given_{i}" for i, name in enumerate(docs.columns) if name.lower() not in ADDED_COLUMNS}
    tokens = F.greatest(F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(WORD)), F.lit(1)).cast("long")
    content = docs[id_col], docs[text_col]
    # The block depends on the row alone; within it, the row's number keeps equal rows apart.
    rows = docs.select(*(docs[name].alias(given) for name, given in kept.items()), docs[source_col].alias("from_source"),
                       tokens.alias("mix_tokens"), F.floor(_random(seed, *content) * SOURCE_BLOCKS).alias("mix_block"),
                       _random(seed + 1, *content, F.monotonically_increasing_id()).alias("mix_within"))
    blocks = materialize(rows.groupBy(F.col("from_source").alias("mix_source"), F.col("mix_block").alias("mix_at")).agg(
        F.sum("mix_tokens").alias("mix_size")), spark)
    totals = blocks.groupBy("mix_source").agg(F.sum("mix_size").alias("total")).orderBy("mix_source").collect()
    mixture = choose_mixture(np.array([row.total for row in totals], float), max_passes, target_entropy)
    plan = spark.createDataFrame(
        [(row.mix_source, row.total, float(weight), float(passes))
         for row, weight, passes in zip(totals, mixture.weights, mixture.passes)],
        f"source {docs.schema[source_col].dataType.simpleString()}, mix_total long, mix_weight double, mix_passes double")

    # Every pass takes a source's blocks in an order of its own; a block starts where those before it end.
    before = Window.partitionBy("mix_source", "mix_copy").orderBy(
        _random(seed, "mix_copy", "mix_at"), "mix_at").rowsBetween(Window.unboundedPreceding, -1)
    passes = blocks.join(plan, F.col("mix_source").eqNullSafe(F.col("source"))).drop("source").withColumn(
        "mix_copy", F.explode(F.sequence(F.lit(0), F.ceil("mix_passes").cast("int") - 1))).withColumn(
        "mix_start", F.coalesce(F.sum("mix_size").over(before), F.lit(0)))
    place = F.col("mix_copy") + (F.col("mix_start") + F.col("mix_within") * F.col("mix_size")) / F.col("mix_total")
    # Stored, the passes have a known size, by which Spark decides whether every task can hold them.
    copies = rows.join(materialize(passes, spark), F.col("from_source").eqNullSafe(F.col("mix_source"))
                       & (F.col("mix_block") == F.col("mix_at")))
    return copies.where((F.col("mix_copy") < F.floor("mix_passes")) | (place < F.col("mix_passes"))).select(
        *(F.col(given).alias(name) for name, given in kept.items()), "mix_tokens", "mix_weight", "mix_copy", (place / F.col("mix_passes")).alias("mix_place"))
