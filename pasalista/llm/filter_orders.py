"""What text filters remove, alone and in every order: which of them only remove what others
remove anyway, and what each costs in good texts.

A filter's effect in an order depends on which filters came before it, not on their order.
So the documents are reduced to one count for each source and set of failed filters, and all
orders are worked out from those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasalista.llm.text import raw_text
from pasalista.llm.text_tries import RadixTrie
from pasalista.sources.workspace import materialize

UPPER = bytes(range(ord("A"), ord("Z") + 1))
INNER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a character
SYMBOLS = b"#$%&*|"
TRIE_BYTES = 32 << 20

#: The filters in the order of their letters; the last bit marks repeated texts.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")


def failed_rules(raw: bytes) -> int:
    """Which rules on a single text it fails, a bit for each: fewer than 50 words; fewer than 65
    distinct words in 100; more than 5 capitals A-Z in 100 characters; any of SYMBOLS."""
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, UPPER))
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
              100 * capitals > 5 * len(raw.translate(None, INNER_BYTES)), len(raw) > len(raw.translate(None, SYMBOLS)))
    return sum(bit << i for i, bit in enumerate(failed))


def _rank(key) -> tuple:
    """Orders ids, null ones last."""
    return (1,) if key is None else (0, key)


def _settle(rows: list[tuple], trie: RadixTrie) -> Iterator[tuple]:
    """(id, part, failed, n, text) of each row: repeated if the trie has its text with a smaller
    id, and then without the text. Other rows that agree in all come as one."""
    open_rows: dict[tuple, int] = {}
    for key, part, failed, n, text in rows:
        if trie.find(text) < _rank(key):
            yield key, part, failed | REPEATED, n, None
        else:
            row = (key, part, failed, text)
            open_rows[row] = open_rows.get(row, 0) + n
    for (key, part, failed, text), n in open_rows.items():
        yield key, part, failed, n, text


def _repeats_in_tries(schema: T.StructType, limit: int | None, measure: Callable[[bytes], int] | None) -> Callable:
    """Marks repeated texts among a task's rows, about ``limit`` bytes of them at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, trie, size = [], RadixTrie(), 0

        def settled() -> Iterator[pa.RecordBatch]:
            out, held = [], 0
            for row in _settle(rows, trie):
                out.append(row)
                held += 64 + len(row[-1] or b"")
                if held > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=schema.names)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=schema.names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.string(), pa.int32(), pa.int64(), pa.binary()]
            for key, part, failed, n, text in zip(*(column.to_pylist() for column in batch.columns)):
                if measure is not None:
                    failed = measure(text)
                trie.insert(text, _rank(key))
                rows.append((key, part, failed, n, text))
                size += len(text)
                if limit is not None and size > limit:
                    yield from settled()
                    rows, trie, size = [], RadixTrie(), 0
        if rows:
            yield from settled()

    return run


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, failed, n): which of FILTERS each document fails, as bits; ``n`` equal rows in one.

    A document is repeated if another one with a smaller id has the same whole text, anywhere
    in the table. Null ids come after all others, and rows that share an id don't repeat each
    other. A null text counts as empty, and so does a null part.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("key", docs.schema[id_col].dataType)]).add("part", "string").add("failed", "integer").add(
        "n", "long").add("text", "binary")
    rows = docs.select(docs[id_col].alias("key"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"),
                       F.lit(0).alias("failed"), F.lit(1).cast("long").alias("n"), raw_text(docs[text_col]).alias("text"))
    local = materialize(rows.mapInArrow(_repeats_in_tries(schema, TRIE_BYTES, failed_rules), schema), spark)
    texts = local.where("text is not null")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # Ranges follow how texts begin. Where very many begin alike, the hash splits them further.
    ranges = texts.repartitionByRange(size // TRIE_BYTES + 1, F.substring("text", 1, 64), F.xxhash64("text"))
    merged = ranges.mapInArrow(_repeats_in_tries(schema, None, None), schema)
    return local.where("text is null").unionByName(merged).drop("text")


def _weights(filters: str) -> Iterator[tuple[int, int, int]]:
    """(filter, set before it, number of orders in which just this set comes before it)."""
    for i in range(len(filters)):
        for before in range(1 << len(filters)):
            if not before >> i & 1:
                size = before.bit_count()
                yield i, before, factorial(size) * factorial(len(filters) - size - 1)


def report_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from (part, failed, n, good, toxic).

    For each set of filters, ``n_left`` and the like are what passes all of it. A step's figures
    are differences of two of these.
    """
    sets = range(1 << len(filters))
    left = counts.groupBy("part").agg(*[F.array(*[
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) == 0, F.col(c))), F.lit(0)) for s in sets]).alias(f"{c}_left")
        for c in ("n", "good", "toxic")])
    lost = lambda c, before, after: F.get(f"{c}_left", before) - F.get(f"{c}_left", after)
    shares = [sum((lost("n", F.lit(s), F.lit(s | 1 << i)) * w for j, s, w in _weights(filters) if j == i), F.lit(0)) for i in range(len(filters))]
    names, steps, which, before = [], [], [], []
    for order in permutations(range(len(filters))):
        for step, i in enumerate(order):
            names.append("".join(filters[j] for j in order))
            steps.append(step + 1)
            which.append(i)
            before.append(sum(1 << j for j in order[:step]))
    constant = lambda values: F.get(F.lit(values), F.col("row"))
    rows = left.withColumn("shares", F.array(*shares)).select("*", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))).alias("row")).select(
        "*", constant(names).alias("filter_order"), constant(steps).alias("step"), constant(which).alias("filter"), constant(before).alias("before"),
        constant([1 << i for i in which]).alias("bit"))
    after, everything = F.col("before").bitwiseOR(F.col("bit")), F.lit(len(sets) - 1)
    removed = lost("n", F.col("before"), after)
    return rows.select(
        "part", "filter_order", "step", F.get("n_left", after).alias("kept"), removed.alias("removed"),
        (lost("n", F.lit(0), F.col("bit")) - removed).alias("redundant"), lost("n", everything - F.col("bit"), everything).alias("unique_fails"),
        lost("good", F.col("before"), after).alias("good_lost"), lost("toxic", F.col("before"), after).alias("toxic_lost"),
        F.get("shares", "filter").alias("shapley"))


def _is_one(column: Column) -> Column:
    return F.max(F.coalesce(column == 1, F.lit(False)).cast("long"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """All orders of FILTERS over whole texts, for each part: (part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley).

    ``labels`` (id, quality, toxic) rates some documents; null ids rate none, and of several rows
    of one id any may say 1. An empty table gives no rows. See ``failed_filters`` for odd rows.
    """
    found = materialize(failed_filters(docs, id_col, text_col, part_col), docs.sparkSession)
    rated = labels.groupBy(labels[id_col].alias("key")).agg(_is_one(labels["quality"]).alias("good"), _is_one(labels["toxic"]).alias("toxic"))
    zero = F.lit(0).cast("long")
    all_rows = found.groupBy("part", "failed").agg(F.sum("n").alias("n")).select("*", zero.alias("good"), zero.alias("toxic"))
    rated_rows = found.join(rated, "key").groupBy("part", "failed").agg(
        zero.alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    return report_orders(all_rows.unionByName(rated_rows))
