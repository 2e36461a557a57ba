"""Near duplicates by SimHash: 64-bit fingerprints of word shingles, linked when few bits differ.

Candidates come from the generalised pigeonhole principle. The bits are put in an order that
keeps correlated ones together and are cut into parts; part i tolerates t_i differing bits,
and the sum of all (t_i + 1) is the greatest distance plus one. Two fingerprints within that
distance then agree in at least one part up to its tolerance. A dynamic programme picks the
cuts and tolerances with the lowest estimated cost for the number of fingerprints at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pasalista.llm.components import connected_components
from pasalista.llm.text import raw_texts
from pasalista.sources.workspace import materialize

BITS = 64
HASH_SEED = 42
ROW_COST = 500  # comparisons that take as long as moving one row through a shuffle
CELL_ROWS = 4096
HASHES_AT_ONCE = 255 * 64  # column sums of 255 rows fit eight bits


def fingerprint(raw: bytes, shingle_words: int) -> int:
    """The SimHash of a text, words being runs without ASCII white space and A-Z in lower case.

    A bit is set if over half of all shingles, repeats included, have it set in their hash.
    A text shorter than a shingle is one shingle; a text without words gives zero.
    """
    words = raw.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    starts = [0, *(ends[:len(last) - 1] + 1).tolist()]
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE], last[at:at + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        whole = len(bits) // 255 * 255
        total += bits[:whole].reshape(-1, 255, BITS).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        total += bits[whole:].sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(last)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, fingerprint) of every row, the fingerprint as a signed long; a null text is empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(raw.as_py(), shingle_words) for raw in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    rows = raw_texts(docs, id_col, text_col)
    return rows.mapInArrow(sign, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of rows and how many of them have bits i and j both set, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            rows, both = rows + len(bits), both + (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "bit": pa.array(range(BITS), pa.int32()), "rows": pa.array([rows] * BITS, pa.int64()),
            "both": pa.array(both.tolist(), pa.list_(pa.int64())),
        })

    counted = prints.select("fingerprint").mapInArrow(count, "bit int, rows long, both array<long>")
    sums = counted.groupBy("bit").agg(
        F.sum("rows").alias("rows"), *(F.sum(F.col("both")[j]).alias(f"with_{j}") for j in range(BITS)))
    found = {row.bit: row for row in sums.collect()}
    if not found:
        return 0, np.zeros((BITS, BITS), np.int64)
    return found[0].rows, np.array([list(found[i])[2:] for i in range(BITS)])


def correlated_order(rows: int, both: np.ndarray) -> list[int]:
    """All bits, each followed by the one most correlated with it among those left."""
    share = both / max(rows, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    strength = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(left, key=lambda j: (strength[order[-1], j], -j)))
        left.remove(order[-1])
    return order


def choose_parts(rows: int, both: np.ndarray, max_distance: int) -> list[tuple[tuple[int, ...], int]]:
    """(bits, tolerance) of each part, at the lowest estimated cost.

    A part with tolerance t sends a row for every choice of t of its bits, which are left out
    of the key. Bits agree between two rows as often as their shares of ones say.
    """
    order = correlated_order(rows, both)
    ones = np.diag(both)[order] / max(rows, 1)
    agree = np.concatenate([[0], np.cumsum(np.log(ones**2 + (1 - ones)**2))])

    def cost(start: int, end: int, tolerance: int) -> float:
        width = end - start
        pairs = rows**2 / 2 * np.exp((agree[end] - agree[start]) * (width - tolerance) / width)
        return comb(width, tolerance) * (pairs + rows * ROW_COST)

    best: dict[tuple[int, int], tuple[float, list]] = {(0, 0): (0.0, [])}
    for end in range(1, BITS + 1):
        for used in range(1, max_distance + 2):
            options = [
                (best[start, used - t - 1][0] + cost(start, end, t), start, t)
                for t in range(used) for start in range(end - t)
                if (start, used - t - 1) in best]
            if options:
                value, start, t = min(options)
                best[end, used] = (value, best[start, used - t - 1][1] + [(tuple(order[start:end]), t)])
    return best[BITS, max_distance + 1][1]


def part_masks(parts: list[tuple[tuple[int, ...], int]]) -> list[int]:
    """The signed bit masks under which close fingerprints are looked up."""
    masks = []
    for bits, tolerance in parts:
        for left_out in combinations(bits, tolerance):
            mask = sum(1 << (BITS - 1 - bit) for bit in bits if bit not in left_out)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all values within ``max_distance`` of each other, one less than the
    values they connect. Found values leave the search, so dense groups cost little."""
    links, left = [], values
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            value = waiting.pop()
            near = np.bitwise_count(left ^ value) <= max_distance
            if near.any():
                links += [(int(value), int(other)) for other in left[near]]
                waiting += list(left[near])
                left = left[~near]
    return links


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that join all those within the distance.

    Rows that share a key are compared inside one task. A key with more than CELL_ROWS rows
    is dealt into blocks, and each pair of blocks is compared on its own.
    """
    masks = F.array(*(F.lit(mask) for mask in part_masks(choose_parts(*bit_statistics(prints), max_distance))))
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"))
    large = keyed.groupBy("mask", "key").count().where(F.col("count") > CELL_ROWS).select(
        "mask", "key", F.ceil(F.col("count") / CELL_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = keyed.join(large, ["mask", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "fingerprint", "mask", "key", block.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = cells.select("fingerprint", "mask", "key", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
    group = ["mask", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 5), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)], 1)
            kept = np.concatenate([kept, new])
            starts = group_starts(kept)
            yield as_links(kept[:starts[-1]], starts)
            kept = kept[starts[-1]:]
        if len(kept):
            yield as_links(kept, np.append(group_starts(kept), len(kept)))

    def group_starts(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(1)) + 1])

    def as_links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        links = [link for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()) if b - a > 1
                 for link in spanning_links(rows[a:b, 0], max_distance)]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return cells.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id): every row with its group of near duplicates.

    ``fingerprint`` is 16 hexadecimal digits. Rows are linked when their fingerprints differ
    in ``max_distance`` bits or fewer; ``component_id`` is the smallest id reachable over
    links. Texts without words share fingerprint zero and are linked like any others. A row
    with a null id belongs to its group, but never names it; a group of such rows alone has
    a null component. Repeated rows are all returned.
    """
    spark = docs.sparkSession
    signed = materialize(fingerprints(docs, id_col, text_col, shingle_words), spark)
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("key").alias("first")), spark)
    groups = connected_components(close_links(distinct, max_distance))
    root = F.coalesce("component", "fingerprint")
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", root.alias("root"))
    # Most fingerprints stand alone; only linked ones need the smallest id of their component.
    names = rooted.join(groups.select(F.col("component").alias("root")).distinct(), "root", "left_semi").groupBy(
        "root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return signed.join(named, "fingerprint").select(
        F.col("key").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
