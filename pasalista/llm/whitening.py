"""Whitening of embeddings: coordinates without correlation and with unit variance, along the
directions of largest variance.

Entries are read on a fixed grid of whole numbers, so that sums over any number of rows are
exact. The directions come from all distinct vectors: every task reduces its centred rows to
one triangular factor by QR, such factors are stacked and reduced again until one is left,
and its singular vectors are the directions. Only sums and that factor reach the driver;
their size depends on the length of a vector alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasalista.llm.singular import right_singular_vectors
from pasalista.sources.workspace import materialize

GRID, ORIGIN = 64, 1_000_000
LARGEST = 2.0**52  # entries beyond this are moved to it
ROWS_AT_ONCE = 4096


def usable(vector: Column) -> Column:
    """True for vectors with entries, none of them null or not finite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _pack(entries: np.ndarray) -> list[bytes]:
    """Each row of grid steps as bytes, in the narrowest integers that hold it; equal rows
    have equal bytes."""
    top = np.maximum(entries.max(1), -1 - entries.min(1))
    kinds = np.where(top < 2**15, 2, np.where(top < 2**31, 4, 8))
    small, middle = entries.astype(np.int16), entries.astype(np.int32)
    return [{2: small, 4: middle, 8: entries}[kind][i].tobytes() for i, kind in enumerate(kinds.tolist())]


def _unpack(packed: list[bytes], size: int) -> np.ndarray:
    rows = np.empty((len(packed), size), np.int64)
    for i, raw in enumerate(packed):
        rows[i] = np.frombuffer(raw, f"i{len(raw) // size}")
    return rows + ORIGIN


def grid_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    """(id, packed): the vectors of this length on the grid."""
    chosen = rows.select(rows[id_col].alias("key"), rows[vector_col].cast("array<double>").alias("vector"))
    chosen = chosen.where(usable(F.col("vector")) & (F.size("vector") == size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                steps = np.floor(GRID * np.clip(entries, -LARGEST / GRID, LARGEST / GRID)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_pack(steps), pa.binary())], names=["key", "packed"])

    return chosen.mapInArrow(run, T.StructType([chosen.schema["key"], T.StructField("packed", T.BinaryType())]))


def _blocks(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part, _unpack(part.column(column).to_pylist(), size)


@dataclass(frozen=True)
class Centre:
    """The number of distinct vectors and the exact sum of each of their entries."""

    n: int
    sums: tuple[int, ...]

    def differences(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean. The whole part is taken off first, as integers."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (rows - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact squared distance of n times each row from the sums, None beyond 64 bits."""
        largest = self.n * int(np.abs(rows).max()) + max(map(abs, self.sums))
        kind = np.int64 if largest < 2**62 else object
        apart = rows.astype(kind) * self.n - np.array(self.sums, kind)
        if kind is np.int64 and int(np.abs(apart).max()) ** 2 * rows.shape[1] >= 2**63:
            apart = apart.astype(object)
        return [int(d) if d < 2**63 else None for d in (apart * apart).sum(1)]


def _centre(distinct: DataFrame, size: int) -> Centre | None:
    """Sums taken in two halves, so that no task's sum leaves 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches, 0, size):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.full(size, len(rows))), pa.array(
                (rows >> 32).sum(0)), pa.array((rows & 0xFFFFFFFF).sum(0))], names=["entry", "n", "high", "low"])

    parts = distinct.mapInArrow(run, "entry long, n long, high long, low long")
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)"))
    sums = parts.groupBy("entry").agg(exact("n"), exact("high"), exact("low")).orderBy("entry").collect()
    return Centre(int(sums[0][1]), tuple((int(r[2]) << 32) + int(r[3]) for r in sums)) if sums else None


def _triangle(blocks: Iterator[np.ndarray], size: int) -> np.ndarray:
    factor = np.zeros((size, size))
    for rows in blocks:
        factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
    return factor


def _factor(distinct: DataFrame, centre: Centre, size: int, at_once: int = 64) -> np.ndarray:
    """The triangular factor of all centred rows: one for each task, then one of up to
    ``at_once`` tasks' factors, then one of all these."""

    def reduce_with(blocks_of: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            factor = _triangle(blocks_of(batches), size)
            yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], names=["factor"])

        return run

    rows = reduce_with(lambda batches: (centre.differences(rows) for _, rows in _blocks(batches, 0, size)))
    factors = reduce_with(lambda batches: (
        np.frombuffer(raw).reshape(size, size) for batch in batches for raw in batch.column(0).to_pylist()))
    found = distinct.mapInArrow(rows, "factor binary").repartition(at_once).mapInArrow(factors, "factor binary")
    return np.frombuffer(found.repartition(1).mapInArrow(factors, "factor binary").first()[0]).reshape(size, size)


def _identity_error(distinct: DataFrame, centre: Centre, directions: np.ndarray) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity."""
    size, count = directions.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks(batches, 0, size):
            white = np.hstack([centre.differences(rows) @ directions, np.ones((len(rows), 1))])
            products = white.T @ white
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], names=["at", "sum"])

    sums = distinct.mapInArrow(run, "at long, sum double").groupBy("at").agg(F.sum("sum")).orderBy("at").collect()
    products = np.array([row[1] for row in sums]).reshape(count + 1, count + 1) / centre.n
    mean = products[:-1, -1]
    return float(np.abs(products[:-1, :-1] - np.outer(mean, mean) - np.eye(count)).max())


def whiten(rows: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and direction: (id, component, n, deviation, whitened,
    explained, identity_error).

    Vectors that are null or empty, or hold a null or non-finite entry, are left out, and so are
    those that differ in length from most others. Repeated vectors count once for ``n``, the
    mean and the directions, and have rows of their own in the result; so have null and repeated
    ids. ``component`` 1 has the largest variance, ``explained`` is its share of all variance.
    Directions without variance cannot be whitened: there are as many components as others,
    and none if all vectors are equal. ``deviation`` is NULL where it does not fit 64 bits.
    """
    spark = rows.sparkSession
    schema = T.StructType([T.StructField(id_col, rows.schema[id_col].dataType)]).add("component", "integer").add("n", "long").add(
        "deviation", "long").add("whitened", "double").add("explained", "double").add("identity_error", "double")
    lengths = rows.where(usable(rows[vector_col])).groupBy(F.size(rows[vector_col]).alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    size = usual["size"]
    vectors = grid_vectors(rows, id_col, vector_col, size)
    distinct = materialize(vectors.select("packed").distinct(), spark)
    centre = _centre(distinct, size)
    factor = _factor(distinct, centre, size)
    squares, right = right_singular_vectors(factor, components)
    if not len(squares):
        return spark.createDataFrame([], schema)
    directions = right / np.sqrt(squares / centre.n)
    explained, count = squares / np.square(factor).sum(), len(squares)
    error = _identity_error(distinct, centre, directions)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, entries in _blocks(batches, 1, size):
            repeated = np.repeat(np.arange(len(entries)), count)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(repeated)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(entries))),
                pa.array(np.full(len(repeated), centre.n)), pa.array(centre.deviations(entries), pa.int64()).take(pa.array(repeated)),
                pa.array((centre.differences(entries) @ directions).ravel()), pa.array(np.tile(explained, len(entries))),
                pa.array(np.full(len(repeated), error))], names=schema.names)

    return vectors.mapInArrow(project, schema)
