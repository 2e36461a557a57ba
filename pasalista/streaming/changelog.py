"""A keyed changelog sink for streaming aggregates."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasalista.operators.placement import deal_out

BATCH = "batch"
_BASE_ENTRY = "upto bigint, path string"


class Changelog:
    """Rows written per micro-batch under ``root/batch=<id>``; the current table
    holds, for each key, the row of the latest batch that wrote the key.

    With ``group_keys`` the table is read by :meth:`latest_groups` instead: a
    batch replaces all rows of every group it writes.

    Every ``compact_every`` batches, :meth:`write` folds the batches so far into a
    base: the rows still live under the table's reading rule, with their batch
    ids. Reads then take the newest committed base and only the later batch
    folders (pruned on the batch partition column), so a long-running stream does
    not re-read its whole history on every read. A base counts once its entry in
    ``root/_bases`` is written after its data; earlier batch folders are left in
    place for audit, and removing them is an operations task.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType,
                 group_keys: list[str] | None = None, compact_every: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.group_keys = group_keys
        self.compact_every = compact_every

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        df.select([f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/{BATCH}={batch_id}"
        )
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{BATCH}={batch_id}")

    def _base(self) -> tuple[int, str] | None:
        try:
            entries = self.spark.read.schema(_BASE_ENTRY).parquet(f"{self.root}/_bases")
        except AnalysisException:
            return None
        newest = entries.orderBy(F.col("upto").desc()).first()
        return None if newest is None else (int(newest["upto"]), newest["path"])

    def history(self) -> DataFrame:
        full = self._full_schema()
        try:
            batches = self.spark.read.schema(full).parquet(self.root)
        except AnalysisException:
            batches = self.spark.createDataFrame([], full)
        base = self._base()
        if base is None:
            return batches
        upto, path = base
        return self.spark.read.schema(full).parquet(path).unionByName(batches.where(F.col(BATCH) > upto))

    def compact(self, upto: int) -> None:
        """Fold all batches up to ``upto`` into a new committed base."""
        hist = self.history().where(F.col(BATCH) <= upto)
        live = self._latest_group_rows(hist) if self.group_keys else self._latest_rows(hist, keep_batch=True)
        path = f"{self.root}/_base/upto={upto}-{uuid.uuid4().hex}"
        live.write.parquet(path)
        self.spark.createDataFrame([(upto, path)], _BASE_ENTRY).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_bases"
        )

    def _latest_rows(self, hist: DataFrame, keep_batch: bool = False, n: int | None = None) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys] + ([BATCH] if keep_batch else [])
        latest = deal_out(hist, *self.keys, n=n).groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def _latest_group_rows(self, hist: DataFrame, group_keys: list[str] | None = None) -> DataFrame:
        keys = group_keys or self.group_keys
        last = hist.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
        return hist.join(last, [*keys, BATCH])

    def current(self, only: DataFrame | None = None) -> DataFrame:
        """The latest row of each key; with ``only`` (a frame of key columns), of
        those keys alone. The keys are applied before the aggregation, so a batch
        that touches few keys shuffles only their rows."""
        hist = self.history()
        n = hist.count()
        if only is not None:
            hist = hist.join(only, list(only.columns), "left_semi")
        return self._latest_rows(hist, n=n)

    def latest_groups(self, group_keys: list[str] | None = None) -> DataFrame:
        """All rows of the latest batch that wrote each group (a group's rows are
        replaced as a whole)."""
        return self._latest_group_rows(self.history(), group_keys).select([f.name for f in self.schema.fields])
