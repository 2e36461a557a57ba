"""Sinks: a versioned Parquet table for atomic replacement, appends, and JDBC."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasalista.sources.workspace import materialize

VERSION = "version"


class PublishedTable(Protocol):
    """Where a job publishes its rows, and reads back what is there."""

    def replace(self, df: DataFrame) -> object: ...

    def append(self, df: DataFrame) -> object: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class JdbcTable:
    """A database table. Rows are written to the shared folder first, so that a failing
    computation leaves the table as it was."""

    spark: SparkSession
    url: str
    table: str
    properties: dict[str, str]

    def replace(self, df: DataFrame) -> None:
        write_jdbc_replace(materialize(df, self.spark), self.url, self.table, self.properties)

    def append(self, df: DataFrame) -> None:
        write_jdbc_append(materialize(df, self.spark), self.url, self.table, self.properties)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)


class VersionedTable:
    """A Parquet table whose every replacement is written as a new folder
    ``version=N`` under ``root``; readers see only the newest committed version.

    A version holds one or more parts (``version=N/part=K``): a replacement writes
    part 0 of a new version, an append writes the next part of the current one, so
    an append touches no earlier rows. A part is committed by a one-row entry in
    ``root/_manifest`` written after its data job has succeeded; readers read only
    committed parts, so an interrupted computation or write leaves the table as it
    was. The entry also records the schema, so an empty part reads back with its
    columns, and an optional note (for instance the capture watermark the part
    brings the table to), which is committed together with the part. Earlier versions are kept for audit and roll-back; pruning them is an
    operations task.
    """

    _ENTRY = "version bigint, part bigint, schema string, note string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest = f"{self.root}/_manifest"

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self._ENTRY).parquet(self._manifest)
        except AnalysisException:
            return None

    def _latest_parts(self) -> list:
        """Committed parts of the newest version (one manifest row per part)."""
        entries = self._entries()
        if entries is None:
            return []
        newest = entries.agg(F.max(VERSION)).first()[0]
        if newest is None:
            return []
        return entries.where(F.col(VERSION) == newest).orderBy("part").collect()

    def latest_version(self) -> int | None:
        parts = self._latest_parts()
        return int(parts[0][VERSION]) if parts else None

    def notes(self) -> list[str | None]:
        """The notes of the newest version's committed parts, in part order."""
        return [p["note"] for p in self._latest_parts()]

    def read(self) -> DataFrame:
        parts = self._latest_parts()
        if not parts:
            raise FileNotFoundError(f"no committed version under {self.root}")
        schema = T.StructType.fromJson(json.loads(parts[0]["schema"]))
        paths = [self._path(int(p[VERSION]), int(p["part"])) for p in parts]
        return self.spark.read.schema(schema).parquet(*paths)

    def _path(self, version: int, part: int) -> str:
        return f"{self.root}/{VERSION}={version}/part={part}"

    def _write(self, df: DataFrame, version: int, part: int, note: str | None) -> None:
        df.write.mode("overwrite").parquet(self._path(version, part))
        entry = self.spark.createDataFrame([(version, part, df.schema.json(), note)], self._ENTRY)
        entry.coalesce(1).write.mode("append").parquet(self._manifest)

    def replace(self, df: DataFrame, note: str | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns its number."""
        version = (self.latest_version() or 0) + 1
        self._write(df, version, 0, note)
        return version

    def append(self, df: DataFrame, note: str | None = None) -> int:
        """Add ``df``'s rows to the current version as a new committed part."""
        parts = self._latest_parts()
        if not parts:
            return self.replace(df, note)
        version = int(parts[0][VERSION])
        self._write(df, version, max(int(p["part"]) for p in parts) + 1, note)
        return version


def write_jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       num_partitions: int = 8, batch_size: int = 1000) -> None:
    """Replace a database table's rows over JDBC with a truncating overwrite.

    The caller must pass a materialised DataFrame (checkpointed or read back from
    a written table): Spark truncates before evaluating the plan, so a late failure
    in the computation would otherwise leave the table empty.
    """
    writer = (
        df.coalesce(num_partitions).write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", table)
        .option("truncate", "true").option("batchsize", str(batch_size))
    )
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def write_jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                      num_partitions: int = 8, batch_size: int = 1000) -> None:
    writer = (
        df.coalesce(num_partitions).write.format("jdbc").mode("append")
        .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    )
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
