"""A consistent snapshot of the eight source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasalista.sources.schemas import SCHEMAS, SOURCE_TABLES
from pasalista.sources.tables import read_table


def snapshot_tables(spark: SparkSession, source_dir: str, snapshot_dir: str) -> DataFrame:
    """Read every source table with its declared schema and write it unchanged to
    ``{snapshot_dir}/{name}``. A stored value that does not fit its declared type
    fails the job; no row is dropped or altered. Returns table_name, n_rows,
    n_columns, counted on the written snapshot."""
    for name in SOURCE_TABLES:
        read_table(spark, source_dir, name).write.mode("overwrite").parquet(f"{snapshot_dir}/{name}")
    counts = None
    for name in SOURCE_TABLES:
        part = spark.read.schema(SCHEMAS[name]).parquet(f"{snapshot_dir}/{name}").agg(
            F.count(F.lit(1)).alias("n_rows")
        ).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(SCHEMAS[name].fields)).cast("int").alias("n_columns")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
