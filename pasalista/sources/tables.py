"""Readers for the source tables, from Parquet folders or over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pasalista.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``{source_dir}/{name}.parquet`` with its declared schema.

    A declared column that is not stored raises an error, and a stored column whose type
    cannot be read as the declared type fails the scan.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    stored = spark.read.parquet(path).columns
    missing = [column for column in SCHEMAS[name].names if column not in stored]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one table over JDBC, split into ranges of ``partition_column`` when given.

    Large mark tables should be read partitioned on ``id_horario`` so that every
    executor pulls its own key range; filters written against the result are pushed
    into the database query by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    declared = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class Tables:
    """Lazily read source tables of one database extract.

    ``overrides`` replaces a table by a DataFrame already at hand, for example a
    snapshot or a table read over JDBC.
    """

    spark: SparkSession
    source_dir: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self.overrides:
            self.overrides[name] = read_table(self.spark, self.source_dir, name)
        return self.overrides[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return Tables(self.spark, self.source_dir, {**self.overrides, name: df})
