"""Where jobs keep intermediate and output tables: the shared folder that the
cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; every executor can reach it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pasalista/{job}/{uuid.uuid4().hex}"


def materialize(df, spark: SparkSession):
    """Write ``df`` as a Parquet table in a fresh folder of the shared folder and
    read it back: the result has no lineage, so a lost executor never forces the
    plan behind it to be recomputed, and it is computed exactly once. The shuffle
    files of that plan are not needed again and go as soon as the table is written."""
    path = new_run_dir(spark, "stage")
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
