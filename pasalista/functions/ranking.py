"""Row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_shuffled_order(rows: DataFrame, keys: list[str], row_id: Column, name: str, buckets: int = 64) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group of ``keys``, in an order that hashes of the
    group and ``row_id`` decide. ``row_id`` must tell a group's rows apart.

    Each group is dealt over ``buckets`` windows and their sizes are summed up, so a group
    with a large share of all rows never meets in one task.
    """
    spread = rows.withColumn("_order", F.xxhash64(*keys, row_id)).withColumn(
        "_bucket", F.pmod("_order", F.lit(buckets)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_order", row_id)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return spread.withColumn("_place", F.row_number().over(inside)).join(sizes, [*keys, "_bucket"]).withColumn(
        name, F.col("_before") + F.col("_place")).drop("_order", "_bucket", "_place", "_before")
