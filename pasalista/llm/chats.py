"""Chat logs to training texts, without the snapshots that logging leaves behind.

Services often log a conversation again after every turn. Such a snapshot is a prefix of a
longer conversation; rolling hashes over the turns find all of them with one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_hash(salt: int) -> Column:
    """Hash of one turn at its place; decimal, so that sums of any length are exact."""
    return F.xxhash64(F.lit(salt), "place", "role", "said").cast("decimal(20,0)")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv, place, prefix): a 128-bit hash of the first ``place`` turns, at every place.

    ``turns`` has conv, turn, role and said, the hash of the text. Repeated rows count once.
    """
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "said")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    row = F.struct("turn", "role", "said")
    placed = turns.withColumn("new", (~row.eqNullSafe(F.lag(row).over(in_order))).cast("int")).withColumn(
        "place", F.sum("new").over(so_far)).where("new = 1")
    rolled = [F.sum(_turn_hash(salt)).over(so_far) for salt in (1, 2)]
    return placed.select("conv", "place", F.struct(*rolled).alias("prefix"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv, places) of the conversations that are no prefix of a longer one; of equal ones
    the one with the smallest id."""
    prefixes = prefix_hashes(turns)
    sizes = prefixes.groupBy("conv").agg(F.max_by("prefix", "place").alias("prefix"), F.max("place").alias("places"))
    whole = sizes.groupBy("places", "prefix").agg(F.min("conv").alias("conv"))
    last = F.lead("place").over(Window.partitionBy("conv").orderBy("place")).isNull()
    inner = prefixes.withColumn("last", last).where(~F.col("last")).select("place", "prefix").distinct()
    return whole.join(inner, (whole["places"] == inner["place"]) & (whole["prefix"] == inner["prefix"]), "left_anti")


def render_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, n_turns, rendered): one training text for each conversation worth keeping.

    Turns follow their number, then role and text; repeated rows count once. A null role is
    "user", a null text empty. Nothing says that turns without an id belong together, so each is
    a conversation of its own, which yields to any equal one with an id. Marker strings inside a
    role or text are broken up, so neither can forge a turn. Texts of any length stay whole.
    """
    rows = turns.select(
        turns[conv_col].alias("id"), turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col], F.lit("user")).alias("role"), F.coalesce(turns[text_col], F.lit("")).alias("text"))
    alone = F.when(F.col("id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = rows.select(F.struct(F.col("id").isNull().alias("no_id"), "id", alone.alias("alone")).alias("conv"), "turn", "role", "text")
    kept = longest_conversations(rows.select("conv", "turn", "role", F.xxhash64("text").alias("said"))).select(
        F.col("conv").alias("kept"), "places")
    whole = rows.join(kept, rows["conv"].eqNullSafe(kept["kept"]))
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    safe = lambda text: F.replace(text, F.lit("<|"), F.lit("< |"))
    rendered = F.transform("turns", lambda turn: F.concat(
        F.lit(TURN_START), safe(turn["role"]), F.lit("\n"), safe(turn["text"]), F.lit(f"{TURN_END}\n")))
    return whole.groupBy("conv").agg(ordered.alias("turns")).select(
        F.col("conv.id").alias(conv_col), F.size("turns").alias("n_turns"), F.array_join(rendered, "").alias("rendered"))
