"""The weekly timetable as intervals of minutes: who teaches when, and which classes of
one teacher overlap.

Two classes overlap when they fall on the same weekday and each starts before the other
ends; classes that only touch do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pasalista.functions.text import weekday_number

TIME = ["dia_num", "inicio", "fin"]


def minute_of_day(text: Column) -> Column:
    """Minutes since midnight of an 'HH:MM' text; NULL for anything else."""
    hour, minute = F.substring(text, 1, 2).try_cast("int"), F.substring(text, 4, 2).try_cast("int")
    return F.when(text.rlike(r"^([01]\d|2[0-3]):[0-5]\d$"), hour * 60 + minute)


def overlaps(start: Column, end: Column, other_start: Column, other_end: Column) -> Column:
    return (start < other_end) & (other_start < end)


def class_times(horario: DataFrame) -> DataFrame:
    """One row per slot with its weekday number and its start and end in minutes (each NULL
    if unreadable). Repeated rows of a slot count once."""
    return horario.dropDuplicates(["id_horario"]).select(
        "id_horario", "id_persona", "id_escuela", "id_contenedor",
        weekday_number(F.col("dia_horario")).cast("int").alias("dia_num"),
        minute_of_day(F.col("hora_inicio")).alias("inicio"), minute_of_day(F.col("hora_fin")).alias("fin"))


def timed(classes: DataFrame) -> DataFrame:
    """The classes whose weekday and times are known."""
    return classes.dropna(subset=TIME)


def _inverted_overlaps(kinds: DataFrame, group: list[str]) -> DataFrame:
    """Overlaps of intervals that end no later than they start. Such an interval overlaps
    only proper ones around it, so these few are compared with their group's proper ones."""
    a, b = kinds.where("inicio >= fin").alias("a"), kinds.where("inicio < fin").alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in group]
    pairs = a.join(b, [*same, overlaps(*map(F.col, ("a.inicio", "a.fin", "b.inicio", "b.fin")))])
    sides = [pairs.select(*[F.col(f"{x}.{c}").alias(c) for c in (*group, "inicio", "fin")], F.col(f"{y}.n").alias("overlaps"))
             for x, y in (("a", "b"), ("b", "a"))]
    return sides[0].unionByName(sides[1])


def count_overlaps(classes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``overlaps``: how many other classes with equal ``keys`` each class overlaps.

    No pairs are formed. Of a group's classes that start before this one ends, all that do
    not end by its start overlap it, itself included. Both numbers are running sums over the
    minutes at which the group's classes start or end, 1,440 a day at most, so a teacher
    with a tenth of all classes costs no more than that.
    """
    group = [*keys, "dia_num"]
    kinds = timed(classes).groupBy(*group, "inicio", "fin").agg(F.count(F.lit(1)).alias("n"))
    at = [F.struct(F.col("inicio").alias("minute"), F.col("n").alias("starting"), F.lit(0).cast("long").alias("ending")),
          F.struct(F.col("fin").alias("minute"), F.lit(0).cast("long").alias("starting"), F.col("n").alias("ending"))]
    moments = kinds.where("inicio < fin").select(*group, "inicio", "fin", F.explode(F.array(*at)).alias("at")).select(
        *group, "inicio", "fin", "at.*")
    minutes = Window.partitionBy(*group).orderBy("minute")
    started = F.sum("starting").over(minutes.rangeBetween(Window.unboundedPreceding, -1))
    ended = F.sum("ending").over(minutes.rangeBetween(Window.unboundedPreceding, 0))
    proper = moments.select(
        *group, "inicio", "fin",
        F.when(F.col("ending") > 0, F.coalesce(started, F.lit(0)) - 1).otherwise(-ended).alias("overlaps"))
    found = proper.unionByName(_inverted_overlaps(kinds, group)).groupBy(*group, "inicio", "fin").agg(
        F.sum("overlaps").alias("overlaps"))
    return timed(classes).join(found, [*group, "inicio", "fin"], "left").withColumn(
        "overlaps", F.coalesce("overlaps", F.lit(0)))


def timetable_conflicts(horario: DataFrame, contenedor: DataFrame) -> DataFrame:
    """Slots that overlap other slots of their teacher in the same term, with their number.

    Slots of unknown containers and slots without a readable day or time are left out.
    """
    terms = contenedor.select("id_contenedor", "id_periodo").distinct()
    classes = class_times(horario).join(terms, "id_contenedor")
    return count_overlaps(classes, ["id_persona", "id_periodo"]).where("overlaps > 0").select(
        "id_horario", "id_persona", "id_periodo", "overlaps")
