"""The session table: one row per slot and date with an attendance record.

All three mark tables are folded into one additive tally per (id_horario, fecha)
with a single shuffle: row counts add up and validated flags combine with OR. The
tally is a commutative monoid, so it can be built in one pass, merged from
increments or maintained by a stream, and always gives the same sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.config import ABSENT, LATE, PRESENT
from pasalista.functions.rates import is_one
from pasalista.operators.placement import deal_out

SESSION_KEY = ["id_horario", "fecha"]
TALLY_COLUMNS = ["n_asistencia", "n_retardo", "n_falta", "present", "late", "absent"]
SESSION_COLUMNS = [
    "id_horario", "fecha", "id_persona", "id_escuela", "id_contenedor", "tipo_asistencia", "n_rows",
]


def _marks(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame) -> DataFrame:
    """The three mark tables as (id_horario, fecha, mark, valid), ``mark`` being the place of the table."""
    tables = ((asistencia, "fecha_asistencia", "validacion_asistencia"), (retardo, "fecha_retardo", "validacion_retardo"),
              (falta, "fecha_falta", "validacion_falta"))
    parts = [table.select("id_horario", F.col(day).alias("fecha"), F.lit(i).cast("tinyint").alias("mark"), is_one(flag).alias("valid"))
             for i, (table, day, flag) in enumerate(tables)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _tally_rows(marks: DataFrame) -> DataFrame:
    of = lambda i: F.col("mark") == i
    return marks.select(
        *SESSION_KEY, *[of(i).cast("bigint").alias(c) for i, c in enumerate(TALLY_COLUMNS[:3])],
        *[(of(i) & F.col("valid")).alias(c) for i, c in enumerate(TALLY_COLUMNS[3:])])


def mark_rows(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame) -> DataFrame:
    """The three mark tables as one narrow relation of per-row tallies."""
    return _tally_rows(_marks(asistencia, retardo, falta))


def fold_tallies(rows: DataFrame) -> DataFrame:
    """Combine tally rows per (id_horario, fecha)."""
    return rows.groupBy(*SESSION_KEY).agg(
        F.sum("n_asistencia").alias("n_asistencia"),
        F.sum("n_retardo").alias("n_retardo"),
        F.sum("n_falta").alias("n_falta"),
        F.bool_or("present").alias("present"),
        F.bool_or("late").alias("late"),
        F.bool_or("absent").alias("absent"),
    )


def mark_tallies(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame) -> DataFrame:
    """Per (id_horario, fecha) found in any mark table: row counts of each table and
    whether a validated present, late or absent mark exists.

    Nearly every mark is a session of its own, so marks are dealt out by slot as they are and
    combined afterwards; what follows per slot finds its sessions together."""
    return fold_tallies(_tally_rows(deal_out(_marks(asistencia, retardo, falta), "id_horario")))


def timetable(horario: DataFrame) -> DataFrame:
    """One row per slot; repeated horario rows are identical copies."""
    return horario.select("id_horario", "id_persona", "id_escuela", "id_contenedor").dropDuplicates(
        ["id_horario"]
    )


def session_label():
    return (
        F.when(F.col("present"), F.lit(PRESENT))
        .when(F.col("late"), F.lit(LATE))
        .when(F.col("absent"), F.lit(ABSENT))
        .cast("int")
    )


def sessions_from_tallies(tallies: DataFrame, horario: DataFrame, keep_tallies: bool = False) -> DataFrame:
    """Sessions: tallies with at least one attendance row whose slot is in the
    timetable, labelled present > late > absent, counting each session once."""
    out = tallies.where(F.col("n_asistencia") > 0).join(timetable(horario), "id_horario")
    cols = [
        "id_horario", "fecha", "id_persona", "id_escuela", "id_contenedor",
        session_label().alias("tipo_asistencia"), F.col("n_asistencia").alias("n_rows"),
    ]
    if keep_tallies:
        cols += ["n_retardo", "n_falta"]
    return out.select(*cols)


def session_outcomes(
    horario: DataFrame, asistencia: DataFrame, retardo: DataFrame, falta: DataFrame
) -> DataFrame:
    """Every recorded session of every slot over the whole history."""
    return sessions_from_tallies(mark_tallies(asistencia, retardo, falta), horario)


def write_sessions(sessions: DataFrame, path: str) -> None:
    """Write the session table partitioned by date.

    The rebalance hint lets adaptive execution cut the rows of each date into
    files of the advisory partition size: small dates are merged into one file
    and large ones split, instead of one file per date and writer task.
    """
    sessions.hint("rebalance", "fecha").write.mode("overwrite").partitionBy("fecha").parquet(path)
