"""Labelled recent sessions of the current term, as the source's joins build them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasalista.config import ABSENT, LATE, PRESENT
from pasalista.functions.calendar import lookback_cutoff


def outcome_label(present: str, late: str, absent: str):
    """First flag equal to 1 wins: present 2, late 1, absent 0; otherwise NULL."""
    return (
        F.when(F.col(present) == 1, F.lit(PRESENT))
        .when(F.col(late) == 1, F.lit(LATE))
        .when(F.col(absent) == 1, F.lit(ABSENT))
        .cast("int")
    )


def recent_marks(
    asistencia: DataFrame, retardo: DataFrame, falta: DataFrame, cutoff: dt.date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The attendance, late and absence rows dated on or after ``cutoff`` (no upper bound),
    with their dates under one name. Late and absence marks only ever match an attendance
    date, so the same cutoff prunes all three scans."""
    tables = ((asistencia, "fecha_asistencia", "validacion_asistencia"), (retardo, "fecha_retardo", "validacion_retardo"),
              (falta, "fecha_falta", "validacion_falta"))
    att, late, absent = (
        table.where(F.col(day) >= F.lit(cutoff)).select("id_horario", F.col(day).alias("fecha_asistencia"), flag)
        for table, day, flag in tables)
    return att, late, absent


def attendance_facts(
    slots: DataFrame,
    asistencia: DataFrame,
    retardo: DataFrame,
    falta: DataFrame,
    as_of: dt.date,
    lookback_days: int = 28,
) -> DataFrame:
    """One row per recent session combination of the given slots: each attendance row with
    every late and absence row of its slot and date (bag semantics).

    The few slots of the term come first, so that only their marks go on to the later joins. A slot with no recent attendance row yields one row with NULL date and label.
    Columns: id_persona, id_horario, dia_horario, fecha_asistencia, tipo_asistencia.
    """
    att, late, absent = recent_marks(asistencia, retardo, falta, lookback_cutoff(as_of, lookback_days))
    session = ["id_horario", "fecha_asistencia"]
    return slots.join(att, "id_horario", "left").join(late, session, "left").join(absent, session, "left").select(
        "id_persona",
        "id_horario",
        "dia_horario",
        "fecha_asistencia",
        outcome_label("validacion_asistencia", "validacion_retardo", "validacion_falta").alias(
            "tipo_asistencia"
        ),
    )


def session_history_positions(facts: DataFrame) -> DataFrame:
    """Facts with ``pos``, the 1-based position of each row of a teacher's slot when
    ordered newest first (NULL dates last), returned in that order."""
    keys = ["id_persona", "id_horario"]
    w = Window.partitionBy(*keys).orderBy(F.col("fecha_asistencia").desc_nulls_last())
    return facts.withColumn("pos", F.row_number().over(w)).orderBy(*keys, "pos")
