"""Teacher and school activity beyond session labels: lateness minutes, stated
absence reasons, weekly teaching load and who signs attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.functions.rates import count_when
from pasalista.functions.text import normalize_reason, weekday_name, weekday_number
from pasalista.operators.placement import deal_out
from pasalista.operators.sessions import timetable


def late_minutes_summary(retardo: DataFrame, horario: DataFrame) -> DataFrame:
    """Per teacher of the slot: validated late marks (exact repeats once), distinct
    late days, mean and maximum minutes late."""
    marks = (
        retardo.where(F.col("validacion_retardo") == 1)
        .distinct()
        .join(timetable(horario).select("id_horario", "id_persona"), "id_horario")
    )
    return marks.groupBy("id_persona").agg(
        F.count(F.lit(1)).alias("late_marks"),
        F.countDistinct("id_horario", "fecha_retardo").alias("late_days"),
        F.avg("minutos_retardo").alias("avg_minutos"),
        F.max("minutos_retardo").alias("max_minutos"),
    )


def validated_absence_reasons(falta: DataFrame, horario: DataFrame) -> DataFrame:
    """Validated absence rows of known slots with their school and normalised reason."""
    return (
        falta.where(F.col("validacion_falta") == 1)
        .join(timetable(horario).select("id_horario", "id_escuela"), "id_horario")
        .select("id_escuela", "id_horario", "fecha_falta", normalize_reason(F.col("motivo")).alias("motivo_norm"))
    )


def absence_reason_counts(falta: DataFrame, horario: DataFrame) -> DataFrame:
    return validated_absence_reasons(falta, horario).groupBy("id_escuela", "motivo_norm").agg(
        F.countDistinct("id_horario", "fecha_falta").alias("absence_days"),
        F.count(F.lit(1)).alias("marks"),
    )


def schedule_day_normalization(horario: DataFrame) -> DataFrame:
    """Canonical weekday name and number of each slot's free-text day."""
    num = weekday_number(F.col("dia_horario"))
    return (
        horario.select("id_horario", "dia_horario")
        .dropDuplicates(["id_horario"])
        .select("id_horario", "dia_horario", weekday_name(num).alias("dia_norm"), num.cast("int").alias("dia_num"))
    )


def teacher_weekly_load(horario: DataFrame) -> DataFrame:
    slots = horario.dropDuplicates(["id_horario"]).withColumn("dia_num", weekday_number(F.col("dia_horario")).cast("int"))
    return slots.groupBy("id_persona", "id_contenedor", "dia_num").agg(
        F.countDistinct("id_horario").alias("slots"), F.countDistinct("id_escuela").alias("schools")
    )


def substitute_coverage(asistencia: DataFrame, horario: DataFrame) -> DataFrame:
    """Per school: sessions, sessions signed by anyone, and signed by someone other
    than the slot's teacher."""
    slots = timetable(horario).select("id_horario", F.col("id_persona").alias("teacher"), "id_escuela")
    signer = F.col("id_persona")
    per_session = (
        deal_out(asistencia.select("id_horario", "fecha_asistencia", "id_persona"), "id_horario")
        .join(slots, "id_horario")
        .groupBy("id_escuela", "id_horario", "fecha_asistencia")
        .agg(
            F.bool_or(signer.isNotNull()).alias("signed"),
            F.bool_or(F.coalesce(signer != F.col("teacher"), F.lit(False))).alias("other"),
        )
    )
    return per_session.groupBy("id_escuela").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_when(F.col("signed")).alias("signed_sessions"),
        count_when(F.col("other")).alias("other_signed_sessions"),
    ).withColumn(
        "other_share",
        F.try_divide(F.col("other_signed_sessions").cast("double"), F.col("signed_sessions").cast("double")),
    )


def signer_rows(asistencia: DataFrame, horario: DataFrame) -> DataFrame:
    """Attendance rows of known slots with the slot's school and the signer."""
    return asistencia.select("id_horario", "id_persona").join(
        timetable(horario).select("id_horario", "id_escuela"), "id_horario"
    )


