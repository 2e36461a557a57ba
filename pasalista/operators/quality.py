"""Data-quality findings on marks, timetable, terms and the predictions table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.functions.calendar import lookback_cutoff, weekday_monday0
from pasalista.operators.placement import deal_out
from pasalista.operators.sessions import SESSION_KEY, timetable
from pasalista.sources.schemas import MARK_TABLES


def marks_long(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame) -> DataFrame:
    """The three mark tables stacked: table_name, id_horario, fecha, flag, hora_registro."""
    tables = {"asistencia": asistencia, "retardo": retardo, "falta": falta}
    out = None
    for name, (date_col, flag_col) in MARK_TABLES.items():
        part = tables[name].select(
            F.lit(name).alias("table_name"), "id_horario", F.col(date_col).alias("fecha"),
            F.col(flag_col).alias("flag"), "hora_registro",
        )
        out = part if out is None else out.unionByName(part)
    return out


def slot_ids(horario: DataFrame) -> DataFrame:
    return horario.select("id_horario").distinct()


def mark_quarantine(
    asistencia: DataFrame, retardo: DataFrame, falta: DataFrame, horario: DataFrame, as_of: dt.date
) -> DataFrame:
    """One row per mark row and rule it fails: unknown_slot, bad_flag, future_date."""
    known = slot_ids(horario).withColumn("_known", F.lit(True))
    marks = marks_long(asistencia, retardo, falta).join(known, "id_horario", "left")
    reasons = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_slot")),
        F.when(F.col("flag").isNull() | ~F.col("flag").isin(0, 1), F.lit("bad_flag")),
        F.when(F.col("fecha") > F.lit(as_of), F.lit("future_date")),
    )
    return marks.select(
        "table_name", "id_horario", "fecha", "hora_registro",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def clean_marks(table: DataFrame, name: str, horario: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows of one mark table that fail no quarantine rule, with all their columns."""
    date_col, flag_col = MARK_TABLES[name]
    return table.join(slot_ids(horario), "id_horario", "left_semi").where(
        F.col(flag_col).isin(0, 1) & (F.col(date_col) <= F.lit(as_of))
    )


def off_schedule_sessions(sessions: DataFrame, days: DataFrame) -> DataFrame:
    """Sessions dated on a weekday other than the slot's readable scheduled day."""
    actual = weekday_monday0(F.col("fecha")).cast("int")
    return (
        sessions.join(days.where(F.col("dia_num").isNotNull()).select("id_horario", "dia_num"), "id_horario")
        .withColumn("dia_semana", actual)
        .where(F.col("dia_semana") != F.col("dia_num"))
        .select("id_horario", "fecha", "dia_num", "dia_semana", "tipo_asistencia")
    )


def unlabelled_sessions(sessions_with_tallies: DataFrame) -> DataFrame:
    return sessions_with_tallies.where(F.col("tipo_asistencia").isNull()).select(
        "id_horario", "fecha", "id_escuela",
        F.col("n_rows").alias("n_asistencia"), "n_retardo", "n_falta",
    )


def conflicting_mark_sessions(tallies: DataFrame, horario: DataFrame) -> DataFrame:
    held = F.col("present").cast("int") + F.col("late").cast("int") + F.col("absent").cast("int")
    return (
        tallies.join(slot_ids(horario), "id_horario", "left_semi")
        .where(held >= 2)
        .select(*SESSION_KEY, "present", "late", "absent")
    )


def invisible_absences(tallies: DataFrame, horario: DataFrame) -> DataFrame:
    return (
        tallies.join(slot_ids(horario), "id_horario", "left_semi")
        .where((F.col("n_asistencia") == 0) & (F.col("late") | F.col("absent")))
        .select(*SESSION_KEY, "late", "absent")
    )


def duplicate_marks(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame) -> DataFrame:
    """Slot-days with more than one row in a mark table. Rows are dealt out by slot once;
    whole rows are grouped first (NULLs compare equal there), so repeats are counted without
    a distinct-per-group sort."""
    tables = {"asistencia": asistencia, "retardo": retardo, "falta": falta}
    out = None
    for name, (date_col, flag_col) in MARK_TABLES.items():
        df = deal_out(tables[name], "id_horario")
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = whole.groupBy("id_horario", F.col(date_col).alias("fecha")).agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.countDistinct(flag_col).alias("n_flags"),
        ).where(F.col("n_rows") > 1).select(
            F.lit(name).alias("table_name"), "id_horario", "fecha", "n_rows",
            (F.col("n_rows") - F.col("_distinct")).alias("exact_repeats"), "n_flags",
        )
        out = part if out is None else out.unionByName(part)
    return out


def future_dated_marks(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        marks_long(asistencia, retardo, falta)
        .where(F.col("fecha") > F.lit(as_of))
        .select(
            "table_name", "id_horario", "fecha", "hora_registro",
            F.datediff(F.col("fecha"), F.lit(as_of)).alias("days_ahead"),
        )
    )


def late_captured_marks(
    asistencia: DataFrame, retardo: DataFrame, falta: DataFrame, max_delay_days: int = 7
) -> DataFrame:
    delay = F.datediff(F.to_date(F.col("hora_registro")), F.col("fecha"))
    return (
        marks_long(asistencia, retardo, falta)
        .where(F.col("hora_registro").isNotNull())
        .withColumn("delay_days", delay)
        .where(F.col("delay_days") > max_delay_days)
        .select("table_name", "id_horario", "fecha", "hora_registro", "delay_days")
    )


def sessions_per_slot(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("id_horario").agg(F.count(F.lit(1)).alias("sessions"))


def unknown_teacher_slots(horario: DataFrame, persona: DataFrame, sessions: DataFrame) -> DataFrame:
    return (
        timetable(horario)
        .join(persona.select("id_persona"), "id_persona", "left_anti")
        .join(sessions_per_slot(sessions), "id_horario", "left")
        .select(
            "id_horario", "id_persona", "id_contenedor", "id_escuela",
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        )
    )


def slots_without_school(horario: DataFrame, sessions: DataFrame) -> DataFrame:
    no_school = horario.groupBy("id_horario").agg(
        F.max("id_escuela").alias("_any"), F.first("id_persona").alias("id_persona"),
        F.first("id_contenedor").alias("id_contenedor"),
    ).where(F.col("_any").isNull())
    return no_school.join(sessions_per_slot(sessions), "id_horario", "left").select(
        "id_horario", "id_persona", "id_contenedor",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
    )


def orphan_mark_slots(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame, horario: DataFrame) -> DataFrame:
    return (
        marks_long(asistencia, retardo, falta)
        .join(slot_ids(horario), "id_horario", "left_anti")
        .groupBy("table_name", "id_horario")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("fecha").alias("first_fecha"), F.max("fecha").alias("last_fecha"))
    )


def predictions_audit(predicciones: DataFrame) -> DataFrame:
    text = F.col("resultado_prediccion")
    kind = (
        F.when(text.startswith("ALERTA:"), F.lit("alerta"))
        .when(text == "ALTA PROBABILIDAD DE FALTA HOY", F.lit("alta"))
        .when(text == "PROBABLE FALTA HOY", F.lit("probable"))
        .when(text == "POSIBLE RETARDO HOY", F.lit("retardo"))
        .otherwise(F.lit("otro"))
    )
    whole = predicciones.groupBy(*predicciones.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("kind", kind)
    return whole.groupBy("fecha_prediccion", "kind").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.countDistinct("id_horario").alias("slots"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def slots_without_recent_records(
    slots: DataFrame, asistencia: DataFrame, as_of: dt.date, lookback_days: int = 28
) -> DataFrame:
    """Current-container slots with no attendance row from the cutoff to ``as_of``,
    with the slot's last attendance date up to ``as_of``."""
    cutoff = lookback_cutoff(as_of, lookback_days)
    upto = asistencia.where(F.col("fecha_asistencia") <= F.lit(as_of)).select("id_horario", "fecha_asistencia")
    recent = upto.where(F.col("fecha_asistencia") >= F.lit(cutoff)).select("id_horario")
    last = upto.groupBy("id_horario").agg(F.max("fecha_asistencia").alias("last_fecha"))
    return (
        slots.select("id_horario", "id_persona", "id_escuela")
        .dropDuplicates(["id_horario"])
        .join(recent, "id_horario", "left_anti")
        .join(last, "id_horario", "left")
    )


