"""How often streak alerts come true: whether the alerted slot was absent again soon.

An alert published on ``as_of`` for a slot is followed when the slot has a session
labelled absent dated after ``as_of`` and at most ``horizon_days`` later. Instead of
pairing every alert of a slot with every later absence of that slot (a product that
grows with both), each absence date is expanded into the ``horizon_days`` alert
dates it answers, collapsed to one row per (slot, alert date), and joined to the
alerts on that equality. The expansion is bounded by the horizon per absence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.config import ABSENT
from pasalista.functions.rates import count_when, rate

FOLLOWUP_COLUMNS = ["as_of", "id_persona", "id_horario", "num_faltas", "ultima_falta", "followed"]
PRECISION_COLUMNS = ["as_of", "alerts", "followed", "precision", "window_complete"]


def answered_alert_days(sessions: DataFrame, horizon_days: int = 7) -> DataFrame:
    """One row per (id_horario, as_of) such that the slot has an absent session in
    (as_of, as_of + horizon_days]."""
    absent = sessions.where(F.col("tipo_asistencia") == ABSENT).select("id_horario", "fecha")
    days = F.sequence(F.date_sub("fecha", horizon_days), F.date_sub("fecha", 1))
    return (
        absent.select("id_horario", F.explode(days).alias("as_of"))
        .groupBy("id_horario", "as_of")
        .agg(F.lit(True).alias("followed"))
    )


def alert_followups(alerts: DataFrame, sessions: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Every alert row with ``followed``: whether an absence of its slot came within
    the horizon after the alert date."""
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    answered = answered_alert_days(sessions, horizon_days)
    return (
        alerts.join(answered, ["id_horario", "as_of"], "left")
        .withColumn("followed", F.coalesce("followed", F.lit(False)))
        .select(*FOLLOWUP_COLUMNS)
    )


def end_of_records(asistencia: DataFrame, busy_share: float = 0.1) -> dt.date | None:
    """The last date with at least ``busy_share`` of the busiest date's attendance rows, so
    that a few mistyped dates after the records' end do not count."""
    days = asistencia.where(F.col("fecha_asistencia").isNotNull()).groupBy("fecha_asistencia").count()
    busiest = days.agg(F.max("count")).first()[0]
    if busiest is None:
        return None
    return days.where(F.col("count") >= busy_share * busiest).agg(F.max("fecha_asistencia")).first()[0]


def alert_precision(
    followups: DataFrame, observed_through: dt.date | None, horizon_days: int = 7
) -> DataFrame:
    """Per alert date: alerts, alerts followed by an absence and their share.

    ``window_complete`` says whether the records reach the end of the horizon
    (``observed_through`` is the last date they cover); a day whose
    window runs past the records can only gain follow-ups later.
    """
    end = F.date_add("as_of", horizon_days)
    complete = F.lit(False) if observed_through is None else end <= F.lit(observed_through)
    return (
        followups.groupBy("as_of")
        .agg(F.count(F.lit(1)).alias("alerts"), count_when(F.col("followed")).alias("followed"))
        .withColumns({"precision": rate("followed", "alerts"), "window_complete": complete})
        .select(*PRECISION_COLUMNS)
    )
