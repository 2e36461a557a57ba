"""Alert texts, the school of each message and the messages that cannot be published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.config import STREAK_MESSAGE_FORMAT


def slot_schools(horario: DataFrame) -> DataFrame:
    """One row per id_horario with its lowest non-NULL school (NULL if none)."""
    return horario.groupBy("id_horario").agg(F.min("id_escuela").alias("id_escuela"))


def streak_text(num_faltas: str = "num_faltas", ultima_falta: str = "ultima_falta"):
    return F.format_string(
        STREAK_MESSAGE_FORMAT, F.col(num_faltas), F.date_format(F.col(ultima_falta), "yyyy-MM-dd")
    )


def streak_alert_messages(streaks: DataFrame, horario: DataFrame) -> DataFrame:
    """Render each streak as its alert text and attach the slot's school."""
    return streaks.join(slot_schools(horario), "id_horario", "left").select(
        "id_persona", "id_horario", "id_escuela", streak_text().alias("resultado_prediccion")
    )


def with_school_status(messages: DataFrame, horario: DataFrame) -> DataFrame:
    """Messages (id_persona, id_horario, resultado_prediccion) with id_escuela and a
    reject reason: 'unknown_slot', 'null_school' or NULL when publishable."""
    schools = slot_schools(horario).withColumn("_known", F.lit(True))
    return (
        messages.drop("id_escuela")
        .join(schools, "id_horario", "left")
        .withColumn(
            "reason",
            F.when(F.col("_known").isNull(), F.lit("unknown_slot")).when(
                F.col("id_escuela").isNull(), F.lit("null_school")
            ),
        )
        .drop("_known")
    )


def publishable(messages_with_status: DataFrame) -> DataFrame:
    return messages_with_status.where(F.col("reason").isNull()).select(
        "id_persona", "id_horario", "id_escuela", "resultado_prediccion"
    )


def rejects(messages_with_status: DataFrame) -> DataFrame:
    return messages_with_status.where(F.col("reason").isNotNull()).select(
        "id_persona", "id_horario", "resultado_prediccion", "reason"
    )
