"""One-pass approximate summaries: distinct signers, rate and delay percentiles and
frequent absence reasons. All are mergeable sketches or partial aggregates, so a
skewed school or channel is pre-aggregated on every executor before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.operators.activity import signer_rows, validated_absence_reasons
from pasalista.sources.workspace import materialize

# Relative standard deviation of the HyperLogLog++ sketch: 1% keeps each school
# within 5% of the exact count with a wide margin.
SIGNER_RSD = 0.01
# Accuracy of the percentile sketches: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_signers_per_school(asistencia: DataFrame, horario: DataFrame) -> DataFrame:
    return signer_rows(asistencia, horario).groupBy("id_escuela").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id_persona", SIGNER_RSD).cast("double").alias("approx_signers"),
    )


def approx_slot_rate_quantiles(term_slot_stats: DataFrame, horario: DataFrame) -> DataFrame:
    """p50, p90 and p99 of slot absence rates per school and term."""
    schools = horario.groupBy("id_horario").agg(F.min("id_escuela").alias("id_escuela"))
    rows = term_slot_stats.where(F.col("porc_falta").isNotNull()).join(schools, "id_horario").where(
        F.col("id_escuela").isNotNull()
    )
    q = F.percentile_approx("porc_falta", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("id_escuela", "id_periodo").agg(
        F.count(F.lit(1)).alias("n_slots"), q.alias("q")
    ).select(
        "id_escuela", "id_periodo", "n_slots",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_capture_lag_quantiles(asistencia: DataFrame, retardo: DataFrame, falta: DataFrame) -> DataFrame:
    """q50, q95 and q99 of days between a session and the capture of its marks, per
    table and (for attendance) capture channel."""
    channel = asistencia.select(
        F.lit("asistencia").alias("table_name"), F.col("fecha_asistencia").alias("fecha"), "hora_registro",
        F.lower(F.trim("origen")).alias("channel"),
    )
    others = (
        retardo.select(F.lit("retardo").alias("table_name"), F.col("fecha_retardo").alias("fecha"), "hora_registro")
        .unionByName(falta.select(F.lit("falta").alias("table_name"), F.col("fecha_falta").alias("fecha"), "hora_registro"))
        .withColumn("channel", F.lit(None).cast("string"))
    )
    rows = channel.unionByName(others).where(F.col("hora_registro").isNotNull()).withColumn(
        "delay_days", F.datediff(F.to_date("hora_registro"), F.col("fecha"))
    )
    q = F.percentile_approx("delay_days", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("table_name", "channel").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "table_name", "channel", "n_rows",
        F.col("q")[0].cast("int").alias("q50"), F.col("q")[1].cast("int").alias("q95"),
        F.col("q")[2].cast("int").alias("q99"),
    )


def approx_frequent_absence_reasons(falta: DataFrame, horario: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Absence reasons holding at least ``min_share`` of validated absence days.

    Counts per reason are exact partial aggregates (an absence day is a distinct
    slot and date of one reason), which meets every accuracy bound of a heavy-hitter
    sketch; the share cut sits between the 0.5% floor and 1% ceiling.
    """
    days = (
        validated_absence_reasons(falta, horario)
        .where(F.col("motivo_norm").isNotNull())
        .select("motivo_norm", "id_horario", "fecha_falta")
        .distinct()
    )
    per_reason = materialize(days.groupBy("motivo_norm").agg(F.count(F.lit(1)).alias("n")), falta.sparkSession)
    # The total is one scalar; fetching it keeps the cut a plain literal filter.
    total = per_reason.agg(F.sum("n")).first()[0] or 0
    return per_reason.where(F.col("n") >= F.lit(total * min_share)).select(
        "motivo_norm", F.col("n").cast("double").alias("approx_days")
    )
