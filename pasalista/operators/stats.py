"""Per-slot counts and rates of the recent sessions, and the run's input checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasalista.config import ABSENT, LATE
from pasalista.functions.calendar import term_of
from pasalista.functions.rates import count_when, rate

SLOT_KEY = ["id_persona", "id_horario"]


def slot_statistics(facts: DataFrame) -> DataFrame:
    """Per (id_persona, id_horario): labelled rows, absences, late arrivals and the
    two rates (NULL when nothing is labelled). Repeated fact rows each count."""
    label = F.col("tipo_asistencia")
    return (
        facts.groupBy(*SLOT_KEY)
        .agg(
            F.count(label).alias("total_clases"),
            count_when(label == ABSENT).alias("faltas"),
            count_when(label == LATE).alias("retardos"),
        )
        .withColumns(
            {
                "porc_falta": rate("faltas", "total_clases"),
                "porc_retardo": rate("retardos", "total_clases"),
            }
        )
    )


def slot_profiles(stats: DataFrame, key: list[str] = SLOT_KEY) -> DataFrame:
    """Distinct (teacher, slot, rates); a no-op on :func:`slot_statistics` output,
    kept for inputs that repeat a slot's rates."""
    return stats.select(*key, "porc_falta", "porc_retardo").distinct()


def risk_candidates(stats: DataFrame, min_rate: float = 0.1, key: list[str] = SLOT_KEY) -> DataFrame:
    """Slots whose absence or lateness rate is strictly above ``min_rate``.
    NULL rates fail the test."""
    gate = (F.col("porc_falta") > min_rate) | (F.col("porc_retardo") > min_rate)
    return slot_profiles(stats, key).where(F.coalesce(gate, F.lit(False)))


def input_checks(
    periodos: DataFrame,
    contenedor: DataFrame,
    term: DataFrame,
    facts: DataFrame,
    stats: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """The run's guard rails as four rows (check, n_rows, passed).

    term: periodos rows of the date's term; container: contenedor rows of the
    chosen term id (0 without a term); facts: rows of the labelled sessions;
    stats: slot statistics rows, 0 once an earlier check has failed.
    """
    anio, periodo = term_of(as_of)
    n_term = periodos.where((F.col("anio") == anio) & (F.col("periodo") == periodo)).agg(
        F.count(F.lit(1)).alias("n")
    )
    chosen = F.broadcast(term.select("id_periodo"))
    n_cont = contenedor.join(chosen, "id_periodo", "left_semi").agg(F.count(F.lit(1)).alias("n"))
    n_facts = facts.agg(F.count(F.lit(1)).alias("n"))
    n_stats = stats.agg(F.count(F.lit(1)).alias("n"))
    rows = (
        n_term.select(F.lit("term").alias("check"), "n")
        .unionByName(n_cont.select(F.lit("container").alias("check"), "n"))
        .unionByName(n_facts.select(F.lit("facts").alias("check"), "n"))
        .unionByName(n_stats.select(F.lit("stats").alias("check"), "n"))
    )
    # Facts only exist when term and container exist, so stats is forced to 0
    # exactly when an earlier check failed.
    earlier_failed = F.min(F.when(F.col("check") != "stats", F.col("n"))).over(
        Window.partitionBy()
    ) == 0
    return rows.select(
        "check",
        F.when((F.col("check") == "stats") & earlier_failed, F.lit(0))
        .otherwise(F.col("n"))
        .cast("bigint")
        .alias("n_rows"),
    ).withColumn("passed", F.col("n_rows") > 0)
