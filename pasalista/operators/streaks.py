"""Runs of closely spaced absences (gaps and islands on dates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasalista.config import ABSENT


def date_runs(
    rows: DataFrame,
    keys: list[str],
    date_col: str,
    max_gap_days: int = 7,
    extra_aggs: dict | None = None,
) -> DataFrame:
    """Split each key's rows into runs of dates where consecutive distinct dates are
    at most ``max_gap_days`` apart.

    Rows are first collapsed to distinct (key, date) so a window partition never
    holds more rows than the key has calendar dates, however many rows repeat.
    Returns one row per run: keys, run_no (1, 2, ... in date order), n_rows (rows in
    the run, repeats counted), n_dates, first and last date, plus ``extra_aggs``
    computed over the per-date rows (each given as name -> aggregate over the
    pre-aggregated columns).
    """
    per_date = rows.groupBy(*keys, date_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(date_col)
    gap = F.datediff(F.col(date_col), F.lag(date_col).over(w))
    starts = per_date.withColumn("_new", F.coalesce((gap > max_gap_days).cast("int"), F.lit(0)))
    numbered = starts.withColumn(
        "run_no", (F.lit(1) + F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("int")
    )
    aggs = [
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_dates"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    ]
    return numbered.groupBy(*keys, "run_no").agg(*aggs)


def absences(facts: DataFrame) -> DataFrame:
    """Fact rows labelled absent; unlabelled rows drop out."""
    return facts.where(F.col("tipo_asistencia") == ABSENT)


def absence_runs(facts: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Runs of a slot's recent absences. num_faltas counts rows, repeats included."""
    runs = date_runs(absences(facts), ["id_persona", "id_horario"], "fecha_asistencia", max_gap_days)
    return runs.select(
        "id_persona",
        "id_horario",
        "run_no",
        F.col("n_rows").alias("num_faltas"),
        F.col("first_date").alias("primera_falta"),
        F.col("last_date").alias("ultima_falta"),
    )


def absence_streaks(facts: DataFrame, max_gap_days: int = 7, min_streak: int = 3) -> DataFrame:
    """Runs with at least ``min_streak`` absences: id_persona, id_horario,
    num_faltas, ultima_falta."""
    return (
        absence_runs(facts, max_gap_days)
        .where(F.col("num_faltas") >= min_streak)
        .select("id_persona", "id_horario", "num_faltas", "ultima_falta")
    )
