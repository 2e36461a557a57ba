"""Streak alerts the daily job would have produced on every day of a date range.

Recomputing the daily job once per day would read the marks once per day. Instead
the whole range runs as one plan: for a cut-off date c, the absences of a slot
dated on or after c split into the same runs as the full history, except that the
run straddling c loses its dates before c. So each slot's runs are found once, and
every absence date is expanded only over the cut-offs for which it is the first
date of its run still inside the window. The expansion is bounded by the length of
the range and by the seven-day gap rule, and joins the day-to-container table on
an equality.

``published_streaks`` gives the same days as they would have been published,
from the marks captured by each day only; it is what alert follow-ups are scored
on, since an alert can only be judged on what was known when it was raised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasalista.config import ABSENT, RiskParams
from pasalista.functions.calendar import term_number, term_year
from pasalista.operators.captures import joined_rows, session_states
from pasalista.operators.facts import outcome_label, recent_marks
from pasalista.sources.tables import Tables

BACKFILL_COLUMNS = ["as_of", "id_persona", "id_horario", "num_faltas", "ultima_falta"]


def day_containers(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """For each day of the range, the container the daily job would analyse.
    One row per day at most, so its size is bounded by the range length."""
    n_days = (end - start).days + 1
    days = t.spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of"))
    days = days.withColumns({"anio": term_year(F.col("as_of")), "periodo": term_number(F.col("as_of"))})
    term_ids = t.periodos.groupBy("anio", "periodo").agg(F.min("id_periodo").alias("id_periodo"))
    containers = t.contenedor.groupBy("id_periodo").agg(F.min("id_contenedor").alias("id_contenedor"))
    return days.join(term_ids, ["anio", "periodo"]).join(containers, "id_periodo").select("as_of", "id_contenedor")


def _slot_absence_runs(t: Tables, days: DataFrame, first_mark: dt.date, params: RiskParams) -> DataFrame:
    """Absence dates of the analysed slots with marks dated from ``first_mark``, one row
    per slot and date (``n0`` absence rows), each numbered by its run. ``starts`` marks a run's first date, ``prev`` is the slot's
    previous absence date."""
    slots = (
        t.horario.join(F.broadcast(days.select("id_contenedor").distinct()), "id_contenedor", "left_semi")
        .join(t.persona.select("id_persona"), "id_persona", "left_semi")
        .select("id_horario", "id_persona", "id_contenedor")
    )
    att, late, found = recent_marks(t.asistencia, t.retardo, t.falta, first_mark)
    session = ["id_horario", "fecha_asistencia"]
    label = outcome_label("validacion_asistencia", "validacion_retardo", "validacion_falta")
    absent = (
        slots.join(att, "id_horario").join(late, session, "left").join(found, session, "left")
        .where(label == ABSENT)
        .groupBy("id_persona", "id_horario", "id_contenedor", "fecha_asistencia")
        .agg(F.count(F.lit(1)).alias("n0"))
    )
    w = Window.partitionBy("id_persona", "id_horario").orderBy("fecha_asistencia")
    prev = F.lag("fecha_asistencia").over(w)
    gaps = absent.withColumn("prev", prev).withColumn(
        "starts", F.coalesce(F.datediff("fecha_asistencia", "prev") > params.max_gap_days, F.lit(True))
    )
    return gaps.withColumn(
        "run_no", F.sum(F.col("starts").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def backfill_streaks(t: Tables, start: dt.date, end: dt.date, params: RiskParams = RiskParams()) -> DataFrame:
    """Rows of the daily streaks for every as_of in [start, end]."""
    lookback = params.lookback_days
    first_cut, last_cut = start - dt.timedelta(days=lookback), end - dt.timedelta(days=lookback)
    days = day_containers(t, start, end)
    key = ["id_persona", "id_horario"]
    runs = _slot_absence_runs(t, days, first_cut, params)
    wr = Window.partitionBy(*key, "run_no")
    suffix = wr.orderBy(F.col("fecha_asistencia").desc()).rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumns(
        {"ultima_falta": F.max("fecha_asistencia").over(wr), "num_faltas": F.sum("n0").over(suffix)}
    ).where(F.col("num_faltas") >= params.min_streak)
    # Cut-offs for which this date is the first of its run inside the window.
    lo = F.when(F.col("starts"), F.lit(first_cut)).otherwise(
        F.greatest(F.date_add("prev", 1), F.lit(first_cut))
    )
    hi = F.least(F.col("fecha_asistencia"), F.lit(last_cut))
    expanded = runs.where(lo <= hi).select(
        *key, "id_contenedor", "num_faltas", "ultima_falta",
        F.explode(F.sequence(lo, hi)).alias("cut"),
    ).withColumn("as_of", F.date_add("cut", lookback))
    return expanded.join(F.broadcast(days), ["as_of", "id_contenedor"]).select(
        "as_of", *key, F.col("num_faltas").cast("bigint"), "ultima_falta"
    )


def published_streaks(t: Tables, start: dt.date, end: dt.date, params: RiskParams = RiskParams()) -> DataFrame:
    """The streaks each day of [start, end] would have published from the marks captured
    by then and dated up to that day: the window of ``as_of`` is [as_of - lookback, as_of].

    Only the states in which a session is absent are expanded over the days that read them, at
    most ``lookback + 1``, so the rows grow with the absences.
    """
    days, keys = day_containers(t, start, end), ["id_horario", "as_of"]
    slots = t.horario.join(t.persona.select("id_persona"), "id_persona", "left_semi").groupBy(
        "id_persona", "id_horario", "id_contenedor").agg(F.count(F.lit(1)).alias("copies"))
    marks = {name: getattr(t, name) for name in ("asistencia", "retardo", "falta")}
    from_day = F.greatest("since", "fecha", F.lit(start))
    to_day = F.least("until", F.date_add("fecha", params.lookback_days), F.lit(end))
    absent = session_states(marks, start - dt.timedelta(days=params.lookback_days)).withColumn("n0", joined_rows(ABSENT)).where(
        (F.col("n0") > 0) & (from_day <= to_day)).select("id_horario", F.col("fecha").alias("fecha_asistencia"), "n0",
                                                         F.sequence(from_day, to_day).alias("days"))
    dates = absent.join(slots, "id_horario").select(
        "id_persona", "id_horario", "id_contenedor", "fecha_asistencia", (F.col("n0") * F.col("copies")).alias("n0"),
        F.explode("days").alias("as_of")).join(F.broadcast(days), ["as_of", "id_contenedor"], "left_semi")
    w = Window.partitionBy("id_persona", *keys).orderBy("fecha_asistencia")
    gap = F.datediff("fecha_asistencia", F.lag("fecha_asistencia").over(w))
    runs = dates.withColumn("starts", F.coalesce(gap > params.max_gap_days, F.lit(True)).cast("int")).withColumn(
        "run_no", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("id_persona", *keys, "run_no").agg(
        F.sum("n0").alias("num_faltas"), F.max("fecha_asistencia").alias("ultima_falta")
    ).where(F.col("num_faltas") >= params.min_streak).select(
        "as_of", "id_persona", "id_horario", F.col("num_faltas").cast("bigint"), "ultima_falta")


_MANIFEST_SCHEMA = "chunk string, as_of date"


def _manifest(t: Tables, out_root: str) -> DataFrame | None:
    try:
        return t.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{out_root}/_manifest")
    except AnalysisException:
        return None


def _chunks(days: list[dt.date], chunk_days: int) -> list[list[dt.date]]:
    """Contiguous runs of days, each cut into pieces of at most ``chunk_days``."""
    out: list[list[dt.date]] = []
    for day in days:
        if out and (day - out[-1][-1]).days == 1 and len(out[-1]) < chunk_days:
            out[-1].append(day)
        else:
            out.append([day])
    return out


def run_backfill(
    t: Tables, out_root: str, start: dt.date, end: dt.date, chunk_days: int = 61,
    params: RiskParams = RiskParams(),
) -> DataFrame:
    """Compute the range in chunks of days written under ``out_root``.

    Each chunk's rows go to their own folder; the chunk's days are then recorded
    in ``_manifest``. A restart computes only the days not yet recorded, and reads
    only recorded chunks, so a chunk interrupted between its data and its manifest
    entry is recomputed and its partial folder ignored. Returns the rows of the
    whole range.
    """
    manifest = _manifest(t, out_root)
    # One row per finished day, so the list is bounded by the length of the range.
    done = set() if manifest is None else {r[0] for r in manifest.select("as_of").distinct().collect()}
    span = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    for days in _chunks([d for d in span if d not in done], chunk_days):
        name = f"{days[0]:%Y%m%d}_{days[-1]:%Y%m%d}"
        backfill_streaks(t, days[0], days[-1], params).write.mode("overwrite").parquet(
            f"{out_root}/data/chunk={name}"
        )
        entries = t.spark.createDataFrame([(name, d) for d in days], _MANIFEST_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{out_root}/_manifest")
    recorded = _manifest(t, out_root)
    schema = "as_of date, id_persona bigint, id_horario bigint, num_faltas bigint, ultima_falta date, chunk string"
    try:
        rows = t.spark.read.schema(schema).parquet(f"{out_root}/data")
    except AnalysisException:
        return t.spark.createDataFrame([], schema).select(*BACKFILL_COLUMNS)
    # The manifest has one row per finished day of the range.
    return rows.join(F.broadcast(recorded), ["chunk", "as_of"], "left_semi").where(
        F.col("as_of").between(F.lit(start), F.lit(end))
    ).select(*BACKFILL_COLUMNS)
