"""The daily risk tiers recomputed for every day of a date range, each from the marks
captured by that day.

Marks are dealt out by slot, and a slot's sessions are expanded over the days that read them
only inside the task that has them, so the rows moved and written grow with the marks and not
with the days that read each. A day's training rows have four features with few values, so
equal rows become one row with a weight, and a day's training set stays small however many
slots there are. What is left per day is its forest. Days are fitted side
by side and written in groups; a restart goes on after the last group written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pasalista.config import ABSENT, HIGH_ABSENCE_MESSAGE, LATE, LATE_RISK_MESSAGE, MEDIUM_ABSENCE_MESSAGE, PRESENT, RiskParams
from pasalista.functions.rates import count_when, rate
from pasalista.operators import model
from pasalista.operators.captures import joined_rows, session_states
from pasalista.operators.placement import ROWS_PER_TASK, deal_out
from pasalista.operators.stats import risk_candidates
from pasalista.plans.backfill import day_containers
from pasalista.sources.sinks import VersionedTable
from pasalista.sources.tables import Tables

RATES = ["porc_falta", "porc_retardo"]
SLOT_DAY = ["as_of", "id_persona", "id_horario"]
LABELS = {"absent": ABSENT, "late": LATE, "present": PRESENT}
MESSAGES = (HIGH_ABSENCE_MESSAGE, MEDIUM_ABSENCE_MESSAGE, LATE_RISK_MESSAGE)


def recent_sessions(t: Tables, start: dt.date, end: dt.date, params: RiskParams) -> DataFrame:
    """For every day of the range, the sessions that the daily job would read on it: SLOT_DAY,
    fecha, and the number of joined rows with each label."""
    days = day_containers(t, start, end)
    slots = t.horario.join(t.persona.select("id_persona"), "id_persona", "left_semi").groupBy(
        "id_horario", "id_persona", "id_contenedor").agg(F.count(F.lit(1)).alias("copies"))
    marks = {name: getattr(t, name) for name in ("asistencia", "retardo", "falta")}
    read_on = params.lookback_days + 1
    states = session_states(marks, start - dt.timedelta(days=params.lookback_days), slots, ROWS_PER_TASK // read_on)
    from_day = F.greatest("since", F.lit(start))
    to_day = F.least("until", F.date_add("fecha", params.lookback_days), F.lit(end))
    labels = {name: joined_rows(label) * F.col("copies") for name, label in LABELS.items()}
    # Within a range of days, a session is read on 29 of them at most, unless it lies ahead.
    daily = states.where(from_day <= to_day).select(
        "id_persona", "id_horario", "id_contenedor", "fecha", *[n.alias(c) for c, n in labels.items()],
        F.explode(F.sequence(from_day, to_day)).alias("as_of"))
    return daily.join(F.broadcast(days), ["as_of", "id_contenedor"], "left_semi").drop("id_contenedor")


def _rates(absent: Column, late: Column, present: Column) -> list[Column]:
    labelled = absent + late + present
    return [rate(absent, labelled).alias("porc_falta"), rate(late, labelled).alias("porc_retardo")]


def daily_statistics(sessions: DataFrame) -> DataFrame:
    """Absence and lateness rates of each slot on each day."""
    return sessions.groupBy(*SLOT_DAY).agg(*_rates(*[F.sum(c) for c in LABELS]))


def training_kinds(sessions: DataFrame, stats: DataFrame | None, params: RiskParams) -> DataFrame:
    """Each day's training rows without those held out, equal ones as one row with the sum of
    their class weights. Without ``stats`` the rates are found beside the sessions, where they are."""
    rates = []
    if stats is None:
        of_slot, rates = Window.partitionBy(*SLOT_DAY), RATES
        sessions = sessions.select("*", *_rates(*[F.sum(c).over(of_slot) for c in LABELS]))
    label = F.explode(F.array(*[F.struct(F.lit(k).alias("tipo_asistencia"), F.col(c).alias("n")) for c, k in LABELS.items()]))
    facts = sessions.select(*SLOT_DAY, *rates, F.col("fecha").alias("fecha_asistencia"), label.alias("l")).select("*", "l.*").where("n > 0")
    rows = model.training_set(facts, stats, params, ["as_of", "n"])
    kept = model.holdout_split(rows, params.test_fraction, params.seed, model.TRAINING_COLUMNS).where("not is_test")
    return kept.groupBy("as_of", *model.FEATURES, "label").agg(F.sum(F.col("weight") * F.col("n")).alias("weight"))


def _scores(day: dt.date, forest: PipelineModel | None, rates: DataFrame) -> DataFrame:
    """Probabilities of each pair of rates that a candidate has on this day."""
    if forest is None:
        return rates.select("as_of", *RATES, *[F.lit(None).cast("double").alias(c) for c in ("p_absent", "p_late")])
    return model.class_probabilities(forest, model.day_features(rates, day)).select("as_of", *RATES, "p_absent", "p_late")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return VersionedTable(spark, path).read()
    except FileNotFoundError:
        return None


def _stored_once(spark: SparkSession, path: str, make) -> DataFrame:
    """The table at ``path``; made and written first if an earlier run has not done so."""
    if _stored(spark, path) is None:
        VersionedTable(spark, path).replace(make())
    return VersionedTable(spark, path).read()


def _days(table: DataFrame) -> set[dt.date]:
    """The days that a table has rows of, at most those of the range."""
    return {row[0] for row in table.select("as_of").distinct().collect()}


def slot_day_scores(t: Tables, root: str, start: dt.date, end: dt.date, params: RiskParams = RiskParams(), side_by_side: int = 8) -> DataFrame:
    """Candidates of every day with p_absent and p_late: SLOT_DAY, RATES and the two.

    All is kept under ``root``. A restart with the same range reads the tables and days that
    are there and fits only the others. Up to ``side_by_side`` forests are fitted at a time.
    """
    spark = t.spark
    # Found anew for either table: a session's rows for all days are many more than its marks.
    sessions = recent_sessions(t, start, end, params)
    candidates = _stored_once(spark, f"{root}/candidates", lambda: risk_candidates(daily_statistics(sessions), params.min_rate, SLOT_DAY))
    kinds = _stored_once(spark, f"{root}/training", lambda: training_kinds(sessions, None, params).orderBy("as_of", *model.FEATURES, "label"))
    rates = _stored_once(spark, f"{root}/rates", lambda: candidates.select("as_of", *RATES).distinct())
    scores = VersionedTable(spark, f"{root}/scores")
    done = _stored(spark, f"{root}/scores")
    finished = set() if done is None else _days(done)
    days, trainable = sorted(_days(rates) - finished), _days(kinds)
    of_day = lambda table, day: table.where(F.col("as_of") == F.lit(day))
    fit = inheritable_thread_target(spark)(
        lambda day: model.fit_weighted_kinds(of_day(kinds, day), params) if day in trainable else None)
    with ThreadPoolExecutor(side_by_side) as pool:
        # The forests come in the order of the days; later ones are fitted while a group is written.
        forests = pool.map(fit, days)
        for i in range(0, len(days), side_by_side):
            group = [_scores(day, forest, of_day(rates, day)) for day, forest in zip(days[i:i + side_by_side], forests)]
            scores.append(reduce(DataFrame.unionByName, group))
    if _stored(spark, f"{root}/scores") is None:
        return candidates.select("*", *[F.lit(None).cast("double").alias(c) for c in ("p_absent", "p_late")])
    return candidates.join(scores.read(), ["as_of", *RATES])


def slot_risk_history(scored: DataFrame, sessions: DataFrame, params: RiskParams = RiskParams(), horizon_days: int = 7) -> DataFrame:
    """Each day's candidates with their message, the days on which the slot had one, and whether
    an absent or late session followed within the horizon. ``sessions`` are all labelled ones."""
    dates = lambda label: F.collect_set(F.when(F.col("tipo_asistencia") == label, F.col("fecha")))
    outcomes = sessions.where(F.col("tipo_asistencia").isin(ABSENT, LATE)).groupBy("id_horario").agg(
        dates(ABSENT).alias("absent_on"), dates(LATE).alias("late_on"))
    # All that is asked about a slot is found where its rows are, so they move once.
    rows = deal_out(scored, "id_horario").withColumn("resultado_prediccion", model.tier_message(params))
    flagged = F.count("resultado_prediccion").over(Window.partitionBy("id_horario", "id_persona"))
    followed = lambda days: F.coalesce(F.exists(
        days, lambda day: (day > F.col("as_of")) & (day <= F.date_add("as_of", horizon_days))), F.lit(False)).alias(days.replace("_on", "_next_week"))
    return rows.withColumn("days_flagged", flagged).join(outcomes, "id_horario", "left").select(
        *SLOT_DAY, "p_absent", "p_late", "resultado_prediccion", "days_flagged", followed("absent_on"), followed("late_on"))


def risk_tier_precision(history: DataFrame, records_end: dt.date, horizon_days: int = 7) -> DataFrame:
    """Per day and message, how many flagged slots had an absent or late session within the
    horizon, beside the same for all candidates. ``window_complete`` tells whether the records
    reach the end of the horizon."""
    absent, late = F.col("absent_next_week"), F.col("late_next_week")
    per_day = history.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("candidates"), count_when(absent).alias("candidates_absent"), count_when(late).alias("candidates_late"),
        *[agg.alias(f"{name}_{i}") for i, m in enumerate(MESSAGES) for name, agg in (
            ("flagged", count_when(F.col("resultado_prediccion") == m)),
            ("absent", count_when((F.col("resultado_prediccion") == m) & absent)),
            ("late", count_when((F.col("resultado_prediccion") == m) & late)))])
    tiers = F.explode(F.array(*[F.struct(
        F.lit(m).alias("resultado_prediccion"), F.col(f"flagged_{i}").alias("flagged"), F.col(f"absent_{i}").alias("absent_after"),
        F.col(f"late_{i}").alias("late_after")) for i, m in enumerate(MESSAGES)]))
    return per_day.select("as_of", "candidates", "candidates_absent", "candidates_late", tiers.alias("t")).select("*", "t.*").select(
        "as_of", "resultado_prediccion", "flagged", "absent_after", "late_after", rate("absent_after", "flagged").alias("absent_share"),
        rate("late_after", "flagged").alias("late_share"), "candidates", "candidates_absent", "candidates_late",
        (F.date_add("as_of", horizon_days) <= F.lit(records_end)).alias("window_complete"))
