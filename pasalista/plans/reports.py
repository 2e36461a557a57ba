"""Entry points of every job and report: each takes a Spark session and the folder
holding the source tables (``{source_dir}/{table}.parquet``) and returns a
DataFrame. Jobs that write keep their output under a fresh folder of the session's
shared checkpoint folder and return what they wrote, read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasalista.config import DEFAULT_AS_OF, RiskParams
from pasalista.operators import activity, approx, captures, followup, forecast, history, model, quality, stats, streaks, terms, timetable
from pasalista.operators import messages as msg_ops
from pasalista.operators.facts import session_history_positions
from pasalista.operators.sessions import mark_tallies, session_outcomes, sessions_from_tallies, write_sessions
from pasalista.plans import backfill as backfill_plan
from pasalista.plans import daily, risk_history, substitutes
from pasalista.plans import merge as merge_plan
from pasalista.sources.sinks import VersionedTable
from pasalista.sources.snapshot import snapshot_tables
from pasalista.sources.tables import Tables
from pasalista.sources.workspace import materialize, new_run_dir

PARAMS = RiskParams()


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def _seeded_store(t: Tables, job: str) -> VersionedTable:
    """A predictions table in a fresh folder holding the current predicciones rows."""
    store = VersionedTable(t.spark, f"{new_run_dir(t.spark, job)}/predicciones")
    store.replace(t.predicciones)
    return store


# --- the daily job and its slices -------------------------------------------------

def daily_absence_predictions(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    rejects = VersionedTable(spark, f"{new_run_dir(spark, 'rejects')}/rejects")
    return daily.daily_predictions(t, _seeded_store(t, "daily_predictions"), rejects, as_of, PARAMS)


def daily_job_run(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the daily job over the current predictions and report what it found and published."""
    t = _tables(spark, source_dir)
    rejects = VersionedTable(spark, f"{new_run_dir(spark, 'rejects')}/rejects")
    return daily.daily_run_report(t, _seeded_store(t, "daily_job_run"), rejects, as_of, PARAMS)


def recent_streak_alerts(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return daily.recent_streak_alerts(t, _seeded_store(t, "streak_alerts"), as_of, PARAMS)


def predictions_append(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return daily.predictions_append(t, _seeded_store(t, "predictions_append"), as_of, PARAMS)


def source_tables_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot_tables(spark, source_dir, new_run_dir(spark, "snapshot"))


def input_checks(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return daily.checks_of(t, daily.recent_state(t, as_of, PARAMS), as_of)


def alert_school_rejects(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    alerts = daily.streak_messages(t, daily.recent_state(t, as_of, PARAMS), PARAMS)
    out = VersionedTable(spark, f"{new_run_dir(spark, 'alert_rejects')}/rejects")
    out.replace(msg_ops.rejects(msg_ops.with_school_status(alerts, t.horario)))
    return out.read()


def mark_quarantine(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    root = new_run_dir(spark, "mark_quarantine")
    quarantined = quality.mark_quarantine(t.asistencia, t.retardo, t.falta, t.horario, as_of)
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    for name in ("asistencia", "retardo", "falta"):
        quality.clean_marks(getattr(t, name), name, t.horario, as_of).write.mode("overwrite").parquet(
            f"{root}/clean/{name}"
        )
    return spark.read.parquet(f"{root}/quarantine")


def alert_backfill(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 2, 3),
                   end: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return backfill_plan.run_backfill(t, new_run_dir(spark, "alert_backfill"), start, end, params=PARAMS)


def substitute_assignment(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """A free teacher of the same school for the class of every published streak alert."""
    t = _tables(spark, source_dir)
    state = daily.recent_state(t, as_of, PARAMS, persist=True)
    daily.require_checks(t, state, as_of)
    alerts = daily.publishable_alerts(t, state, as_of, PARAMS).select("id_horario", "id_persona", "id_escuela").distinct()
    containers = t.contenedor.join(state.term.select("id_periodo"), "id_periodo", "left_semi").select("id_contenedor")
    return substitutes.assign_substitutes(alerts, t.horario, t.persona, containers)


def _alert_followups(spark: SparkSession, source_dir: str, start: dt.date, end: dt.date,
                     horizon_days: int) -> DataFrame:
    t = _tables(spark, source_dir)
    alerts = backfill_plan.published_streaks(t, start, end, PARAMS)
    window = F.col("fecha").between(F.lit(start + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon_days)))
    return followup.alert_followups(alerts, _sessions(spark, source_dir).where(window), horizon_days)


def alert_followups(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 2, 3),
                    end: dt.date = DEFAULT_AS_OF, horizon_days: int = 7) -> DataFrame:
    """Every streak alert each day of the range would have published from the marks
    recorded by then, with whether its slot was absent again within the horizon."""
    return _alert_followups(spark, source_dir, start, end, horizon_days)


def alert_precision(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 2, 3),
                    end: dt.date = DEFAULT_AS_OF, horizon_days: int = 7) -> DataFrame:
    """Per alert date of the range, the share of streak alerts followed by an absence."""
    t = _tables(spark, source_dir)
    observed = followup.end_of_records(t.asistencia)
    followups = _alert_followups(spark, source_dir, start, end, horizon_days)
    return followup.alert_precision(followups, observed, horizon_days)


def slot_risk_history(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 2, 3), end: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The risk tiers of every day of the range, and whether absences or late arrivals followed."""
    t = _tables(spark, source_dir)
    scored = risk_history.slot_day_scores(t, new_run_dir(spark, "slot_risk_history"), start, end, PARAMS)
    following = F.col("fecha").between(F.lit(start + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=7)))
    return risk_history.slot_risk_history(scored, _sessions(spark, source_dir).where(following), PARAMS)


def risk_tier_precision(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 2, 3),
                        end: dt.date = DEFAULT_AS_OF, records_end: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Per day and risk message, the share of flagged slots with an absence in the next seven days."""
    return risk_history.risk_tier_precision(slot_risk_history(spark, source_dir, start, end), records_end)


def absence_forecast(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 6, 2), last: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Each session's chance of absence from what was known before its day, beside the outcome."""
    t = _tables(spark, source_dir)
    slots = t.horario.select("id_horario", "id_persona").dropDuplicates(["id_horario"])
    marks = {"asistencia": t.asistencia, "retardo": t.retardo, "falta": t.falta}
    return forecast.absence_forecast(materialize(captures.session_states(marks, slots=slots), spark), first, last)


def current_term(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return terms.current_term(t.periodos, t.contenedor, as_of)


def term_slots(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return daily.recent_state(_tables(spark, source_dir), as_of, PARAMS).slots


def attendance_facts(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return daily.recent_state(_tables(spark, source_dir), as_of, PARAMS).facts


def teacher_session_history(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return session_history_positions(attendance_facts(spark, source_dir, as_of))


def slot_statistics(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return daily.recent_state(_tables(spark, source_dir), as_of, PARAMS).stats


def absence_runs(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return streaks.absence_runs(attendance_facts(spark, source_dir, as_of), PARAMS.max_gap_days)


def absence_streaks(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    facts = attendance_facts(spark, source_dir, as_of)
    return streaks.absence_streaks(facts, PARAMS.max_gap_days, PARAMS.min_streak)


def streak_alert_messages(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return daily.streak_messages(t, daily.recent_state(t, as_of, PARAMS), PARAMS)


def risk_candidates(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return stats.risk_candidates(slot_statistics(spark, source_dir, as_of), PARAMS.min_rate)


def academic_term_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return terms.academic_term_calendar(t.asistencia, t.retardo, t.falta, t.periodos)


def risk_training_set(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    state = daily.recent_state(_tables(spark, source_dir), as_of, PARAMS)
    return model.training_set(state.facts, state.stats, PARAMS)


def risk_holdout_split(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = risk_training_set(spark, source_dir, as_of)
    return model.holdout_split(rows, PARAMS.test_fraction, PARAMS.seed)


def _forest(spark: SparkSession, source_dir: str, as_of: dt.date):
    t = _tables(spark, source_dir)
    state = daily.recent_state(t, as_of, PARAMS, persist=True)
    return state, daily.train_forest(state, PARAMS, persist_spark=spark)


def absence_risk_forest(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    _, forest = _forest(spark, source_dir, as_of)
    if forest.model is None:
        return model.empty_forest_summary(spark)
    return model.forest_summary(spark, forest.model)


def absence_risk_scores(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    state, forest = _forest(spark, source_dir, as_of)
    if forest.model is None:
        return model.empty_scores(spark)
    return model.risk_scores(forest.model, stats.risk_candidates(state.stats, PARAMS.min_rate), as_of)


def absence_risk_tiers(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    state, forest = _forest(spark, source_dir, as_of)
    return daily.tier_messages(spark, state, forest, as_of, PARAMS)


def risk_model_evaluation(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    _, forest = _forest(spark, source_dir, as_of)
    return model.evaluate(forest.model, forest.split)


# --- whole-history reports ---------------------------------------------------------

def _sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return session_outcomes(t.horario, t.asistencia, t.retardo, t.falta)


def session_outcomes_history(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'sessions')}/sessions"
    sessions = _sessions(spark, source_dir)
    write_sessions(sessions, path)
    return spark.read.schema(sessions.schema).parquet(path).select(
        "id_horario", "fecha", "id_persona", "id_escuela", "id_contenedor", "tipo_asistencia", "n_rows"
    )


def term_slot_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.term_slot_statistics(_sessions(spark, source_dir), _tables(spark, source_dir).contenedor)


def teacher_term_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return history.teacher_term_scorecard(_sessions(spark, source_dir), t.contenedor)


def school_term_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.school_term_rates(_sessions(spark, source_dir), _tables(spark, source_dir).contenedor)


def school_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.school_monthly_trend(_sessions(spark, source_dir))


def weekday_absence_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.weekday_absence_profile(_sessions(spark, source_dir))


def absence_streaks_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.absence_streaks_history(_sessions(spark, source_dir))


def longest_absence_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.longest_absence_streak(_sessions(spark, source_dir))


def teacher_absence_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.teacher_absence_episodes(_sessions(spark, source_dir))


def teacher_leave_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.teacher_leave_calendar(_sessions(spark, source_dir))


def slot_rolling_absence_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.slot_rolling_absence_rate(_sessions(spark, source_dir))


def teacher_absence_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.teacher_absence_top10(_sessions(spark, source_dir), _tables(spark, source_dir).contenedor)


def school_absence_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.school_absence_ranking(school_term_rates(spark, source_dir))


def chronic_absence_teachers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return history.chronic_absence_teachers(teacher_term_scorecard(spark, source_dir), t.persona)


def daily_school_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.daily_school_attendance(_sessions(spark, source_dir))


def late_minutes_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return activity.late_minutes_summary(t.retardo, t.horario)


def absence_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return activity.absence_reason_counts(t.falta, t.horario)


def teacher_weekly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.teacher_weekly_load(_tables(spark, source_dir).horario)


def container_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return history.container_coverage(t.contenedor, t.horario, _sessions(spark, source_dir))


def substitute_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return activity.substitute_coverage(t.asistencia, t.horario)


def absence_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.absence_transition_counts(_sessions(spark, source_dir))


def timetable_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slots whose teacher is booked for another class at the same time."""
    t = _tables(spark, source_dir)
    return timetable.timetable_conflicts(t.horario, t.contenedor)


# --- data quality --------------------------------------------------------------------

def schedule_day_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.schedule_day_normalization(_tables(spark, source_dir).horario)


def off_schedule_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.off_schedule_sessions(_sessions(spark, source_dir), activity.schedule_day_normalization(t.horario))


def unlabelled_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    tallies = mark_tallies(t.asistencia, t.retardo, t.falta)
    return quality.unlabelled_sessions(sessions_from_tallies(tallies, t.horario, keep_tallies=True))


def conflicting_mark_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.conflicting_mark_sessions(mark_tallies(t.asistencia, t.retardo, t.falta), t.horario)


def invisible_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.invisible_absences(mark_tallies(t.asistencia, t.retardo, t.falta), t.horario)


def duplicate_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.duplicate_marks(t.asistencia, t.retardo, t.falta)


def future_dated_marks(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.future_dated_marks(t.asistencia, t.retardo, t.falta, as_of)


def late_captured_marks(spark: SparkSession, source_dir: str, max_delay_days: int = 7) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.late_captured_marks(t.asistencia, t.retardo, t.falta, max_delay_days)


def unknown_teacher_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.unknown_teacher_slots(t.horario, t.persona, _sessions(spark, source_dir))


def slots_without_school(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.slots_without_school(t.horario, _sessions(spark, source_dir))


def orphan_mark_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.orphan_mark_slots(t.asistencia, t.retardo, t.falta, t.horario)


def duplicate_term_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return terms.duplicate_term_rows(t.periodos, t.contenedor)


def predictions_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.predictions_audit(_tables(spark, source_dir).predicciones)


def slots_without_recent_records(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    slots = daily.recent_state(t, as_of, PARAMS).slots
    return quality.slots_without_recent_records(slots, t.asistencia, as_of, PARAMS.lookback_days)


# --- incremental upkeep --------------------------------------------------------------

def session_outcomes_merge(spark: SparkSession, source_dir: str,
                           first: dt.datetime = dt.datetime(2025, 6, 1),
                           second: dt.datetime = dt.datetime(2025, 6, 27)) -> DataFrame:
    t = _tables(spark, source_dir)
    store = VersionedTable(spark, f"{new_run_dir(spark, 'session_merge')}/tallies")
    return merge_plan.session_outcomes_merge(t, store, first, second)


# --- approximate summaries -----------------------------------------------------------

def approx_distinct_signers_per_school(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return approx.approx_distinct_signers_per_school(t.asistencia, t.horario)


def approx_slot_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return approx.approx_slot_rate_quantiles(term_slot_statistics(spark, source_dir), t.horario)


def approx_capture_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return approx.approx_capture_lag_quantiles(t.asistencia, t.retardo, t.falta)


def approx_frequent_absence_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return approx.approx_frequent_absence_reasons(t.falta, t.horario)
