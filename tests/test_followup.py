"""Alert follow-ups: published streaks against a day-by-day recomputation, the
follow-up rule on built rows, and the whole-range report against brute force."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pasalista.config import ABSENT, LATE, PRESENT
from pasalista.operators import followup, streaks
from pasalista.operators.sessions import session_outcomes
from pasalista.plans import backfill, daily, reports
from pasalista.sources.tables import Tables

D = dt.date


def rows(df, cols=None):
    return Counter(map(tuple, df.select(*(cols or df.columns)).collect()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_published_streaks_equal_day_by_day_runs_up_to_each_day(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    days = [D(2025, 1, 30), D(2025, 2, 1), D(2025, 3, 17), D(2025, 5, 5), D(2025, 6, 27)]
    fast = backfill.published_streaks(t, days[0], days[-1]).where(F.col("as_of").isin(days))
    slow = None
    for day in days:
        known = t
        for name in ("asistencia", "retardo", "falta"):
            captured = F.to_date("hora_registro")
            known = known.with_table(name, getattr(t, name).where(captured.isNull() | (captured <= F.lit(day))))
        facts = daily.recent_state(known, day).facts.where(F.col("fecha_asistencia") <= F.lit(day))
        part = streaks.absence_streaks(facts).select(F.lit(day).alias("as_of"), "*")
        slow = part if slow is None else slow.unionByName(part)
    assert rows(fast, slow.columns) == rows(slow)
    if folder == "small_dir":
        assert fast.count() > 0


def test_published_streaks_never_use_later_marks(spark, medium_dir):
    t = Tables(spark, medium_dir)
    out = backfill.published_streaks(t, D(2025, 3, 1), D(2025, 4, 30))
    assert out.where(F.col("ultima_falta") > F.col("as_of")).count() == 0
    assert out.where(F.col("num_faltas") < 3).count() == 0


def test_only_absences_are_expanded_over_the_days_that_read_them(spark, small_dir):
    streaks_of_days = backfill.published_streaks(Tables(spark, small_dir), D(2025, 3, 1), D(2025, 4, 30))
    plan = streaks_of_days._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1


def test_alert_precision_expands_alert_and_answering_absences_once(spark, small_dir):
    plan = reports.alert_precision(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 2


ALERT_SCHEMA = "as_of date, id_persona bigint, id_horario bigint, num_faltas bigint, ultima_falta date"
SESSION_SCHEMA = "id_horario bigint, fecha date, tipo_asistencia int"


def test_followup_rule_on_built_rows(spark):
    a = D(2025, 3, 10)
    alerts = spark.createDataFrame([
        (a, 1, 10, 3, D(2025, 3, 9)),   # absent on the alert day only: not followed
        (a, 1, 11, 4, D(2025, 3, 9)),   # absent exactly seven days later: followed
        (a, 1, 12, 3, D(2025, 3, 9)),   # absent eight days later: not followed
        (a, 2, 13, 3, D(2025, 3, 8)),   # late, then present: not followed
        (a, 2, 13, 3, D(2025, 3, 8)),   # repeated alert row stays a separate row
        (a, 3, 14, 5, D(2025, 3, 1)),   # absent twice in the horizon: one followed row
        (D(2025, 3, 11), 3, 14, 5, D(2025, 3, 1)),
        (a, 4, 15, 3, D(2025, 3, 9)),   # no sessions at all
    ], ALERT_SCHEMA)
    sessions = spark.createDataFrame([
        (10, a, ABSENT),
        (11, D(2025, 3, 17), ABSENT),
        (12, D(2025, 3, 18), ABSENT),
        (13, D(2025, 3, 11), LATE),
        (13, D(2025, 3, 12), PRESENT),
        (13, D(2025, 3, 13), None),
        (14, D(2025, 3, 11), ABSENT),
        (14, D(2025, 3, 12), ABSENT),
        (99, D(2025, 3, 11), ABSENT),   # a slot without alerts
    ], SESSION_SCHEMA)
    out = followup.alert_followups(alerts, sessions, horizon_days=7)
    got = rows(out, ["as_of", "id_horario", "followed"])
    assert got == Counter({
        (a, 10, False): 1, (a, 11, True): 1, (a, 12, False): 1, (a, 13, False): 2,
        (a, 14, True): 1, (D(2025, 3, 11), 14, True): 1, (a, 15, False): 1,
    })
    summary = {r["as_of"]: r for r in followup.alert_precision(out, D(2025, 3, 17), 7).collect()}
    assert (summary[a]["alerts"], summary[a]["followed"]) == (7, 2)
    assert abs(summary[a]["precision"] - 2 / 7) < 1e-12
    assert summary[a]["window_complete"] and not summary[D(2025, 3, 11)]["window_complete"]


def test_alert_precision_equals_brute_force(spark, small_dir):
    start, end, horizon = D(2025, 2, 3), D(2025, 6, 27), 7
    t = Tables(spark, small_dir)
    alerts = backfill.published_streaks(t, start, end).collect()
    absent = {
        (r["id_horario"], r["fecha"])
        for r in session_outcomes(t.horario, t.asistencia, t.retardo, t.falta)
        .where(F.col("tipo_asistencia") == ABSENT).collect()
    }
    expected: Counter = Counter()
    for r in alerts:
        hit = any((r["id_horario"], r["as_of"] + dt.timedelta(days=k)) in absent for k in range(1, horizon + 1))
        expected[(r["as_of"], r["id_horario"], hit)] += 1
    got = reports.alert_followups(spark, small_dir, start, end, horizon)
    assert rows(got, ["as_of", "id_horario", "followed"]) == expected
    per_day = {r["as_of"]: r for r in reports.alert_precision(spark, small_dir, start, end, horizon).collect()}
    totals: Counter = Counter()
    hits: Counter = Counter()
    for (day, _, hit), n in expected.items():
        totals[day] += n
        hits[day] += n * hit
    assert {d: (r["alerts"], r["followed"]) for d, r in per_day.items()} == {d: (totals[d], hits[d]) for d in totals}


def test_mistyped_dates_do_not_extend_the_records(spark, small_dir):
    assert followup.end_of_records(Tables(spark, small_dir).asistencia) <= D(2025, 6, 30)
    complete = {r["as_of"]: r["window_complete"] for r in reports.alert_precision(spark, small_dir).collect()}
    assert not complete[max(complete)] and complete[min(complete)]
