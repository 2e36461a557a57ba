"""Forecasts and risk tiers use only what was known on each day, a day's candidates are
those of the daily job, and a stopped run goes on where it ended."""

import datetime as dt
from collections import Counter

import pytest

from pasalista.config import MEDIUM_ABSENCE_MESSAGE, RiskParams
from pasalista.operators import  stats
from pasalista.plans import daily, risk_history
from pasalista.sources.tables import Tables
from pasalista.sources.workspace import new_run_dir

D = dt.date
MARKS = ("asistencia", "retardo", "falta")
DAY = {"asistencia": "fecha_asistencia", "retardo": "fecha_retardo", "falta": "fecha_falta"}


def test_a_restart_fits_only_days_that_are_not_written(spark, small_dir, monkeypatch):
    t, params, root = Tables(spark, small_dir), RiskParams(num_trees=3), new_run_dir(spark, "test")
    start, end, fit, fitted = D(2025, 3, 3), D(2025, 3, 7), risk_history.model.fit_weighted_kinds, []

    def stops_at_the_third(kinds, params):
        day = kinds.first().as_of
        if day == D(2025, 3, 5):
            raise InterruptedError
        return fit(kinds, params)

    monkeypatch.setattr(risk_history.model, "fit_weighted_kinds", stops_at_the_third)
    with pytest.raises(InterruptedError):
        risk_history.slot_day_scores(t, root, start, end, params, side_by_side=1)
    monkeypatch.setattr(risk_history.model, "fit_weighted_kinds", lambda k, p: fitted.append(k.first().as_of) or fit(k, p))
    resumed = risk_history.slot_day_scores(t, root, start, end, params, side_by_side=1)
    assert fitted == [D(2025, 3, 5), D(2025, 3, 6), D(2025, 3, 7)]
    whole = risk_history.slot_day_scores(t, new_run_dir(spark, "test"), start, end, params, side_by_side=2)
    assert Counter(map(tuple, resumed.collect())) == Counter(map(tuple, whole.select(resumed.columns).collect()))


def test_range_without_a_term_gives_no_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    scored = risk_history.slot_day_scores(t, new_run_dir(spark, "test"), D(2031, 3, 3), D(2031, 3, 5))
    assert scored.count() == 0


def test_history_and_precision_of_built_days(spark):
    scored = spark.createDataFrame(
        [(D(2025, 3, 3), 1, 10, .5, .0, .6, .1), (D(2025, 3, 4), 1, 10, .5, .0, .7, .1), (D(2025, 3, 4), 2, 20, .2, .0, .1, .1)],
        "as_of date, id_persona long, id_horario long, porc_falta double, porc_retardo double, p_absent double, p_late double")
    sessions = spark.createDataFrame([(10, D(2025, 3, 11), 0), (20, D(2025, 3, 5), 1), (20, D(2025, 3, 4), 0)],
                                     "id_horario long, fecha date, tipo_asistencia int")
    history = risk_history.slot_risk_history(scored, sessions)
    rows = {(r.as_of.day, r.id_horario): r for r in history.collect()}
    assert [rows[k].days_flagged for k in sorted(rows)] == [2, 2, 0]
    assert [(rows[k].absent_next_week, rows[k].late_next_week) for k in sorted(rows)] == [(False, False), (True, False), (False, True)]
    tiers = {(r.as_of.day, r.resultado_prediccion): r for r in risk_history.risk_tier_precision(history, D(2025, 3, 10)).collect()}
    third = tiers[3, MEDIUM_ABSENCE_MESSAGE]
    assert len(tiers) == 6 and (third.flagged, third.absent_share, third.candidates, third.window_complete) == (1, 0.0, 1, True)
    fourth = tiers[4, MEDIUM_ABSENCE_MESSAGE]
    assert (fourth.flagged, fourth.absent_share, fourth.candidates, fourth.candidates_late, fourth.window_complete) == (0, None, 2, 1, False)
