"""The writing jobs: refresh and append semantics, failure safety, backfill against a
day-by-day recomputation, incremental merge and snapshot round trips."""

import datetime as dt
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pasalista.__main__ import main
from pasalista.config import DEFAULT_AS_OF
from pasalista.operators import quality, streaks
from pasalista.operators.sessions import session_outcomes
from pasalista.plans import backfill, daily, merge, reports
from pasalista.sources.sinks import VersionedTable
from pasalista.sources.snapshot import snapshot_tables
from pasalista.sources.tables import Tables, read_table


def fresh(spark, name):
    return VersionedTable(spark, f"{tempfile.mkdtemp(prefix='pasalista-test-')}/{name}")


def same_rows(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


def test_refresh_replaces_everything_and_is_repeatable(spark, small_dir):
    t = Tables(spark, small_dir)
    store = fresh(spark, "predicciones")
    store.replace(t.predicciones)
    first = daily.recent_streak_alerts(t, store)
    assert first.where(F.col("fecha_prediccion") != F.lit(DEFAULT_AS_OF)).count() == 0
    again = daily.recent_streak_alerts(t, store)
    assert same_rows(first, again)


def test_failed_checks_leave_the_old_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    store = fresh(spark, "predicciones")
    store.replace(t.predicciones)
    with pytest.raises(daily.InputCheckError):
        daily.daily_predictions(t, store, as_of=dt.date(2031, 3, 2))
    assert same_rows(store.read(), t.predicciones)


def test_append_keeps_earlier_rows_and_twice_appends_twice(spark, small_dir):
    t = Tables(spark, small_dir)
    store = fresh(spark, "predicciones")
    store.replace(t.predicciones)
    once = daily.predictions_append(t, store)
    twice = daily.predictions_append(t, store)
    new = once.count() - t.predicciones.count()
    assert twice.count() == t.predicciones.count() + 2 * new
    assert not Counter(map(tuple, t.predicciones.collect())) - Counter(map(tuple, twice.collect()))


def test_daily_job_publishes_alerts_and_tiers_with_schools(spark, medium_dir):
    t = Tables(spark, medium_dir)
    store, rejects = fresh(spark, "predicciones"), fresh(spark, "rejects")
    store.replace(t.predicciones)
    out = daily.daily_predictions(t, store, rejects)
    alerts = reports.recent_streak_alerts(spark, medium_dir)
    got_alerts = out.where(F.col("resultado_prediccion").startswith("ALERTA:"))
    assert same_rows(got_alerts, alerts)
    assert out.where(F.col("id_escuela").isNull()).count() == 0
    assert out.select("fecha_prediccion").distinct().collect() == [(DEFAULT_AS_OF,)]
    tiers = out.where(~F.col("resultado_prediccion").startswith("ALERTA:"))
    assert tiers.groupBy("id_persona", "id_horario").count().where("count > 1").count() == 0
    assert rejects.read().where(F.col("reason").isNull()).count() == 0


def test_backfill_equals_day_by_day_runs(spark, small_dir):
    t = Tables(spark, small_dir)
    days = [dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 3, 17),
            dt.date(2025, 6, 27)]
    fast = backfill.backfill_streaks(t, days[0], days[-1]).where(F.col("as_of").isin(days))
    slow = None
    for day in days:
        state = daily.recent_state(t, day)
        part = streaks.absence_streaks(state.facts).select(F.lit(day).alias("as_of"), "*")
        slow = part if slow is None else slow.unionByName(part)
    assert same_rows(fast.select(*slow.columns), slow)


def test_backfill_resumes_without_redoing_chunks(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="pasalista-backfill-")
    start, end = dt.date(2025, 3, 1), dt.date(2025, 4, 30)
    partial = backfill.run_backfill(t, root, start, dt.date(2025, 3, 31), chunk_days=10)
    full = backfill.run_backfill(t, root, start, end, chunk_days=10)
    assert same_rows(full, backfill.backfill_streaks(t, start, end))
    assert partial.count() <= full.count()


def test_merge_in_steps_equals_full_history(spark, small_dir):
    t = Tables(spark, small_dir)
    store = fresh(spark, "tallies")
    expected = session_outcomes(t.horario, t.asistencia, t.retardo, t.falta)
    clocks = (dt.datetime(1990, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1))
    assert same_rows(merge.session_outcomes_merge(t, store, *clocks), expected)
    assert merge.stored_clock(store) == clocks[-1]
    merge.compact(store)
    assert same_rows(merge.session_outcomes_merge(t, store, dt.datetime(2025, 6, 27)), expected)


def test_merge_finds_marks_with_odd_capture_times(spark, small_dir):
    t = Tables(spark, small_dir)
    captured, early = F.col("hora_registro"), dt.datetime(2025, 6, 20)
    known = captured < F.lit("2025-06-20").cast("timestamp_ntz")
    mistyped = captured > F.lit("2025-07-15").cast("timestamp_ntz")
    first = t
    for name in ("asistencia", "retardo", "falta"):  # marks without a capture time arrive after the first merge
        first = first.with_table(name, getattr(t, name).where(known | mistyped))
    store = fresh(spark, "tallies")
    seen = merge.session_outcomes_merge(first, store, early)
    assert same_rows(seen, session_outcomes(t.horario, first.asistencia, first.retardo, first.falta))
    whole = merge.session_outcomes_merge(t, store, dt.datetime(2025, 6, 30))
    assert same_rows(whole, session_outcomes(t.horario, t.asistencia, t.retardo, t.falta))


def test_merge_clock_does_not_depend_on_the_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        shown = spark.range(1).select(merge._moment(dt.datetime(2025, 6, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2025-06-01 00:00:00"


def test_command_runs_the_daily_job(spark, small_dir, tmp_path):
    assert main([small_dir, str(tmp_path / "predictions"), "--date", "2025-06-27"]) == VersionedTable(
        spark, str(tmp_path / "predictions")).read().count() > 0


def test_missing_columns_fail_and_empty_marks_give_no_sessions(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    for name in ("horario", "asistencia", "retardo", "falta"):
        table = getattr(t, name)
        (table if name == "horario" else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert reports.session_outcomes_history(spark, str(tmp_path)).collect() == []
    t.falta.withColumnRenamed("validacion_falta", "validada").write.parquet(f"{tmp_path}/renamed/falta.parquet")
    with pytest.raises(ValueError, match="validacion_falta"):
        read_table(spark, f"{tmp_path}/renamed", "falta")


def test_snapshot_round_trip(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pasalista-snapshot-")
    counts = {r.table_name: r.n_rows for r in snapshot_tables(spark, small_dir, root).collect()}
    for name, n in counts.items():
        src = read_table(spark, small_dir, name)
        back = spark.read.parquet(f"{root}/{name}")
        assert back.count() == n == src.count()
        assert same_rows(back, src)


def test_quarantine_and_clean_marks_cover_every_row(spark, odd_dir):
    t = Tables(spark, odd_dir)
    q = quality.mark_quarantine(t.asistencia, t.retardo, t.falta, t.horario, DEFAULT_AS_OF)
    for name in ("asistencia", "retardo", "falta"):
        table = getattr(t, name)
        clean = quality.clean_marks(table, name, t.horario, DEFAULT_AS_OF).count()
        date_col = {"asistencia": "fecha_asistencia", "retardo": "fecha_retardo", "falta": "fecha_falta"}[name]
        key = ["id_horario", date_col, "hora_registro"]
        flagged = q.where(F.col("table_name") == name).select("id_horario", F.col("fecha").alias(date_col), "hora_registro").distinct()
        bad = table.join(flagged, [table[c].eqNullSafe(flagged[c]) for c in key], "left_semi").count()
        assert bad > 0 and clean < table.count() <= clean + bad
