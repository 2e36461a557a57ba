"""Hand-built inputs for the boundaries of the labelling, run, rate, tier, term and
text rules."""

import datetime as dt
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pasalista.config import HIGH_ABSENCE_MESSAGE, LATE_RISK_MESSAGE, MEDIUM_ABSENCE_MESSAGE
from pasalista.functions.text import normalize_reason, weekday_number
from pasalista.operators import history, model, stats, streaks, terms
from pasalista.operators.facts import outcome_label

D = dt.date


def facts_df(spark, rows):
    return spark.createDataFrame(
        rows, "id_persona bigint, id_horario bigint, dia_horario string, fecha_asistencia date, tipo_asistencia int"
    )


def test_label_precedence_and_null_flags(spark):
    df = spark.createDataFrame(
        [(1, 1, 1), (0, 1, 1), (None, None, 1), (0, 0, 0), (None, None, None), (2, 1, None)],
        "a int, r int, f int",
    )
    got = [r[0] for r in df.select(outcome_label("a", "r", "f")).collect()]
    assert got == [2, 1, 0, None, None, 1]


def test_gap_of_seven_days_continues_a_run_and_eight_ends_it(spark):
    rows = [
        (1, 10, "Lunes", D(2025, 6, 2), 0),
        (1, 10, "Lunes", D(2025, 6, 9), 0),   # 7 days later: same run
        (1, 10, "Lunes", D(2025, 6, 16), 0),  # 7 days later: same run
        (1, 10, "Lunes", D(2025, 6, 24), 0),  # 8 days later: new run
        (1, 10, "Lunes", D(2025, 6, 10), 2),  # present in between does not break a run
        (1, 10, "Lunes", None, None),
    ]
    runs = streaks.absence_runs(facts_df(spark, rows)).orderBy("run_no").collect()
    assert [(r.run_no, r.num_faltas, r.primera_falta, r.ultima_falta) for r in runs] == [
        (1, 3, D(2025, 6, 2), D(2025, 6, 16)),
        (2, 1, D(2025, 6, 24), D(2025, 6, 24)),
    ]
    found = streaks.absence_streaks(facts_df(spark, rows)).collect()
    assert [(r.num_faltas, r.ultima_falta) for r in found] == [(3, D(2025, 6, 16))]


def test_repeated_rows_count_and_share_a_run(spark):
    rows = [(1, 10, None, D(2025, 6, 2), 0)] * 2 + [(1, 10, None, D(2025, 6, 3), 0)]
    found = streaks.absence_streaks(facts_df(spark, rows)).collect()
    assert [(r.num_faltas, r.ultima_falta) for r in found] == [(3, D(2025, 6, 3))]


def test_two_equal_runs_give_two_equal_rows(spark):
    rows = [(1, 10, None, D(2025, 3, d), 0) for d in (3, 4, 5)] + [(1, 10, None, D(2025, 5, d), 0) for d in (5, 6, 7)]
    assert streaks.absence_streaks(facts_df(spark, rows)).count() == 2


def test_rates_are_null_without_labels_and_gate_is_strict(spark):
    rows = (
        [(1, 1, None, D(2025, 6, 1), 0)] + [(1, 1, None, D(2025, 6, 1), 2)] * 9  # exactly 0.1: not a candidate
        + [(2, 2, None, None, None)]  # no labelled session: NULL rates
        + [(3, 3, None, D(2025, 6, 1), 1), (3, 3, None, D(2025, 6, 2), 2)]  # lateness 0.5
    )
    st = stats.slot_statistics(facts_df(spark, rows))
    by_slot = {r.id_horario: r for r in st.collect()}
    assert by_slot[1].porc_falta == pytest.approx(0.1)
    assert by_slot[2].total_clases == 0 and by_slot[2].porc_falta is None and by_slot[2].porc_retardo is None
    assert [r.id_horario for r in stats.risk_candidates(st).collect()] == [3]


def test_tier_cascade(spark):
    scores = spark.createDataFrame(
        [(1, 1, 0.65, 0.0, 0.35), (1, 2, 0.64, 0.3, 0.06), (1, 3, 0.49, 0.40, 0.11), (1, 4, 0.49, 0.39, 0.12)],
        "id_persona bigint, id_horario bigint, p_absent double, p_late double, p_present double",
    )
    got = {r.id_horario: r.resultado_prediccion for r in model.risk_tiers(scores).collect()}
    assert got == {1: HIGH_ABSENCE_MESSAGE, 2: MEDIUM_ABSENCE_MESSAGE, 3: LATE_RISK_MESSAGE}


def test_january_keeps_its_own_year_and_lowest_ids_win(spark):
    periodos = spark.createDataFrame(
        [(9, 2025, 1), (4, 2025, 1), (5, 2024, 1)], "id_periodo bigint, anio int, periodo int"
    )
    contenedor = spark.createDataFrame([(30, 4), (20, 4), (10, 9)], "id_contenedor bigint, id_periodo bigint")
    row = terms.current_term(periodos, contenedor, D(2025, 1, 15)).first()
    assert (row.anio, row.periodo, row.n_terms, row.id_periodo, row.n_containers, row.id_contenedor) == (
        2025, 1, 2, 4, 2, 20,
    )
    none = terms.current_term(periodos, contenedor, D(2025, 3, 1)).first()
    assert (none.n_terms, none.id_periodo, none.n_containers, none.id_contenedor) == (0, None, 0, None)


def test_weekday_names_ignore_case_padding_accents_and_form(spark):
    texts = [" MIERCOLES", "miércoles", unicodedata.normalize("NFD", "Miércoles"), "Sábado ", "sabado",
             "lunes", "Funday", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(weekday_number(F.col("d"))).collect()]
    assert got == [2, 2, 2, 5, 5, 0, None, None, None]


def test_reason_normalisation(spark):
    # Made-up reasons for the test.
    texts = ["  Cita  MÉDICA ", unicodedata.normalize("NFD", "cita médica"), "   ", None, "Festival 🎉: x"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r[0] for r in df.select(normalize_reason(F.col("m"))).collect()]
    assert got == ["cita médica", "cita médica", None, None, "festival 🎉: x"]


def test_split_is_independent_of_partitioning(spark, medium_dir):
    from pasalista.plans import reports

    rows = reports.risk_training_set(spark, medium_dir)
    a = model.holdout_split(rows).where("is_test").groupBy(*rows.columns).count()
    b = model.holdout_split(rows.repartition(7).sortWithinPartitions("weight")).where("is_test").groupBy(
        *rows.columns
    ).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    split = model.holdout_split(rows)
    n = split.count()
    share = split.where("is_test").count() / n
    assert n == rows.count() and 0.18 <= share <= 0.22


def test_session_history_positions_newest_first(spark, small_dir):
    from pasalista.plans import reports

    rows = reports.teacher_session_history(spark, small_dir).collect()
    by_pair = {}
    for r in rows:
        by_pair.setdefault((r.id_persona, r.id_horario), []).append(r)
    for items in by_pair.values():
        assert [r.pos for r in items] == list(range(1, len(items) + 1))
        dates = [r.fecha_asistencia for r in items]
        present = [d for d in dates if d is not None]
        assert present == sorted(present, reverse=True)
        assert dates[: len(present)] == present


def test_bucketed_dense_rank_equals_brute_force(spark):
    from pasalista.operators.history import school_absence_ranking

    rates = [0.5, 0.5, 0.25, 1.0, 0.0, 0.2501, 0.25005, 0.7, 0.0, 1.0, 0.333333]
    rows = [(school, term, rate, 10) for term in (1, 2) for school, rate in enumerate(rates[term - 1:])]
    rows.append((99, 1, None, 0))
    df = spark.createDataFrame(rows, "id_escuela bigint, id_periodo bigint, porc_falta double, total_clases bigint")
    got = {(r.id_periodo, r.id_escuela): r.dense_rank for r in school_absence_ranking(df, buckets=4).collect()}
    expected = {}
    for term in (1, 2):
        values = [r for r in rows if r[1] == term and r[2] is not None]
        distinct = sorted({r[2] for r in values}, reverse=True)
        for school, _, rate, _ in values:
            expected[(term, school)] = 1 + distinct.index(rate)
    assert got == expected


def test_leave_calendar_splits_episodes_by_week_and_school(spark):
    def s(persona, slot, school, day, label=0):
        return (slot, day, persona, school, 1, label)

    rows = [
        # Teacher 1: Sunday 2025-06-08 starts an episode; it belongs to the week of Monday 2025-06-02.
        s(1, 10, 100, D(2025, 6, 8)),
        s(1, 10, 100, D(2025, 6, 9)),
        s(1, 11, 100, D(2025, 6, 9)),
        s(1, 12, None, D(2025, 6, 10)),    # slot without a school keeps its own row
        s(1, 10, 100, D(2025, 6, 17)),     # 7 days after the 10th: same episode
        s(1, 10, 100, D(2025, 6, 11), 2),  # present sessions are not leave
        # Teacher 1 again 8 days later: a new episode of two dates, too short to list.
        s(1, 10, 100, D(2025, 6, 25)),
        s(1, 10, 100, D(2025, 6, 26)),
        # Teacher 2: three dates in one week at two schools.
        s(2, 20, 200, D(2025, 6, 2)),
        s(2, 21, 201, D(2025, 6, 3)),
        s(2, 20, 200, D(2025, 6, 4)),
    ]
    sessions = spark.createDataFrame(
        rows,
        "id_horario bigint, fecha date, id_persona bigint, id_escuela bigint, id_contenedor bigint, "
        "tipo_asistencia int",
    )
    got = Counter(tuple(r) for r in history.teacher_leave_calendar(sessions).collect())
    # (teacher, episode start, week start, school, absence dates, absent sessions, slots)
    assert got == Counter([
        (1, D(2025, 6, 8), D(2025, 6, 2), 100, 1, 1, 1),
        (1, D(2025, 6, 8), D(2025, 6, 9), 100, 1, 2, 2),
        (1, D(2025, 6, 8), D(2025, 6, 9), None, 1, 1, 1),
        (1, D(2025, 6, 8), D(2025, 6, 16), 100, 1, 1, 1),
        (2, D(2025, 6, 2), D(2025, 6, 2), 200, 2, 2, 1),
        (2, D(2025, 6, 2), D(2025, 6, 2), 201, 1, 1, 1),
    ])


def test_schools_and_teachers_of_an_unknown_term_are_kept(spark):
    rates = spark.createDataFrame(
        [(1, None, 0.5, 10), (2, None, 0.25, 10), (3, None, 0.5, 9), (1, 7, 0.1, 10)],
        "id_escuela long, id_periodo long, porc_falta double, total_clases long")
    ranks = {(r.id_periodo, r.id_escuela): r.dense_rank for r in history.school_absence_ranking(rates).collect()}
    assert ranks == {(None, 1): 1, (None, 2): 2, (None, 3): 1, (7, 1): 1}
    days = [(5, dt.date(2025, 3, d), 1, 1, 99, 0, 1) for d in (3, 4, 5)]
    sessions = spark.createDataFrame(days, "id_horario long, fecha date, id_persona long, id_escuela long, "
                                     "id_contenedor long, tipo_asistencia int, n_rows long")
    containers = spark.createDataFrame([(1, 1)], "id_contenedor long, id_periodo long")
    card = history.teacher_term_scorecard(sessions, containers).collect()
    assert [(r.id_periodo, r.longest_run) for r in card] == [(None, 3)]


def test_reasons_differ_by_no_kind_of_white_space(spark):
    rows = spark.createDataFrame([("cita\u00a0 médica\u00a0",), ("Cita médica",)], "m string")
    assert {r[0] for r in rows.select(normalize_reason(F.col("m"))).collect()} == {"cita médica"}
