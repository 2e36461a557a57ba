"""Overlapping classes against all pairs, and the two laws of substitute assignment:
nobody is booked twice, and a class stays open only where nobody is free."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pasalista.functions.ranking import number_in_shuffled_order
from pasalista.functions.text import weekday_number
from pasalista.operators import timetable
from pasalista.plans import reports, substitutes
from pasalista.sources.tables import Tables

HORARIO = ("id_horario long, id_persona long, id_contenedor long, id_escuela long, dia_horario string, "
           "hora_inicio string, hora_fin string, grupo string")


def overlap(a, b):
    return a[0] == b[0] and a[1] < b[2] and b[1] < a[2]


def clock(minute):
    return f"{minute // 60:02d}:{minute % 60:02d}"


def random_slots(seed, n, teachers, schools=3):
    """Made-up slots, some without a length or ending before they start."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = rng.randrange(420, 540, 5)
        day = rng.choice(["Lunes", " MARTES ", "Miércoles", None])
        rows.append((i, rng.randrange(teachers), rng.randrange(3), rng.randrange(schools), day,
                     clock(start), rng.choice([clock(start + rng.randrange(-10, 60, 5)), clock(start + 50), "8:00"]), "1A"))
    return rows


def test_overlaps_equal_all_pairs(spark):
    rows = random_slots(1, 300, 4)
    horario = spark.createDataFrame(rows + rows[:20], HORARIO)
    contenedor = spark.createDataFrame([(0, 10, "a"), (1, 10, "b")], "id_contenedor long, id_periodo long, nombre string")
    got = {r.id_horario: r.overlaps for r in timetable.timetable_conflicts(horario, contenedor).collect()}
    of = {r.id_horario: r for r in timetable.timed(timetable.class_times(horario)).collect() if r.id_contenedor < 2}
    want = {i: sum(a.id_persona == b.id_persona and i != j and overlap(
        (a.dia_num, a.inicio, a.fin), (b.dia_num, b.inicio, b.fin)) for j, b in of.items()) for i, a in of.items()}
    assert got == {i: n for i, n in want.items() if n} and sum(got.values()) % 2 == 0


def test_day_names_may_be_padded_with_any_white_space(spark):
    days = spark.createDataFrame([("Lunes\t",), (" lunes ",), ("\nMIERCOLES ",), ("Lu nes",), (" ",), (None,)], "d string")
    assert [r[0] for r in days.select(weekday_number(F.col("d"))).collect()] == [0, 0, 2, None, None, None]


def test_numbers_in_groups_have_no_gaps(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(1).alias("k"))
    groups = number_in_shuffled_order(rows, ["k"], F.col("id"), "n", 8).groupBy("k").agg(
        F.count("n").alias("rows"), F.countDistinct("n").alias("distinct"), F.min("n").alias("low"), F.max("n").alias("high"))
    assert all(r.rows == r.distinct == r.high and r.low == 1 for r in groups.collect())


def check_laws(assigned, classes, active, containers):
    """``classes``: slot id -> row of class_times."""
    alerted = {r.id_persona for r in assigned}
    booked, staff = defaultdict(list), defaultdict(set)
    for c in classes.values():
        if c.id_contenedor in containers:
            staff[c.id_escuela].add(c.id_persona)
            booked[c.id_persona].append((c.dia_num, c.inicio, c.fin))
    known = lambda t: None not in t
    booked = {p: list(filter(known, set(times))) for p, times in booked.items()}
    time = {r.id_horario: (r.dia_num, classes[r.id_horario].inicio, classes[r.id_horario].fin) for r in assigned}
    for r in assigned:
        if r.id_sustituto is not None:
            assert r.id_sustituto in active - alerted and r.id_sustituto in staff[r.id_escuela]
            assert known(time[r.id_horario]) and not any(overlap(time[r.id_horario], b) for b in booked[r.id_sustituto])
            booked[r.id_sustituto].append(time[r.id_horario])
    for r in assigned:
        if r.id_sustituto is None and known(time[r.id_horario]):
            for p in staff[r.id_escuela] & active - alerted:
                assert any(overlap(time[r.id_horario], b) for b in booked[p])


def test_substitutes_of_several_schools_are_never_booked_twice(spark):
    """Twelve teachers who all work at three schools, and more open classes than free ones."""
    rows = random_slots(2, 60, 12)
    wanted = [(1000 + i, 100 + i % 9, 0, i % 3, "Lunes", clock(480 + 10 * (i % 8)), clock(525 + 10 * (i % 8)), "2B") for i in range(60)]
    wanted.append((2000, 100, 0, 1, "Lunes", None, "09:00", "2B"))
    horario = spark.createDataFrame(rows + wanted + rows[:5], HORARIO)
    persona = spark.createDataFrame([(i, i != 3) for i in range(12)] + [(100 + i, True) for i in range(9)], "id_persona long, activo boolean")
    alerts = spark.createDataFrame([(w[0], w[1], w[3]) for w in wanted], "id_horario long, id_persona long, id_escuela long")
    containers = spark.createDataFrame([(0,), (1,)], "id_contenedor long")
    out = substitutes.assign_substitutes(alerts, horario, persona, containers).collect()
    assert sorted(r.id_horario for r in out) == sorted(w[0] for w in wanted)
    assert any(r.id_sustituto is None for r in out) and any(r.id_sustituto is not None for r in out)
    classes = {r.id_horario: r for r in timetable.class_times(horario).collect()}
    check_laws(out, classes, {i for i in range(12) if i != 3} | set(range(100, 109)), {0, 1})


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_substitutes_over_the_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    out = reports.substitute_assignment(spark, folder).collect()
    alerts = {r.id_horario for r in reports.recent_streak_alerts(spark, folder).collect()}
    assert sorted(r.id_horario for r in out) == sorted(alerts) and any(r.id_sustituto for r in out)
    t = Tables(spark, folder)
    term = reports.current_term(spark, folder).first().id_periodo
    containers = {r.id_contenedor for r in t.contenedor.collect() if r.id_periodo == term}
    classes = {r.id_horario: r for r in timetable.class_times(t.horario).collect()}
    check_laws(out, classes, {r.id_persona for r in t.persona.where("activo").collect()}, containers)
