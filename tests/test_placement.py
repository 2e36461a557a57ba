"""The work of one task does not grow with the tables."""

import datetime as dt

from pyspark.sql import functions as F

from pasalista.config import RiskParams
from pasalista.operators import placement, quality, sessions
from pasalista.plans import reports, risk_history
from pasalista.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_key_meet_in_parts_of_about_the_same_size(spark):
    for n in (2_000, 10_000):
        rows = spark.range(n).select((F.col("id") / 4).cast("long").alias("key"))
        parts = placement.deal_out(rows, "key", rows_per_task=200).groupBy(F.spark_partition_id().alias("part"), "key").count().collect()
        assert len({r["key"] for r in parts}) == len(parts) == n // 4
        sizes = [sum(r["count"] for r in parts if r["part"] == part) for part in {r["part"] for r in parts}]
        assert max(sizes) < 400


def test_marks_are_dealt_out_by_slot_before_they_are_grouped(spark, small_dir):
    t = Tables(spark, small_dir)
    tallies = plan(sessions.mark_tallies(t.asistencia, t.retardo, t.falta))
    assert tallies.count("Exchange") == 1 and tallies.rindex("HashAggregate") < tallies.index("Exchange")


def test_whole_marks_are_dealt_out_once_to_find_repeats(spark, small_dir):
    t = Tables(spark, small_dir)
    assert plan(quality.duplicate_marks(t.asistencia, t.retardo, t.falta)).count("Exchange") == 3


def test_signed_sessions_are_dealt_out_by_slot_in_parts_of_a_size(spark, small_dir):
    assert "REPARTITION_BY_NUM" in plan(reports.substitute_coverage(spark, small_dir))


def test_sessions_are_expanded_over_days_only_where_they_are(spark, small_dir, monkeypatch):
    monkeypatch.setattr(risk_history, "ROWS_PER_TASK", 10_000)
    t, params = Tables(spark, small_dir), RiskParams()
    daily = risk_history.recent_sessions(t, dt.date(2025, 3, 3), dt.date(2025, 3, 28), params)
    # One exchange deals out the marks; the other adds up a day's kinds, which are few.
    for table, more in ((risk_history.daily_statistics(daily), 0), (risk_history.training_kinds(daily, None, params), 1)):
        after_expansion = plan(table).split("explode(sequence(")[0]
        assert after_expansion.count("Exchange hashpartitioning") == more
