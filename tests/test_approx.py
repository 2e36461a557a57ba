"""Approximate summaries stay within their stated error bounds of the exact values."""

import math

from pyspark.sql import functions as F

from pasalista.operators import activity, approx
from pasalista.plans import reports
from pasalista.sources.tables import Tables


def test_distinct_signers_within_five_percent(spark, medium_dir):
    t = Tables(spark, medium_dir)
    got = {r.id_escuela: r.approx_signers for r in approx.approx_distinct_signers_per_school(t.asistencia, t.horario).collect()}
    exact = activity.signer_rows(t.asistencia, t.horario).groupBy("id_escuela").agg(
        F.countDistinct("id_persona").alias("n")
    )
    for r in exact.collect():
        assert abs(got[r.id_escuela] - r.n) <= 0.05 * r.n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, int(0.01 * n))
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= slack for p in positions)


def test_capture_lag_quantile_ranks(spark, medium_dir):
    t = Tables(spark, medium_dir)
    got = approx.approx_capture_lag_quantiles(t.asistencia, t.retardo, t.falta).collect()
    delays = {}
    for name, date_col, channel in (("asistencia", "fecha_asistencia", F.lower(F.trim("origen"))),
                                    ("retardo", "fecha_retardo", F.lit(None).cast("string")),
                                    ("falta", "fecha_falta", F.lit(None).cast("string"))):
        df = getattr(t, name).where(F.col("hora_registro").isNotNull()).select(
            channel.alias("c"), F.datediff(F.to_date("hora_registro"), F.col(date_col)).alias("d")
        )
        for r in df.collect():
            delays.setdefault((name, r.c), []).append(r.d)
    for r in got:
        values = delays[(r.table_name, r.channel)]
        assert r.n_rows == len(values)
        for q, v in ((0.5, r.q50), (0.95, r.q95), (0.99, r.q99)):
            assert _rank_ok(values, q, v)


def test_frequent_reasons_thresholds(spark, medium_dir):
    t = Tables(spark, medium_dir)
    got = {r.motivo_norm: r.approx_days for r in reports.approx_frequent_absence_reasons(spark, medium_dir).collect()}
    exact = (
        activity.validated_absence_reasons(t.falta, t.horario).where(F.col("motivo_norm").isNotNull())
        .select("motivo_norm", "id_horario", "fecha_falta").distinct().groupBy("motivo_norm").count().collect()
    )
    total = sum(r["count"] for r in exact)
    for r in exact:
        share = r["count"] / total
        if share >= 0.01:
            assert abs(got[r.motivo_norm] - r["count"]) <= 0.001 * total
        if share < 0.005:
            assert r.motivo_norm not in got


def test_slot_rate_quantile_ranks(spark, medium_dir):
    from pasalista.operators.messages import slot_schools

    t = Tables(spark, medium_dir)
    stats = reports.term_slot_statistics(spark, medium_dir)
    got = approx.approx_slot_rate_quantiles(stats, t.horario).collect()
    rates = {}
    rows = stats.where(F.col("porc_falta").isNotNull()).join(slot_schools(t.horario), "id_horario").where(
        F.col("id_escuela").isNotNull()
    )
    for r in rows.select("id_escuela", "id_periodo", "porc_falta").collect():
        rates.setdefault((r.id_escuela, r.id_periodo), []).append(r.porc_falta)
    assert len(got) == len(rates)
    for r in got:
        values = rates[(r.id_escuela, r.id_periodo)]
        assert r.n_slots == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, v)
