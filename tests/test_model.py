"""Invariants of the forest, its scores and its held-out evaluation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pasalista.config import DEFAULT_AS_OF, RiskParams
from pasalista.operators import model
from pasalista.plans import daily, reports
from pasalista.sources.tables import Tables


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    t = Tables(spark, medium_dir)
    state = daily.recent_state(t, DEFAULT_AS_OF, persist=True)
    return state, daily.train_forest(state, RiskParams(), persist_spark=spark)


def test_forest_shape_and_importances(spark, fitted):
    _, forest = fitted
    summary = model.forest_summary(spark, forest.model).collect()
    assert [r.feature for r in summary] == model.FEATURES
    assert all(r.n_trees == 100 and r.n_classes == 3 and r.importance >= 0 for r in summary)
    assert sum(r.importance for r in summary) == pytest.approx(1.0, abs=1e-6)


def test_scores_are_probabilities_one_row_per_candidate(spark, fitted):
    from pasalista.operators import stats

    state, forest = fitted
    candidates = stats.risk_candidates(state.stats)
    scores = model.risk_scores(forest.model, candidates, DEFAULT_AS_OF)
    assert scores.count() == candidates.count() == scores.select("id_persona", "id_horario").distinct().count()
    bad = scores.where(
        (F.abs(F.col("p_absent") + F.col("p_late") + F.col("p_present") - 1) > 1e-9)
        | (F.least("p_absent", "p_late", "p_present") < 0)
    )
    assert bad.count() == 0
    per_rates = scores.join(candidates, ["id_persona", "id_horario"]).groupBy("porc_falta", "porc_retardo").agg(
        F.countDistinct("p_absent").alias("n")
    )
    assert per_rates.where("n > 1").count() == 0


def test_held_out_accuracy_beats_majority(spark, medium_dir):
    row = reports.risk_model_evaluation(spark, medium_dir).first()
    assert row.n_test > 0 and row.n_train > 0 and row.beats_majority


def test_missing_class_keeps_three_probabilities(spark):
    rows = [(1, 1, dt.date(2025, 6, d), 2 if d % 3 else 1) for d in range(1, 29)]
    train = spark.createDataFrame(rows, "id_persona bigint, id_horario bigint, fecha_asistencia date, label int")
    train = train.select(
        "*", F.weekday("fecha_asistencia").alias("dia_semana"), F.dayofmonth("fecha_asistencia").alias("dia_mes"),
        F.lit(0.0).alias("porc_falta"), F.lit(0.3).alias("porc_retardo"), F.lit(1.0).alias("weight"),
    )
    fitted = model.fit_forest(train, RiskParams(num_trees=5))
    cand = spark.createDataFrame([(1, 1, 0.2, 0.3)], "id_persona bigint, id_horario bigint, porc_falta double, porc_retardo double")
    row = model.risk_scores(fitted, cand, DEFAULT_AS_OF).first()
    assert row.p_absent == 0.0 and row.p_late + row.p_present == pytest.approx(1.0)


def test_forest_does_not_depend_on_input_partitions(spark, small_dir):
    state = daily.recent_state(Tables(spark, small_dir), DEFAULT_AS_OF, persist=True)
    train = model.training_set(state.facts, state.stats)
    trees = [model.fit_forest(train.repartition(n)).stages[-1].toDebugString.split("\n", 1)[1] for n in (4, 8)]
    assert trees[0] == trees[1]
