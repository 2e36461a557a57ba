"""The daily run's report: its laws, the table it leaves, and a failed check."""

import datetime as dt

import pytest

from pasalista.config import STREAK_MESSAGE_FORMAT, RiskParams
from pasalista.plans import daily
from pasalista.sources.sinks import VersionedTable
from pasalista.sources.tables import Tables
from pasalista.sources.workspace import new_run_dir

PARAMS = RiskParams(num_trees=10)


def test_report_agrees_with_the_tables_it_leaves(spark, medium_dir):
    t, root = Tables(spark, medium_dir), new_run_dir(spark, "test")
    store, rejects = VersionedTable(spark, f"{root}/predicciones"), VersionedTable(spark, f"{root}/rejects")
    store.replace(t.predicciones)
    run = daily.daily_run_report(t, store, rejects, params=PARAMS).first()
    assert run.rows_before == t.predicciones.count() > 0
    assert run.alerts_found == run.alerts_published + run.alerts_rejected > 0
    assert run.candidates >= run.tiers_found == run.tiers_published + run.tiers_rejected
    published = store.read()
    alerts = published.where(published.resultado_prediccion.startswith(STREAK_MESSAGE_FORMAT.split("%")[0])).count()
    assert (alerts, published.count()) == (run.alerts_published, run.rows_after)
    assert run.rows_after == run.alerts_published + run.tiers_published
    assert rejects.read().where("reason is not null").count() == run.alerts_rejected + run.tiers_rejected


def test_failed_check_is_named_and_leaves_the_table(spark, small_dir):
    t, root = Tables(spark, small_dir), new_run_dir(spark, "test")
    store = VersionedTable(spark, f"{root}/predicciones")
    store.replace(t.predicciones)
    with pytest.raises(daily.InputCheckError, match="term"):
        daily.daily_run_report(t, store, None, dt.date(2031, 3, 3), PARAMS)
    assert store.latest_version() == 1
