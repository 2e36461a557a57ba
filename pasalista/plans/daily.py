"""The daily absence-risk job and its slices.

    tables -> facts (checkpointed) -+-> absences -> runs -> streak alerts ----------+
                                    |                                               +-> school -> publish
                                    +-> stats -+-> training set -> split -> forest -+      \\-> rejects
                                               +-> candidates -> today's features -> tiers

Nothing is written before every input check has passed and every message is
computed; the predictions table is then replaced in one commit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasalista.config import DEFAULT_AS_OF, RiskParams
from pasalista.functions.rates import count_when
from pasalista.operators import facts as facts_ops
from pasalista.operators import messages, model, stats, streaks, terms
from pasalista.sources.sinks import PublishedTable, VersionedTable
from pasalista.sources.tables import Tables
from pasalista.sources.workspace import materialize, new_run_dir

PREDICTION_COLUMNS = ["id_persona", "id_horario", "id_escuela", "fecha_prediccion", "resultado_prediccion"]


class InputCheckError(RuntimeError):
    """Raised when the run has no term, container, facts or statistics."""


@dataclass
class RecentState:
    """Everything the daily job derives from the recent sessions."""

    term: DataFrame
    slots: DataFrame
    facts: DataFrame
    stats: DataFrame


def recent_state(t: Tables, as_of: dt.date, params: RiskParams = RiskParams(), persist: bool = False) -> RecentState:
    term = terms.current_term(t.periodos, t.contenedor, as_of)
    slots = terms.term_slots(t.horario, t.persona, term)
    facts = facts_ops.attendance_facts(slots, t.asistencia, t.retardo, t.falta, as_of, params.lookback_days)
    if persist:
        facts = materialize(facts, t.spark)
    found = stats.slot_statistics(facts)
    return RecentState(term, slots, facts, materialize(found, t.spark) if persist else found)


def checks_of(t: Tables, state: RecentState, as_of: dt.date) -> DataFrame:
    return stats.input_checks(t.periodos, t.contenedor, state.term, state.facts, state.stats, as_of)


def require_checks(t: Tables, state: RecentState, as_of: dt.date) -> None:
    failed = [r["check"] for r in checks_of(t, state, as_of).where(~F.col("passed")).collect()]
    if failed:
        raise InputCheckError(f"input checks failed for {as_of}: {', '.join(failed)}")


def streak_messages(t: Tables, state: RecentState, params: RiskParams = RiskParams()) -> DataFrame:
    found = streaks.absence_streaks(state.facts, params.max_gap_days, params.min_streak)
    return messages.streak_alert_messages(found, t.horario)


def stamp(msgs: DataFrame, as_of: dt.date) -> DataFrame:
    return msgs.select(
        F.col("id_persona").cast("bigint"), F.col("id_horario").cast("bigint"),
        F.col("id_escuela").cast("bigint"), F.lit(as_of).alias("fecha_prediccion"),
        "resultado_prediccion",
    )


def publishable_alerts(t: Tables, state: RecentState, as_of: dt.date, params: RiskParams = RiskParams()) -> DataFrame:
    msgs = streak_messages(t, state, params).where(F.col("id_escuela").isNotNull())
    return stamp(msgs, as_of)


@dataclass
class ForestRun:
    """The training split, the fitted model and the folder it is kept in."""

    split: DataFrame
    model: PipelineModel | None
    path: str | None = None


def train_forest(state: RecentState, params: RiskParams = RiskParams(), persist_spark: SparkSession | None = None) -> ForestRun:
    rows = model.training_set(state.facts, state.stats, params)
    split = model.holdout_split(rows, params.test_fraction, params.seed)
    if persist_spark is not None:
        split = materialize(split, persist_spark)
    train = split.where(~F.col("is_test"))
    if train.isEmpty():
        return ForestRun(split, None)
    path = f"{new_run_dir(rows.sparkSession, 'forest')}/model"
    model.fit_forest(train, params).save(path)
    return ForestRun(split, PipelineModel.load(path), path)


def tier_messages(spark: SparkSession, state: RecentState, forest: ForestRun, as_of: dt.date,
                  params: RiskParams = RiskParams()) -> DataFrame:
    if forest.model is None:
        scores = model.empty_scores(spark)
    else:
        scores = model.risk_scores(forest.model, stats.risk_candidates(state.stats, params.min_rate), as_of)
    return model.risk_tiers(scores, params)


def _publish(t: Tables, store: PublishedTable, rejects: VersionedTable | None, as_of: dt.date, params: RiskParams) -> DataFrame:
    """Compute all messages of ``as_of``, replace the table by those whose slot has a school and
    write the others to ``rejects``. Returns one row with what was found and published."""
    spark = t.spark
    state = recent_state(t, as_of, params, persist=True)
    require_checks(t, state, as_of)
    alerts = streak_messages(t, state, params).select("id_persona", "id_horario", "resultado_prediccion")
    forest = train_forest(state, params, persist_spark=spark)
    tiers = tier_messages(spark, state, forest, as_of, params).select("id_persona", "id_horario", "resultado_prediccion")
    found = alerts.withColumn("kind", F.lit("alerts")).unionByName(tiers.withColumn("kind", F.lit("tiers")))
    status = materialize(messages.with_school_status(found, t.horario), spark)
    if rejects is not None:
        rejects.replace(messages.rejects(status))
    store.replace(stamp(messages.publishable(status), as_of))
    counts = [count_when((F.col("kind") == kind) & condition).alias(f"{kind}_{name}")
              for kind in ("alerts", "tiers") for name, condition in (
                  ("found", F.lit(True)), ("published", F.col("reason").isNull()), ("rejected", F.col("reason").isNotNull()))]
    candidates = stats.risk_candidates(state.stats, params.min_rate).count()
    return status.agg(*counts).withColumn("candidates", F.lit(candidates).cast("bigint"))


def daily_predictions(
    t: Tables,
    store: PublishedTable,
    rejects: VersionedTable | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    params: RiskParams = RiskParams(),
) -> DataFrame:
    """Run the whole job for ``as_of`` and replace the predictions table.

    Raises :class:`InputCheckError` (before writing anything) when a check fails.
    The forest is fitted in every run. Messages of slots without a school go to
    ``rejects``. Returns the published table as read back.
    """
    _publish(t, store, rejects, as_of, params)
    return store.read()


def _rows(store: PublishedTable) -> int:
    """Rows of a published table, 0 before anything was published."""
    try:
        return store.read().count()
    except FileNotFoundError:
        return 0


def daily_run_report(
    t: Tables, store: PublishedTable, rejects: VersionedTable | None = None, as_of: dt.date = DEFAULT_AS_OF,
    params: RiskParams = RiskParams(),
) -> DataFrame:
    """Run the whole job like :func:`daily_predictions` and return one row about the run: the
    rows of the table before and after, the candidates scored, and how many alerts and risk
    tiers were found, published and rejected."""
    before = _rows(store)
    found = _publish(t, store, rejects, as_of, params)
    long = lambda n: F.lit(n).cast("bigint")
    return found.select(
        F.lit(as_of).alias("as_of"), long(before).alias("rows_before"), "alerts_found", "alerts_published", "alerts_rejected",
        "candidates", "tiers_found", "tiers_published", "tiers_rejected", long(_rows(store)).alias("rows_after"))


def recent_streak_alerts(
    t: Tables, store: PublishedTable, as_of: dt.date = DEFAULT_AS_OF, params: RiskParams = RiskParams()
) -> DataFrame:
    """Replace the predictions table with this run's publishable streak alerts."""
    state = recent_state(t, as_of, params, persist=True)
    require_checks(t, state, as_of)
    store.replace(publishable_alerts(t, state, as_of, params))
    return store.read()


def predictions_append(
    t: Tables, store: PublishedTable, as_of: dt.date = DEFAULT_AS_OF, params: RiskParams = RiskParams()
) -> DataFrame:
    """Append this run's publishable streak alerts to the predictions table."""
    state = recent_state(t, as_of, params, persist=True)
    require_checks(t, state, as_of)
    store.append(publishable_alerts(t, state, as_of, params))
    return store.read()
