"""Training set, reproducible split, the class-weighted random forest, its scores
and the tier cascade that turns them into messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pasalista.config import (
    ABSENT,
    HIGH_ABSENCE_MESSAGE,
    LATE,
    LATE_RISK_MESSAGE,
    MEDIUM_ABSENCE_MESSAGE,
    PRESENT,
    RiskParams,
)
from pasalista.functions.calendar import weekday_monday0
from pasalista.functions.rates import count_when

FEATURES = ["dia_semana", "dia_mes", "porc_falta", "porc_retardo"]
N_CLASSES = 3
TRAINING_COLUMNS = [
    "id_persona", "id_horario", "fecha_asistencia", *FEATURES, "label", "weight",
]


def training_set(facts: DataFrame, stats: DataFrame | None, params: RiskParams = RiskParams(), extra: Sequence[str] = ()) -> DataFrame:
    """Labelled fact rows with calendar features, their slot's rates, label and
    class weight. The rates include the row's own label, so they leak the target.

    ``extra`` columns of the facts are kept; those that ``stats`` has too are part of the key.
    Without ``stats`` the facts have the rates themselves."""
    w = params.class_weights
    labelled = facts.where(F.col("tipo_asistencia").isNotNull())
    if stats is not None:
        keys = ["id_persona", "id_horario", *[c for c in extra if c in stats.columns]]
        labelled = labelled.join(stats.select(*keys, "porc_falta", "porc_retardo"), keys)
    return labelled.select(
        *extra,
        "id_persona",
        "id_horario",
        "fecha_asistencia",
        weekday_monday0(F.col("fecha_asistencia")).cast("int").alias("dia_semana"),
        F.dayofmonth("fecha_asistencia").cast("int").alias("dia_mes"),
        "porc_falta",
        "porc_retardo",
        F.col("tipo_asistencia").alias("label"),
        F.when(F.col("tipo_asistencia") == ABSENT, F.lit(float(w[ABSENT])))
        .when(F.col("tipo_asistencia") == LATE, F.lit(float(w[LATE])))
        .otherwise(F.lit(float(w[PRESENT])))
        .alias("weight"),
    )


def holdout_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42, columns: Sequence[str] = ()) -> DataFrame:
    """Adds ``is_test``: a hash of the seed and of the row's values (all, or those of
    ``columns``) picks about ``test_fraction`` of rows. Membership never depends on partitioning, order or
    the run, and identical rows land on the same side."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns or rows.columns])
    buckets = 1_000_000
    return rows.withColumn("is_test", F.pmod(h, F.lit(buckets)) < int(round(test_fraction * buckets)))


def _label_with_classes(col: str = "label"):
    # Declaring the label nominal with three values keeps three probabilities even
    # when a class is missing from the training rows.
    meta = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES, "name": col}}
    return F.col(col).cast("double").alias(col, metadata=meta)


def fit_forest(train: DataFrame, params: RiskParams = RiskParams()) -> PipelineModel:
    """Fit the weighted three-class random forest on the training rows."""
    # Samples are drawn per partition, so rows are placed by their values and number alone:
    # the same rows give the same forest on any cluster. Slot and date are among the values,
    # since very many rows have equal features.
    parts = max(params.fit_min_partitions, -(-train.count() // params.fit_rows_per_partition))
    columns = ["id_persona", "id_horario", "fecha_asistencia", *FEATURES, "label", "weight"]
    data = train.repartition(parts, *columns).sortWithinPartitions(*columns).select(
        *FEATURES, _label_with_classes(), F.col("weight").cast("double"))
    return _forest_pipeline(params).fit(data)


def _forest_pipeline(params: RiskParams, bootstrap: bool = True) -> Pipeline:
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        featureSubsetStrategy="sqrt",
        seed=params.seed,
        bootstrap=bootstrap,
        # A larger node batch per pass over the data means fewer passes.
        maxMemoryInMB=1024,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest])


def fit_weighted_kinds(kinds: DataFrame, params: RiskParams = RiskParams()) -> PipelineModel:
    """The same forest from rows that each stand for all equal ones, by their weight. Every tree
    sees all rows, as drawing them anew would take or leave a whole kind at once; the trees
    differ by the features that each split may use."""
    data = kinds.select(*FEATURES, _label_with_classes(), F.col("weight").cast("double")).coalesce(1)
    return _forest_pipeline(params, bootstrap=False).fit(data)


def forest_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per feature: importance, number of trees and classes of the model."""
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray().tolist()
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
            T.StructField("n_trees", T.IntegerType()),
            T.StructField("n_classes", T.IntegerType()),
        ]
    )
    rows = [(f, float(i), int(forest.getNumTrees), int(forest.numClasses)) for f, i in zip(FEATURES, imp)]
    return spark.createDataFrame(rows, schema)


def empty_forest_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "feature string, importance double, n_trees int, n_classes int")


def scoring_features(candidates: DataFrame, as_of: dt.date) -> DataFrame:
    """Each candidate's rates with the weekday and day of month of ``as_of``."""
    return day_features(candidates, as_of).select("id_persona", "id_horario", *FEATURES)


def day_features(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds the weekday and day of month of ``as_of``."""
    day = F.lit(as_of)
    return rows.withColumns({"dia_semana": weekday_monday0(day).cast("int"), "dia_mes": F.dayofmonth(day).cast("int")})


def class_probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds p_absent, p_late, p_present and the most probable class, read by label."""
    scored = model.transform(rows)
    probs = vector_to_array("probability")
    keep = [c for c in rows.columns]
    return scored.select(
        *keep,
        probs[ABSENT].alias("p_absent"),
        probs[LATE].alias("p_late"),
        probs[PRESENT].alias("p_present"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def risk_scores(model: PipelineModel, candidates: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's class probabilities of each candidate slot."""
    return class_probabilities(model, scoring_features(candidates, as_of)).select(
        "id_persona", "id_horario", "p_absent", "p_late", "p_present"
    )


def empty_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "id_persona bigint, id_horario bigint, p_absent double, p_late double, p_present double"
    )


def tier_message(params: RiskParams = RiskParams()) -> Column:
    """The message of the first rule that holds, NULL if none does."""
    return (
        F.when(F.col("p_absent") >= params.high_absence, F.lit(HIGH_ABSENCE_MESSAGE))
        .when(F.col("p_absent") >= params.medium_absence, F.lit(MEDIUM_ABSENCE_MESSAGE))
        .when(F.col("p_late") >= params.late_risk, F.lit(LATE_RISK_MESSAGE))
    )


def risk_tiers(scores: DataFrame, params: RiskParams = RiskParams()) -> DataFrame:
    """At most one message per candidate by the first rule that holds."""
    return scores.select(
        "id_persona", "id_horario", tier_message(params).alias("resultado_prediccion"), "p_absent", "p_late"
    ).where(F.col("resultado_prediccion").isNotNull())


def evaluate(model: PipelineModel | None, split: DataFrame) -> DataFrame:
    """Held-out accuracy of the forest against the majority-label share (one row)."""
    test = split.where("is_test")
    counts = split.agg(
        count_when(~F.col("is_test")).alias("n_train"), count_when(F.col("is_test")).alias("n_test")
    )
    if model is None:
        hits = test.select("label", F.lit(None).cast("int").alias("predicted"))
    else:
        hits = class_probabilities(model, test.select(*FEATURES, "label")).select("label", "predicted")
    per_label = hits.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), count_when(F.col("predicted") == F.col("label")).alias("ok")
    )
    summary = per_label.agg(
        F.sum("ok").alias("ok"), F.sum("n").alias("n"), F.max("n").alias("top")
    )
    # Both sides are global aggregates of one row; stack them and fold into one.
    both = counts.select("n_train", "n_test", *[F.lit(None).cast("bigint").alias(c) for c in ("ok", "n", "top")])
    both = both.unionByName(
        summary.select(*[F.lit(None).cast("bigint").alias(c) for c in ("n_train", "n_test")], "ok", "n", "top")
    ).agg(*[F.max(c).alias(c) for c in ("n_train", "n_test", "ok", "n", "top")])
    return both.select(
        "n_train",
        "n_test",
        F.try_divide(F.col("ok").cast("double"), F.col("n").cast("double")).alias("accuracy"),
        F.try_divide(F.col("top").cast("double"), F.col("n").cast("double")).alias("majority_share"),
    ).withColumn("beats_majority", F.coalesce(F.col("accuracy") > F.col("majority_share"), F.lit(False)))
