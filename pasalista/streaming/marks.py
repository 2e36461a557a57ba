"""Streaming jobs over attendance, late and absence marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pasalista.functions.rates import count_when, is_one
from pasalista.operators.history import absence_runs_history
from pasalista.operators.sessions import (
    SESSION_KEY, fold_tallies, mark_rows, sessions_from_tallies, timetable,
)
from pasalista.sources.schemas import MARK_TABLES, SCHEMAS
from pasalista.streaming.changelog import Changelog

TALLY_SCHEMA = T.StructType(
    [T.StructField("id_horario", T.LongType()), T.StructField("fecha", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in ("n_asistencia", "n_retardo", "n_falta")]
    + [T.StructField(c, T.BooleanType()) for c in ("present", "late", "absent")]
)


def read_mark_stream(spark: SparkSession, landing_dir: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``landing_dir`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


# Micro-batches between compactions of a changelog sink.
COMPACT_EVERY = 50

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a store.

    The session tallies carry no watermark, so their state holds one row per
    session ever seen and grows with the history. The default store keeps all of
    it on the executor heap; RocksDB keeps it off-heap and on local disk, and with
    changelog checkpointing each batch uploads only its changes to the checkpoint.
    A query's checkpoint records the store it started with, so restarts keep it.
    """
    if spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(_STATE_STORE, _ROCKSDB_STORE)
        if spark.conf.get(_STATE_CHANGELOG, None) is None:
            spark.conf.set(_STATE_CHANGELOG, "true")


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    use_disk_backed_state(stream.sparkSession)
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _mark_streams(spark: SparkSession, landing: dict[str, str], max_files: int | None) -> dict[str, DataFrame]:
    return {name: read_mark_stream(spark, landing[name], name, max_files) for name in MARK_TABLES}


# --- session table -------------------------------------------------------------------

def tally_changelog(spark: SparkSession, root: str) -> Changelog:
    return Changelog(spark, root, SESSION_KEY, TALLY_SCHEMA, compact_every=COMPACT_EVERY)


def start_session_ingest(spark: SparkSession, landing: dict[str, str], changelog_root: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-(slot, date) tallies of all three mark streams current.

    The tallies are a streaming aggregate with no watermark, so a mark arriving
    weeks late, or dated ahead, still updates its session; an absence that lands
    before its attendance row is held in the tally until the attendance row comes.
    """
    s = _mark_streams(spark, landing, max_files_per_trigger)
    tallies = fold_tallies(mark_rows(s["asistencia"], s["retardo"], s["falta"]))
    log = tally_changelog(spark, changelog_root)
    return _start(tallies, lambda df, bid: log.write(df, bid), checkpoint, available_now)


def ingested_sessions(spark: SparkSession, changelog_root: str, horario: DataFrame) -> DataFrame:
    """The session table as of the last committed micro-batch."""
    return sessions_from_tallies(tally_changelog(spark, changelog_root).current(), horario)


# --- attendance counts per slot ------------------------------------------------------

SLOT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("id_horario", T.LongType()), T.StructField("n_rows", T.LongType()),
        T.StructField("n_present", T.LongType()), T.StructField("first_fecha", T.DateType()),
        T.StructField("last_fecha", T.DateType()),
    ]
)


def start_slot_counts(spark: SparkSession, landing_dir: str, changelog_root: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    rows = read_mark_stream(spark, landing_dir, "asistencia", max_files_per_trigger)
    counts = rows.groupBy("id_horario").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_when(F.col("validacion_asistencia") == 1).alias("n_present"),
        F.min("fecha_asistencia").alias("first_fecha"),
        F.max("fecha_asistencia").alias("last_fecha"),
    )
    log = Changelog(spark, changelog_root, ["id_horario"], SLOT_COUNT_SCHEMA, compact_every=COMPACT_EVERY)
    return _start(counts, lambda df, bid: log.write(df, bid), checkpoint, available_now)


def streamed_slot_counts(spark: SparkSession, changelog_root: str) -> DataFrame:
    return Changelog(spark, changelog_root, ["id_horario"], SLOT_COUNT_SCHEMA).current()


# --- absence runs --------------------------------------------------------------------

RUN_SCHEMA = T.StructType(
    [
        T.StructField("id_horario", T.LongType()), T.StructField("id_persona", T.LongType()),
        T.StructField("num_faltas", T.LongType()), T.StructField("primera_falta", T.DateType()),
        T.StructField("ultima_falta", T.DateType()),
    ]
)


def start_streak_alerts(spark: SparkSession, landing: dict[str, str], horario: DataFrame, work_root: str,
                        checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                        max_gap_days: int = 7, min_streak: int = 3) -> StreamingQuery:
    """Maintain each slot's absence runs as marks arrive.

    Every micro-batch updates the session tallies, then recomputes the runs of the
    slots it touched from their full tallies and writes them as that slot's new
    run set (a slot left with no qualifying run writes an empty marker), so late
    marks can extend, merge or split runs.
    """
    s = _mark_streams(spark, landing, max_files_per_trigger)
    tallies = fold_tallies(mark_rows(s["asistencia"], s["retardo"], s["falta"]))
    tally_log = tally_changelog(spark, f"{work_root}/tallies")
    runs_log = Changelog(spark, f"{work_root}/runs", ["id_horario"], RUN_SCHEMA, group_keys=["id_horario"],
                         compact_every=COMPACT_EVERY)

    def sink(df: DataFrame, batch_id: int) -> None:
        tally_log.write(df, batch_id)
        # Read back, since every use of ``df`` would run the batch and its state again.
        touched = tally_log.batch(batch_id).select("id_horario").distinct()
        current = tally_log.current(only=touched)
        runs = absence_runs_history(sessions_from_tallies(current, horario), max_gap_days).where(
            F.col("num_faltas") >= min_streak
        ).select([f.name for f in RUN_SCHEMA.fields])
        marker = touched.select(
            "id_horario", *[F.lit(None).cast(f.dataType).alias(f.name) for f in RUN_SCHEMA.fields[1:]]
        )
        runs_log.write(runs.unionByName(marker), batch_id)

    return _start(tallies, sink, checkpoint, available_now)


def streamed_streaks(spark: SparkSession, work_root: str) -> DataFrame:
    runs_log = Changelog(spark, f"{work_root}/runs", ["id_horario"], RUN_SCHEMA, group_keys=["id_horario"])
    return runs_log.latest_groups().where(F.col("num_faltas").isNotNull()).select(
        "id_persona", "id_horario", "num_faltas", "primera_falta", "ultima_falta"
    )


# --- per-school day counts -----------------------------------------------------------

SCHOOL_DAY_SCHEMA = T.StructType(
    [
        T.StructField("id_escuela", T.LongType()), T.StructField("fecha_asistencia", T.DateType()),
        T.StructField("id_horario", T.LongType()), T.StructField("n_rows", T.LongType()),
        T.StructField("n_present", T.LongType()),
    ]
)


def start_daily_school_counts(spark: SparkSession, landing_dir: str, horario: DataFrame, changelog_root: str,
                              checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Attendance rows joined with the fixed timetable, counted per school, day and
    slot; distinct slots are counted when the table is read."""
    rows = read_mark_stream(spark, landing_dir, "asistencia", max_files_per_trigger).join(
        timetable(horario).select("id_horario", "id_escuela"), "id_horario"
    )
    counts = rows.groupBy("id_escuela", "fecha_asistencia", "id_horario").agg(
        F.count(F.lit(1)).alias("n_rows"), count_when(is_one("validacion_asistencia")).alias("n_present")
    )
    log = Changelog(spark, changelog_root, ["id_escuela", "fecha_asistencia", "id_horario"], SCHOOL_DAY_SCHEMA,
                    compact_every=COMPACT_EVERY)
    return _start(counts, lambda df, bid: log.write(df, bid), checkpoint, available_now)


def streamed_daily_school_counts(spark: SparkSession, changelog_root: str) -> DataFrame:
    log = Changelog(spark, changelog_root, ["id_escuela", "fecha_asistencia", "id_horario"], SCHOOL_DAY_SCHEMA)
    return log.current().groupBy("id_escuela", "fecha_asistencia").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_present").alias("n_present"),
        F.count(F.lit(1)).alias("slots"),
    )


# --- capture lag ---------------------------------------------------------------------

LAG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("n_rows", T.LongType()), T.StructField("n_late", T.LongType()),
    ]
)


def start_capture_lag_monitor(spark: SparkSession, landing: dict[str, str], changelog_root: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly windows of capture time per mark table, with the rows that describe
    sessions more than a day old. No watermark: late rows still land in their hour."""
    s = _mark_streams(spark, landing, max_files_per_trigger)
    rows = None
    for name, (date_col, _) in MARK_TABLES.items():
        part = s[name].select(F.lit(name).alias("table_name"), F.col(date_col).alias("fecha"), "hora_registro")
        rows = part if rows is None else rows.unionByName(part)
    late = F.datediff(F.to_date("hora_registro"), F.col("fecha")) > 1
    counts = (
        rows.where(F.col("hora_registro").isNotNull())
        .groupBy("table_name", F.window("hora_registro", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), count_when(late).alias("n_late"))
        .select("table_name", F.col("w.start").alias("window_start"), "n_rows", "n_late")
    )
    log = Changelog(spark, changelog_root, ["table_name", "window_start"], LAG_SCHEMA, compact_every=COMPACT_EVERY)
    return _start(counts, lambda df, bid: log.write(df, bid), checkpoint, available_now)


def streamed_capture_lag(spark: SparkSession, changelog_root: str) -> DataFrame:
    return Changelog(spark, changelog_root, ["table_name", "window_start"], LAG_SCHEMA).current()


