"""Streaming jobs: a restart from the checkpoint after more files land gives the
same table as a batch run over all rows."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from pasalista.operators.history import absence_streaks_history
from pasalista.operators.sessions import session_outcomes
from pasalista.sources.tables import read_table
from pasalista.streaming import marks
from pasalista.streaming.changelog import Changelog

NAMES = ("asistencia", "retardo", "falta")


def rows(df):
    return Counter(map(tuple, df.collect()))


def land_part(spark, source_dir, root, part, parts=2):
    """Land the rows of one capture-time slice of every mark table as new files."""
    for name in NAMES:
        table = read_table(spark, source_dir, name)
        ts = F.coalesce(F.col("hora_registro"), F.lit("1970-01-01").cast("timestamp_ntz"))
        bucket = F.pmod(F.xxhash64(ts, "id_horario"), F.lit(parts))
        table.where(bucket == part).write.mode("append").parquet(f"{root}/landing/{name}")
    return {name: f"{root}/landing/{name}" for name in NAMES}


def test_session_ingest_restarts_without_loss_or_repeats(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pasalista-stream-")
    landing = land_part(spark, small_dir, root, 0)
    marks.start_session_ingest(spark, landing, f"{root}/tallies", f"{root}/cp", max_files_per_trigger=2).awaitTermination()
    land_part(spark, small_dir, root, 1)
    marks.start_session_ingest(spark, landing, f"{root}/tallies", f"{root}/cp", max_files_per_trigger=2).awaitTermination()
    horario = read_table(spark, small_dir, "horario")
    got = marks.ingested_sessions(spark, f"{root}/tallies", horario)
    t = {n: read_table(spark, small_dir, n) for n in NAMES}
    want = session_outcomes(horario, t["asistencia"], t["retardo"], t["falta"])
    assert rows(got) == rows(want.select(*got.columns))


def test_streak_stream_matches_history_after_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pasalista-stream-")
    horario = read_table(spark, small_dir, "horario")
    landing = land_part(spark, small_dir, root, 0)
    marks.start_streak_alerts(spark, landing, horario, f"{root}/state", f"{root}/cp").awaitTermination()
    land_part(spark, small_dir, root, 1)
    marks.start_streak_alerts(spark, landing, horario, f"{root}/state", f"{root}/cp").awaitTermination()
    got = marks.streamed_streaks(spark, f"{root}/state")
    t = {n: read_table(spark, small_dir, n) for n in NAMES}
    want = absence_streaks_history(session_outcomes(horario, t["asistencia"], t["retardo"], t["falta"]))
    assert rows(got) == rows(want.select(*got.columns))


def test_streak_stream_reads_every_mark_once(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pasalista-stream-")
    landing = land_part(spark, small_dir, root, 0)
    query = marks.start_streak_alerts(spark, landing, read_table(spark, small_dir, "horario"), f"{root}/state", f"{root}/cp")
    query.awaitTermination()
    landed = sum(spark.read.parquet(path).count() for path in landing.values())
    assert sum(progress.numInputRows for progress in query.recentProgress) == landed > 0


def test_streak_stream_with_compaction_after_every_batch(spark, small_dir, monkeypatch):
    monkeypatch.setattr(marks, "COMPACT_EVERY", 1)
    root = tempfile.mkdtemp(prefix="pasalista-stream-")
    horario = read_table(spark, small_dir, "horario")
    landing = land_part(spark, small_dir, root, 0)
    marks.start_streak_alerts(spark, landing, horario, f"{root}/state", f"{root}/cp",
                              max_files_per_trigger=1).awaitTermination()
    land_part(spark, small_dir, root, 1)
    marks.start_streak_alerts(spark, landing, horario, f"{root}/state", f"{root}/cp",
                              max_files_per_trigger=1).awaitTermination()
    got = marks.streamed_streaks(spark, f"{root}/state")
    t = {n: read_table(spark, small_dir, n) for n in NAMES}
    want = absence_streaks_history(session_outcomes(horario, t["asistencia"], t["retardo"], t["falta"]))
    assert rows(got) == rows(want.select(*got.columns))
    assert rows(marks.ingested_sessions(spark, f"{root}/state/tallies", horario)) == rows(
        session_outcomes(horario, t["asistencia"], t["retardo"], t["falta"]).select(
            *marks.ingested_sessions(spark, f"{root}/state/tallies", horario).columns
        )
    )


def test_compacted_changelog_reads_like_the_full_one(spark):
    schema = "k bigint, g bigint, v string"
    batches = [
        [(1, 10, "a"), (2, 10, "b"), (3, 20, "c")],
        [(1, 10, "a2"), (4, 30, "d")],
        [(2, 10, "b3"), (5, 20, "e")],   # group 10 shrinks to one row, group 20 changes
        [(6, 40, "f")],
        [(1, 10, "a5"), (3, 20, "c5")],  # keys rewritten after a compaction
    ]
    struct = spark.createDataFrame([], schema).schema
    roots = {name: tempfile.mkdtemp(prefix=f"pasalista-log-{name}-") for name in ("plain", "compacted")}
    for name, root in roots.items():
        for group_keys in (None, ["g"]):
            sub = f"{root}/{'groups' if group_keys else 'keys'}"
            log = Changelog(spark, sub, ["k"], struct, group_keys=group_keys,
                            compact_every=2 if name == "compacted" else None)
            for bid, data in enumerate(batches):
                log.write(spark.createDataFrame(data, schema), bid)
    def read(name, kind):
        if kind == "keys":
            return rows(Changelog(spark, f"{roots[name]}/keys", ["k"], struct).current())
        return rows(Changelog(spark, f"{roots[name]}/groups", ["k"], struct, group_keys=["g"]).latest_groups())
    for kind in ("keys", "groups"):
        assert read("compacted", kind) == read("plain", kind)
    assert read("plain", "keys") == rows(spark.createDataFrame(
        [(1, 10, "a5"), (2, 10, "b3"), (3, 20, "c5"), (4, 30, "d"), (5, 20, "e"), (6, 40, "f")], schema))
    assert read("plain", "groups") == rows(spark.createDataFrame(
        [(1, 10, "a5"), (3, 20, "c5"), (4, 30, "d"), (6, 40, "f")], schema))


def test_slot_counts_stream(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pasalista-stream-")
    landing = land_part(spark, small_dir, root, 0)
    marks.start_slot_counts(spark, landing["asistencia"], f"{root}/counts", f"{root}/cp").awaitTermination()
    land_part(spark, small_dir, root, 1)
    marks.start_slot_counts(spark, landing["asistencia"], f"{root}/counts", f"{root}/cp").awaitTermination()
    got = marks.streamed_slot_counts(spark, f"{root}/counts")
    a = read_table(spark, small_dir, "asistencia")
    want = a.groupBy("id_horario").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("validacion_asistencia") == 1, 1)).alias("n_present"),
        F.min("fecha_asistencia").alias("first_fecha"), F.max("fecha_asistencia").alias("last_fecha"),
    )
    assert rows(got) == rows(want.select(*got.columns))


def test_state_store_defaults_to_rocksdb_and_keeps_an_explicit_choice(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        marks.use_disk_backed_state(spark)
        assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
        hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        spark.conf.set(key, hdfs)
        marks.use_disk_backed_state(spark)
        assert spark.conf.get(key) == hdfs
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
