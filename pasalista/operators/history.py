"""Whole-history analytics over the session table: term, school, month and weekday
rates, absence runs and episodes, rankings and boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasalista.config import ABSENT, LATE, PRESENT
from pasalista.functions.calendar import month_start, week_start, weekday_monday0
from pasalista.functions.rates import count_when, rate
from pasalista.operators.streaks import date_runs

def _label():
    return F.col("tipo_asistencia")


def _outcome_counts() -> list:
    return [
        F.count(_label()).alias("total_clases"),
        count_when(_label() == ABSENT).alias("faltas"),
        count_when(_label() == LATE).alias("retardos"),
    ]


def _with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"porc_falta": rate("faltas", "total_clases"), "porc_retardo": rate("retardos", "total_clases")}
    )


def with_term(sessions: DataFrame, contenedor: DataFrame) -> DataFrame:
    """Adds id_periodo, the term of the session's container (NULL if missing).
    ``contenedor`` is a fixed-size dimension of a few rows per term."""
    terms = F.broadcast(contenedor.select("id_contenedor", "id_periodo"))
    return sessions.join(terms, "id_contenedor", "left")


def term_slot_statistics(sessions: DataFrame, contenedor: DataFrame) -> DataFrame:
    stats = (
        with_term(sessions, contenedor)
        .groupBy("id_periodo", "id_horario", "id_persona")
        .agg(F.count(F.lit(1)).alias("sessions"), *_outcome_counts())
    )
    return _with_rates(stats)


def absence_runs_history(sessions: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """All runs of absent sessions per slot (no minimum length)."""
    absent = sessions.where(_label() == ABSENT)
    runs = date_runs(absent, ["id_horario", "id_persona"], "fecha", max_gap_days)
    return runs.select(
        "id_persona", "id_horario", "run_no",
        F.col("n_rows").alias("num_faltas"),
        F.col("first_date").alias("primera_falta"),
        F.col("last_date").alias("ultima_falta"),
    )


def absence_streaks_history(sessions: DataFrame, max_gap_days: int = 7, min_streak: int = 3) -> DataFrame:
    return (
        absence_runs_history(sessions, max_gap_days)
        .where(F.col("num_faltas") >= min_streak)
        .select("id_persona", "id_horario", "num_faltas", "primera_falta", "ultima_falta")
    )


def longest_absence_streak(sessions: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Per slot its longest run; ties go to the earliest start."""
    runs = absence_runs_history(sessions, max_gap_days)
    best = F.min(
        F.struct(
            (-F.col("num_faltas")).alias("neg"), F.col("primera_falta").alias("s"),
            F.col("ultima_falta").alias("e"), F.col("id_persona").alias("p"),
        )
    )
    return runs.groupBy("id_horario").agg(best.alias("b")).select(
        "id_horario",
        F.col("b.p").alias("id_persona"),
        (-F.col("b.neg")).alias("longest_run"),
        F.col("b.s").alias("run_start"),
        F.col("b.e").alias("run_end"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, a NULL key being equal to NULL; the keys are those of ``left``."""
    other = right.withColumnsRenamed({key: f"{key}_right" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"{key}_right")) for key in keys]
    return left.join(other, same, how).drop(*(f"{key}_right" for key in keys))


def teacher_term_scorecard(sessions: DataFrame, contenedor: DataFrame, max_gap_days: int = 7,
                           min_streak: int = 3) -> DataFrame:
    """One line per teacher (the slot's teacher) and term."""
    termed = with_term(sessions, contenedor)
    card = _with_rates(
        termed.groupBy("id_persona", "id_periodo").agg(
            F.countDistinct("id_horario").alias("slots"), *_outcome_counts()
        )
    )
    slot_term = termed.select("id_horario", "id_periodo").distinct()
    longest = (
        absence_streaks_history(sessions, max_gap_days, min_streak)
        .join(slot_term, "id_horario")
        .groupBy("id_persona", "id_periodo")
        .agg(F.max("num_faltas").alias("longest_run"))
    )
    return join_null_safe(card, longest, ["id_persona", "id_periodo"], "left").select(
        "id_persona", "id_periodo", "slots", "total_clases", "faltas", "retardos",
        "porc_falta", "porc_retardo",
        F.coalesce("longest_run", F.lit(0)).cast("bigint").alias("longest_run"),
    )


def school_term_rates(sessions: DataFrame, contenedor: DataFrame) -> DataFrame:
    return _with_rates(
        with_term(sessions, contenedor)
        .groupBy("id_escuela", "id_periodo")
        .agg(
            F.countDistinct("id_horario").alias("slots"),
            F.countDistinct("id_persona").alias("teachers"),
            *_outcome_counts(),
        )
    )


def school_monthly_trend(sessions: DataFrame) -> DataFrame:
    return _with_rates(
        sessions.withColumn("mes", month_start(F.col("fecha"))).groupBy("id_escuela", "mes").agg(
            *_outcome_counts()
        )
    )


def weekday_absence_profile(sessions: DataFrame) -> DataFrame:
    return _with_rates(
        sessions.withColumn("dia_semana", weekday_monday0(F.col("fecha")).cast("int"))
        .groupBy("id_escuela", "dia_semana")
        .agg(*_outcome_counts())
    )


def daily_school_attendance(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("id_escuela", "fecha").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_when(_label() == PRESENT).alias("presentes"),
        count_when(_label() == LATE).alias("retardos"),
        count_when(_label() == ABSENT).alias("faltas"),
        count_when(_label().isNull()).alias("sin_validar"),
    )


def _numbered_absence_days(absent: DataFrame, max_gap_days: int) -> DataFrame:
    """One row per (teacher, absence date) with its absent sessions ``_n`` and the
    teacher's episode number: a new episode starts after a gap of more than
    ``max_gap_days`` days."""
    per_day = absent.groupBy("id_persona", "fecha").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("id_persona").orderBy("fecha")
    gap = F.datediff(F.col("fecha"), F.lag("fecha").over(w))
    return per_day.withColumn("_new", F.coalesce((gap > max_gap_days).cast("int"), F.lit(0))).withColumn(
        "episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def teacher_absence_episodes(sessions: DataFrame, max_gap_days: int = 7, min_days: int = 3) -> DataFrame:
    """Runs of a teacher's absence dates across all slots.

    Absent sessions are first reduced to distinct (teacher, date), so the window
    of even a teacher holding a large share of all slots has one row per calendar
    date. Distinct slots per episode are counted after an equi-join back on
    (teacher, date), which keeps the heavy teacher's rows spread over many keys.
    """
    absent = sessions.where(_label() == ABSENT).select("id_persona", "id_horario", "fecha")
    numbered = _numbered_absence_days(absent, max_gap_days)
    episodes = numbered.groupBy("id_persona", "episode").agg(
        F.min("fecha").alias("episode_start"),
        F.max("fecha").alias("episode_end"),
        F.count(F.lit(1)).alias("absence_days"),
        F.sum("_n").cast("bigint").alias("absent_sessions"),
    ).where(F.col("absence_days") >= min_days)
    slots = (
        absent.join(numbered.select("id_persona", "fecha", "episode"), ["id_persona", "fecha"])
        .groupBy("id_persona", "episode")
        .agg(F.countDistinct("id_horario").alias("slots"))
    )
    return episodes.join(slots, ["id_persona", "episode"]).select(
        "id_persona", "episode_start", "episode_end", "absence_days", "absent_sessions", "slots"
    )


def teacher_leave_calendar(sessions: DataFrame, max_gap_days: int = 7, min_days: int = 3) -> DataFrame:
    """Week-by-week view of each teacher's absence episodes, for substitute planning.

    Episodes are those of :func:`teacher_absence_episodes` (absence dates of a
    teacher at most ``max_gap_days`` apart, at least ``min_days`` dates). For every
    episode, week (starting Monday) and school where the teacher missed sessions:
    the absence dates, absent sessions and distinct slots to cover. The window runs
    over one row per (teacher, date); session rows meet their episode through an
    equi-join on (teacher, date), so a teacher holding many slots spreads over many
    keys, and the final counts are partial aggregates.
    """
    absent = sessions.where(_label() == ABSENT).select("id_persona", "id_horario", "id_escuela", "fecha")
    numbered = _numbered_absence_days(absent.select("id_persona", "id_horario", "fecha"), max_gap_days)
    kept = (
        numbered.groupBy("id_persona", "episode")
        .agg(F.min("fecha").alias("episode_start"), F.count(F.lit(1)).alias("_days"))
        .where(F.col("_days") >= min_days)
        .drop("_days")
    )
    dated = numbered.select("id_persona", "fecha", "episode").join(kept, ["id_persona", "episode"])
    return (
        absent.join(dated, ["id_persona", "fecha"])
        .withColumn("week_start", week_start(F.col("fecha")))
        .groupBy("id_persona", "episode_start", "week_start", "id_escuela")
        .agg(
            F.countDistinct("fecha").alias("absence_days"),
            F.count(F.lit(1)).alias("absent_sessions"),
            F.countDistinct("id_horario").alias("slots"),
        )
    )


def slot_rolling_absence_rate(sessions: DataFrame, window_days: int = 28) -> DataFrame:
    """Per labelled session, the slot's labelled sessions and absences over the
    trailing ``window_days`` days including the session's own date."""
    labelled = sessions.where(_label().isNotNull()).select("id_horario", "fecha", "tipo_asistencia")
    w = Window.partitionBy("id_horario").orderBy(F.unix_date("fecha")).rangeBetween(-(window_days - 1), 0)
    return labelled.select(
        "id_horario",
        "fecha",
        F.count(F.lit(1)).over(w).alias("sessions_28d"),
        F.count(F.when(_label() == ABSENT, 1)).over(w).alias("absences_28d"),
    ).withColumn("rate_28d", rate("absences_28d", "sessions_28d"))


def teacher_absence_top10(sessions: DataFrame, contenedor: DataFrame, min_sessions: int = 20,
                          k: int = 10) -> DataFrame:
    """Per school and term the ``k`` teachers with the highest absence rate.

    The rank filter lets Spark cut every partition to its local top ``k`` before
    the shuffle, so even a school holding a large share of teachers sends at most
    ``k`` rows per input partition to the final ranking.
    """
    per_teacher = (
        with_term(sessions.where(F.col("id_escuela").isNotNull()), contenedor)
        .groupBy("id_escuela", "id_periodo", "id_persona")
        .agg(F.count(_label()).alias("total_clases"), count_when(_label() == ABSENT).alias("faltas"))
        .where(F.col("total_clases") >= min_sessions)
        .withColumn("porc_falta", rate("faltas", "total_clases"))
    )
    w = Window.partitionBy("id_escuela", "id_periodo").orderBy(
        F.col("porc_falta").desc(), F.col("faltas").desc(), F.col("id_persona").asc()
    )
    return per_teacher.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k).select(
        "id_escuela", "id_periodo", "rank_no", "id_persona", "total_clases", "faltas", "porc_falta"
    )


def school_absence_ranking(school_rates: DataFrame, buckets: int = 1024) -> DataFrame:
    """Dense rank of schools within each term by absence rate, highest first.

    The rank is 1 + the number of distinct higher rates of the term. Rather than
    sorting a whole term in one window partition, distinct rates are cut into
    ``buckets`` + 1 rate buckets: a table of distinct-rate counts per (term, bucket)
    — at most that many rows per term — gives each bucket its offset, and rates are
    ranked inside their own bucket, so the work spreads over many partitions.
    """
    ranked = school_rates.where(F.col("id_escuela").isNotNull() & F.col("porc_falta").isNotNull())
    bucket = F.least(F.floor(F.col("porc_falta") * buckets), F.lit(buckets)).cast("int")
    rates = ranked.select("id_periodo", "porc_falta").distinct().withColumn("bucket", bucket)
    per_bucket = rates.groupBy("id_periodo", "bucket").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("id_periodo").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        "id_periodo", "bucket", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("id_periodo", "bucket").orderBy(F.col("porc_falta").desc())
    rank_of_rate = rates.withColumn("local", F.dense_rank().over(inside))
    rank_of_rate = join_null_safe(rank_of_rate, F.broadcast(offsets), ["id_periodo", "bucket"]).select("id_periodo", "porc_falta", (F.col("offset") + F.col("local")).cast("int").alias("dense_rank"))
    return join_null_safe(ranked, rank_of_rate, ["id_periodo", "porc_falta"]).select(
        "id_periodo", "id_escuela", "porc_falta", "total_clases", "dense_rank"
    )


def chronic_absence_teachers(scorecard: DataFrame, persona: DataFrame, min_sessions: int = 20,
                             min_rate: float = 0.2) -> DataFrame:
    known = persona.select("id_persona").withColumn("in_persona", F.lit(True))
    return (
        scorecard.where((F.col("total_clases") >= min_sessions) & (F.col("porc_falta") >= min_rate))
        .join(known, "id_persona", "left")
        .select(
            "id_persona", "id_periodo", "total_clases", "faltas", "porc_falta", "longest_run",
            F.coalesce("in_persona", F.lit(False)).alias("in_persona"),
        )
    )


def absence_transition_counts(sessions: DataFrame) -> DataFrame:
    """Counts of (previous label, label) pairs of consecutive labelled sessions of a
    slot, per school."""
    labelled = sessions.where(_label().isNotNull()).select("id_horario", "id_escuela", "fecha", "tipo_asistencia")
    w = Window.partitionBy("id_horario").orderBy("fecha")
    pairs = labelled.select(
        "id_escuela", F.lag(_label()).over(w).alias("from_label"), _label().alias("to_label")
    ).where(F.col("from_label").isNotNull())
    return pairs.groupBy("id_escuela", "from_label", "to_label").agg(F.count(F.lit(1)).alias("n_pairs"))


def container_coverage(contenedor: DataFrame, horario: DataFrame, sessions: DataFrame) -> DataFrame:
    slots = horario.groupBy("id_contenedor").agg(
        F.countDistinct("id_horario").alias("slots"),
        F.countDistinct("id_persona").alias("teachers"),
        F.countDistinct("id_escuela").alias("schools"),
    )
    recorded = sessions.groupBy("id_contenedor").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("fecha").alias("first_fecha"), F.max("fecha").alias("last_fecha")
    )
    zero = F.lit(0).cast("bigint")
    return (
        contenedor.select("id_contenedor", "id_periodo")
        .join(slots, "id_contenedor", "left")
        .join(recorded, "id_contenedor", "left")
        .select(
            "id_contenedor", "id_periodo",
            F.coalesce("slots", zero).alias("slots"),
            F.coalesce("teachers", zero).alias("teachers"),
            F.coalesce("schools", zero).alias("schools"),
            F.coalesce("sessions", zero).alias("sessions"),
            "first_fecha", "last_fecha",
        )
    )
