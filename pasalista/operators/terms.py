"""Academic terms and the timetable slots the daily job analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.functions.calendar import term_number, term_of, term_year


def current_term(periodos: DataFrame, contenedor: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the term of ``as_of`` and the single container the job analyses.

    Several ``periodos`` rows may register the same (anio, periodo); the lowest id
    wins, and of that term's containers the lowest id wins. Columns: anio, periodo,
    n_terms, id_periodo (NULL without a term), n_containers, id_contenedor.
    """
    anio, periodo = term_of(as_of)
    term = periodos.where((F.col("anio") == anio) & (F.col("periodo") == periodo)).agg(
        F.count(F.lit(1)).alias("n_terms"), F.min("id_periodo").alias("id_periodo")
    )
    containers = contenedor.groupBy("id_periodo").agg(
        F.count(F.lit(1)).alias("n_containers"), F.min("id_contenedor").alias("id_contenedor")
    )
    # ``term`` is a global aggregate, so it has exactly one row.
    return F.broadcast(term).join(containers, "id_periodo", "left").select(
        F.lit(anio).cast("int").alias("anio"),
        F.lit(periodo).cast("int").alias("periodo"),
        "n_terms",
        "id_periodo",
        F.coalesce("n_containers", F.lit(0)).cast("bigint").alias("n_containers"),
        "id_contenedor",
    )


def term_slots(horario: DataFrame, persona: DataFrame, term: DataFrame) -> DataFrame:
    """Slots of the chosen container whose teacher is a known person.

    ``term`` is the one-row output of :func:`current_term`. Repeated identical
    ``horario`` rows stay repeated, as the source's join keeps them.
    """
    container = F.broadcast(term.select("id_contenedor"))
    return (
        horario.join(container, "id_contenedor", "left_semi")
        .join(persona.select("id_persona"), "id_persona", "left_semi")
        .select("id_horario", "id_persona", "id_contenedor", "id_escuela", "dia_horario")
    )


def academic_term_calendar(
    asistencia: DataFrame, retardo: DataFrame, falta: DataFrame, periodos: DataFrame
) -> DataFrame:
    """Every date that carries marks, with its term by the month rule and the term
    id it resolves to (lowest id of that year and term number)."""
    dates = (
        asistencia.select(F.col("fecha_asistencia").alias("fecha"))
        .unionByName(retardo.select(F.col("fecha_retardo").alias("fecha")))
        .unionByName(falta.select(F.col("fecha_falta").alias("fecha")))
        .groupBy("fecha")
        .agg(F.count(F.lit(1)).alias("n_marks"))
        .withColumns({"anio": term_year(F.col("fecha")), "periodo": term_number(F.col("fecha"))})
    )
    terms = periodos.groupBy("anio", "periodo").agg(F.min("id_periodo").alias("id_periodo"))
    return dates.join(terms, ["anio", "periodo"], "left").select(
        "fecha", F.col("anio").cast("int"), F.col("periodo").cast("int"), "id_periodo", "n_marks"
    )


def duplicate_term_rows(periodos: DataFrame, contenedor: DataFrame) -> DataFrame:
    """Terms registered under more than one id, the id the job picks and how many
    containers hang from the chosen and from the other ids."""
    dup = (
        periodos.groupBy("anio", "periodo")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("id_periodo")).alias("ids"),
            F.min("id_periodo").alias("chosen_id"),
        )
        .where(F.col("n_rows") > 1)
    )
    per_term = contenedor.groupBy("id_periodo").agg(F.count(F.lit(1)).alias("n"))
    linked = dup.select("anio", "periodo", "chosen_id", F.explode("ids").alias("id_periodo")).join(
        per_term, "id_periodo", "left"
    )
    counts = linked.groupBy("anio", "periodo").agg(
        F.sum(F.when(F.col("id_periodo") == F.col("chosen_id"), F.col("n"))).alias("c"),
        F.sum(F.when(F.col("id_periodo") != F.col("chosen_id"), F.col("n"))).alias("o"),
    )
    return dup.join(counts, ["anio", "periodo"]).select(
        "anio",
        "periodo",
        "n_rows",
        "ids",
        "chosen_id",
        F.coalesce("c", F.lit(0)).cast("bigint").alias("containers"),
        F.coalesce("o", F.lit(0)).cast("bigint").alias("other_containers"),
    )
