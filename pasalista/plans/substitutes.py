"""Find a free teacher of the same school for every class with an absence alert.

Classes and teachers are matched in rounds. In each round the open classes of one school,
weekday and time are numbered, and so are the teachers free at that time; equal numbers
make an offer. A teacher takes the offers that do not overlap each other. Rounds go on
until every class has a substitute or nobody free is left for it: each round either gives
a class away or ends, as somebody with offers always takes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasalista.functions.ranking import number_in_shuffled_order
from pasalista.operators.timetable import TIME, class_times, overlaps, timed
from pasalista.sources.workspace import materialize

PLACE = ["id_escuela", *TIME]


def _without_overlap(rows: DataFrame, booked: DataFrame) -> DataFrame:
    """The rows whose teacher has no booked class at the row's time."""
    b = booked.select(F.col("id_persona").alias("_who"), F.col("dia_num").alias("_day"),
                      F.col("inicio").alias("_from"), F.col("fin").alias("_to"))
    busy = (F.col("id_persona") == F.col("_who")) & (F.col("dia_num") == F.col("_day")) & overlaps(
        F.col("inicio"), F.col("fin"), F.col("_from"), F.col("_to"))
    return rows.join(b, busy, "left_anti")


def _accepted(offers: DataFrame) -> DataFrame:
    """Marks the offers that a teacher takes: in order of time, each that starts no earlier
    than all before it end."""
    begin, end = F.least("inicio", "fin"), F.greatest("inicio", "fin")
    day = Window.partitionBy("id_persona", "dia_num").orderBy(begin, end, "id_horario")
    latest = F.max(end).over(day.rowsBetween(Window.unboundedPreceding, -1))
    return offers.withColumn("taken", F.coalesce(begin >= latest, F.lit(True)))


def assign_substitutes(alerts: DataFrame, horario: DataFrame, persona: DataFrame, term_containers: DataFrame) -> DataFrame:
    """(id_horario, id_persona, id_escuela, dia_num, id_sustituto) for each alerted slot.

    ``alerts`` has one row per slot (id_horario, id_persona, id_escuela), ``term_containers``
    the containers of the current term. A substitute is an active teacher of the school in
    this term without an alert. Nobody gets a class that overlaps one of their own or another
    one given here. Slots without a readable day or time get nobody. Where several teachers
    are free, hashes choose.
    """
    spark = alerts.sparkSession
    classes = class_times(horario)
    wanted = materialize(alerts.join(classes.select("id_horario", *TIME), "id_horario", "left"), spark)
    taught = classes.join(term_containers, "id_contenedor", "left_semi")
    staff = taught.select("id_escuela", "id_persona").distinct().join(
        persona.where("activo").select("id_persona"), "id_persona", "left_semi").join(
        wanted.select("id_persona"), "id_persona", "left_anti")
    to_cover = timed(wanted).select("id_horario", *PLACE)
    free = materialize(_without_overlap(
        to_cover.select(*PLACE).distinct().join(staff, "id_escuela"),
        timed(taught).select("id_persona", *TIME).distinct()), spark)
    given = spark.createDataFrame([], free.select("id_persona", *TIME).schema.add("id_horario", "long"))
    waiting = to_cover
    while True:
        offers = number_in_shuffled_order(waiting, PLACE, F.col("id_horario"), "place").join(
            number_in_shuffled_order(_without_overlap(free, given), PLACE, F.col("id_persona"), "place"), [*PLACE, "place"])
        offers = materialize(_accepted(offers.drop("place")), spark)
        if offers.isEmpty():
            break
        given = given.unionByName(offers.where("taken").select(*given.columns))
        # Where nobody was free for an offer, nobody will be in a later round.
        waiting = to_cover.join(offers.select(*PLACE).distinct(), PLACE, "left_semi").join(
            given.select("id_horario"), "id_horario", "left_anti")
    return wanted.join(given.select("id_horario", F.col("id_persona").alias("id_sustituto")), "id_horario", "left").select(
        "id_horario", "id_persona", "id_escuela", "dia_num", "id_sustituto")
