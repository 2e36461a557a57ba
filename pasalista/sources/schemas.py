"""Declared schemas of the eight tables of the school administration database.

Reading with these schemas (never inference) makes a type drift in the source fail
the job instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, T.StructType] = {
    "periodos": _schema(
        ("id_periodo", _L), ("anio", _I), ("periodo", _I), ("nombre", _S),
        ("fecha_inicio", _D), ("fecha_fin", _D),
    ),
    "contenedor": _schema(("id_contenedor", _L), ("id_periodo", _L), ("nombre", _S)),
    "persona": _schema(
        ("id_persona", _L), ("nombre_completo", _S), ("correo", _S), ("activo", _B),
        ("fecha_alta", _D),
    ),
    "horario": _schema(
        ("id_horario", _L), ("id_persona", _L), ("id_contenedor", _L), ("id_escuela", _L),
        ("dia_horario", _S), ("hora_inicio", _S), ("hora_fin", _S), ("grupo", _S),
    ),
    "asistencia": _schema(
        ("id_horario", _L), ("fecha_asistencia", _D), ("validacion_asistencia", _I),
        ("id_persona", _L), ("origen", _S), ("hora_registro", _TS),
    ),
    "retardo": _schema(
        ("id_horario", _L), ("fecha_retardo", _D), ("validacion_retardo", _I),
        ("minutos_retardo", _I), ("hora_registro", _TS),
    ),
    "falta": _schema(
        ("id_horario", _L), ("fecha_falta", _D), ("validacion_falta", _I), ("motivo", _S),
        ("hora_registro", _TS),
    ),
    "predicciones": _schema(
        ("id_persona", _L), ("id_horario", _L), ("id_escuela", _L),
        ("fecha_prediccion", _D), ("resultado_prediccion", _S),
    ),
}

SOURCE_TABLES = tuple(SCHEMAS)

# The three mark tables and the name of their date and validation columns.
MARK_TABLES = {
    "asistencia": ("fecha_asistencia", "validacion_asistencia"),
    "retardo": ("fecha_retardo", "validacion_retardo"),
    "falta": ("fecha_falta", "validacion_falta"),
}
