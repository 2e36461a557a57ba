"""Text expressions: weekday names of the timetable and free-text absence reasons."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Canonical weekday names of the timetable, Monday first (NFC).
WEEKDAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

# Case- and accent-insensitive ICU collation; it also equates composed and
# decomposed forms of the same letters.
_LOOSE = "UNICODE_CI_AI"


def weekday_number(day_text: Column) -> Column:
    """0 for Lunes to 6 for Domingo, whatever the case, padding (any Unicode white space),
    accents or Unicode form of the stored name; NULL for anything else."""
    loose = F.collate(F.regexp_replace(day_text, r"(?U)^\s+|\s+$", ""), _LOOSE)
    expr = None
    for num, name in enumerate(WEEKDAY_NAMES):
        cond = loose == F.lit(name)
        expr = F.when(cond, F.lit(num)) if expr is None else expr.when(cond, F.lit(num))
    return expr


def weekday_name(day_number: Column) -> Column:
    """Canonical name of a weekday number (NULL stays NULL)."""
    expr = None
    for num, name in enumerate(WEEKDAY_NAMES):
        cond = day_number == F.lit(num)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


@pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    # Stated reasons repeat a lot, so each distinct text of the batch is
    # normalised once and the results are mapped back; NULL stays NULL.
    present = s.notna()
    table = {v: unicodedata.normalize("NFC", v) for v in s[present].unique()}
    out = pd.Series([None] * len(s), index=s.index, dtype=object)
    out[present] = s[present].map(table)
    return out


def normalize_reason(text: Column) -> Column:
    """Unicode NFC, lower case, trimmed, inner runs of any Unicode white space collapsed to one
    space; NULL when nothing is left."""
    collapsed = F.trim(F.regexp_replace(F.lower(_nfc(text)), r"(?U)\s+", " "))
    return F.when(collapsed == "", F.lit(None).cast("string")).otherwise(collapsed)
