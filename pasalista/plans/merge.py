"""Incremental upkeep of the session table from marks captured since the last run.

The stored table holds the per-(id_horario, fecha) tallies of all three mark
tables (row counts and validated flags). Tallies add up, so merging the tallies of
newly captured marks into the stored ones by key gives the same table as a build
from scratch, however the captures are split into steps.

Each merge takes the run's clock and stores only marks captured up to it, as a new
part whose manifest note is the clock; a repeated step finds nothing new. Marks
without a capture time or captured after the stored clock, such as those with a
mistyped year, are never stored: reading folds them in from the source, so the table
is whole at any time. :func:`compact` folds the parts into one.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pasalista.operators.sessions import SESSION_KEY, TALLY_COLUMNS, fold_tallies, mark_rows, sessions_from_tallies
from pasalista.sources.sinks import VersionedTable
from pasalista.sources.tables import Tables

CLOCK = "clock"


def _moment(clock: dt.datetime) -> Column:
    """A wall-clock literal; a datetime would be shifted between time zones."""
    return F.lit(clock.isoformat(" ")).cast("timestamp_ntz")


def _tallies(t: Tables, condition: Column) -> DataFrame:
    return fold_tallies(mark_rows(*(table.where(condition) for table in (t.asistencia, t.retardo, t.falta))))


def stored_clock(store: VersionedTable) -> dt.datetime | None:
    """The clock of the last merge, or None before the first."""
    clocks = [json.loads(note)[CLOCK] for note in store.notes() if note]
    return max(map(dt.datetime.fromisoformat, clocks), default=None)


def merge_captures(t: Tables, store: VersionedTable, clock: dt.datetime) -> None:
    """Store the tallies of marks captured after the stored clock and up to ``clock``."""
    before, captured = stored_clock(store), F.col("hora_registro")
    if before is not None and clock <= before:
        return
    new = captured <= _moment(clock)
    store.append(_tallies(t, new if before is None else new & (captured > _moment(before))),
                 json.dumps({CLOCK: clock.isoformat()}))


def stored_tallies(store: VersionedTable) -> DataFrame:
    """The stored parts folded into one tally per (id_horario, fecha)."""
    return fold_tallies(store.read().select(*SESSION_KEY, *TALLY_COLUMNS))


def compact(store: VersionedTable) -> None:
    """Fold all committed parts into a single part of a new version."""
    store.replace(stored_tallies(store), json.dumps({CLOCK: stored_clock(store).isoformat()}))


def session_table(t: Tables, store: VersionedTable) -> DataFrame:
    """The current session table, from the stored tallies and the marks not stored."""
    captured = F.col("hora_registro")
    pending = _tallies(t, captured.isNull() | (captured > _moment(stored_clock(store))))
    return sessions_from_tallies(fold_tallies(stored_tallies(store).unionByName(pending)), t.horario)


def session_outcomes_merge(t: Tables, store: VersionedTable, *clocks: dt.datetime) -> DataFrame:
    """Merge once at each clock, then return the session table."""
    for clock in clocks:
        merge_captures(t, store, clock)
    return session_table(t, store)
