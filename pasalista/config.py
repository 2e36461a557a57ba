"""Run parameters of the daily absence-risk job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The date the shipped examples and defaults are computed for.
DEFAULT_AS_OF = dt.date(2025, 6, 27)

# Texts written to the predictions table; they are part of the data contract
# with the applications that read it, so they stay exactly as published.
HIGH_ABSENCE_MESSAGE = "ALTA PROBABILIDAD DE FALTA HOY"
MEDIUM_ABSENCE_MESSAGE = "PROBABLE FALTA HOY"
LATE_RISK_MESSAGE = "POSIBLE RETARDO HOY"
STREAK_MESSAGE_FORMAT = "ALERTA: %d faltas consecutivas (última: %s)"

# Session labels.
ABSENT, LATE, PRESENT = 0, 1, 2


@dataclass(frozen=True)
class RiskParams:
    """Thresholds and model settings of the daily job.

    lookback_days: sessions dated on or after as_of minus this many days are recent.
    max_gap_days: a gap larger than this between two absences starts a new run.
    min_streak: runs with at least this many absences raise an alert.
    min_rate: slots with an absence or lateness rate strictly above this are scored.
    fit_min_partitions / fit_rows_per_partition: how training rows are dealt out.
    high_absence / medium_absence / late_risk: probability cut-offs of the tiers.
    """

    lookback_days: int = 28
    max_gap_days: int = 7
    min_streak: int = 3
    min_rate: float = 0.1
    high_absence: float = 0.65
    medium_absence: float = 0.5
    late_risk: float = 0.4
    test_fraction: float = 0.2
    num_trees: int = 100
    max_depth: int = 6
    class_weights: dict = field(
        default_factory=lambda: {ABSENT: 2.0, LATE: 1.5, PRESENT: 1.0}
    )
    fit_min_partitions: int = 8
    fit_rows_per_partition: int = 200_000
    seed: int = 42
