"""Attendance analytics and absence-risk prediction on Spark.

The package turns a school administration database (timetable slots, teachers,
terms and the attendance, lateness and absence marks the attendance app writes)
into labelled sessions, rates, absence runs, a class-weighted random forest and a
daily table of alerts and risk tiers. Every step is a DataFrame transformation
that Catalyst plans and Spark executes on the cluster.
"""

from pasalista.config import DEFAULT_AS_OF, RiskParams

__all__ = ["DEFAULT_AS_OF", "RiskParams"]
