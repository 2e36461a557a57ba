"""``python -m pasalista SOURCE TARGET --date YYYY-MM-DD``: run the daily job once.

SOURCE is a folder of Parquet tables. TARGET is the folder of the versioned predictions
table, or a ``jdbc:`` URL whose table ``--table`` is replaced. Messages that cannot be published
go to ``--rejects``, with the reason. The run ends with a report of what it found and published,
or with an error and an unchanged target if one of its input checks fails.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from pasalista.plans.daily import daily_run_report
from pasalista.sources.sinks import JdbcTable, PublishedTable, VersionedTable
from pasalista.sources.tables import Tables
from pasalista.sources.workspace import new_run_dir


def main(arguments: list[str] | None = None) -> int:
    """Publish the predictions and return how many there are."""
    parser = argparse.ArgumentParser(prog="pasalista", description="Publish the absence alerts and risk tiers of one day.")
    parser.add_argument("source", help="folder of the source tables")
    parser.add_argument("target", help="folder of the predictions table, or a jdbc: URL")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=dt.date.today(), help="run date (default: today)")
    parser.add_argument("--table", default="predicciones", help="table name in the database")
    parser.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="JDBC connection property")
    parser.add_argument("--rejects", help="folder of the rejected messages (default: a new one in the shared folder)")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("pasalista").getOrCreate()
    target: PublishedTable = VersionedTable(spark, args.target)
    if args.target.startswith("jdbc:"):
        target = JdbcTable(spark, args.target, args.table, dict(p.split("=", 1) for p in args.property))
    rejects = VersionedTable(spark, args.rejects or f"{new_run_dir(spark, 'rejects')}/rejects")
    report = daily_run_report(Tables(spark, args.source), target, rejects, args.date).first().asDict()
    for name, value in report.items():
        print(f"{name}: {value}")
    print(f"rejects: {rejects.root}")
    return report["rows_after"]


if __name__ == "__main__":
    main()
