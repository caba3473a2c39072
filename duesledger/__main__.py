"""Run one report from the command line, for ``spark-submit`` or ``python -m duesledger``.

    python -m duesledger statement_dec /data/export            # print the rows
    python -m duesledger member_ledger /data/export --csv out/  # also write CSV
    python -m duesledger settlement_run /data/export --year 2023 --period APR --output /shared/2023

Reports that store their results write them under ``spark.duesledger.output.dir``
(or ``spark.checkpoint.dir``), set with ``--conf`` on ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from duesledger.operators.calendar import PERIODS
from duesledger.plans import reports


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="duesledger", description="Run one settlement report.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("src", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--csv", help="also write the result as header CSV to this folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--year", type=int, help="year to settle (reports with a choice, such as settlement_run)")
    parser.add_argument("--period", choices=PERIODS, help="period to settle")
    parser.add_argument("--april-statement", help="folder of the stored statements that hold the paid April one")
    parser.add_argument("--history", help="folder of earlier runs to continue (settlement_rerun, incremental_settlement)")
    parser.add_argument("--output", help="folder for the stored ledger, statement and payout")
    args = parser.parse_args(argv)
    chosen = {n: v for n in ("year", "period", "april_statement", "history", "output") if (v := getattr(args, n)) is not None}
    unknown = set(chosen) - set(inspect.signature(getattr(reports, args.report)).parameters)
    if unknown:
        parser.error(f"{args.report} takes no {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"duesledger {args.report}").getOrCreate()
    result = getattr(reports, args.report)(spark, args.src, **chosen)
    if args.csv:
        result.write.mode("overwrite").option("header", "true").csv(args.csv)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
