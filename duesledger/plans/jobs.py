"""Settlement jobs: compute, store by run, and read back what was stored.

Stored tables are partitioned by ``year`` and ``period`` (payouts by
``year``). Writing replaces only the partitions a job produces, so a rerun of
one period replaces just that period, and a backfill that stops part-way
resumes with the runs whose partitions are missing.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.delta import ordered_payout, settlement_delta
from duesledger.operators.ledger import member_ledger
from duesledger.operators.statement import ordered_statement, settlement_statement
from duesledger.plans.storage import (
    partition_path,
    path_exists,
    read_partitions,
    write_partitions,
)
from duesledger.schemas import LEDGER, PAYOUT, STATEMENT
from duesledger.sources.tables import SettlementTables


def kept(df: DataFrame) -> DataFrame:
    """A stored result as returned to the caller: a checkpointed copy of the rows read back.

    Rerunning a job replaces its partitions; the copy keeps a returned
    result readable after that. Used for the small results (statements,
    payouts, change lists), not for ledgers.
    """
    from duesledger.functions.sizing import materialize

    return materialize(df)


def write_ledger(ledger: DataFrame, runs: SettlementRuns, path: str) -> None:
    """Store the ledger of ``runs``, replacing what is stored for each of them.

    Every run also gets a row without a member. A run that settles nobody thus
    has a partition too, and it replaces the one of an earlier run.
    """
    blank = runs.as_rows(ledger.sparkSession).select(
        *[F.col(f.name) if f.name in ("year", "period") else F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER.fields]
    )
    write_partitions(ledger.select(*LEDGER.fieldNames()).union(blank), path)


def read_ledger(spark: SparkSession, path: str, runs: SettlementRuns) -> DataFrame:
    """The stored ledger rows of ``runs``. The next run of a period replaces the files that this reads."""
    return read_partitions(spark, path, LEDGER).filter(runs_filter(runs) & F.col("member_id").isNotNull())


def runs_filter(runs: SettlementRuns) -> Column:
    """Rows of the given runs; on a stored table this prunes partitions."""
    return functools.reduce(
        operator.or_,
        [(F.col("year") == F.lit(y)) & (F.col("period") == F.lit(p)) for y, p in runs.runs],
    )


def years_filter(years: list[int]) -> Column:
    return F.col("year").isin(*years)


def store_ledger(
    tables: SettlementTables, runs: SettlementRuns, path: str, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the member ledger of ``runs``, store it by run, return the stored rows."""
    write_ledger(member_ledger(tables, runs, rules), runs, path)
    return read_ledger(tables.spark, path, runs)


def settle(
    tables: SettlementTables,
    runs: SettlementRuns,
    ledger_path: str,
    statement_path: str,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """The settlement job: ledger, then statement from the stored ledger.

    The statement is built from the ledger as stored, so both outputs agree
    and the statement does not recompute the cohorts. Returns the stored
    statement rows of ``runs``, ordered.
    """
    ledger = store_ledger(tables, runs, ledger_path, rules)
    statement = settlement_statement(ledger, tables.partners, runs, rules, ordered=False)
    write_partitions(statement, statement_path)
    stored = read_partitions(tables.spark, statement_path, STATEMENT).filter(runs_filter(runs))
    return ordered_statement(kept(stored))


def store_payout(
    december: DataFrame,
    april: DataFrame,
    path: str,
    years: list[int],
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """DEC minus APR per payee for ``years``, stored by year; returns the stored rows."""
    write_partitions(settlement_delta(december, april, rules), path, by=("year",))
    stored = read_partitions(december.sparkSession, path, PAYOUT).filter(years_filter(years))
    return ordered_payout(kept(stored))


def store_amounts_due(due: DataFrame, paid: DataFrame, run: SettlementRuns, path: str) -> DataFrame:
    """Per payee and in total: the amount ``due``, the amount already ``paid`` and the difference, stored by run.

    A payee that only one of the two statements has counts as 0.0 in the other.
    """
    ((year, period),) = run.runs
    sides = [df.select("level", "org_id", F.col("org").alias(f"{n}_org"), F.col("total").alias(n)) for n, df in (("due", due), ("paid", paid))]
    same = (sides[0]["level"] == sides[1]["level"]) & sides[0]["org_id"].eqNullSafe(sides[1]["org_id"])
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("decimal(18,1)")
    payout = sides[0].join(sides[1], same, "full").select(
        F.coalesce(sides[0]["level"], sides[1]["level"]).alias("level"),
        F.coalesce(sides[0]["org_id"], sides[1]["org_id"]).alias("org_id"),
        F.coalesce("due_org", "paid_org").alias("org"),
        amount("due").alias("due"),
        amount("paid").alias("paid"),
        (amount("due") - amount("paid")).cast("decimal(18,1)").alias("payout"),
        F.lit(year).alias("year"),
        F.lit(period).alias("period"),
    )
    write_partitions(payout, path)
    schema = T.StructType(payout.select("year", "period", "level", "org_id", "org", "due", "paid", "payout").schema.fields)
    stored = read_partitions(due.sparkSession, path, schema).filter(runs_filter(run))
    return kept(stored).orderBy("level", "org", "org_id")


def pending_runs(
    tables: SettlementTables, runs: SettlementRuns, path: str, rerun: tuple[tuple[int, str], ...] = ()
) -> list[tuple[int, str]]:
    """Runs whose partition is not yet stored under ``path``, and those to ``rerun``."""
    return [
        (y, p)
        for y, p in runs.runs
        if (y, p) in rerun
        or not path_exists(tables.spark, partition_path(path, year=y, period=p))
    ]


def backfill(
    tables: SettlementTables,
    runs: SettlementRuns,
    path: str,
    store: Callable[[SettlementRuns], None],
    years_per_job: int = 5,
    rerun: tuple[tuple[int, str], ...] = (),
) -> None:
    """Call ``store(runs)`` for every run not stored yet or to be ``rerun``, a few years per job.

    Each job commits its partitions atomically, so after a stop the finished
    years are kept and only missing runs are computed again. More years per
    job means fewer passes over the membership lines; fewer means less work
    lost to a stop. Stored results of all other runs stay as they are.
    """
    pending = pending_runs(tables, runs, path, rerun)
    years = sorted({y for y, _ in pending})
    for start in range(0, len(years), years_per_job):
        chunk = set(years[start : start + years_per_job])
        store(SettlementRuns(tuple(r for r in pending if r[0] in chunk)))


def backfill_statements(
    tables: SettlementTables,
    runs: SettlementRuns,
    path: str,
    rules: SettlementRules = DEFAULT_RULES,
    years_per_job: int = 5,
    rerun: tuple[tuple[int, str], ...] = (),
) -> DataFrame:
    """Statements of every run, stored by year and period, restartable; ``rerun`` names runs to replace."""

    def store(chunk: SettlementRuns) -> None:
        ledger = member_ledger(tables, chunk, rules)
        write_partitions(settlement_statement(ledger, tables.partners, chunk, rules, ordered=False), path)

    backfill(tables, runs, path, store, years_per_job, rerun)
    return ordered_statement(kept(read_partitions(tables.spark, path, STATEMENT).filter(runs_filter(runs))))


def backfill_settlements(
    tables: SettlementTables,
    runs: SettlementRuns,
    folder: str,
    rules: SettlementRules = DEFAULT_RULES,
    years_per_job: int = 5,
    rerun: tuple[tuple[int, str], ...] = (),
) -> DataFrame:
    """Ledger and statement of every run, stored under ``folder``, restartable; ``rerun`` names runs to replace.

    Each statement is built from the ledger as stored. Returns the statements.
    """
    path = f"{folder}/statement"
    store = lambda chunk: settle(tables, chunk, f"{folder}/ledger", path, rules)
    backfill(tables, runs, path, store, years_per_job, rerun)
    return ordered_statement(kept(read_partitions(tables.spark, path, STATEMENT).filter(runs_filter(runs))))


def backfill_ledgers(
    tables: SettlementTables,
    runs: SettlementRuns,
    path: str,
    rules: SettlementRules = DEFAULT_RULES,
    years_per_job: int = 5,
    rerun: tuple[tuple[int, str], ...] = (),
) -> DataFrame:
    """Member ledgers of every run, stored by year and period, restartable; ``rerun`` names runs to replace."""
    store = lambda chunk: write_ledger(member_ledger(tables, chunk, rules), chunk, path)
    backfill(tables, runs, path, store, years_per_job, rerun)
    return read_ledger(tables.spark, path, runs)


def backfill_payouts(
    tables: SettlementTables,
    years: list[int],
    path: str,
    rules: SettlementRules = DEFAULT_RULES,
    years_per_job: int = 5,
) -> DataFrame:
    """DEC minus APR for every year, one partition per year, restartable.

    The statements are backfilled first (stored by year and period under
    ``path/statements``), then each missing year's payout is taken from the
    stored statements, so a stop in either step loses no finished work.
    """
    spark = tables.spark
    import os

    statements = backfill_statements(
        tables, SettlementRuns.of(years), os.path.join(path, "statements"), rules, years_per_job
    )
    payouts = os.path.join(path, "payouts")
    pending = [y for y in years if not path_exists(spark, partition_path(payouts, year=y))]
    if pending:
        chosen = statements.filter(years_filter(pending))
        write_partitions(
            settlement_delta(
                chosen.filter(F.col("period") == "DEC"), chosen.filter(F.col("period") == "APR"), rules
            ),
            payouts,
            by=("year",),
        )
    return ordered_payout(kept(read_partitions(spark, payouts, PAYOUT).filter(years_filter(years))))


def stage_lines(tables: SettlementTables, path: str, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Write the staged membership lines and those in quarantine, with the reason; return the staged ones.

    Both are partitions of one table, so the lines are checked once. Each call writes a new version under ``path``.
    """
    from duesledger.operators.quality import stage_membership_lines
    from duesledger.plans.storage import new_version
    from duesledger.schemas import MEMBERSHIP_LINE

    folder = new_version(path)
    checked = stage_membership_lines(tables.lines, tables.products, tables.partners, rules)
    checked.withColumn("quarantined", F.col("reason").isNotNull()).write.partitionBy("quarantined").parquet(folder)
    schema = T.StructType([*MEMBERSHIP_LINE.fields, T.StructField("quarantined", T.BooleanType())])
    return tables.spark.read.schema(schema).parquet(folder).filter("NOT quarantined").drop("quarantined")


def export_statements(
    tables: SettlementTables, runs: SettlementRuns, folder: str, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """Export the ledger and the statements of ``runs`` as CSV and verify the files.

    The ledger is stored first (Parquet, by run) and exported from there; the
    statement is built from the stored ledger, exported, read back with its
    schema and compared with the computed rows. A difference stops the job.
    Each export is a new version, so nothing of an earlier one is left in it.
    Returns the statement rows as read back, ordered.
    """
    from duesledger.plans.storage import new_version
    from duesledger.sources.export import read_csv, same_rows, write_csv

    statement = settle(tables, runs, f"{folder}/ledger", f"{folder}/statement", rules)
    ledger = read_ledger(tables.spark, f"{folder}/ledger", runs)
    files = new_version(f"{folder}/csv")
    write_csv(ledger, f"{files}/ledger")
    write_csv(statement, f"{files}/statement")
    exported = read_csv(tables.spark, f"{files}/statement", STATEMENT)
    if not same_rows(exported, statement):
        raise RuntimeError("the exported statement differs from the computed statement")
    if not same_rows(read_csv(tables.spark, f"{files}/ledger", LEDGER), ledger):
        raise RuntimeError("the exported ledger differs from the stored ledger")
    return ordered_statement(exported)


def write_specification(rows: DataFrame, path: str, rows_per_file: int = 500_000) -> DataFrame:
    """Write a statement's specification as CSV with a folder for each payee; return the rows as read back.

    Each call writes a new version under ``path``. A payee's rows are brought
    together, so a small payee has one file; Spark splits the rows of a large one over several tasks.
    """
    from duesledger.plans.storage import new_version
    from duesledger.schemas import SPECIFICATION
    from duesledger.sources.export import CSV_OPTIONS, READ_OPTIONS

    folder = new_version(path)
    together = rows.hint("rebalance", "level", "org_id").sortWithinPartitions("level", "org_id", "kind", "member_id")
    together.write.partitionBy("level", "org_id").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(folder)
    return read_partitions(rows.sparkSession, folder, SPECIFICATION, fmt="csv", **READ_OPTIONS)


def ledger_differences(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per member: ``insert``, ``delete`` or ``update`` between two ledgers of one run.

    Rows are compared on every ledger column, NULL equal to NULL; unchanged
    members are not listed.
    """
    columns = [c for c in LEDGER.fieldNames() if c != "member_id"]
    old = stored.select("member_id", F.lit(True).alias("in_old"), *[F.col(c).alias(f"old_{c}") for c in columns])
    new = current.select("member_id", F.lit(True).alias("in_new"), *[F.col(c).alias(f"new_{c}") for c in columns])
    joined = old.join(new, "member_id", "full")
    same = functools.reduce(operator.and_, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in columns])
    action = (
        F.when(F.col("in_old").isNull(), F.lit("insert"))
        .when(F.col("in_new").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return joined.select(
        "member_id",
        action.alias("action"),
        F.col("old_cohort").alias("old_cohort"),
        F.col("new_cohort").alias("new_cohort"),
    ).filter(F.col("action").isNotNull())


def merge_ledger(
    spark_tables: SettlementTables,
    current: DataFrame,
    run: tuple[int, str],
    stored_path: str,
    changes_path: str,
) -> DataFrame:
    """Merge the current ledger of one run into the stored ledger; return the changes.

    Inserts, updates and deletes are first recorded (against the stored rows
    as they were), then the run's partition is replaced by the current rows,
    which is the upsert with deletion of vanished members. Merging the same
    rows again records no change and leaves the table as it is.
    """
    from duesledger.functions.sizing import materialize

    runs = SettlementRuns((run,))
    # Read twice (differences, then the new partition): evaluate it once.
    current = materialize(current)
    stored = read_ledger(spark_tables.spark, stored_path, runs)
    changes = ledger_differences(stored, current)
    changes.write.mode("overwrite").parquet(changes_path)
    write_ledger(current, runs, stored_path)
    return kept(spark_tables.spark.read.parquet(changes_path))
