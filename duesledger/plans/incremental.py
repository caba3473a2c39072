"""Year-end settlements kept current from the membership lines entered since the last run.

A history holds, for every run,

- ``profiles/run_on=<date>``: first paid date and renewal years from the lines entered since the run before;
- ``ledger/run_on=<date>``: the rows that the run added to the ledger of a year (``n`` is 1) or took from it (-1);
- ``run_on=<date>/statement`` of each year that the run changed or settled for the first time;
- ``run_on=<date>/corrections``: what the run changed on the statements.

First paid dates and renewal years of all runs combine into those of all lines,
so no run reads lines that an earlier one has read. A ledger row is stored when it
comes and when it goes, so what a run stores grows with its new lines, not with the
ledgers of earlier years; :func:`settled_ledger` puts a ledger together.

Results of earlier runs are never changed. A run counts once its corrections are
complete; a stopped one is done again. Runs that are due together share one pass over the lines.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.functions.dates import local_time
from duesledger.operators.attribution import sized_lookup
from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.cohorts import classify_profiles, renewal_year_bits, run_cohort, years_of_bits
from duesledger.operators.ledger import ledger_from_settled
from duesledger.operators.lines import paid_membership_lines
from duesledger.operators.statement import payee_figures, settlement_statement
from duesledger.plans import jobs
from duesledger.plans.storage import partition_values, path_exists, read_partitions, store_once, write_partitions
from duesledger.schemas import AMOUNT, LEDGER, STATEMENT
from duesledger.sources.tables import SettlementTables

RUN_ON = T.StructField("run_on", T.DateType())
PROFILES = T.StructType(
    [
        RUN_ON,
        T.StructField("partner_id", T.LongType()),
        T.StructField("first_paid", T.DateType()),
        T.StructField("years", T.LongType()),
        T.StructField("entered_until", T.TimestampNTZType()),
    ]
)
LEDGER_CHANGES = T.StructType([RUN_ON, *LEDGER.fields, T.StructField("n", T.IntegerType())])


def finished_runs(tables: SettlementTables, history: str) -> list[date]:
    """The dates of the runs that are complete, in order."""
    found = (date.fromisoformat(d) for d in partition_values(tables.spark, history, "run_on"))
    return sorted(d for d in found if path_exists(tables.spark, f"{history}/run_on={d}/corrections/_SUCCESS"))


def _year_folders(spark: SparkSession, history: str, runs: list[date], years: list[int], table: str = "statement") -> dict[str, list[int]]:
    """Of each year, the folder of the latest run that stored its ``table``; years by folder."""
    folders = defaultdict(list)
    for year in years:
        stored = (f"{history}/run_on={run}" for run in reversed(runs))
        folder = next((f for f in stored if path_exists(spark, f"{f}/{table}/year={year}")), None)
        if folder:
            folders[folder].append(year)
    return folders


def _year_end(years: list[int]) -> SettlementRuns:
    return SettlementRuns.of(years, "DEC")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _stored(spark: SparkSession, history: str, table: str, schema: T.StructType, runs: list[date]) -> DataFrame:
    """The rows that ``runs`` stored in a table of the history."""
    if not path_exists(spark, f"{history}/{table}"):
        return spark.createDataFrame([], schema)
    return read_partitions(spark, f"{history}/{table}", schema).filter(F.col("run_on").isin(runs))


def _profiles(spark: SparkSession, history: str, runs: list[date]) -> DataFrame:
    """The stored profiles of ``runs``. Older histories have them in the folder of each run."""
    older = [(run, f"{history}/run_on={run}/profiles") for run in runs]
    parts = [spark.read.parquet(path).withColumn("run_on", F.lit(run)) for run, path in older if path_exists(spark, path)]
    return _union([_stored(spark, history, "profiles", PROFILES, runs), *parts])


def _ledger_changes(spark: SparkSession, history: str, runs: list[date], years: list[int]) -> DataFrame:
    """The rows that ``runs`` added to the ledgers of ``years`` or took from them.

    Older histories have the whole ledger of a year in the folder of the last run that changed it.
    """
    whole = _year_folders(spark, history, runs, years, "ledger")
    parts = [
        jobs.read_ledger(spark, f"{folder}/ledger", _year_end(ys)).withColumns({"run_on": F.lit(runs[0]), "n": F.lit(1)})
        for folder, ys in whole.items()
    ]
    changes = _stored(spark, history, "ledger", LEDGER_CHANGES, runs)
    return _union([changes.filter(F.col("year").isin(years) & F.col("member_id").isNotNull()), *parts])


def settled_ledger(tables: SettlementTables, history: str, years: list[int], run_on: date | None = None) -> DataFrame:
    """The year-end ledgers of ``years`` as they stood after the run on ``run_on``; by default after the last one."""
    runs = [run for run in finished_runs(tables, history) if run_on is None or run <= run_on]
    return _remaining(_ledger_changes(tables.spark, history, runs, years))


def _remaining(changes: DataFrame) -> DataFrame:
    """The ledger rows that came and haven't gone since."""
    rows = lambda n: changes.filter(F.col("n") == n).select(*LEDGER.fieldNames())
    return rows(1).exceptAll(rows(-1))


def profile_versions(profiles: DataFrame) -> DataFrame:
    """What is known of each member from every run with new lines of it until the ``next_run`` with such lines.

    ``first_paid`` and ``years`` combine the ``profiles`` of all runs so far; columns
    that end in ``_before`` tell what was known before the run.
    """
    in_order = Window.partitionBy("partner_id").orderBy("run_on")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    known = profiles.select(
        "partner_id", "run_on", F.min("first_paid").over(so_far).alias("first_paid"), F.bit_or("years").over(so_far).alias("years")
    )
    before = [F.lag(c).over(in_order).alias(f"{c}_before") for c in ("run_on", "first_paid", "years")]
    return known.select("*", F.lead("run_on").over(in_order).alias("next_run"), *before)


def changed_cohorts(
    versions: DataFrame,
    partners: DataFrame,
    settled_on: dict[int, date],
    span: tuple[int, int],
    last_done: date | None,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Members who enter (``n`` is 1) or leave (-1) a cohort of a year, with the run in which they do (``changed_on``).

    ``settled_on`` gives the run that settles each year first: all its members enter
    then. ``stored`` marks all cohorts of a member at its first new lines after
    ``last_done``, for years settled until then: they are to be compared with the stored ledger.
    """

    def side(n: int, now: str, other: str) -> Column:
        fields = {"first_paid": f"first_paid{now}", "years": f"years{now}", "other_first_paid": f"first_paid{other}", "other_years": f"years{other}"}
        return F.struct(F.lit(n).alias("n"), *[F.col(c).alias(name) for name, c in fields.items()])

    # Renewal years only grow, so a member leaves a cohort only when its first paid date moves back.
    moved = F.col("first_paid_before") > F.col("first_paid")
    sides = F.array_compact(F.array(side(1, "", "_before"), F.when(moved, side(-1, "_before", ""))))
    profiles = versions.select("partner_id", "run_on", "next_run", "run_on_before", F.inline(sides))
    profiles = profiles.withColumn("renewal_years", years_of_bits(F.col("years"), *span))
    carried = ("n", "run_on", "next_run", "run_on_before", "other_first_paid", "other_years", "new_from", "new_to", "tenure_before")
    classified = classify_profiles(profiles, partners, _year_end(list(settled_on)), rules, carried).filter("cohort IS NOT NULL")

    first_run = F.coalesce(*[F.when(F.col("year") == year, F.lit(run)) for year, run in settled_on.items()])
    other = run_cohort(F.getbit("other_years", F.col("year") - span[0]) == 1, rules, "other_first_paid")
    stored = F.lit(False)
    if last_done:
        stored = (first_run <= F.lit(last_done)) & (F.coalesce("run_on_before", F.lit(last_done)) <= F.lit(last_done))
    entering = F.col("n") == 1
    at_first = entering & (F.col("next_run").isNull() | (F.col("next_run") > first_run))
    later = F.when(stored, entering).otherwise(~F.col("cohort").eqNullSafe(other))
    changed = classified.filter(F.when(F.col("run_on") > first_run, later).otherwise(at_first))
    changed = changed.withColumns({"changed_on": F.greatest("run_on", first_run), "stored": stored & (F.col("run_on") > first_run)})
    return changed.filter(F.col("changed_on") > F.lit(last_done)) if last_done else changed


def settle_new_lines(
    tables: SettlementTables,
    due: dict[date, datetime | None],
    years: list[int],
    history: str,
    rules: SettlementRules = DEFAULT_RULES,
) -> None:
    """Do the runs that are ``due``: settle the ``years`` that have ended by then, as far as new lines change them.

    Each run takes the lines entered since the one before until the moment given for
    it; None takes all. Only ledger rows of members with new lines are renewed,
    except for a year settled for the first time.
    """
    spark, done, runs = tables.spark, finished_runs(tables, history), list(due)
    for before, run in zip([*done[-1:], *runs], runs if done else runs[1:]):
        if run < before:
            raise ValueError(f"a run on {run} would come before the stored one on {before}")
    last_done = done[-1] if done else None
    lines, span = tables.lines, (min(years), max(years))
    if done:
        taken = _profiles(spark, history, done).agg(F.max("entered_until")).first()[0]
        lines = lines.filter(F.col("created_at") > local_time(taken)) if taken else lines
    taken_by = F.coalesce(*[F.when(F.col("created_at") <= local_time(t), F.lit(run)) if t else F.lit(run) for run, t in due.items()])
    new = (
        paid_membership_lines(lines, tables.products, rules)
        .withColumn("run_on", taken_by)
        .filter("run_on IS NOT NULL")
        .groupBy("run_on", "partner_id")
        .agg(
            F.min("date_from").alias("first_paid"),
            F.bit_or(renewal_year_bits(F.col("date_from"), F.col("date_to"), *span)).alias("years"),
            F.max("created_at").alias("entered_until"),
        )
    )
    # A row without a member in every partition, so that all those of a stopped run are replaced.
    blank = spark.createDataFrame([(run, None, None, None, None) for run in runs], PROFILES)
    write_partitions(new.union(blank), f"{history}/profiles", by=("run_on",))
    new = _stored(spark, history, "profiles", PROFILES, runs).filter("partner_id IS NOT NULL")

    ended = {run: [y for y in years if y < run.year] for run in runs}
    settled_before = sorted(y for ys in _year_folders(spark, history, done, years).values() for y in ys)
    settled_on = {y: last_done for y in settled_before}
    for run, ys in ended.items():
        settled_on |= {y: run for y in ys if y not in settled_on}
    if settled_on:
        profiles = new.select("partner_id", "run_on", "first_paid", "years")
        if done:
            earlier = _profiles(spark, history, done).groupBy("partner_id").agg(F.min("first_paid").alias("first_paid"), F.bit_or("years").alias("years"))
            profiles = profiles.unionByName(earlier.withColumn("run_on", F.lit(last_done)))
        changed = changed_cohorts(profile_versions(profiles), tables.partners, settled_on, span, last_done, rules)
        rows = ledger_from_settled(changed, tables.partners, rules, sized_lookup(tables.partners, rules), ("changed_on", "n", "stored"))
        rows = rows.withColumnRenamed("changed_on", "run_on")
        if settled_before:
            rows = _against_stored(store_once(rows), _ledger_changes(spark, history, done, settled_before), new)
        blank = spark.createDataFrame([(run, y, "DEC") for run, ys in ended.items() for y in ys], "run_on date, year int, period string")
        rows = rows.select(*LEDGER_CHANGES.fieldNames()).unionByName(blank, allowMissingColumns=True)
        write_partitions(rows, f"{history}/ledger", by=("run_on", "year", "period"))
        _store_statements(tables, history, done, runs, settled_on, rules)
    else:
        for run in runs:
            _store_corrections(spark, history, run, None)


def _against_stored(rows: DataFrame, changes: DataFrame, new: DataFrame) -> DataFrame:
    """Of the ``rows`` marked ``stored``, only the differences from the ledger stored so far.

    ``changes`` are those of all earlier runs. Members without ``new`` lines keep their ledger rows.
    """
    first = store_once(new.groupBy(F.col("partner_id").alias("member_id")).agg(F.min("run_on").alias("run_on")))
    columns = ["run_on", *LEDGER.fieldNames()]
    ledger = _remaining(changes.drop("run_on").join(first, "member_id", "left_semi"))
    now, before = rows.filter("stored").select(*columns), ledger.join(first, "member_id").select(*columns)
    added, gone = now.exceptAll(before).withColumn("n", F.lit(1)), before.exceptAll(now).withColumn("n", F.lit(-1))
    return _union([rows.filter("NOT stored").select(*columns, "n"), added, gone])


def _figures_after(figures: DataFrame, run: date, years: list[int]) -> DataFrame:
    """Payee figures of ``years`` after a run, from those of the ledger rows that came and went in each run."""
    total = lambda name: F.sum(F.col("n") * F.col(name))
    # Fees are NULL while none of a branch's members has a known fee.
    has_fee = F.sum(F.when(F.col("fee_known"), F.col("n") * F.col("branch_members"))) > 0
    others = ("branch_members", "umbrella_members", "umbrella_fees", "recruits", "premiums")
    return (
        figures.filter((F.col("run_on") <= F.lit(run)) & F.col("year").isin(years))
        .groupBy("year", "period", "payee_id")
        .agg(F.when(has_fee, total("branch_fees")).alias("branch_fees"), *[total(name).alias(name) for name in others])
    )


def _store_statements(
    tables: SettlementTables, history: str, done: list[date], runs: list[date], settled_on: dict[int, date], rules: SettlementRules
) -> None:
    """Store, run by run, the statements of the years whose ledger it changed, and the corrections."""
    spark = tables.spark
    changes = _ledger_changes(spark, history, [*done, *runs], list(settled_on)).withColumn("fee_known", F.col("branch_fee").isNotNull())
    figures = store_once(payee_figures(changes, rules, ("run_on", "n", "fee_known", "year", "period")))
    changed = {(r["run_on"], r["year"]) for r in figures.select("run_on", "year").distinct().collect()}
    payees = store_once(tables.partners.filter(F.col("org_type").isin(rules.branch_type, rules.umbrella_type)))
    for at, run in enumerate(runs):
        first_time = [y for y, first in settled_on.items() if first == run]
        renewed = sorted({*first_time, *(y for r, y in changed if r == run)})
        corrections = None
        if renewed:
            after = _figures_after(figures, run, renewed)
            statement = settlement_statement(changes, payees, _year_end(renewed), rules, figures=after, ordered=False)
            write_partitions(statement, f"{history}/run_on={run}/statement")
            folders = _year_folders(spark, history, [*done, *runs[:at]], renewed)
            before = [read_partitions(spark, f"{f}/statement", STATEMENT).filter(F.col("year").isin(ys)) for f, ys in folders.items()]
            now = read_partitions(spark, f"{history}/run_on={run}/statement", STATEMENT).filter(F.col("year").isin(renewed))
            corrections = statement_corrections(before, now, first_time)
        _store_corrections(spark, history, run, corrections)


def _store_corrections(spark: SparkSession, history: str, run: date, found: DataFrame | None) -> None:
    """Store what a run corrects, None for nothing. This completes the run."""
    if found is None:
        found = spark.createDataFrame(
            [], "year int, level int, org_id long, org string, old_total decimal(18,1), new_total decimal(18,1), correction decimal(18,1)"
        )
    found.write.mode("overwrite").parquet(f"{history}/run_on={run}/corrections")


def statement_corrections(before: list[DataFrame], now: DataFrame, first_time: list[int]) -> DataFrame:
    """Statement rows whose total changed, and all rows of the years settled for the ``first_time``, which had 0.0."""
    key = ("year", "level", "org_id")
    new = now.select(*key, "org", F.col("total").alias("new_total"))
    zero = F.lit(0).cast(AMOUNT)
    if not before:
        joined = new.withColumn("old_total", zero)
    else:
        old = _union(before).select(*[F.col(c).alias(f"old_{c}") for c in key], F.col("total").alias("old_total"))
        same = (F.col("year") == F.col("old_year")) & (F.col("level") == F.col("old_level")) & F.col("org_id").eqNullSafe(F.col("old_org_id"))
        joined = new.join(old, same, "left").withColumn("old_total", F.coalesce("old_total", zero))
    change = (F.col("new_total") - F.col("old_total")).cast(AMOUNT)
    return joined.filter(F.col("year").isin(first_time) | (change != 0)).select(*key, "org", "old_total", "new_total", change.alias("correction"))


def incremental_settlement(
    tables: SettlementTables, runs_on: list[date], years: list[int], history: str, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """What each run in ``runs_on`` must pay or reclaim per year and statement row.

    A run knows the lines entered until its date, 00:00; the last one takes all.
    Runs that the ``history`` already has aren't repeated.
    """
    done = finished_runs(tables, history)
    due = {run: None if run == runs_on[-1] else datetime(run.year, run.month, run.day) for run in runs_on if run not in done}
    if due:
        settle_new_lines(tables, due, years, history, rules)
    found = [tables.spark.read.parquet(f"{history}/run_on={run}/corrections").withColumn("run_on", F.lit(run)) for run in runs_on]
    return _union(found).select("run_on", "year", "level", "org_id", "org", "old_total", "new_total", "correction")
