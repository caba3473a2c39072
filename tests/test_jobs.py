"""Stored results: restartable backfills, streams, merges, CSV round trips, samples and sketches."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from duesledger.functions.dates import local_time
from duesledger.operators import analytics as an
from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.lines import first_paid_dates, paid_membership_lines
from duesledger.operators.ledger import member_ledger
from duesledger.plans import jobs
from duesledger.schemas import STATEMENT
from duesledger.sources.export import read_csv, write_csv
from duesledger.sources.tables import SettlementTables
from duesledger.streaming import jobs as sj
from tests.conftest import assert_same_rows, data_dir, rows_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="duesledger-job-")


def test_backfill_resumes_with_missing_runs_only(spark):
    tables = SettlementTables(spark, data_dir("sf0.001"))
    path = os.path.join(scratch(), "history")
    first = SettlementRuns.of([2016, 2017])
    jobs.backfill_statements(tables, first, path)
    done = os.path.join(path, "year=2016", "period=APR")
    stamp = {f: os.path.getmtime(os.path.join(done, f)) for f in os.listdir(done)}
    everything = SettlementRuns.of([2016, 2017, 2018])
    assert jobs.pending_runs(tables, everything, path) == [(2018, "APR"), (2018, "DEC")]
    resumed = jobs.backfill_statements(tables, everything, path)
    assert {f: os.path.getmtime(os.path.join(done, f)) for f in os.listdir(done)} == stamp
    from duesledger.operators.statement import settlement_statement

    one_shot = settlement_statement(member_ledger(tables, everything), tables.partners, everything)
    assert_same_rows(rows_of(resumed), rows_of(one_shot))


def test_stream_restart_neither_loses_nor_double_counts(spark):
    tables = SettlementTables(spark, data_dir("sf0.001"))
    folder = scratch()
    arrivals = os.path.join(folder, "arrivals")
    lines = tables.lines
    # The export arrives in two files; the second also repeats lines of the first.
    lines.filter(F.col("line_id") % 2 == 0).write.parquet(os.path.join(folder, "part1"))
    lines.filter((F.col("line_id") % 2 == 1) | (F.col("line_id") % 10 == 0)).write.parquet(
        os.path.join(folder, "part2")
    )
    os.makedirs(arrivals)
    run = SettlementRuns.of(2024, "DEC")

    def deliver(part: str, name: str) -> None:
        src = os.path.join(folder, part)
        data = [f for f in os.listdir(src) if f.endswith(".parquet")]
        for k, f in enumerate(data):
            os.link(os.path.join(src, f), os.path.join(arrivals, f"{name}-{k}.parquet"))

    def run_stream() -> None:
        sj.maintain_paid_profiles(
            sj.line_stream(spark, os.path.join(arrivals, "*.parquet")),
            tables.products,
            run,
            os.path.join(folder, "changes"),
            os.path.join(folder, "checkpoint"),
            compact_every=2,
        )
        sj.deduplicate_lines(
            sj.line_stream(spark, os.path.join(arrivals, "*.parquet")),
            os.path.join(folder, "dedup"),
            os.path.join(folder, "dedup-checkpoint"),
        )

    deliver("part1", "a")
    run_stream()
    deliver("part2", "b")
    run_stream()
    run_stream()
    changes = os.path.join(folder, "changes")
    assert os.path.isdir(sj.snapshot_path(changes))
    profiles = sj.current_profiles(spark, changes, sj.snapshot_path(changes)).select(
        "partner_id", "first_paid", "last_paid_to", "paid_lines"
    )
    expected = first_paid_dates(paid_membership_lines(lines, tables.products))
    assert_same_rows(rows_of(profiles), rows_of(expected))
    delivered = spark.read.parquet(os.path.join(folder, "dedup"))
    assert delivered.count() == delivered.select("line_id").distinct().count() == lines.select("line_id").distinct().count()


def test_repeated_merge_changes_nothing(spark):
    tables = SettlementTables(spark, data_dir("sf0.001"))
    folder = scratch()
    spring = SettlementRuns.of(2024, "APR")
    then = tables.replace(membership_lines=tables.lines.filter(F.col("created_at") <= local_time(datetime(2024, 5, 8))))
    jobs.store_ledger(then, spring, os.path.join(folder, "ledger"))
    current = member_ledger(tables, spring)
    first = jobs.merge_ledger(tables, current, (2024, "APR"), os.path.join(folder, "ledger"), os.path.join(folder, "c1"))
    assert first.count() > 0
    second = jobs.merge_ledger(tables, current, (2024, "APR"), os.path.join(folder, "ledger"), os.path.join(folder, "c2"))
    assert second.count() == 0
    stored = jobs.read_ledger(spark, os.path.join(folder, "ledger"), spring)
    assert stored.count() == current.count()


def test_csv_round_trip_keeps_awkward_names(spark):
    # Made-up statement rows with names that need quoting or keep blanks.
    names = ["Line\nbreak", "Branch, with comma", 'Say "hi"', "Trailing blank ", " leading", "Sint-Geërtruide-Ôverbeke", ""]
    rows = [
        (2024, "DEC", 1, k + 1, n, k, D("1.5") if k % 2 else None, 0, D("0.0"), D("1.5"))
        for k, n in enumerate(names)
    ] + [(2024, "DEC", 3, None, "TOTAL", None, D("4.5"), None, D("0.0"), D("4.5"))]
    df = spark.createDataFrame(rows, STATEMENT)
    path = os.path.join(scratch(), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, STATEMENT)
    assert_same_rows(rows_of(back), rows_of(df))
    text = "".join(open(os.path.join(dp, f), encoding="utf-8").read() for dp, _, fs in os.walk(path) for f in fs if f.endswith(".csv"))
    assert "1.5" in text and "0.0" in text


def test_audit_sample_counts_are_exact(spark):
    ledger = member_ledger(SettlementTables(spark, data_dir("sf0.01")), SettlementRuns.of(2024, "DEC"))
    sample = an.audit_sample(ledger, per_branch=20)
    sizes = {r.branch_id: r["count"] for r in ledger.groupBy("branch_id").count().collect()}
    drawn = {r.branch_id: r["count"] for r in sample.groupBy("branch_id").count().collect()}
    assert drawn == {b: min(20, n) for b, n in sizes.items()}
    assert sample.select("member_id").distinct().count() == sample.count()
    assert sample.exceptAll(ledger).count() == 0
    other = an.audit_sample(ledger, per_branch=20, seed=11)
    assert {r.branch_id: r["count"] for r in other.groupBy("branch_id").count().collect()} == drawn


def test_approximations_stay_within_bounds(spark):
    tables = SettlementTables(spark, data_dir("sf0.01"))
    paid = paid_membership_lines(tables.lines, tables.products)
    years = list(range(2008, 2026))
    approx = {(r.year, r.branch_id): r.approx_members for r in an.approx_paying_members_by_branch(paid, tables.members, years).collect()}
    spans = paid.join(tables.members.select(F.col("id").alias("partner_id"), F.col("default_branch_id").alias("branch_id")), "partner_id")
    exact = {}
    for r in spans.select("partner_id", "branch_id", "date_from", "date_to").collect():
        if r.date_from is None or r.date_to is None:
            continue
        for y in range(max(r.date_from.year, 2008), min(r.date_to.year, 2025) + 1):
            exact.setdefault((y, r.branch_id), set()).add(r.partner_id)
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    ledger = member_ledger(tables, SettlementRuns.of(2024, "DEC"))
    from datetime import date

    quantiles = {r.branch_id: r for r in an.tenure_quantiles(ledger, date(2024, 12, 31)).collect()}
    groups = {}
    for r in ledger.filter(F.col("member_since").isNotNull()).select("branch_id", "member_since").collect():
        groups.setdefault(r.branch_id, []).append((date(2024, 12, 31) - r.member_since).days / 365.25)
    for branch, values in groups.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, quantiles[branch].p50), (0.9, quantiles[branch].p90)):
            k = next(i for i in range(n) if i + 1 >= q * n)
            assert abs(got - values[k]) <= 0.02 * abs(values[k]) + 1e-9
        assert quantiles[branch].members == n


def test_payout_can_take_the_saved_april_statement(spark):
    from duesledger.plans import reports
    from duesledger.plans.storage import result_folder

    src = data_dir("sf0.001")
    reports.statement_apr(spark, src)
    saved = result_folder(spark, src, "statement_apr/statement")
    # Both runs store the payout in the same partition, so each is read before the next run.
    with_saved = rows_of(reports.settlement_delta(spark, src, april_statement=saved))
    computed = rows_of(reports.settlement_delta(spark, src))
    assert_same_rows(with_saved, computed)
    assert sum(1 for r in with_saved if r[1] == 3) == 1


def test_command_line_runs_a_report(spark, capsys):
    from duesledger.__main__ import main, report_names

    assert "statement_dec" in report_names() and "payee_list" in report_names()
    main(["payee_list", data_dir("sf0.001"), "--rows", "3"])
    assert "org_id" in capsys.readouterr().out


def test_run_time_does_not_depend_on_time_zones(spark):
    from pyspark.sql import Row

    # Made-up entry times around the run date.
    rows = spark.createDataFrame(
        [Row(t=datetime(2024, 5, 7, 23, 30)), Row(t=datetime(2024, 5, 8, 0, 0)), Row(t=datetime(2024, 5, 8, 0, 30))],
        "t timestamp_ntz",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Auckland", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows.filter(F.col("t") <= local_time(datetime(2024, 5, 8))).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_rerun_without_lines_replaces_the_stored_ledger(spark):
    tables = SettlementTables(spark, data_dir("sf0.001"))
    folder, run = scratch(), SettlementRuns.of(2024, "DEC")
    paths = os.path.join(folder, "ledger"), os.path.join(folder, "statement")
    before = jobs.settle(tables, run, *paths)
    assert before.filter("level = 3").first()["total"] > 0
    emptied = jobs.settle(tables.replace(membership_lines=tables.lines.limit(0)), run, *paths)
    assert emptied.filter("level = 3").first()["total"] == 0
    assert jobs.read_ledger(spark, paths[0], run).count() == 0


def test_a_rerun_replaces_one_stored_statement_only(spark):
    tables = SettlementTables(spark, data_dir("sf0.001"))
    path, runs = os.path.join(scratch(), "history"), SettlementRuns.of([2023, 2024])
    first = rows_of(jobs.backfill_statements(tables, runs, path))
    nothing = tables.replace(membership_lines=tables.lines.limit(0))
    second = rows_of(jobs.backfill_statements(nothing, runs, path, rerun=((2024, "DEC"),)))
    other = lambda rows: [r for r in rows if r[:2] != (2024, "DEC")]
    assert_same_rows(other(second), other(first))
    assert [r[-1] for r in second if r[:3] == (2024, "DEC", 3)] == [D(0)]


def test_command_line_settles_the_chosen_period(spark, capsys):
    import pytest

    from duesledger.__main__ import main

    output = scratch()
    main(["settlement_run", data_dir("sf0.001"), "--year", "2023", "--period", "APR", "--output", output])
    assert os.path.isdir(os.path.join(output, "statement", "year=2023", "period=APR"))
    with pytest.raises(SystemExit):
        main(["settlement_run", data_dir("sf0.001"), "--period", "JUN"])


def test_spells_join_terms_up_to_a_year_apart(spark):
    from datetime import date

    # Made-up terms: an overlap, a gap of 365 days, one of 366, and a term that ends before it starts.
    terms = [
        (1, 1, date(2010, 1, 1), date(2010, 12, 31)),
        (1, 2, date(2010, 6, 1), date(2010, 8, 1)),
        (1, 3, date(2011, 12, 31), date(2012, 12, 31)),
        (1, 4, date(2014, 1, 1), date(2014, 12, 31)),
        (1, 5, date(2015, 1, 1), date(2014, 12, 31)),
        (2, 6, date(2015, 1, 1), None),
    ]
    lines = spark.createDataFrame(terms, "partner_id long, line_id long, date_from date, date_to date")
    assert_same_rows(
        rows_of(an.membership_spells(lines)),
        [(1, 1, date(2010, 1, 1), date(2012, 12, 31), 3), (1, 2, date(2014, 1, 1), date(2014, 12, 31), 1)],
    )
