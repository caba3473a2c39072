"""What stands behind a statement and ahead of it: specification, hierarchy, cohort versions, corrections, forecast."""

from __future__ import annotations

import os
import random
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from duesledger.functions.dates import local_time
from duesledger.operators import analytics as an
from duesledger.operators import cohorts as co
from duesledger.operators import forecast as fc
from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.hierarchy import hierarchy_depth, hierarchy_totals
from duesledger.operators.ledger import member_ledger
from duesledger.operators.lines import paid_membership_lines
from duesledger.operators.specification import statement_specification
from duesledger.operators.statement import settlement_statement
from duesledger.operators.versions import cohort_versions
from duesledger.plans import jobs, reports
from duesledger.plans.incremental import finished_runs, incremental_settlement, settled_ledger
from duesledger.schemas import STATEMENT
from duesledger.sources.tables import SettlementTables
from tests import fixture as fx
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_specification_lists_whom_each_payee_is_paid_for(spark, tmp_path):
    tables = fx.fixture_tables(spark)
    ledger = member_ledger(tables, SettlementRuns.of(fx.YEAR, "DEC")).cache()
    rows = rows_of(jobs.write_specification(statement_specification(ledger, tables.partners), str(tmp_path)))
    birch = {
        (1, 102, "Birch", 1003, "fee", "renewal", D("2.3")), (1, 102, "Birch", 1004, "fee", "renewal", D("2.3")),
        (1, 102, "Birch", 1002, "premium", "new", D("20")), (1, 102, "Birch", 1017, "premium", "new", D("20")),
    }
    assert {r for r in rows if r[1] == 102} == birch
    sums = defaultdict(lambda: [0, D(0), 0, D(0)])
    for level, org_id, _, _, kind, _, amount in rows:
        at = 0 if kind == "fee" else 2
        sums[level, org_id][at] += 1
        sums[level, org_id][at + 1] += amount or 0
    for level, org_id, _, members, fees, recruits, premiums, _ in fx.STATEMENT_DEC[:-1]:
        assert sums[level, org_id] == [members, fees or 0, recruits, premiums]
    # One folder for each payee that is paid for somebody.
    (version,) = os.listdir(tmp_path)
    assert sorted(os.listdir(f"{tmp_path}/{version}/level=2")) == ["org_id=10", "org_id=11"]


def test_a_branch_that_serves_as_umbrella_is_specified_as_one(spark):
    # Branch 101 is the parent of branch 102 here.
    organisations = [(*o[:4], 101 if o[0] == 102 else o[4], *o[5:]) for o in fx.ORGANISATIONS]
    tables, run = fx.fixture_tables(spark, organisations=organisations), SettlementRuns.of(fx.YEAR, "DEC")
    ledger = member_ledger(tables, run).cache()
    fees = statement_specification(ledger, tables.partners).filter("org_id = 101 AND kind = 'fee'").collect()
    statement = settlement_statement(ledger, tables.partners, run).filter("org_id = 101").first()
    assert {r.member_id for r in fees} == {1003, 1004} and sum(r.amount for r in fees) == statement.fees


def made_up_tree(spark, seed: int):
    """Rows with parents: a chain of 40, cycles, parents that exist nowhere, and random links."""
    rng = random.Random(seed)
    parent = {i: i + 1 for i in range(1, 40)} | {40: None, 50: 51, 51: 52, 52: 50, 53: 50, 60: 60, 61: 60, 70: 999, 71: 70}
    parent |= {i: rng.choice([None, *range(100, 140)]) for i in range(100, 140)}
    return parent, spark.createDataFrame([(i, f"Org {i}", p) for i, p in parent.items()], "id long, name string, parent_id long")


def test_chains_end_where_a_walk_ends(spark):
    parent, partners = made_up_tree(spark, 3)
    expected = []
    for start in (i for i, p in parent.items() if p is not None):
        path = [start]
        while parent[path[-1]] in parent and parent[path[-1]] not in path:
            path.append(parent[path[-1]])
        after = parent[path[-1]]
        expected.append((start, len(path) - 1, path[-1], "root" if after is None else "dangling" if after not in parent else "cycle"))
    assert_same_rows(rows_of(hierarchy_depth(partners)), expected)


def test_totals_reach_every_level_once(spark):
    parent, partners = made_up_tree(spark, 4)
    amounts = {i: D(i % 7) for i in parent if i % 3 != 1}
    rows = [(2024, "DEC", 1, i, f"Org {i}", 1, a, 0, D(0), a) for i, a in amounts.items()] + [(2024, "DEC", 3, None, "TOTAL", None, D(1), None, D(0), D(1))]
    under = defaultdict(set)
    for payee in amounts:
        at = payee
        while at in parent and payee not in under[at]:
            under[at].add(payee)
            at = parent[at]
    expected = [(i, f"Org {i}", len(below), amounts.get(i, D(0)), sum(amounts[p] for p in below)) for i, below in under.items() if i in parent and below]
    assert_same_rows(rows_of(hierarchy_totals(spark.createDataFrame(rows, STATEMENT), partners)), expected)


def test_cohort_versions_equal_settling_at_each_moment(spark):
    tables, runs = SettlementTables(spark, data_dir("sf0.001")), SettlementRuns.of(2024)
    versions = cohort_versions(tables.partners, tables.lines, tables.products, runs).cache()
    starts = sorted(r.valid_from for r in versions.select("valid_from").distinct().collect())
    for moment in [*random.Random(1).sample(starts, 3), datetime(2024, 5, 8), datetime(2030, 1, 1)]:
        known = tables.lines.filter(F.col("created_at") <= local_time(moment))
        at = local_time(moment)
        valid = versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        settled = co.settled_members(tables.partners, known, tables.products, runs)
        assert_same_rows(rows_of(valid.select("year", "period", "member_id", "cohort")), rows_of(co.member_cohorts(settled)))


def test_cohort_versions_change_only_with_the_cohort(spark):
    # Made-up lines of one member, entered in this order: a term for 2019, a repeat of it, an earlier term that came in late.
    lines = [(1001, 1, date(2019, 2, 1), date(2019, 12, 31), "paid"), (1001, 1, date(2019, 2, 1), date(2019, 12, 31), "paid"),
             (1001, 1, date(2017, 2, 1), date(2017, 12, 31), "paid")]
    tables = fx.fixture_tables(spark, lines=lines)
    entered = F.make_timestamp_ntz(F.lit(2019), F.lit(2) + F.col("line_id").cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    found = rows_of(cohort_versions(tables.partners, tables.lines.withColumn("created_at", entered), tables.products, SettlementRuns.of(fx.YEAR, "DEC")))
    assert found == [(2019, "DEC", 1001, "new", datetime(2019, 3, 1), datetime(2019, 5, 1))]


def test_corrections_equal_full_settlements(spark, tmp_path):
    tables, years = SettlementTables(spark, data_dir("sf0.001")), [2021, 2022, 2023]
    runs_on, history = [date(2022, 1, 15), date(2023, 1, 15), date(2025, 1, 15)], str(tmp_path)
    early = tables.replace(membership_lines=tables.lines.filter(F.col("created_at") <= local_time(datetime(2022, 6, 1))))
    incremental_settlement(early, runs_on[:1], years, history)
    # The next runs continue from the stored one, with an export that has more lines.
    found = rows_of(incremental_settlement(tables, runs_on, years, history))
    expected, before = [], {}
    for run_on, known_until in zip(runs_on, (datetime(2022, 6, 1), datetime(2023, 1, 15), datetime(2030, 1, 1))):
        known = tables.replace(membership_lines=tables.lines.filter(F.col("created_at") <= local_time(known_until)))
        ended = SettlementRuns.of([y for y in years if y < run_on.year], "DEC")
        for r in settlement_statement(member_ledger(known, ended), tables.partners, ended).collect():
            old = before.get((r.year, r.level, r.org_id))
            if old != r.total:
                expected.append((run_on, r.year, r.level, r.org_id, r.org, old or D(0), r.total, r.total - (old or D(0))))
            before[r.year, r.level, r.org_id] = r.total
    assert_same_rows(found, [tuple(v.normalize() if isinstance(v, D) and v == int(v) else v for v in r) for r in expected])
    assert finished_runs(tables, history) == runs_on
    # A repeated run writes nothing; one before the last is refused.
    files = sorted(os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(history) for f in names)
    assert_same_rows(rows_of(incremental_settlement(tables, runs_on, years, history)), found)
    assert files == sorted(os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(history) for f in names)
    with pytest.raises(ValueError, match="before the stored one"):
        incremental_settlement(tables, [date(2024, 1, 15)], years, history)


def lines_until(tables, moment: datetime):
    return tables.replace(membership_lines=tables.lines.filter(F.col("created_at") <= local_time(moment)))


def test_a_run_stores_only_the_ledger_rows_that_it_changes(spark, tmp_path):
    tables, years, history = SettlementTables(spark, data_dir("sf0.001")), [2021, 2022], str(tmp_path)
    runs_on = [date(2022, 1, 15), date(2023, 1, 15), date(2024, 1, 15)]
    incremental_settlement(tables, runs_on, years, history).collect()
    before, changed = Counter(), 0
    for run_on, known_until in zip(runs_on, (datetime(2022, 1, 15), datetime(2023, 1, 15), datetime(2030, 1, 1))):
        ended = [y for y in years if y < run_on.year]
        full = rows_of(member_ledger(lines_until(tables, known_until), SettlementRuns.of(ended, "DEC")))
        assert_same_rows(rows_of(settled_ledger(tables, history, ended, run_on)), full)
        changed += ((now := Counter(full)) - before).total() + (before - now).total()
        before = now
    stored = [os.path.join(d, f) for d, _, names in os.walk(history) for f in names if "/ledger/" in d and f.endswith(".parquet")]
    assert spark.read.parquet(*stored).filter("member_id IS NOT NULL").count() == changed


def test_only_members_with_new_lines_are_settled_anew(spark, tmp_path):
    tables, years = SettlementTables(spark, data_dir("sf0.001")), [2021, 2022]
    runs_on, history, until = [date(2022, 1, 15), date(2024, 1, 15)], str(tmp_path), datetime(2022, 6, 1)
    early = lines_until(tables, until)
    incremental_settlement(early, runs_on[:1], years, history)
    # Then all members are made to choose another branch, for the test.
    moved = tables.replace(partners=tables.members.withColumn("chosen_branch_id", F.lit(102).cast("long")))
    incremental_settlement(moved, runs_on, years, history)
    late = paid_membership_lines(tables.lines.filter(F.col("created_at") > local_time(until)), tables.products)
    renewed = {r.partner_id for r in late.select("partner_id").distinct().collect()}
    old = rows_of(member_ledger(early, SettlementRuns.of(2021, "DEC")))
    new = rows_of(member_ledger(moved, SettlementRuns.of(years, "DEC")))
    expected = [r for r in old if r[2] not in renewed] + [r for r in new if r[0] == 2022 or r[2] in renewed]
    assert_same_rows(rows_of(settled_ledger(moved, history, years)), expected)


def test_a_history_with_whole_ledgers_goes_on(spark, tmp_path):
    tables, years, runs_on = SettlementTables(spark, data_dir("sf0.001")), [2021, 2022], [date(2022, 1, 15), date(2024, 1, 15)]
    early, history, older = lines_until(tables, datetime(2022, 6, 1)), f"{tmp_path}/history", f"{tmp_path}/older"
    incremental_settlement(early, runs_on[:1], years, history)
    # The same run as older versions stored it: each run in one folder, with the whole ledger of a year.
    run = shutil.copytree(f"{history}/run_on=2022-01-15", f"{older}/run_on=2022-01-15")
    spark.read.parquet(f"{history}/profiles/run_on=2022-01-15").write.parquet(f"{run}/profiles")
    jobs.write_ledger(settled_ledger(early, history, [2021]), SettlementRuns.of(2021, "DEC"), f"{run}/ledger")
    found = [rows_of(incremental_settlement(tables, runs_on, years, folder)) for folder in (older, history)]
    assert_same_rows(*found)
    assert_same_rows(*[rows_of(settled_ledger(tables, folder, years)) for folder in (older, history)])


def test_forecast_beats_the_plain_share(spark, tmp_path):
    src = data_dir("sf0.01")
    chances = {r.member_id: r.chance for r in reports.renewal_forecast(spark, src, output=str(tmp_path)).collect()}
    tables = SettlementTables(spark, src)
    known = tables.replace(membership_lines=fc.known_lines(tables.lines, datetime(2025, 1, 1)))

    def settled(t, year):
        rows = co.settled_members(t.partners, t.lines, t.products, SettlementRuns.of(year, "DEC"))
        return {r.member_id for r in rows.select("member_id").collect()}

    before, now, after = settled(known, 2023), settled(known, 2024), settled(tables, 2025)
    assert set(chances) == now and all(0 <= c <= 1 for c in chances.values())
    share = len(before & now) / len(before)
    error = lambda chance: sum((chance(m) - (m in after)) ** 2 for m in now) / len(now)
    assert error(chances.get) < 0.6 * error(lambda m: share)
    branches = spark.read.parquet(f"{tmp_path}/branches/*").agg(F.sum("expected_to_return"), F.sum("members")).first()
    assert branches[0] == pytest.approx(sum(chances.values())) and branches[1] == len(now)


def test_forecast_without_a_past_is_even(spark):
    traits = spark.createDataFrame([(1, 10, 0, 0, 0, 0, 1.0, 1.0, 0)], "member_id long, branch_id long, " + ", ".join(f"{t} double" if "log" in t else f"{t} int" for t in fc.TRAITS))
    ids = spark.createDataFrame([], "member_id long")
    assert rows_of(fc.renewal_chances(traits.limit(0), ids, traits)) == [(1, 10, 0.5)]


def test_survival_equals_a_plain_count(spark):
    rng = random.Random(2)
    spells = [(1, 1, date(2020, 2, 29), date(2024, 2, 28), 4), (2, 1, date(2020, 2, 29), date(2024, 2, 27), 4), (2, 2, date(2025, 1, 1), date(2025, 6, 1), 1)]
    spells += [(i, 1, s := date(rng.randint(2010, 2025), rng.randint(1, 12), rng.randint(1, 28)), date(min(2026, s.year + rng.randint(0, 9)), 12, 31), 1) for i in range(3, 90)]
    recruiter = {i: i % 3 for i in range(1, 90)}
    found = an.membership_survival(
        spark.createDataFrame(spells, "member_id long, spell int, started_on date, ended_on date, terms long"),
        spark.createDataFrame(list(recruiter.items()), "member_id long, recruiter_id long"), date(2025, 12, 31))

    def anniversary(start, n):
        return date(start.year + n, 2, 28) if (start.month, start.day) == (2, 29) and (start.year + n) % 4 else start.replace(year=start.year + n)

    expected = []
    for r in range(3):
        share = 1.0
        for n in range(1, 20):
            risk = [(s, e) for i, k, s, e, _ in spells if k == 1 and recruiter[i] == r and (n == 1 or e >= anniversary(s, n - 1)) and anniversary(s, n) <= date(2025, 12, 31)]
            if risk:
                stayed = sum(e >= anniversary(s, n) for s, e in risk)
                share *= stayed / len(risk)
                expected.append((r, n, len(risk), stayed, round(share, 9)))
    assert_same_rows(rows_of(found), expected)


def test_unusual_payees_are_measured_against_their_own_history(spark):
    # (org_id, fees and premiums of 2022 to 2025), made up.
    history = {1: [(10, 0), (12, 0), (11, 0), (15, 0)], 2: [(10, 0), (12, 0), (11, 0), (16, 0)], 3: [(5, 5)] * 3 + [(5, 6)], 4: [(None, 7)] * 3 + [(3, 4)], 5: [(4, 4)] * 3 + [(5, 5)]}
    rows = [(2022 + k, "DEC", 1, i, f"Org {i}", 0, f if f is None else D(f), 0, D(p), D((f or 0) + p)) for i, years in history.items() for k, (f, p) in enumerate(years)]
    found = an.unusual_payees(spark.createDataFrame(rows, STATEMENT), 2025, [2022, 2023, 2024])
    assert_same_rows(rows_of(found), [(1, 2, "Org 2", D(16), D(11), D(1), "fees"), (1, 3, "Org 3", D(11), D(10), D(0), "premiums"), (1, 5, "Org 5", D(10), D(8), D(0), "fees")])
