"""The settlement rules on the hand-sized fixture: cohorts, statements, payout and edge cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from duesledger.operators import audits, statement as st
from duesledger.operators.calendar import SettlementRuns, period_calendar
from duesledger.operators.delta import settlement_delta
from duesledger.operators.ledger import member_ledger
from tests import fixture as fx

RUNS = SettlementRuns.of(fx.YEAR)


def statement_rows(df):
    cols = ["level", "org_id", "org", "members", "fees", "recruits", "premiums", "total"]
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_calendar_windows(spark):
    rows = {r.period: r for r in period_calendar(spark, RUNS).collect()}
    apr, dec = rows["APR"], rows["DEC"]
    assert (apr.new_from, apr.new_to) == (date(2019, 1, 1), date(2019, 4, 30))
    assert (dec.new_from, dec.new_to) == (date(2019, 1, 1), date(2019, 12, 31))
    assert apr.renewal_cutoff == dec.renewal_cutoff == date(2019, 8, 31)
    assert apr.tenure_before == dec.tenure_before == date(2018, 7, 1)
    assert (apr.renewal_from, apr.renewal_to) == (date(2018, 9, 1), date(2019, 8, 31))
    assert (dec.renewal_from, dec.renewal_to) == (date(2019, 5, 1), date(2019, 11, 30))
    assert apr.half_year_back == date(2018, 6, 30)


def test_unknown_period_is_rejected():
    with pytest.raises(ValueError):
        SettlementRuns.of(2019, "JUN")


def test_cohorts(spark):
    ledger = member_ledger(fx.fixture_tables(spark), RUNS)
    got = {}
    for r in ledger.select("period", "member_id", "cohort").collect():
        got.setdefault(r.period, {})[r.member_id] = r.cohort
    assert got == fx.COHORTS


@pytest.mark.parametrize("period, expected", [("APR", fx.STATEMENT_APR), ("DEC", fx.STATEMENT_DEC)])
def test_statement(spark, period, expected):
    tables = fx.fixture_tables(spark)
    runs = SettlementRuns.of(fx.YEAR, period)
    result = st.settlement_statement(member_ledger(tables, runs), tables.partners, runs)
    assert statement_rows(result) == expected


def test_december_payout(spark):
    tables = fx.fixture_tables(spark)
    statement = st.settlement_statement(member_ledger(tables, RUNS), tables.partners, RUNS)
    payout = settlement_delta(
        statement.filter(F.col("period") == "DEC"), statement.filter(F.col("period") == "APR")
    )
    totals = {r.org: r.total for r in payout.collect()}
    assert totals["Alder"] == D("-3.0") and totals["Birch"] == D("20.0") and totals["North"] == D("7.5")
    assert totals["TOTAL"] == D("24.5")
    assert all(totals[o] == 0 for o in ("Cedar", "Dune", "Fen", "South"))
    total_row = [r for r in payout.collect() if r.level == 3][0]
    assert total_row.members is None and total_row.recruits is None and total_row.org_id is None


def test_branch_whose_parent_is_a_branch_takes_umbrella_figures(spark):
    organisations = [o if o[0] != 104 else (104, "Dune", 1, True, 101, D("3.00"), None) for o in fx.ORGANISATIONS]
    tables = fx.fixture_tables(spark, organisations=organisations)
    runs = SettlementRuns.of(fx.YEAR, "APR")
    rows = {r[2]: r for r in statement_rows(st.settlement_statement(member_ledger(tables, runs), tables.partners, runs))}
    assert rows["Alder"][3:5] == (1, D("3.0"))


def test_rate_that_does_not_fit_fails_the_run(spark):
    organisations = [o if o[0] != 101 else (101, "Alder", 1, True, 10, D("99.95"), D("20.00")) for o in fx.ORGANISATIONS]
    tables = fx.fixture_tables(spark, organisations=organisations)
    with pytest.raises(Exception, match="decimal"):
        member_ledger(tables, RUNS).collect()


def test_no_lines_gives_idle_payees_and_zero_total(spark):
    tables = fx.fixture_tables(spark, lines=[])
    runs = SettlementRuns.of(fx.YEAR, "DEC")
    rows = statement_rows(st.settlement_statement(member_ledger(tables, runs), tables.partners, runs))
    assert len(rows) == 8
    assert all(r[3] == 0 and r[7] == 0 for r in rows[:7])
    assert rows[7][2] == "TOTAL" and rows[7][7] == D("0.0")


def test_duplicate_ledger_rows_are_reported(spark):
    tables = fx.fixture_tables(spark)
    ledger = member_ledger(tables, SettlementRuns.of(fx.YEAR, "DEC"))
    extra = ledger.filter(F.col("member_id") == 1003)
    doubled = ledger.unionByName(extra).unionByName(extra)
    assert audits.audit_duplicates(ledger).count() == 0
    found = audits.audit_duplicates(doubled).collect()
    assert len(found) == 6
    assert sorted(r["rank"] for r in found) == [2, 2, 2, 3, 3, 3]


def test_namesakes_are_reported(spark):
    organisations = [o if o[0] != 106 else (106, "Birch", 1, True, 10, D("3.00"), D("20.00")) for o in fx.ORGANISATIONS]
    tables = fx.fixture_tables(spark, organisations=organisations)
    rows = {(r.org_id, r.name, r.namesakes) for r in audits.audit_payee_names(tables.partners).collect()}
    assert rows == {(102, "Birch", 2), (106, "Birch", 2)}
    runs = SettlementRuns.of(fx.YEAR, "DEC")
    by_id = {r.org_id: r for r in st.settlement_statement(member_ledger(tables, runs), tables.partners, runs).collect()}
    assert by_id[106].total == 0 and by_id[106].premiums == 0
    by_name = {r.org_id: r for r in st.name_matched_statement(member_ledger(tables, runs), tables.partners, runs).collect()}
    assert by_name[106].premiums == by_name[102].premiums == D("40.0")


def test_orphan_premium_needs_a_nameless_recruiter(spark):
    organisations = [o if o[0] != 102 else (102, "", 1, True, 10, D("2.25"), D("20.00")) for o in fx.ORGANISATIONS]
    tables = fx.fixture_tables(spark, organisations=organisations)
    ledger = member_ledger(tables, RUNS)
    assert audits.audit_orphan_premiums(member_ledger(fx.fixture_tables(spark), RUNS)).count() == 0
    orphans = {(r.period, r.member_id) for r in audits.audit_orphan_premiums(ledger).collect()}
    assert ("DEC", 1002) in orphans and ("DEC", 1017) in orphans


def test_result_does_not_depend_on_partitioning(spark):
    tables = fx.fixture_tables(spark)
    runs = SettlementRuns.of(fx.YEAR, "DEC")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = statement_rows(st.settlement_statement(member_ledger(tables, runs), tables.partners, runs))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = statement_rows(st.settlement_statement(member_ledger(tables, runs), tables.partners, runs))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many == fx.STATEMENT_DEC


def test_run_without_payees_still_has_a_total_row(spark):
    organisations = [o for o in fx.ORGANISATIONS if o[2] not in (1, 7)]
    tables = fx.fixture_tables(spark, organisations=organisations)
    runs = SettlementRuns.of(fx.YEAR)
    rows = statement_rows(st.settlement_statement(member_ledger(tables, runs), tables.partners, runs))
    assert rows == [(3, None, "TOTAL", None, None, None, None, None)] * 2
