"""Reports over a hand-sized export, against rows worked out by hand.

The export is the association of ``fixture.py`` moved to 2024, with some
payments, overrides, rules and odd lines made up for these tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.invariants import CHECKS, settlement_invariants
from duesledger.operators.ledger import member_ledger
from duesledger.operators.statement import settlement_statement
from duesledger.plans import jobs, reports
from duesledger.schemas import CALENDAR_OVERRIDE, MEMBERSHIP_LINE, PAYMENT, UMBRELLA_RULE
from tests import fixture as fx
from tests.conftest import assert_same_rows, rows_of

DAY = date


def line(i, partner, start, end, state="paid", product=1, canceled=None):
    return (i, partner, product, start, end, state, canceled, D("30.00"), datetime(start.year, start.month, start.day))


EXTRA_LINES = [
    line(101, 1003, DAY(2023, 1, 1), DAY(2023, 12, 31), "canceled", 2, DAY(2023, 5, 5)),
    # Members without a record of their own.
    line(102, 1999, DAY(2022, 1, 1), DAY(2024, 6, 30)),
    line(103, 1998, DAY(2020, 1, 1), DAY(2020, 12, 31)),
    line(104, 1998, DAY(2024, 3, 1), DAY(2024, 12, 31)),
]
PAYMENTS = [
    (1, 1001, DAY(2024, 1, 1), D(20), DAY(2024, 1, 10), "BANK"),
    (2, 1001, DAY(2024, 1, 1), D(10), DAY(2024, 2, 1), "BANK"),
    (3, 1002, DAY(2024, 4, 30), D(30), None, "WEB"),
    (4, 1099, DAY(2024, 5, 5), D(5), DAY(2024, 5, 6), "CASH"),
]
OVERRIDES = [(2024, "APR", DAY(2023, 11, 1), None), (2024, "DEC", DAY(2024, 6, 2), None), (2023, "DEC", None, None)]
RULES = [(1, 101, "1000", 10, "North", D("1.5")), (2, 101, None, 11, "South", D("2.5")), (1, 102, None, 10, "North", D("1.5"))]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    tables = fx.fixture_tables(spark)
    moved = lambda df: df.withColumns({
        f.name: F.add_months(f.name, 60).cast(f.dataType) for f in df.schema.fields if f.dataType.typeName() in ("date", "timestamp_ntz")
    })
    own = lambda column, values: F.coalesce(*[F.when(F.col("id") == i, F.lit(v)) for i, v in values.items()], F.col(column))
    members = moved(tables.members).withColumns({
        "postcode": own("postcode", {1001: "1000", 1002: "2000"}),
        "paid_on": own("paid_on", {1001: DAY(2024, 3, 1), 1003: DAY(2025, 5, 1)}),
        "chosen_branch_id": own("chosen_branch_id", {1016: 9999}),
    })
    # The canceled term of member 1015 was canceled after the year end.
    lines = moved(tables.lines).withColumn("date_cancel", F.when(F.col("state") == "canceled", F.lit(DAY(2025, 2, 1))))
    folder = str(tmp_path_factory.mktemp("export"))
    for name, df in {
        "partners": members,
        "organisations": tables.organisations,
        "membership_lines": lines.union(spark.createDataFrame(EXTRA_LINES, MEMBERSHIP_LINE)),
        "products": tables.products,
        "payments": spark.createDataFrame(PAYMENTS, PAYMENT),
        "calendar_overrides": spark.createDataFrame(OVERRIDES, CALENDAR_OVERRIDE),
        "umbrella_rules": spark.createDataFrame(RULES, UMBRELLA_RULE),
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


APR, DEC = (2024, "APR"), (2024, "DEC")
SPRING_RENEWALS = [(*APR, m) for m in (1001, 1002, 1003, 1004, 1005, 1006, 1007, 1008, 1009, 1010, 1011, 1012, 1013, 1016, 1017, 1998, 1999)]
# Paid membership lines: number, member and start. Line 21 was canceled and 22 is a magazine.
PAID = [(i, p, DAY(f.year + 5, f.month, f.day)) for i, (p, _, f, _, _) in enumerate(fx.LINES, 1) if i not in (21, 22)]
PAID += [(102, 1999, DAY(2022, 1, 1)), (103, 1998, DAY(2020, 1, 1)), (104, 1998, DAY(2024, 3, 1))]

EXPECTED = {
    "branch_totals": [
        (*APR, 101, "Alder", 2, D(6)), (*APR, 102, "Birch", 2, D("4.6")), (*APR, 103, "Cedar", 1, None), (*APR, 104, "Dune", 1, D(3)),
        (*APR, 105, "Elm", 1, D(3)), (*APR, 199, "Suspense", 1, D(3)), (*APR, 0, "unknown", 1, D(0)),
        (*DEC, 101, "Alder", 1, D(3)), (*DEC, 102, "Birch", 2, D("4.6")), (*DEC, 103, "Cedar", 1, None), (*DEC, 104, "Dune", 1, D(3)),
        (*DEC, 105, "Elm", 1, D(3)), (*DEC, 199, "Suspense", 1, D(3)), (*DEC, 0, "unknown", 1, D(0)),
    ],
    "umbrella_totals": [
        (*APR, 10, "North", 5, D("12.5")), (*APR, 11, "South", 1, D(0)), (*APR, 0, "", 2, D(0)), (*APR, 0, "unknown", 1, D(0)),
        (*DEC, 10, "North", 4, D(10)), (*DEC, 11, "South", 1, D(0)), (*DEC, 0, "", 2, D(0)), (*DEC, 0, "unknown", 1, D(0)),
    ],
    "recruiter_totals": [
        (*APR, 102, "Birch", 1, D(20)), (*APR, 300, "Fair", 1, D(5)),
        (*DEC, 102, "Birch", 2, D(40)), (*DEC, 103, "Cedar", 1, D(20)), (*DEC, 300, "Fair", 1, D(5)), (*DEC, 10, "North", 1, D(10)),
    ],
    "unknown_bucket": [(*run, 1, 0, "unknown", 1, D(0), 0, D(0), D(0)) for run in (APR, DEC)],
    "audit_headcount": [(*APR, 6), (*DEC, 5)],
    "payment_cutoff_ledger": [(*APR, 1001, "new", 101, 0, 10, DAY(2024, 3, 1))],
    "cancellation_dates": [(1003, DAY(2023, 5, 5)), (1015, DAY(2025, 2, 1))],
    "effective_payment_dates": [(i, p, start, DAY(2024, 2, 1) if i == 1 else start, i == 1) for i, p, start in PAID],
    "new_by_creation_date": [(*APR, 1001, DAY(2024, 1, 1)), (*APR, 1002, DAY(2024, 4, 30)), (*APR, 1013, DAY(2024, 3, 1)), (*DEC, 1001, DAY(2024, 1, 1)),
                             (*DEC, 1002, DAY(2024, 4, 30)), (*DEC, 1013, DAY(2024, 3, 1)), (*DEC, 1007, DAY(2024, 5, 1)), (*DEC, 1014, DAY(2024, 12, 31))],
    "renewals_with_late_cancel": [(2024, m) for m in (1001, 1002, 1003, 1004, 1005, 1006, 1007, 1010, 1011, 1012, 1013, 1015, 1016, 1017)],
    "renewals_by_period": [*SPRING_RENEWALS, *[(*DEC, m) for m in (1004, 1007, 1015, 1017)]],
    "renewals_by_overridden_period": [*SPRING_RENEWALS, (*DEC, 1004), (*DEC, 1015)],
    "recruiter_fallback_ledger": [
        (*DEC, 1001, "new", 101, "Alder", D(3)), (*DEC, 1002, "new", 102, "Birch", D(20)), (*DEC, 1003, "renewal", 101, "Alder", D(3)),
        (*DEC, 1004, "renewal", 101, "Alder", D(20)), (*DEC, 1006, "renewal", 103, "Cedar", D(3)), (*DEC, 1007, "new", 103, "Cedar", D(20)),
        (*DEC, 1010, "renewal", 0, "unknown", D(0)), (*DEC, 1011, "renewal", 104, "Dune", D(3)), (*DEC, 1012, "renewal", 105, "Elm", D(3)),
        (*DEC, 1013, "new", 300, "Fair", D(5)), (*DEC, 1014, "new", 10, "North", D(10)), (*DEC, 1016, "renewal", 199, "Suspense", D(3)),
        (*DEC, 1017, "new", 102, "Birch", D(20)),
    ],
    "umbrella_by_rules": [
        *[(*DEC, m, 101, 11, "South", D("2.5")) for m in (1001, 1007, 1013, 1014, 1017)], (*DEC, 1002, 101, 10, "North", D("1.5")),
        (*DEC, 1003, 102, 10, "North", D("1.5")), (*DEC, 1004, 102, 10, "North", D("1.5")),
        *[(*DEC, m, b, None, "no umbrella", D(0)) for m, b in ((1006, 103), (1010, 0), (1011, 104), (1012, 105), (1016, 199))],
    ],
    "trace_members": [(1013, "new", 101, "Alder", 300, "Fair", D(5))],
    "audit_unclassified_payers": [(1005, "tenure"), (1008, "ineligible"), (1009, "ineligible"), (1015, "window"), (1998, "no_partner"), (1999, "no_partner")],
    "audit_unreconciled_payments": [*[("term_unpaid", i, p, start) for i, p, start in PAID if start.year == 2024 and i != 1], ("payment_unmatched", 4, 1099, DAY(2024, 5, 5))],
    "audit_dangling_links": [(1016, "chosen_branch", 9999)],
    "audit_status_mismatch": [
        (*DEC, m, c, b, "paid", DAY(2025, 5, 1) if m == 1003 else None, "paid_after_year_end" if m == 1003 else "no_payment_date")
        for m, c, b in [(1002, "new", 101), (1003, "renewal", 102), (1004, "renewal", 102), (1006, "renewal", 103), (1007, "new", 101), (1010, "renewal", 0),
                        (1011, "renewal", 104), (1012, "renewal", 105), (1013, "new", 101), (1014, "new", 101), (1016, "renewal", 199), (1017, "new", 101)]
    ],
    "apr_drift_members": [(1004, None, "renewal"), (1017, None, "renewal")],
    "returning_members": [(1998, DAY(2020, 12, 31), DAY(2024, 3, 1), 1156, None)],
    "paying_members_by_year": [(y, {2020: 2, 2022: 1, 2023: 10, 2024: 19, 2025: 2}.get(y, 0)) for y in range(2008, 2026)],
    "cohort_history": [(y, *{2020: (1, 0), 2023: (8, 0), 2024: (6, 7), 2025: (0, 1)}.get(y, (0, 0))) for y in range(2016, 2026)],
    "monthly_new_members": [(1, 101, 1, 0), (3, 101, 1, 1), (4, 101, 1, 1), (5, 101, 1, 1), (6, 101, 1, 1), (12, 101, 1, 1)],
    "top_recruiters": [(1, 102, "Birch", 2), (2, 10, "North", 1), (3, 101, "Alder", 1), (4, 103, "Cedar", 1), (5, 300, "Fair", 1)],
    "branch_retention": [(2020, 102, 1, 0, 0.0), (2023, 101, 2, 0, 0.0), *[(2023, b, 1, 1, 1.0) for b in (0, 102, 103, 104, 105, 199)],
                         (2024, 101, 6, 0, 0.0), (2024, 102, 2, 0, 0.0), *[(2024, b, 1, 0, 0.0) for b in (0, 103, 104, 105, 199)]],
    "recruit_retention": [(2023, 101, 1, 1, 1.0), (2024, 102, 2, 0, 0.0), (2024, 103, 1, 0, 0.0), (2024, 300, 1, 0, 0.0), (2024, 10, 1, 0, 0.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_equals_rows_worked_out_by_hand(spark, export, name):
    assert_same_rows(rows_of(getattr(reports, name)(spark, export)), EXPECTED[name])


def test_hand_set_dates_replace_derived_ones(spark, export):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in reports.calendar_with_overrides(spark, export).collect()}
    assert len(found) == 38
    assert found[APR] == (DAY(2023, 11, 1), DAY(2024, 8, 31), True) and found[DEC] == (DAY(2024, 6, 2), DAY(2024, 11, 30), True)
    assert found[2023, "DEC"] == (DAY(2023, 5, 1), DAY(2023, 11, 30), False) and found[2023, "APR"] == (DAY(2022, 9, 1), DAY(2023, 8, 31), False)


def test_member_detail_shows_record_and_latest_cancellation(spark, export):
    rows = {r.member_id: r for r in reports.audit_member_detail(spark, export).collect()}
    assert set(rows) == set(fx.COHORTS["DEC"])
    assert tuple(rows[1003]) == (1003, "renewal", 102, "paid", DAY(2020, 3, 1), DAY(2020, 3, 1), None, DAY(2025, 5, 1), None, None, None, DAY(2023, 5, 5), True)
    assert rows[1001].latest_cancel is None


def test_checks_find_planted_faults(spark):
    tables, runs = fx.fixture_tables(spark), SettlementRuns.of(fx.YEAR)
    ledger = member_ledger(tables, runs).cache()
    statement = settlement_statement(ledger, tables.partners, runs).cache()
    faults = lambda *sides: {(r.period, r.check, r.offending) for r in settlement_invariants(*sides).filter("NOT holds").collect()}
    assert faults(ledger, statement) == set() and settlement_invariants(ledger, statement).count() == 2 * len(CHECKS)
    twice = ledger.union(ledger.filter("period = 'DEC' AND member_id = 1003"))
    assert faults(twice, statement) == {("DEC", "one_row_per_member", 1)}
    vanished = ledger.filter("NOT (period = 'DEC' AND member_id = 1001)")
    assert faults(vanished, statement) == {("APR", "apr_new_within_dec", 1), ("DEC", "apr_new_within_dec", 1)}
    wrong = statement.withColumn("premiums", F.when((F.col("level") == 3) & (F.col("period") == "APR"), F.lit(D("19.9"))).otherwise(F.col("premiums")))
    assert faults(ledger, wrong) == {("APR", "total_premiums", 1)}


# Lines entered after 8 May: April as it was paid lacks members 1004 (Birch, North) and 1017 (Alder, North).
DUE_PAID_PAYOUT = {
    101: (D(3), D(3), D(0)), 102: (D("44.6"), D("22.3"), D("22.3")), 103: (D(0), D(0), D(0)), 104: (D(3), D(3), D(0)), 106: (D(0), D(0), D(0)),
    10: (D(20), D("7.5"), D("12.5")), 11: (D(0), D(0), D(0)), None: (D("70.6"), D("35.8"), D("34.8")),
}


def test_a_run_pays_what_april_left_open(spark, export, tmp_path):
    paid_out = lambda df: {r.org_id: (r.due, r.paid, r.payout) for r in df.collect()}
    assert paid_out(reports.settlement_run(spark, export, 2024, "DEC", output=f"{tmp_path}/dec")) == DUE_PAID_PAYOUT
    saved = f"{tmp_path}/dec/april/statement"
    assert paid_out(reports.settlement_run(spark, export, 2024, "DEC", saved, f"{tmp_path}/again")) == DUE_PAID_PAYOUT
    # Statements of another year hold nothing that was paid for this one.
    with pytest.raises(ValueError, match="no statement of April 2025"):
        reports.settlement_run(spark, export, 2025, "DEC", saved, f"{tmp_path}/2025")
    # An April run that replaces the statement it was given still subtracts what that one paid.
    april = paid_out(reports.settlement_run(spark, export, 2024, "APR", saved, f"{tmp_path}/dec/april"))
    assert april[102] == (D("24.6"), D("22.3"), D("2.3")) and april[None] == (D("46.1"), D("35.8"), D("10.3"))


def test_a_rerun_after_a_new_export_keeps_what_was_paid(spark, export, tmp_path):
    history = f"{tmp_path}/history"
    first = {(r.year, r.period): r.total for r in reports.settlement_rerun(spark, export, history=history).filter("level = 3").collect()}
    emptied = f"{tmp_path}/export"
    for name in ("partners", "organisations", "products", "membership_lines"):
        rows = spark.read.parquet(f"{export}/{name}.parquet")
        (rows.limit(0) if name == "membership_lines" else rows).write.parquet(f"{emptied}/{name}.parquet")
    second = {(r.year, r.period): r.total for r in reports.settlement_rerun(spark, emptied, 2024, "APR", history).filter("level = 3").collect()}
    assert len(first) == 18 and first[DEC] == D("70.6") and second == {**first, APR: D(0)}
    # The ledger was replaced with the statement.
    ledger = lambda run: jobs.read_ledger(spark, f"{history}/ledger", SettlementRuns((run,))).count()
    assert ledger(APR) == 0 and ledger(DEC) == len(fx.COHORTS["DEC"])


def test_an_export_without_members_holds_none_of_an_earlier_one(spark, tmp_path):
    tables, runs = fx.fixture_tables(spark), SettlementRuns.of(fx.YEAR)
    assert jobs.export_statements(tables, runs, str(tmp_path)).count() == len(fx.STATEMENT_APR) + len(fx.STATEMENT_DEC)
    emptied = jobs.export_statements(tables.replace(membership_lines=tables.lines.limit(0)), runs, str(tmp_path))
    assert [r.total for r in emptied.filter("level = 3").collect()] == [D(0), D(0)]
