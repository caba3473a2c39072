"""Every report that can be stated in SQL returns exactly what the SQL returns.

Run over the smallest export and over a copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from duesledger.plans import duckdb_sql, reports
from tests.conftest import assert_same_rows, data_dir, duck_views, rows_of, sql_rows

REPORTS = [
    "eligible_partners",
    "paid_membership_lines",
    "first_paid_dates",
    "new_members",
    "renewal_candidates",
    "renewed_members",
    "member_cohorts",
    "branch_attribution",
    "recruiter_attribution",
    "umbrella_attribution",
    "member_ledger",
    "counted_members",
    "branch_totals",
    "umbrella_totals",
    "recruiter_totals",
    "cohort_counts_by_branch",
    "payee_list",
    "statement_dec",
    "statement_apr",
    "umbrella_statement",
    "statement_grand_total",
    "audit_headcount",
    "settlement_delta",
    "audit_duplicates",
    "cancellation_dates",
    "audit_orphan_premiums",
    "audit_member_detail",
    "trace_members",
    "audit_payee_names",
    "audit_dangling_links",
    "audit_unclassified_payers",
    "audit_unreconciled_payments",
    "effective_payment_dates",
    "new_by_creation_date",
    "renewals_with_late_cancel",
    "renewals_by_period",
    "renewals_by_overridden_period",
    "recruiter_fallback_ledger",
    "umbrella_by_rules",
    "unknown_bucket",
    "payment_cutoff_ledger",
    "statement_paid_by_cutoff",
    "statement_as_of",
    "apr_drift_members",
    "audit_hierarchy_depth",
    "membership_line_checks",
    "partner_checks",
    "stage_membership_lines",
    "paying_members_by_year",
    "returning_members",
    "cohort_history",
    "branch_retention",
    "statement_year_over_year",
    "top_recruiters",
    "monthly_new_members",
    "settlement_history",
    "ledger_history",
    "payout_history",
    "statement_export",
    "ledger_changes",
    "settlement_invariants",
    "statement_with_rule_umbrellas",
    "stream_line_dedup",
    "stream_first_paid_dates",
    "stream_new_member_counts",
    "stream_statement_dec",
    "audit_status_mismatch",
    "recruit_retention",
    "payee_totals_by_year",
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def source(request):
    folder = data_dir(request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, source, name):
    folder, con = source
    result = getattr(reports, name)(spark, folder)
    expected = sql_rows(con, getattr(duckdb_sql, f"{name.upper()}_SQL"))
    assert_same_rows(rows_of(result), expected)
