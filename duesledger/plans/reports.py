"""One function per report, taking a Spark session and the input folder.

Each report settles the association's standing runs: the year 2024 with its
spring (``APR``) and year-end (``DEC``) periods, or the history 2016 to 2025.
Reports that store results write them under the session's shared folder
(see :mod:`duesledger.plans.storage`) and return what was stored.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES
from duesledger.functions.dates import local_time
from duesledger.functions.sizing import materialize
from duesledger.operators import analytics as an
from duesledger.operators import audits as au
from duesledger.operators import cohorts as co
from duesledger.operators import duplicates as du
from duesledger.operators import forecast as fc
from duesledger.operators import hierarchy as hi
from duesledger.operators import invariants as iv
from duesledger.operators import lines as li
from duesledger.operators import payments as pa
from duesledger.operators import quality as qu
from duesledger.operators import specification as sp
from duesledger.operators import statement as st
from duesledger.operators import suggestions as su
from duesledger.operators import variants as va
from duesledger.operators import versions as ve
from duesledger.operators.attribution import attribute_branch, attribute_recruiter, attribute_umbrella, sized_lookup
from duesledger.operators.calendar import SettlementRuns, calendar_override, period_calendar
from duesledger.operators.ledger import ledger_from_settled
from duesledger.operators.ledger import member_ledger as build_ledger
from duesledger.plans import incremental, jobs
from duesledger.plans.storage import export_state, files_under, latest_version, new_version, result_folder, store_once, stream_folder
from duesledger.schemas import STATEMENT
from duesledger.streaming import jobs as sj
from duesledger.sources.tables import SettlementTables

YEAR = 2024
BOTH_PERIODS = SettlementRuns.of(YEAR)
YEAR_END = SettlementRuns.of(YEAR, "DEC")
SPRING = SettlementRuns.of(YEAR, "APR")
HISTORY_YEARS = list(range(2016, 2026))
CALENDAR_YEARS = list(range(2008, 2027))


def _tables(spark: SparkSession, src: str) -> SettlementTables:
    return SettlementTables(spark, src)


def _classified(t: SettlementTables, runs: SettlementRuns = BOTH_PERIODS) -> DataFrame:
    return co.classified_members(t.partners, t.lines, t.products, runs, DEFAULT_RULES)


def _settled(t: SettlementTables, runs: SettlementRuns = BOTH_PERIODS) -> DataFrame:
    return co.settled_members(t.partners, t.lines, t.products, runs, DEFAULT_RULES)


def _ledger(spark: SparkSession, src: str, runs: SettlementRuns = BOTH_PERIODS) -> DataFrame:
    return build_ledger(_tables(spark, src), runs)


# Cohorts -------------------------------------------------------------------


def eligible_partners(spark: SparkSession, src: str) -> DataFrame:
    """Partners that may be counted as members: active, or archived for an allowed reason."""
    t = _tables(spark, src)
    return co.eligible_partners(t.partners).select(
        F.col("id").alias("partner_id"), "active", "inactive_reason"
    )


def paid_membership_lines(spark: SparkSession, src: str) -> DataFrame:
    """Terms that count as paid memberships, each exported line once."""
    t = _tables(spark, src)
    return li.paid_membership_lines(t.lines, t.products, one_per_line=True).select(
        "line_id", "partner_id", "product_id", "date_from", "date_to", "date_cancel"
    )


def first_paid_dates(spark: SparkSession, src: str) -> DataFrame:
    """Per member: first paid term start over all history, last paid end, paid lines."""
    t = _tables(spark, src)
    return li.first_paid_dates(li.paid_membership_lines(t.lines, t.products))


def new_members(spark: SparkSession, src: str) -> DataFrame:
    """New members of 2024 per period, with their first paid date."""
    return co.new_members(_classified(_tables(spark, src)))


def renewal_candidates(spark: SparkSession, src: str) -> DataFrame:
    """Eligible members of 2024 with a paid term covering 1 January that began by 31 August."""
    return co.renewal_candidates(_classified(_tables(spark, src)))


def renewed_members(spark: SparkSession, src: str) -> DataFrame:
    """Renewing members of 2024 per period."""
    return co.renewed_members(_classified(_tables(spark, src)))


def member_cohorts(spark: SparkSession, src: str) -> DataFrame:
    """Settled members of 2024 per period, tagged new or renewal."""
    return co.member_cohorts(_settled(_tables(spark, src)))


# Attribution and ledger ----------------------------------------------------


def branch_attribution(spark: SparkSession, src: str) -> DataFrame:
    """Branch of each 2024 settled member: chosen, else assigned, else unknown."""
    t = _tables(spark, src)
    return attribute_branch(_settled(t), sized_lookup(t.partners)).select(
        "year", "period", "member_id", "branch_id", "branch"
    )


def recruiter_attribution(spark: SparkSession, src: str) -> DataFrame:
    """Recruiting organisation and per-recruit premium of each 2024 settled member."""
    t = _tables(spark, src)
    return attribute_recruiter(_settled(t), sized_lookup(t.partners)).select(
        "year", "period", "member_id", "recruiter_id", "recruiter", "premium"
    )


def umbrella_attribution(spark: SparkSession, src: str) -> DataFrame:
    """Regional umbrella and its per-member rate for each 2024 settled member."""
    t = _tables(spark, src)
    lookup = sized_lookup(t.partners)
    return attribute_umbrella(attribute_branch(_settled(t), lookup), lookup).select(
        "year", "period", "member_id", "umbrella_id", "umbrella", "umbrella_fee"
    )


def member_ledger(spark: SparkSession, src: str) -> DataFrame:
    """The member ledger of 2024, both periods, stored by year and period."""
    path = result_folder(spark, src, "member_ledger")
    return jobs.store_ledger(_tables(spark, src), BOTH_PERIODS, path)


def counted_members(spark: SparkSession, src: str) -> DataFrame:
    """Ledger rows of 2024 that earn branch and umbrella fees."""
    return st.counted_members(_ledger(spark, src)).select(
        "year", "period", "member_id", "cohort", "branch_id", "branch_fee", "umbrella_id", "umbrella_fee"
    )


def _totals(spark: SparkSession, src: str, key: str, name: str, fee: str) -> DataFrame:
    counted = st.counted_members(_ledger(spark, src))
    return counted.groupBy("year", "period", key, name).agg(
        F.count("*").alias("members"), F.sum(fee).cast("decimal(18,1)").alias("fees")
    )


def branch_totals(spark: SparkSession, src: str) -> DataFrame:
    """Counted members and branch fees per attributed branch, before the payee list."""
    return _totals(spark, src, "branch_id", "branch", "branch_fee")


def umbrella_totals(spark: SparkSession, src: str) -> DataFrame:
    """Counted members and umbrella fees per attributed umbrella."""
    return _totals(spark, src, "umbrella_id", "umbrella", "umbrella_fee")


def recruiter_totals(spark: SparkSession, src: str) -> DataFrame:
    """Recruited new members and premiums owed per recruiting organisation."""
    ledger = _ledger(spark, src)
    recruited = ledger.filter(
        (F.col("cohort") == DEFAULT_RULES.new_label) & (F.col("recruiter_id") != 0)
    )
    # One name per recruiter id: both come from the same partner row.
    return recruited.groupBy("year", "period", "recruiter_id", "recruiter").agg(
        F.count("*").alias("recruits"),
        F.sum("premium").cast("decimal(18,1)").alias("premiums"),
    )


def cohort_counts_by_branch(spark: SparkSession, src: str) -> DataFrame:
    """New and renewing members per attributed branch of 2024."""
    t = _tables(spark, src)
    attributed = attribute_branch(_settled(t), sized_lookup(t.partners))
    return attributed.groupBy("year", "period", "branch_id", "branch").agg(
        F.count_if(F.col("cohort") == DEFAULT_RULES.new_label).alias("new_members"),
        F.count_if(F.col("cohort") == DEFAULT_RULES.renewal_label).alias("renewals"),
    )


# Statements ----------------------------------------------------------------


def payee_list(spark: SparkSession, src: str) -> DataFrame:
    """Organisations on every statement: active branches less the suspense account, active umbrellas."""
    return st.payee_list(_tables(spark, src).partners)


def _settle(spark: SparkSession, src: str, runs: SettlementRuns, name: str) -> DataFrame:
    return jobs.settle(
        _tables(spark, src),
        runs,
        result_folder(spark, src, f"{name}/ledger"),
        result_folder(spark, src, f"{name}/statement"),
    )


def statement_dec(spark: SparkSession, src: str) -> DataFrame:
    """Year-end statement of 2024: what each active branch and umbrella is owed, and a total."""
    return _settle(spark, src, YEAR_END, "statement_dec")


def statement_apr(spark: SparkSession, src: str) -> DataFrame:
    """Spring statement of 2024: new members counted up to 30 April."""
    return _settle(spark, src, SPRING, "statement_apr")


def umbrella_statement(spark: SparkSession, src: str) -> DataFrame:
    """The umbrella rows of the 2024 year-end statement."""
    t = _tables(spark, src)
    statement = st.settlement_statement(build_ledger(t, YEAR_END), t.partners, YEAR_END)
    return statement.filter(F.col("level") == 2)


def statement_grand_total(spark: SparkSession, src: str) -> DataFrame:
    """The TOTAL row of both 2024 statements."""
    t = _tables(spark, src)
    statement = st.settlement_statement(build_ledger(t, BOTH_PERIODS), t.partners, BOTH_PERIODS)
    return statement.filter(F.col("level") == 3).select("year", "period", "fees", "premiums", "total")


def audit_headcount(spark: SparkSession, src: str) -> DataFrame:
    """Control total: members on branch rows of each 2024 statement."""
    t = _tables(spark, src)
    statement = st.settlement_statement(
        build_ledger(t, BOTH_PERIODS), t.partners, BOTH_PERIODS, ordered=False
    )
    return (
        statement.filter(F.col("level") == 1)
        .groupBy("year", "period")
        .agg(F.sum("members").alias("branch_members"))
    )


def settlement_delta(spark: SparkSession, src: str, april_statement: str | None = None) -> DataFrame:
    """December payout of 2024: the DEC statement minus the APR statement, stored by year.

    ``april_statement`` names a stored statement table (by year and period)
    to use as the April side, such as the one saved by the spring run; a
    rerun of April drifts as late lines arrive. Without it both sides are
    computed now.
    """
    if april_statement is None:
        statement = _settle(spark, src, BOTH_PERIODS, "settlement_delta")
        december = statement.filter(F.col("period") == "DEC")
        april = statement.filter(F.col("period") == "APR")
    else:
        december = _settle(spark, src, YEAR_END, "settlement_delta")
        april = jobs.read_partitions(spark, april_statement, STATEMENT).filter(jobs.runs_filter(SPRING))
    return jobs.store_payout(december, april, result_folder(spark, src, "settlement_delta/payout"), [YEAR])


# Lines and calendar --------------------------------------------------------


def cancellation_dates(spark: SparkSession, src: str) -> DataFrame:
    """Per member, the latest date any of its membership lines was canceled."""
    return li.cancellation_dates(_tables(spark, src).lines)


def calendar_with_overrides(spark: SparkSession, src: str) -> DataFrame:
    """Renewal windows of every run 2008 to 2026 after hand-set override dates."""
    t = _tables(spark, src)
    calendar = period_calendar(spark, SettlementRuns.of(CALENDAR_YEARS))
    return calendar_override(calendar, t.calendar_overrides).select(
        "year", "period", "renewal_from", "renewal_to", "overridden"
    )


# Audits --------------------------------------------------------------------

TRACE_IDS = (100000, 100007, 100042, 100777)
TRACE_RECRUITER_TEXT = "Fair"


def audit_duplicates(spark: SparkSession, src: str) -> DataFrame:
    """Members appearing more than once in the 2024 year-end ledger; empty when correct."""
    # The check reads the ledger twice (counts, then rows), so it is stored once.
    return au.audit_duplicates(materialize(_ledger(spark, src, YEAR_END)))


def audit_orphan_premiums(spark: SparkSession, src: str) -> DataFrame:
    """2024 ledger rows with a premium but no identifiable recruiter."""
    return au.audit_orphan_premiums(_ledger(spark, src))


def audit_member_detail(spark: SparkSession, src: str) -> DataFrame:
    """2024 year-end ledger rows next to the member's status and lifecycle dates."""
    t = _tables(spark, src)
    return au.audit_member_detail(
        build_ledger(t, YEAR_END), t.partners, li.cancellation_dates(t.lines)
    )


def trace_members(spark: SparkSession, src: str) -> DataFrame:
    """Drill-down into the 2024 year-end ledger by member id or recruiter name text."""
    return au.trace_members(_ledger(spark, src, YEAR_END), TRACE_IDS, TRACE_RECRUITER_TEXT).select(
        "member_id", "cohort", "branch_id", "branch", "recruiter_id", "recruiter", "premium"
    )


def audit_payee_names(spark: SparkSession, src: str) -> DataFrame:
    """Payees and recruiters sharing a name, where name matching would misroute money."""
    return au.audit_payee_names(_tables(spark, src).partners)


def audit_dangling_links(spark: SparkSession, src: str) -> DataFrame:
    """Partner links to branches, recruiters or parents that exist nowhere."""
    return au.audit_dangling_links(_tables(spark, src).partners)


def audit_unclassified_payers(spark: SparkSession, src: str) -> DataFrame:
    """Members who paid a 2024 term but are in neither year-end cohort, with the reason."""
    t = _tables(spark, src)
    return au.audit_unclassified_payers(
        li.paid_membership_lines(t.lines, t.products), t.partners, _classified(t, YEAR_END), YEAR
    )


def audit_unreconciled_payments(spark: SparkSession, src: str) -> DataFrame:
    """Paid 2024 terms without a reconciled payment, and reconciled 2024 payments without a term."""
    t = _tables(spark, src)
    # The year is chosen before repeated lines are removed, so only its lines are read and shuffled.
    lines = t.lines.filter(F.col("date_from").between(date(YEAR, 1, 1), date(YEAR, 12, 31)))
    paid = li.paid_membership_lines(lines, t.products, one_per_line=True)
    return au.audit_unreconciled_payments(paid, t.payments, YEAR)


def effective_payment_dates(spark: SparkSession, src: str) -> DataFrame:
    """Date each paid term was actually paid: latest reconciled payment, else term start."""
    t = _tables(spark, src)
    paid = li.paid_membership_lines(t.lines, t.products, one_per_line=True)
    return li.effective_payment_dates(paid, t.payments)


# Earlier rules -------------------------------------------------------------

FLAT_PREMIUM = Decimal("3.0")
PAYMENT_CUTOFF = date(2024, 4, 30)
APRIL_RUN_TIME = datetime(2024, 5, 8, 0, 0, 0)


def new_by_creation_date(spark: SparkSession, src: str) -> DataFrame:
    """Earlier new-member rule: record created or membership started in the 2024 window."""
    t = _tables(spark, src)
    return va.new_by_creation_date(t.partners, period_calendar(spark, BOTH_PERIODS))


def renewals_with_late_cancel(spark: SparkSession, src: str) -> DataFrame:
    """2024 renewal candidates when a term canceled after year end still counts."""
    t = _tables(spark, src)
    return va.renewals_with_late_cancel(t.partners, t.lines, t.products, BOTH_PERIODS)


def renewals_by_period(spark: SparkSession, src: str) -> DataFrame:
    """Earlier renewal rule: paid terms starting in the 2024 renewal windows."""
    t = _tables(spark, src)
    paid = li.paid_membership_lines(t.lines, t.products)
    return va.renewals_by_period(paid, period_calendar(spark, BOTH_PERIODS))


def renewals_by_overridden_period(spark: SparkSession, src: str) -> DataFrame:
    """Earlier renewal rule with the hand-set 2024 renewal windows."""
    t = _tables(spark, src)
    paid = li.paid_membership_lines(t.lines, t.products)
    calendar = calendar_override(period_calendar(spark, BOTH_PERIODS), t.calendar_overrides)
    return va.renewals_by_period(paid, calendar)


def recruiter_fallback_ledger(spark: SparkSession, src: str) -> DataFrame:
    """Earlier premium rule: members without a recruiter credit their branch a flat premium."""
    t = _tables(spark, src)
    lookup = sized_lookup(t.partners)
    ledger = build_ledger(t, YEAR_END, lookup=lookup, keep=("default_branch_id",))
    return va.recruiter_fallback(ledger, lookup, FLAT_PREMIUM).select(
        "year", "period", "member_id", "cohort", "recruiter_id", "recruiter", "premium"
    )


def _rule_umbrella_ledger(t: SettlementTables) -> DataFrame:
    return va.umbrella_by_rules(build_ledger(t, YEAR_END), t.umbrella_rules)


def umbrella_by_rules(spark: SparkSession, src: str) -> DataFrame:
    """Earlier umbrella rule: static priority rules map each branch to an umbrella."""
    return _rule_umbrella_ledger(_tables(spark, src)).select(
        "year", "period", "member_id", "branch_id", "umbrella_id", "umbrella", "umbrella_fee"
    )


def statement_with_rule_umbrellas(spark: SparkSession, src: str) -> DataFrame:
    """2024 year-end statement whose umbrella figures follow the static rule list."""
    t = _tables(spark, src)
    return st.settlement_statement(_rule_umbrella_ledger(t), t.partners, YEAR_END)


def unknown_bucket(spark: SparkSession, src: str) -> DataFrame:
    """The 2024 members no branch was found for, as one extra statement row per period."""
    counted = st.counted_members(_ledger(spark, src))
    return va.unknown_bucket(counted, BOTH_PERIODS.as_rows(spark))


def payment_cutoff_ledger(spark: SparkSession, src: str) -> DataFrame:
    """April 2024 ledger members who had paid by 30 April 2024."""
    return (
        va.payment_cutoff(_ledger(spark, src, SPRING), PAYMENT_CUTOFF)
        .select("year", "period", "member_id", "cohort", "branch_id", "recruiter_id", "umbrella_id", "paid_on")
    )


def statement_paid_by_cutoff(spark: SparkSession, src: str) -> DataFrame:
    """April 2024 statement counting only members who had paid by 30 April 2024."""
    t = _tables(spark, src)
    ledger = va.payment_cutoff(build_ledger(t, SPRING), PAYMENT_CUTOFF)
    return st.settlement_statement(ledger, t.partners, SPRING)


def _as_of(t: SettlementTables, moment: datetime) -> SettlementTables:
    return t.replace(membership_lines=t.lines.filter(F.col("created_at") <= local_time(moment)))


def statement_as_of(spark: SparkSession, src: str) -> DataFrame:
    """The April 2024 statement as it stood on its run date: later-entered lines ignored."""
    t = _as_of(_tables(spark, src), APRIL_RUN_TIME)
    return st.settlement_statement(build_ledger(t, SPRING), t.partners, SPRING)


def apr_drift_members(spark: SparkSession, src: str) -> DataFrame:
    """Members whose April 2024 cohort changed between the run date and now."""
    t = _tables(spark, src)
    return ve.cohort_drift(ve.cohort_versions(t.partners, t.lines, t.products, SPRING), APRIL_RUN_TIME)


def audit_hierarchy_depth(spark: SparkSession, src: str) -> DataFrame:
    """Every partner's parent chain: depth, top row and how the chain ends."""
    return hi.hierarchy_depth(_tables(spark, src).partners)


# Data quality and staging --------------------------------------------------


def membership_line_checks(spark: SparkSession, src: str) -> DataFrame:
    """How many exported membership lines fail each data-quality check."""
    t = _tables(spark, src)
    return qu.membership_line_checks(t.lines, t.products, t.partners)


def partner_checks(spark: SparkSession, src: str) -> DataFrame:
    """How many member records have a status, date, link or postcode that disturbs settlement."""
    t = _tables(spark, src)
    return qu.partner_checks(t.members, t.partners, sized_lookup(t.partners))


def stage_membership_lines(spark: SparkSession, src: str) -> DataFrame:
    """Staged membership lines, one per line id; unusable lines go to a quarantine table."""
    t = _tables(spark, src)
    return jobs.stage_lines(t, result_folder(spark, src, "stage_membership_lines"))


# History and analytics -----------------------------------------------------


def paying_members_by_year(spark: SparkSession, src: str) -> DataFrame:
    """Members with a paid term in each calendar year 2008 to 2025."""
    t = _tables(spark, src)
    return an.paying_members_by_year(li.paid_membership_lines(t.lines, t.products), list(range(2008, 2026)))


def approx_paying_members_by_branch(spark: SparkSession, src: str) -> DataFrame:
    """Approximate paying members per year 2008 to 2025 and assigned branch."""
    t = _tables(spark, src)
    paid = li.paid_membership_lines(t.lines, t.products)
    return an.approx_paying_members_by_branch(paid, t.members, list(range(2008, 2026)))


def returning_members(spark: SparkSession, src: str) -> DataFrame:
    """Members paying again in 2024 after more than a year without membership."""
    t = _tables(spark, src)
    cohorts = co.member_cohorts(_settled(t, YEAR_END))
    return an.returning_members(li.paid_membership_lines(t.lines, t.products), cohorts, YEAR)


def cohort_history(spark: SparkSession, src: str) -> DataFrame:
    """New and renewing year-end cohort sizes for 2016 to 2025."""
    runs = SettlementRuns.of(HISTORY_YEARS, "DEC")
    return an.cohort_history(_settled(_tables(spark, src), runs), HISTORY_YEARS)


def branch_retention(spark: SparkSession, src: str) -> DataFrame:
    """Per branch and year 2016 to 2024, the share of year-end members still members a year later."""
    years = list(range(2016, 2025))
    runs = SettlementRuns.of(years + [years[-1] + 1], "DEC")
    return an.branch_retention(_ledger(spark, src, runs), years)


def statement_year_over_year(spark: SparkSession, src: str) -> DataFrame:
    """Each payee's year-end total of 2024 against 2023."""
    t = _tables(spark, src)
    runs = SettlementRuns.of([YEAR - 1, YEAR], "DEC")
    statement = st.settlement_statement(build_ledger(t, runs), t.partners, runs, ordered=False)
    return an.statement_comparison(statement, YEAR, YEAR - 1)


def top_recruiters(spark: SparkSession, src: str) -> DataFrame:
    """The ten organisations that recruited most new members over the year ends 2016 to 2025."""
    t = _tables(spark, src)
    ledgers = build_ledger(t, SettlementRuns.of(HISTORY_YEARS, "DEC"))
    return an.top_recruiters(ledgers, t.partners)


def monthly_new_members(spark: SparkSession, src: str) -> DataFrame:
    """New members of 2024 per month of their first paid term and per branch."""
    t = _tables(spark, src)
    lookup = sized_lookup(t.partners)
    new = _settled(t, YEAR_END).filter(F.col("cohort") == DEFAULT_RULES.new_label)
    attributed = attribute_recruiter(attribute_branch(new, lookup), lookup)
    return an.monthly_new_members(attributed)


def approx_tenure_quantiles(spark: SparkSession, src: str) -> DataFrame:
    """Approximate median and 90th percentile of tenure per branch at the 2024 year end."""
    return an.tenure_quantiles(_ledger(spark, src, YEAR_END), date(YEAR, 12, 31))


def audit_sample(spark: SparkSession, src: str) -> DataFrame:
    """Up to twenty random 2024 year-end ledger members per branch for manual checking."""
    return an.audit_sample(_ledger(spark, src, YEAR_END)).select(
        "member_id", "branch_id", "cohort", "branch_fee", "recruiter_id", "premium", "umbrella_id", "umbrella_fee"
    )


def _history_folder(spark: SparkSession, src: str, name: str) -> str:
    """Folder of a history built from the export as it is now; a new export starts a new history."""
    return f"{result_folder(spark, src, name)}/{export_state(spark, src)}"


def settlement_history(spark: SparkSession, src: str) -> DataFrame:
    """Statements of every year 2016 to 2025 and both periods, stored by run, restartable."""
    runs = SettlementRuns.of(HISTORY_YEARS)
    return jobs.backfill_statements(_tables(spark, src), runs, _history_folder(spark, src, "settlement_history"))


def ledger_history(spark: SparkSession, src: str) -> DataFrame:
    """Member ledgers of every year 2016 to 2025 and both periods, stored by run, restartable."""
    runs = SettlementRuns.of(HISTORY_YEARS)
    stored = jobs.backfill_ledgers(_tables(spark, src), runs, _history_folder(spark, src, "ledger_history"))
    return stored.select(
        "year", "period", "member_id", "branch_id", "branch", "branch_fee", "recruiter_id", "premium",
        "umbrella_id", "umbrella_fee", "cohort",
    )


def payout_history(spark: SparkSession, src: str) -> DataFrame:
    """December payouts (DEC minus APR) for every year 2016 to 2025, one partition per year."""
    return jobs.backfill_payouts(_tables(spark, src), HISTORY_YEARS, _history_folder(spark, src, "payout_history"))


# Behind and ahead of the statement -----------------------------------------


def statement_specification(spark: SparkSession, src: str, output: str | None = None) -> DataFrame:
    """The 2024 year-end statement member by member, written as CSV with a folder per payee, for sending."""
    t = _tables(spark, src)
    folder = output or result_folder(spark, src, "statement_specification")
    ledger = jobs.store_ledger(t, YEAR_END, f"{folder}/ledger")
    return jobs.write_specification(sp.statement_specification(ledger, t.partners), f"{folder}/payees")


def renewal_forecast(spark: SparkSession, src: str, year: int = YEAR, output: str | None = None) -> DataFrame:
    """How likely each 2024 year-end member is settled again in 2025, as far as known on 1 January 2025.

    The chances are learned from the year before, as it was known then. The number of
    members expected to return is written per branch, for next year's budget.
    """
    t = _tables(spark, src)

    def year_end(y: int) -> tuple[DataFrame, DataFrame]:
        """The ledger of a year and its members' traits, both as known at the end of that year."""
        lines = fc.known_lines(t.lines, datetime(y + 1, 1, 1))
        settled = _settled(t.replace(membership_lines=lines), SettlementRuns.of(y, "DEC"))
        ledger = store_once(attribute_branch(settled, lookup).select("member_id", "branch_id", "cohort"))
        return ledger, fc.member_traits(ledger, t.members, lines, t.products, y)

    lookup = sized_lookup(t.partners)
    (_, past), (ledger, current) = year_end(year - 1), year_end(year)
    chances = store_once(fc.renewal_chances(past, ledger, current))
    expected = chances.groupBy("branch_id").agg(F.count("*").alias("members"), F.sum("chance").alias("expected_to_return"))
    expected.write.parquet(new_version(f"{output or result_folder(spark, src, 'renewal_forecast')}/branches"))
    return chances


def payment_allocation(spark: SparkSession, src: str) -> DataFrame:
    """The money each paid line received, and the day on which its price was complete."""
    t = _tables(spark, src)
    return pa.payment_allocation(t.lines, t.payments)


def hierarchy_totals(spark: SparkSession, src: str) -> DataFrame:
    """The 2024 year-end amounts rolled up the whole organisation tree."""
    t = _tables(spark, src)
    return hi.hierarchy_totals(st.settlement_statement(build_ledger(t, YEAR_END), t.partners, YEAR_END, ordered=False), t.partners)


def cohort_versions(spark: SparkSession, src: str) -> DataFrame:
    """Every version of each member's 2024 cohort, with the time at which it held."""
    t = _tables(spark, src)
    return ve.cohort_versions(t.partners, t.lines, t.products, BOTH_PERIODS)


def incremental_settlement(spark: SparkSession, src: str, history: str | None = None) -> DataFrame:
    """What each run on 15 January of 2017 to 2027 had to pay or reclaim for the year ends since 2016.

    ``history`` keeps the runs. With that of an earlier export, only new runs are
    done, from the lines entered since; by default each export has a history of its own.
    """
    runs_on = [date(year + 1, 1, 15) for year in [*HISTORY_YEARS, HISTORY_YEARS[-1] + 1]]
    history = history or _history_folder(spark, src, "incremental_settlement")
    return incremental.incremental_settlement(_tables(spark, src), runs_on, HISTORY_YEARS, history)


def similar_members(spark: SparkSession, src: str) -> DataFrame:
    """Pairs of members at one postcode whose names differ by one character."""
    return du.similar_members(_tables(spark, src).members)


def branch_suggestions(spark: SparkSession, src: str) -> DataFrame:
    """Members of the 2024 year end without a branch, and the branch that most of their neighbours belong to."""
    t = _tables(spark, src)
    lookup = sized_lookup(t.partners)
    return su.branch_suggestions(build_ledger(t, YEAR_END, lookup=lookup), t.members, t.partners, lookup)


def membership_survival(spark: SparkSession, src: str) -> DataFrame:
    """Per recruiting organisation, the estimated share of its members still there after 1, 2, ... years."""
    t = _tables(spark, src)
    recruited = attribute_recruiter(t.members, sized_lookup(t.partners)).select(F.col("id").alias("member_id"), "recruiter_id")
    return an.membership_survival(membership_spells(spark, src), recruited, date(2025, 12, 31))


def unusual_payees(spark: SparkSession, src: str) -> DataFrame:
    """Payees whose 2025 year-end total departs from their own totals of 2016 to 2024, and which part of it does."""
    t = _tables(spark, src)
    runs = SettlementRuns.of(HISTORY_YEARS, "DEC")
    statements = st.settlement_statement(build_ledger(t, runs), t.partners, runs, ordered=False)
    return an.unusual_payees(statements, HISTORY_YEARS[-1], HISTORY_YEARS[:-1])


# Exports, merges and controls ----------------------------------------------


def statement_export(spark: SparkSession, src: str) -> DataFrame:
    """Export the 2024 ledger and both statements as header CSV; return the statements read back."""
    return jobs.export_statements(_tables(spark, src), BOTH_PERIODS, result_folder(spark, src, "statement_export"))


def ledger_changes(spark: SparkSession, src: str) -> DataFrame:
    """Merge the current April 2024 ledger into the one saved on the April run date; list the changes."""
    t = _tables(spark, src)
    folder = result_folder(spark, src, "ledger_changes")
    stored = f"{folder}/ledger"
    # The ledger as saved on the run date: lines entered later are left out.
    jobs.store_ledger(_as_of(t, APRIL_RUN_TIME), SPRING, stored)
    return jobs.merge_ledger(t, build_ledger(t, SPRING), (YEAR, "APR"), stored, f"{folder}/changes")


def settlement_run(
    spark: SparkSession,
    src: str,
    year: int = 2025,
    period: str = "DEC",
    april_statement: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Settle one run and pay out what is due beyond the April statement that was saved and paid.

    ``april_statement`` names the stored statements that hold it. Without it,
    April is settled as it stood on 8 May, from the lines entered until then.
    Statements without that year's April are refused: its payees would be paid twice.
    Ledger, statement and payout are stored by year and period under ``output``.
    """
    t = _tables(spark, src)
    run, spring = SettlementRuns.of(year, period), SettlementRuns.of(year, "APR")
    output = output or result_folder(spark, src, "settlement_run")
    if april_statement is None:
        april_statement = f"{output}/april/statement"
        jobs.settle(_as_of(t, datetime(year, 5, 8)), spring, f"{output}/april/ledger", april_statement)
    # Copied, as the run may replace the very statement that was paid.
    paid = store_once(jobs.read_partitions(spark, april_statement, STATEMENT).filter(jobs.runs_filter(spring)))
    if paid.filter("level = 3").isEmpty():
        raise ValueError(f"{april_statement} holds no statement of April {year}")
    due = jobs.settle(t, run, f"{output}/ledger", f"{output}/statement")
    return jobs.store_amounts_due(due, paid, run, f"{output}/payout")


def settlement_rerun(
    spark: SparkSession, src: str, year: int = YEAR, period: str = "DEC", history: str | None = None
) -> DataFrame:
    """The statements of 2016 to 2024 as stored on 15 January 2025, with one run replaced after late lines came in.

    ``history`` is the folder of the stored ledgers and statements. With that of an
    earlier export, all other runs stay as they were paid; by default each export has a history of its own.
    """
    t = _tables(spark, src)
    runs = SettlementRuns.of(list(range(2016, YEAR + 1)))
    history = history or _history_folder(spark, src, "settlement_rerun")
    jobs.backfill_settlements(_as_of(t, datetime(2025, 1, 15)), runs, history)
    return jobs.backfill_settlements(t, runs, history, rerun=((year, period),))


def membership_spells(spark: SparkSession, src: str) -> DataFrame:
    """Each uninterrupted membership of each member, across renewals, overlaps and changes of product."""
    t = _tables(spark, src)
    return an.membership_spells(li.paid_membership_lines(t.lines, t.products, one_per_line=True))


def duplicate_members(spark: SparkSession, src: str) -> DataFrame:
    """People registered under several member ids, and which of those were wrongly settled as new in 2024."""
    t = _tables(spark, src)
    first_paid = li.first_paid_dates(li.paid_membership_lines(t.lines, t.products))
    return du.duplicate_members(t.members, first_paid, co.member_cohorts(_settled(t, YEAR_END)), YEAR)


def settlement_invariants(spark: SparkSession, src: str) -> DataFrame:
    """Control checks over the 2024 ledger and statements, one row per period and check."""
    t = _tables(spark, src)
    folder = result_folder(spark, src, "settlement_invariants")
    statement = jobs.settle(t, BOTH_PERIODS, f"{folder}/ledger", f"{folder}/statement")
    ledger = jobs.read_ledger(spark, f"{folder}/ledger", BOTH_PERIODS)
    return iv.settlement_invariants(ledger, statement).select("period", "check", "holds", "offending")


def statement_name_matched(spark: SparkSession, src: str) -> DataFrame:
    """The 2024 year-end statement with premiums and row totals matched to payees by name."""
    t = _tables(spark, src)
    # Payee figures and name-keyed premium pools both read the ledger; store it once.
    return st.name_matched_statement(materialize(build_ledger(t, YEAR_END)), t.partners, YEAR_END)


# Streams -------------------------------------------------------------------


def _line_files(src: str) -> str:
    """Export files of membership lines in ``src``: one or more ``membership_lines*.parquet``."""
    return f"{src}/membership_lines*.parquet"


def _stream_folder(spark: SparkSession, src: str, name: str) -> str:
    """Folder of a stream's state and results; a replaced export file begins a new one."""
    lines = {f: stamp for f, stamp in files_under(spark, src).items() if "/membership_lines" in f}
    return stream_folder(spark, result_folder(spark, src, name), lines)


def stream_line_dedup(spark: SparkSession, src: str) -> DataFrame:
    """Each exported membership line once, delivered by a restartable stream."""
    folder = _stream_folder(spark, src, "stream_line_dedup")
    sink = f"{folder}/lines"
    sj.deduplicate_lines(sj.line_stream(spark, _line_files(src)), sink, f"{folder}/checkpoint")
    return spark.read.schema(sj.DEDUPLICATED_LINE).parquet(sink)


def _profiles_stream(spark: SparkSession, src: str, folder: str, runs: SettlementRuns, publish=None) -> None:
    sj.maintain_paid_profiles(
        sj.line_stream(spark, _line_files(src)),
        _tables(spark, src).products,
        runs,
        f"{folder}/changes",
        f"{folder}/checkpoint",
        publish,
    )


def stream_first_paid_dates(spark: SparkSession, src: str) -> DataFrame:
    """Each member's first paid date, kept current by a restartable stream of lines."""
    folder = _stream_folder(spark, src, "stream_first_paid_dates")
    _profiles_stream(spark, src, folder, YEAR_END)
    changes = f"{folder}/changes"
    return sj.current_profiles(spark, changes, sj.snapshot_path(changes)).select(
        "partner_id", "first_paid", "last_paid_to", "paid_lines"
    )


def stream_new_member_counts(spark: SparkSession, src: str) -> DataFrame:
    """2024 new members per attributed branch, republished after every batch of lines."""
    t = _tables(spark, src)
    folder = _stream_folder(spark, src, "stream_new_member_counts")
    lookup = sized_lookup(t.partners)

    def publish(profiles: DataFrame, batch_id: int) -> None:
        new = co.classify_profiles(profiles, t.partners, YEAR_END).filter(
            F.col("cohort") == DEFAULT_RULES.new_label
        )
        counts = attribute_branch(new, lookup).groupBy("branch_id").agg(F.count("*").alias("new_members"))
        counts.write.parquet(new_version(f"{folder}/published"))

    _profiles_stream(spark, src, folder, YEAR_END, publish)
    return spark.read.parquet(latest_version(spark, f"{folder}/published"))


def stream_statement_dec(spark: SparkSession, src: str) -> DataFrame:
    """The 2024 year-end statement, republished in full after every batch of lines."""
    t = _tables(spark, src)
    folder = _stream_folder(spark, src, "stream_statement_dec")
    lookup = sized_lookup(t.partners)

    def publish(profiles: DataFrame, batch_id: int) -> None:
        settled = co.classify_profiles(profiles, t.partners, YEAR_END).filter(F.col("cohort").isNotNull())
        ledger = ledger_from_settled(settled, t.partners, lookup=lookup)
        st.settlement_statement(ledger, t.partners, YEAR_END, ordered=False).write.parquet(new_version(f"{folder}/published"))

    _profiles_stream(spark, src, folder, YEAR_END, publish)
    return st.ordered_statement(spark.read.schema(STATEMENT).parquet(latest_version(spark, f"{folder}/published")))


def lapse_alerts(spark: SparkSession, src: str) -> DataFrame:
    """Members without a new paid term 60 days after the last one ended, kept current by a restartable stream."""
    folder = _stream_folder(spark, src, "lapse_alerts")
    sj.maintain_lapse_alerts(sj.line_stream(spark, _line_files(src)), _tables(spark, src).products, folder)
    return spark.read.parquet(latest_version(spark, f"{folder}/alerts"))


def audit_status_mismatch(spark: SparkSession, src: str) -> DataFrame:
    """2024 year-end ledger members whose current status or payment date contradicts their settlement."""
    t = _tables(spark, src)
    return au.audit_status_mismatch(build_ledger(t, YEAR_END), t.partners, YEAR)


def recruit_retention(spark: SparkSession, src: str) -> DataFrame:
    """Per recruiting organisation and year 2016 to 2024: recruits, and how many renewed a year later."""
    years = list(range(2016, 2025))
    runs = SettlementRuns.of(years + [years[-1] + 1], "DEC")
    return an.recruit_retention(_ledger(spark, src, runs), years)


def payee_totals_by_year(spark: SparkSession, src: str) -> DataFrame:
    """Each payee's year-end total for every year 2016 to 2025, one column per year."""
    runs = SettlementRuns.of(HISTORY_YEARS, "DEC")
    t = _tables(spark, src)
    statements = st.settlement_statement(build_ledger(t, runs), t.partners, runs, ordered=False)
    return an.payee_totals_by_year(statements, HISTORY_YEARS)
