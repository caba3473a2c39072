"""Audit reports: control totals, defects in links and names, and drill-downs.

Most audits return nothing on clean data; they exist to catch the defects
that silently move money in the settlement.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.attribution import LINK_COLUMNS
from duesledger.operators.statement import payee_list

LINK_NAMES = {
    "default_branch_id": "default_branch",
    "chosen_branch_id": "chosen_branch",
    "recruiter_id": "recruiter",
    "parent_id": "parent",
}


def audit_duplicates(ledger: DataFrame) -> DataFrame:
    """Rows of members that appear more than once, once per rank 2..n.

    A member with n rows gives n x (n - 1) result rows, as the classic
    numbered self-join does; here each row is simply repeated for the ranks
    2..n, since which row holds which rank does not change the result. The
    per-member count is a partial aggregate, so a hot member stays cheap.
    """
    counts = ledger.groupBy("member_id").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    return ledger.join(counts, "member_id").select(
        "member_id",
        "branch_id",
        "branch",
        F.explode(F.sequence(F.lit(2), F.col("n").cast("int"))).alias("rank"),
    )


def audit_orphan_premiums(ledger: DataFrame) -> DataFrame:
    """Rows with a premium but no identifiable recruiter."""
    return ledger.filter(
        (F.col("premium") != F.lit(0))
        & ((F.col("recruiter") == F.lit("")) | (F.col("recruiter_id") == F.lit(0)))
    ).select("year", "period", "member_id", "recruiter_id", "recruiter", "premium")


def audit_member_detail(ledger: DataFrame, partners: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Ledger rows next to the member's current status and lifecycle dates."""
    own = partners.select(
        F.col("id").alias("member_id"),
        "status",
        F.coalesce(F.col("created_at").cast("date"), F.col("member_since")).alias("joined_on"),
        F.col("member_since").alias("own_member_since"),
        "stopped_on",
        F.col("paid_on").alias("own_paid_on"),
        "renewed_on",
        "ends_on",
        "canceled_on",
        F.col("active").alias("own_active"),
    )
    latest = cancellations.select(
        F.col("partner_id").alias("member_id"), F.col("canceled_on").alias("latest_cancel")
    )
    return (
        ledger.select("member_id", "cohort", "branch_id")
        .join(own, "member_id")
        .join(latest, "member_id", "left")
        .select(
            "member_id",
            "cohort",
            "branch_id",
            "status",
            "joined_on",
            F.col("own_member_since").alias("member_since"),
            "stopped_on",
            F.col("own_paid_on").alias("paid_on"),
            "renewed_on",
            "ends_on",
            "canceled_on",
            "latest_cancel",
            F.col("own_active").alias("active"),
        )
    )


def trace_members(ledger: DataFrame, ids: tuple[int, ...] = (), recruiter_like: str | None = None) -> DataFrame:
    """Ledger rows of the given member ids or of recruiters whose name contains a text."""
    wanted = F.col("member_id").isin(*ids) if ids else F.lit(False)
    if recruiter_like is not None:
        wanted = wanted | F.coalesce(F.col("recruiter").contains(recruiter_like), F.lit(False))
    return ledger.filter(wanted)


def audit_payee_names(partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Payees and recruiters whose exact name is held by another candidate id."""
    recruiter_ids = (
        partners.select(F.col("recruiter_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    )
    recruiters = partners.select("id", "name").join(recruiter_ids, "id", "left_semi")
    payees = payee_list(partners, rules).select(F.col("org_id").alias("id"), F.col("org").alias("name"))
    candidates = payees.unionByName(recruiters).distinct().filter(F.col("name").isNotNull())
    shared = (
        candidates.groupBy("name").agg(F.countDistinct("id").alias("namesakes")).filter(F.col("namesakes") > 1)
    )
    return candidates.join(shared, "name").select(F.col("id").alias("org_id"), "name", "namesakes")


def partner_links(partners: DataFrame) -> DataFrame:
    """(partner_id, link, target_id) for every non-NULL link of every partner row."""
    entries = F.array(
        *[
            F.struct(F.lit(LINK_NAMES[c]).alias("link"), F.col(c).alias("target_id"))
            for c in LINK_COLUMNS
        ]
    )
    return partners.select(F.col("id").alias("partner_id"), F.inline(entries)).filter(
        F.col("target_id").isNotNull()
    )


def audit_dangling_links(partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Links to ids that exist nowhere in the partner table.

    The distinct link targets are few (organisations), so the missing ones
    are found against the partner ids first, and only then matched back to
    the links; the partner table is never joined to itself row by row.
    """
    links = partner_links(partners)
    targets = links.select(F.col("target_id").alias("id")).distinct()
    missing = targets.join(partners.select("id"), "id", "left_anti").withColumnRenamed("id", "target_id")
    return links.join(missing, "target_id", "left_semi").select(
        "partner_id", "link", "target_id"
    )


def audit_unclassified_payers(
    paid_lines: DataFrame,
    partners: DataFrame,
    classified: DataFrame,
    year: int,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Members who paid a term overlapping ``year`` but are in neither year-end cohort.

    ``classified`` is the year-end classification of ``year``
    (:func:`duesledger.operators.cohorts.classified_members`). The reason is
    the first that applies: no partner row, not eligible, renewal candidate
    without the tenure, else outside the windows.
    """
    from duesledger.operators.cohorts import is_eligible

    payers = (
        paid_lines.filter(
            (F.col("date_from") <= F.lit(date(year, 12, 31))) & (F.col("date_to") >= F.lit(date(year, 1, 1)))
        )
        .select(F.col("partner_id").alias("member_id"))
        .distinct()
    )
    # One row per classified member of the year end: its cohort and whether it is a candidate.
    year_end = classified.filter((F.col("year") == year) & (F.col("period") == "DEC")).select(
        "member_id", "cohort", F.col("is_candidate").alias("candidate")
    )
    own = partners.select(F.col("id").alias("member_id"), is_eligible(rules).alias("eligible"), F.lit(True).alias("known"))
    reason = (
        F.when(F.col("known").isNull(), F.lit("no_partner"))
        .when(~F.col("eligible"), F.lit("ineligible"))
        .when(F.coalesce(F.col("candidate"), F.lit(False)), F.lit("tenure"))
        .otherwise(F.lit("window"))
    )
    return (
        payers.join(year_end, "member_id", "left")
        .filter(F.col("cohort").isNull())
        .join(own, "member_id", "left")
        .select("member_id", reason.alias("reason"))
    )


def audit_unreconciled_payments(paid_lines: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Paid terms of ``year`` without a reconciled payment, and reconciled payments without a paid term."""
    in_year = F.col("date_from").between(date(year, 1, 1), date(year, 12, 31))
    terms = paid_lines.filter(in_year).select("line_id", "partner_id", "date_from")
    paid = payments.filter(F.col("reconciled_on").isNotNull() & in_year).select(
        "move_line_id", "partner_id", "date_from"
    )
    key = ["partner_id", "date_from"]
    unpaid = terms.join(paid.select(*key).distinct(), key, "left_anti").select(
        F.lit("term_unpaid").alias("kind"), F.col("line_id").alias("id"), *key
    )
    unmatched = paid.join(terms.select(*key).distinct(), key, "left_anti").select(
        F.lit("payment_unmatched").alias("kind"), F.col("move_line_id").alias("id"), *key
    )
    return unpaid.unionByName(unmatched)


def audit_status_mismatch(ledger: DataFrame, partners: DataFrame, year: int) -> DataFrame:
    """Settled members whose master data contradicts the settlement of ``year``.

    One row per ledger row with a reason, the first that applies:
    ``status_not_paid`` (the member's current status is not ``paid``),
    ``no_payment_date`` (no last payment date), ``paid_after_year_end`` (the
    last payment is dated after 31 December of ``year``, so the year's fee
    may not have been paid by then).
    """
    own = partners.select(F.col("id").alias("member_id"), "status", F.col("paid_on").alias("own_paid_on"))
    reason = (
        F.when(~F.coalesce(F.col("status") == F.lit("paid"), F.lit(False)), F.lit("status_not_paid"))
        .when(F.col("own_paid_on").isNull(), F.lit("no_payment_date"))
        .when(F.col("own_paid_on") > F.lit(date(year, 12, 31)), F.lit("paid_after_year_end"))
    )
    return (
        ledger.select("year", "period", "member_id", "cohort", "branch_id")
        .join(own, "member_id")
        .select(
            "year", "period", "member_id", "cohort", "branch_id", "status",
            F.col("own_paid_on").alias("paid_on"), reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
