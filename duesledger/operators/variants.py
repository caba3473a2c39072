"""Earlier versions of the settlement rules, kept to explain and compare old results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.functions.money import zero_fee
from duesledger.operators.cohorts import eligible_partners, renewal_years
from duesledger.operators.calendar import SettlementRuns
from duesledger.schemas import FEE


def new_by_creation_date(partners: DataFrame, calendar: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Earlier new-member rule: record created, or membership started, inside the window.

    ``joined_on`` is the date of ``created_at``, else ``member_since``; no
    membership line is needed. ``calendar`` is :func:`period_calendar`.
    """
    joined = eligible_partners(partners, rules).select(
        F.col("id").alias("member_id"),
        F.coalesce(F.col("created_at").cast("date"), F.col("member_since")).alias("joined_on"),
    )
    windows = F.broadcast(calendar.select("year", "period", "new_from", "new_to"))
    return joined.join(
        windows, F.col("joined_on").between(F.col("new_from"), F.col("new_to"))
    ).select("year", "period", "member_id", "joined_on")


def renewals_with_late_cancel(
    partners: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Renewal candidates when a term canceled only after year end still counts.

    A qualifying term is paid, or canceled with ``date_cancel`` after 31
    December of the run year; product and dates as for renewal candidates.
    """
    membership = products.filter(F.col("is_membership")).select(F.col("id").alias("product_id"))
    terms = lines.filter(
        (F.col("state") == F.lit(rules.paid_state)) | (F.col("state") == F.lit("canceled"))
    ).join(membership, "product_id", "left_semi")
    years = renewal_years(F.col("date_from"), F.col("date_to"), runs.first_year, runs.last_year)
    covered = terms.select(
        "partner_id", "state", "date_cancel", F.explode(years).alias("year")
    ).filter(
        (F.col("state") == F.lit(rules.paid_state))
        | (F.col("date_cancel") > F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    )
    run_years = sorted({y for y, _ in runs.runs})
    members = eligible_partners(partners, rules).select(F.col("id").alias("partner_id"))
    return (
        covered.filter(F.col("year").isin(*run_years))
        .select("year", "partner_id")
        .distinct()
        .join(members, "partner_id", "left_semi")
        .select("year", F.col("partner_id").alias("member_id"))
    )


def renewals_by_period(
    paid_lines: DataFrame,
    calendar: DataFrame,
    product_ids: tuple[int, ...] | None = None,
) -> DataFrame:
    """Earlier renewal rule: terms starting inside the run's renewal window.

    In APR a term also qualifies when it spans 1 January; an APR term must
    end after 1 January. ``calendar`` has one row per run with
    ``renewal_from`` and ``renewal_to`` (possibly set by hand). No
    eligibility test. ``product_ids`` optionally restricts the products.

    Both conditions are range conditions; they become one equi-join on years: a
    run is listed under the years of its window and its own, a term under the
    years it spans, so no line is compared with every run and the lines are read once.
    """
    spring = F.col("period") == F.lit("APR")
    window_years = F.sequence(F.year("renewal_from"), F.year("renewal_to"))
    windows = calendar.select(
        "year", "period", "year_start", "renewal_from", "renewal_to", F.explode(F.array_union(window_years, F.array("year"))).alias("bucket")
    )
    if product_ids is not None:
        paid_lines = paid_lines.filter(F.col("product_id").isin(*product_ids))
    # A term without a valid end counts in the year it starts in; long ones only matter up to the last window.
    last = windows.agg(F.max("bucket")).first()[0]
    first_year = F.year("date_from")
    last_year = F.greatest(first_year, F.least(F.year("date_to"), F.lit(last)))
    terms = paid_lines.select("partner_id", "date_from", "date_to", F.explode(F.sequence(first_year, last_year)).alias("bucket"))
    ends_after_new_year = F.coalesce(F.col("date_to") > F.col("year_start"), F.lit(False))
    started_in_window = F.col("date_from").between(F.col("renewal_from"), F.col("renewal_to")) & (~spring | ends_after_new_year)
    spans_new_year = spring & (F.col("date_from") <= F.col("year_start")) & ends_after_new_year
    return (
        terms.join(F.broadcast(windows), "bucket")
        .filter(started_in_window | spans_new_year)
        .select("year", "period", F.col("partner_id").alias("member_id"))
        .distinct()
    )


def payment_cutoff(ledger: DataFrame, cutoff) -> DataFrame:
    """Ledger rows of members who had paid by ``cutoff``; a NULL payment date drops the row."""
    return ledger.filter(F.col("paid_on") <= F.lit(cutoff))


def recruiter_fallback(ledger: DataFrame, lookup: DataFrame, flat_premium: Decimal, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Earlier premium rule: without a recruiter, the assigned branch earns a flat premium.

    ``ledger`` must carry the member's ``default_branch_id``. Where the
    ledger's recruiter id is 0, recruiter becomes the partner row of the
    assigned branch and the premium ``flat_premium``; with no such row the
    ledger values stay.
    """
    branch = lookup.select(F.col("id").alias("fb_id"), F.col("name").alias("fb_name"))
    joined = ledger.join(branch, F.col("default_branch_id") == F.col("fb_id"), "left")
    use = (F.col("recruiter_id") == F.lit(0)) & F.col("fb_id").isNotNull()
    return joined.withColumns(
        {
            "recruiter_id": F.when(use, F.col("fb_id")).otherwise(F.col("recruiter_id")),
            "recruiter": F.when(use, F.col("fb_name")).otherwise(F.col("recruiter")),
            "premium": F.when(use, F.lit(flat_premium).cast(FEE)).otherwise(F.col("premium")),
        }
    ).drop("fb_id", "fb_name")


def umbrella_by_rules(ledger: DataFrame, rules_table: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Earlier umbrella rule: a priority list of static branch-to-umbrella rules.

    A rule applies to a ledger row when its branch matches and its
    ``except_postcode`` is NULL or differs from the member's postcode (a NULL
    postcode fails a rule with an exception). The applying rule with the
    lowest priority wins; with none, NULL id, ``no umbrella`` and 0.0.

    The rules are grouped per branch into a list ordered by priority, which
    is small, so Spark broadcasts it; each ledger row then picks its
    first applying rule in place, without shuffling the ledger.
    """
    per_branch = rules_table.groupBy(F.col("branch_id").alias("rule_branch")).agg(
        F.array_sort(
            F.collect_list(
                F.struct("priority", "except_postcode", "umbrella_id", "umbrella", F.col("rate").cast(FEE).alias("rate"))
            )
        ).alias("branch_rules")
    )
    joined = ledger.join(
        per_branch,
        F.col("branch_id") == F.col("rule_branch"),
        "left",
    )
    applying = F.filter(
        F.col("branch_rules"),
        lambda r: r["except_postcode"].isNull()
        | F.coalesce(r["except_postcode"] != F.col("postcode"), F.lit(False)),
    )
    winner = F.get(applying, 0)
    return joined.withColumns(
        {
            "umbrella_id": winner["umbrella_id"],
            "umbrella": F.coalesce(winner["umbrella"], F.lit(rules.no_umbrella_label)),
            "umbrella_fee": F.when(winner.isNotNull(), winner["rate"]).otherwise(zero_fee()),
        }
    ).drop("rule_branch", "branch_rules")


def unknown_bucket(counted: DataFrame, runs_rows: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """One extra level-1 row per run for counted members without a branch (id 0)."""
    sums = (
        counted.filter(F.col("branch_id") == 0)
        .groupBy("year", "period")
        .agg(F.count("*").alias("n"), F.sum("branch_fee").alias("fee_sum"))
    )
    fees = F.coalesce(F.col("fee_sum"), F.lit(0)).cast("decimal(18,1)")
    return runs_rows.join(sums, ["year", "period"], "left").select(
        "year",
        "period",
        F.lit(1).alias("level"),
        F.lit(0).cast("bigint").alias("org_id"),
        F.lit(rules.unknown_label).alias("org"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("members"),
        fees.alias("fees"),
        F.lit(0).cast("bigint").alias("recruits"),
        F.lit(0).cast("decimal(18,1)").alias("premiums"),
        fees.alias("total"),
    )
