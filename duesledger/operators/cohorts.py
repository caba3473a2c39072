"""Who is settled in a run: new members and renewing members.

New: the member's first ever paid membership term starts inside the run's
new-member window. Renewal: not new, a paid term started by 31 August and
ends after 1 January of the run's year, and the member joined before 1 July
of the year before. Only eligible partners count.

All runs are classified in one pass over the paid lines: per member, the
first paid date and the run years that some paid term covers for renewal. The
years are bits of one number, so a single hash aggregate combines them before
the shuffle, however many lines a member has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.calendar import SettlementRuns, period_calendar
from duesledger.operators.lines import paid_membership_lines

# Member columns the ledger needs downstream.
MEMBER_COLUMNS = (
    "default_branch_id",
    "chosen_branch_id",
    "recruiter_id",
    "org_type",
    "parent_id",
    "postcode",
    "created_at",
    "member_since",
    "paid_on",
    "active",
)


def is_eligible(rules: SettlementRules = DEFAULT_RULES) -> Column:
    """Active, or archived for an allowed reason; a NULL ``active`` never qualifies."""
    allowed = F.coalesce(F.col("inactive_reason"), F.lit(0)).isin(*rules.allowed_inactive_reasons)
    return F.coalesce(F.col("active") | (~F.col("active") & allowed), F.lit(False))


def eligible_partners(partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Partners that may be counted as members."""
    return partners.filter(is_eligible(rules))


def renewal_years(date_from: Column, date_to: Column, first_year: int, last_year: int) -> Column:
    """Years Y in [first_year, last_year] for which a term counts towards renewal.

    A term counts for Y when it starts by Y-08-31 and ends strictly after
    Y-01-01, that is from the year of ``date_from + 4 months`` up to the year
    of ``date_to - 1 day``. NULL or reversed dates give no year.
    """
    # greatest and least skip NULLs, so a missing date must be tested first.
    known = date_from.isNotNull() & date_to.isNotNull()
    lo = F.greatest(F.year(F.add_months(date_from, 4)), F.lit(first_year))
    hi = F.least(F.year(F.date_sub(date_to, 1)), F.lit(last_year))
    return F.when(known & (lo <= hi), F.sequence(lo, hi))


def renewal_year_bits(date_from: Column, date_to: Column, first_year: int, last_year: int) -> Column:
    """The years of :func:`renewal_years` as bits of a ``bigint``; bit 0 is ``first_year``."""
    if last_year - first_year >= 63:
        raise ValueError("the runs span more than 63 years")
    years = renewal_years(date_from, date_to, first_year, last_year)
    ones = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), F.size(years)))
    return F.when(years.isNotNull(), F.call_function("shiftleft", ones, years[0] - first_year)).otherwise(0)


def years_of_bits(bits: Column, first_year: int, last_year: int) -> Column:
    """The years whose bit is set, in order."""
    every = F.array(*[F.lit(year) for year in range(first_year, last_year + 1)])
    return F.filter(every, lambda year: F.getbit(bits, year - first_year) == 1)


def member_paid_profile(paid_lines: DataFrame, runs: SettlementRuns) -> DataFrame:
    """Per member: ``first_paid`` over all history and ``renewal_years`` within the runs."""
    span = (runs.first_year, runs.last_year)
    return (
        paid_lines.select("partner_id", "date_from", renewal_year_bits(F.col("date_from"), F.col("date_to"), *span).alias("years"))
        .groupBy("partner_id")
        .agg(F.min("date_from").alias("first_paid"), F.bit_or("years").alias("years"))
        .select("partner_id", "first_paid", years_of_bits(F.col("years"), *span).alias("renewal_years"))
    )


def run_cohort(is_candidate: Column, rules: SettlementRules = DEFAULT_RULES, first_paid: str = "first_paid") -> Column:
    """``new``, ``renewal`` or NULL, from ``first_paid``, ``member_since`` and the run's dates; new beats renewal."""
    tenure_ok = F.coalesce(F.col("member_since") < F.col("tenure_before"), F.lit(False))
    return F.when(F.col(first_paid).between(F.col("new_from"), F.col("new_to")), F.lit(rules.new_label)).when(
        is_candidate & tenure_ok, F.lit(rules.renewal_label)
    )


def classified_members(
    partners: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Every (run, eligible member) that is new, a renewal candidate, or both.

    Columns: year, period, member_id, first_paid, is_new, is_candidate,
    tenure_ok, cohort (``new``, ``renewal`` or NULL) and the member's own
    columns needed for attribution. New beats renewal.
    """
    profile = member_paid_profile(paid_membership_lines(lines, products, rules), runs)
    return classify_profiles(profile, partners, runs, rules)


def classify_profiles(
    profile: DataFrame,
    partners: DataFrame,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Classify members from their paid profile (:func:`member_paid_profile`) for every run.

    ``keep`` names further columns of the profile or of the run's calendar to carry along.
    """
    spark = partners.sparkSession
    members = eligible_partners(partners, rules).select(
        F.col("id").alias("partner_id"), *MEMBER_COLUMNS
    )
    # The calendar has one row per run: its size is bounded by the run list.
    calendar = F.broadcast(period_calendar(spark, runs))
    candidate_years = F.array_distinct(
        F.concat(F.array(F.year("first_paid")), F.col("renewal_years"))
    )
    rows = (
        profile.join(members, "partner_id")
        .withColumn("year", F.explode(candidate_years))
        .join(calendar, "year")
    )
    is_new = F.col("first_paid").between(F.col("new_from"), F.col("new_to"))
    is_candidate = F.array_contains("renewal_years", F.col("year"))
    tenure_ok = F.coalesce(F.col("member_since") < F.col("tenure_before"), F.lit(False))
    return rows.select(
        "year",
        "period",
        F.col("partner_id").alias("member_id"),
        "first_paid",
        is_new.alias("is_new"),
        is_candidate.alias("is_candidate"),
        tenure_ok.alias("tenure_ok"),
        run_cohort(is_candidate, rules).alias("cohort"),
        *MEMBER_COLUMNS,
        *keep,
    ).filter(F.col("is_new") | F.col("is_candidate"))


def settled_members(
    partners: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Members settled in each run: new or renewal, with their own columns."""
    return classified_members(partners, lines, products, runs, rules).filter(
        F.col("cohort").isNotNull()
    )


def member_cohorts(settled: DataFrame) -> DataFrame:
    """(year, period, member_id, cohort) of the settled members."""
    return settled.select("year", "period", "member_id", "cohort")


def new_members(classified: DataFrame) -> DataFrame:
    """New members per run, with their first paid date."""
    return classified.filter(F.col("is_new")).select("year", "period", "member_id", "first_paid")


def renewal_candidates(classified: DataFrame) -> DataFrame:
    """Eligible members with a paid term covering the year; new members not removed."""
    return classified.filter(F.col("is_candidate")).select("year", "member_id").distinct()


def renewed_members(classified: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Renewing members per run: candidates, not new, joined before the tenure bound."""
    return classified.filter(F.col("cohort") == F.lit(rules.renewal_label)).select(
        "year", "period", "member_id"
    )
