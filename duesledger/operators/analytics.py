"""Membership analytics over the settlement data: history, retention, headcounts, samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.schemas import AMOUNT


def year_rows(spark: SparkSession, years: list[int]) -> DataFrame:
    return spark.createDataFrame([(y,) for y in years], "year int")


def _years_spanned(first_year: int, last_year: int):
    """Calendar years Y in [first_year, last_year] that a term overlaps (from <= Y-12-31, to >= Y-01-01)."""
    known = F.col("date_from").isNotNull() & F.col("date_to").isNotNull()
    lo = F.greatest(F.year("date_from"), F.lit(first_year))
    hi = F.least(F.year("date_to"), F.lit(last_year))
    return F.when(known & (lo <= hi), F.sequence(lo, hi))


def paying_members_by_year(paid_lines: DataFrame, years: list[int]) -> DataFrame:
    """Distinct members with a paid term overlapping each year; zero for years without."""
    spark = paid_lines.sparkSession
    spans = paid_lines.select(
        "partner_id", F.explode(_years_spanned(min(years), max(years))).alias("year")
    ).distinct()
    counts = spans.groupBy("year").agg(F.count("*").alias("paying_members"))
    return F.broadcast(year_rows(spark, years)).join(counts, "year", "left").select(
        "year", F.coalesce("paying_members", F.lit(0)).cast("bigint").alias("paying_members")
    )


def approx_paying_members_by_branch(paid_lines: DataFrame, members: DataFrame, years: list[int]) -> DataFrame:
    """Distinct paying members per year and assigned branch.

    Terms are first reduced to one row per member and year, so the counts are
    exact for groups of every size and the branches are looked up once per row.
    """
    spans = paid_lines.select(
        "partner_id", F.explode(_years_spanned(min(years), max(years))).alias("year")
    ).distinct()
    branch = members.select(F.col("id").alias("partner_id"), F.col("default_branch_id").alias("branch_id"))
    return (
        spans.join(branch, "partner_id")
        .groupBy("year", "branch_id")
        .agg(F.count("*").cast("double").alias("approx_members"))
    )


def returning_members(paid_lines: DataFrame, cohorts: DataFrame, year: int) -> DataFrame:
    """Members paying again in ``year`` after more than 365 days without a paid term.

    ``cohorts`` gives the year-end cohort of ``year`` (NULL when none).
    """
    start = F.lit(date(year, 1, 1))
    per_member = paid_lines.groupBy("partner_id").agg(
        F.min(F.when(F.year("date_from") == year, F.col("date_from"))).alias("resumed_on"),
        F.max(F.when(F.col("date_from") < start, F.col("date_to"))).alias("previous_end"),
    )
    returning = per_member.filter(
        F.col("resumed_on").isNotNull()
        & F.col("previous_end").isNotNull()
        & (F.datediff("resumed_on", "previous_end") > 365)
    )
    return returning.join(
        cohorts.select(F.col("member_id").alias("partner_id"), "cohort"), "partner_id", "left"
    ).select(
        F.col("partner_id").alias("member_id"),
        "previous_end",
        "resumed_on",
        F.datediff("resumed_on", "previous_end").alias("gap_days"),
        "cohort",
    )


def cohort_history(settled: DataFrame, years: list[int], rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Size of the new and renewing year-end cohorts per year, zeros allowed."""
    counts = (
        settled.filter(F.col("period") == "DEC")
        .groupBy("year")
        .agg(
            F.count_if(F.col("cohort") == rules.new_label).alias("new_members"),
            F.count_if(F.col("cohort") == rules.renewal_label).alias("renewals"),
        )
    )
    return F.broadcast(year_rows(settled.sparkSession, years)).join(counts, "year", "left").select(
        "year",
        F.coalesce("new_members", F.lit(0)).cast("bigint").alias("new_members"),
        F.coalesce("renewals", F.lit(0)).cast("bigint").alias("renewals"),
    )


def retention(
    year_end_ledgers: DataFrame, years: list[int], key: str, counted: Column | None = None
) -> DataFrame:
    """Per ``key`` and year: members, those still in the next year-end ledger, and the share.

    ``year_end_ledgers`` holds the DEC ledgers of ``years`` and of the year
    after the last one; ``counted`` optionally limits which rows of a year
    are followed (any row of the next year counts as still a member). Each
    ledger row stands for its own year and, as a marker, for the year
    before; one grouping per (year, member) then tells whether a member of a
    year is still there a year later, in a single pass over the ledgers.
    """
    counted = F.lit(True) if counted is None else counted
    entries = F.array(
        F.when(
            counted,
            F.struct(F.col("year").alias("y"), F.col(key).alias("k"), F.lit(True).alias("current")),
        ),
        F.struct(
            (F.col("year") - 1).alias("y"), F.lit(None).cast("bigint").alias("k"), F.lit(False).alias("current")
        ),
    )
    per_member = (
        year_end_ledgers.select("member_id", F.inline(F.array_compact(entries)))
        .filter(F.col("y").isin(*years))
        .groupBy("y", "member_id")
        .agg(
            F.max(F.when(F.col("current"), F.col("k"))).alias(key),
            F.max(F.col("current").cast("int")).alias("present"),
            F.min(F.col("current").cast("int")).alias("not_retained"),
        )
        .filter(F.col("present") == 1)
    )
    return (
        per_member.groupBy(F.col("y").alias("year"), key)
        .agg(F.count("*").alias("members"), F.count_if(F.col("not_retained") == 0).alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("members"))
    )


def branch_retention(year_end_ledgers: DataFrame, years: list[int]) -> DataFrame:
    """Share of each branch's year-end members still members at the next year end."""
    return retention(year_end_ledgers, years, "branch_id")


def recruit_retention(year_end_ledgers: DataFrame, years: list[int], rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Per recruiting organisation and year: recruited new members and how many are still members a year later."""
    recruited = (F.col("cohort") == F.lit(rules.new_label)) & (F.col("recruiter_id") != F.lit(0))
    return retention(year_end_ledgers, years, "recruiter_id", recruited).withColumnRenamed("members", "recruits")


def statement_comparison(statements: DataFrame, current_year: int, previous_year: int) -> DataFrame:
    """Per payee (and the TOTAL row), total of two years' statements and the change.

    ``statements`` holds both years; one grouping per payee puts the two
    totals side by side (0.0 where the payee is missing), so the statements
    are evaluated once.
    """
    zero = F.lit(0).cast("decimal(18,1)")
    cur = F.col("year") == F.lit(current_year)
    prev = F.col("year") == F.lit(previous_year)
    grouped = statements.filter(cur | prev).groupBy("level", "org_id").agg(
        F.coalesce(F.max(F.when(cur, F.col("org"))), F.max(F.when(prev, F.col("org")))).alias("org"),
        F.coalesce(F.sum(F.when(prev, F.col("total"))), zero).alias("total_prev"),
        F.coalesce(F.sum(F.when(cur, F.col("total"))), zero).alias("total_curr"),
    )
    return grouped.select(
        "level",
        "org_id",
        "org",
        F.col("total_prev").cast("decimal(18,1)").alias("total_prev"),
        F.col("total_curr").cast("decimal(18,1)").alias("total_curr"),
        (F.col("total_curr") - F.col("total_prev")).cast("decimal(18,1)").alias("change"),
    )


def top_recruiters(year_end_ledgers: DataFrame, partners: DataFrame, k: int = 10, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` organisations with most recruited new members; ties go to the smaller id."""
    counts = (
        year_end_ledgers.filter((F.col("cohort") == rules.new_label) & (F.col("recruiter_id") != 0))
        .groupBy("recruiter_id")
        .agg(F.count("*").alias("recruits"))
    )
    top = counts.orderBy(F.desc("recruits"), "recruiter_id").limit(k)
    names = partners.select(F.col("id").alias("recruiter_id"), F.col("name").alias("recruiter"))
    ranked = top.join(names, "recruiter_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("recruits"), "recruiter_id")).cast("int")
    )
    return ranked.select("rank", "recruiter_id", "recruiter", "recruits")


def monthly_new_members(attributed_new: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """New members per month of their first paid term and branch, and how many were recruited."""
    return attributed_new.groupBy(F.month("first_paid").alias("month"), "branch_id").agg(
        F.count("*").alias("new_members"),
        F.count_if(F.col("recruiter") != F.lit(rules.unknown_label)).alias("recruited"),
    )


def tenure_quantiles(ledger: DataFrame, as_of: date, accuracy: int = 100000) -> DataFrame:
    """Approximate median and 90th percentile of tenure in years per branch."""
    tenure = F.datediff(F.lit(as_of), F.col("member_since")) / F.lit(365.25)
    rows = ledger.filter(F.col("member_since").isNotNull()).withColumn("tenure", tenure)
    quantiles = F.percentile_approx("tenure", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("branch_id")
        .agg(F.count("*").alias("members"), quantiles.alias("q"))
        .select("branch_id", "members", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def audit_sample(ledger: DataFrame, per_branch: int = 20, seed: int = 7, salt_buckets: int = 64) -> DataFrame:
    """Up to ``per_branch`` ledger rows per branch, drawn uniformly without replacement.

    Each row gets a pseudo-random key, a seeded hash of its member id, so a
    retried task draws the same rows; the rows with the smallest keys of a
    branch are its sample. The smallest keys are found in two steps so that a branch
    holding a large share of the members never sorts in one task: first per
    (branch, salt bucket), then over the at most ``per_branch x salt_buckets``
    survivors of each branch.
    """
    keyed = ledger.withColumn("draw", F.xxhash64("member_id", F.lit(seed))).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "member_id"), F.lit(salt_buckets))
    )
    first = keyed.withColumn(
        "k", F.row_number().over(Window.partitionBy("branch_id", "bucket").orderBy("draw", "member_id"))
    ).filter(F.col("k") <= per_branch)
    second = first.withColumn(
        "k", F.row_number().over(Window.partitionBy("branch_id").orderBy("draw", "member_id"))
    ).filter(F.col("k") <= per_branch)
    return second.drop("draw", "bucket", "k")


def payee_totals_by_year(statements: DataFrame, years: list[int]) -> DataFrame:
    """One row per payee (and the TOTAL row): its statement total in each year, side by side.

    ``statements`` holds the year-end statements of ``years``. The years are
    given, so there is a fixed set of columns (``total_<year>``), NULL where
    the payee was not on that year's statement; the name is the latest
    year's. One grouping per payee does the pivot.
    """
    year = F.col("year")
    return (
        statements.filter(year.isin(*years))
        .groupBy("level", "org_id")
        .agg(
            F.max_by("org", "year").alias("org"),
            *[F.max(F.when(year == F.lit(y), F.col("total"))).alias(f"total_{y}") for y in years],
        )
    )


def membership_spells(paid_lines: DataFrame, longest_gap: int = 365) -> DataFrame:
    """Uninterrupted memberships: per member and ``spell`` its start, end and number of terms.

    A term continues the spell when it starts at most ``longest_gap`` days after
    the latest end so far. Terms without an end, or ending before they start, are left out.
    """
    terms = paid_lines.filter("date_to >= date_from").select("partner_id", "line_id", "date_from", "date_to")
    by_start = Window.partitionBy("partner_id").orderBy("date_from", "line_id")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    latest_end = F.max("date_to").over(earlier)
    begins = latest_end.isNull() | (F.datediff("date_from", latest_end) > longest_gap)
    return (
        terms.withColumn("begins", begins.cast("int"))
        .withColumn("spell", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy(F.col("partner_id").alias("member_id"), "spell")
        .agg(
            F.min("date_from").alias("started_on"),
            F.max("date_to").alias("ended_on"),
            F.count("*").alias("terms"),
        )
    )


def _full_years(start: Column, end: Column) -> Column:
    """How many anniversaries of ``start`` fall on or before ``end``; 29 February has them on the 28th."""
    years = F.year(end) - F.year(start)
    return F.greatest(F.lit(0), years - F.when(F.add_months(start, years * 12) > end, 1).otherwise(0))


def membership_survival(spells: DataFrame, recruited: DataFrame, until: date) -> DataFrame:
    """Per recruiting organisation, the estimated share of its members still there after 1, 2, ... years.

    ``spells`` are those of :func:`membership_spells`, of which the first counts, and
    ``recruited`` has ``member_id`` and ``recruiter_id``. A member whose n-th
    anniversary comes after ``until`` says nothing about year n but counts in the
    years before it, so present members are used as far as they go (a product-limit estimate).
    """
    first = spells.filter("spell = 1").join(recruited, "member_id")
    lives = first.groupBy(
        "recruiter_id",
        _full_years(F.col("started_on"), F.col("ended_on")).alias("stayed_years"),
        _full_years(F.col("started_on"), F.lit(until)).alias("seen_years"),
    ).agg(F.count("*").alias("n"))
    last = F.least(F.col("seen_years"), F.col("stayed_years") + 1)
    by_year = (
        lives.filter(last >= 1)
        .select("recruiter_id", "stayed_years", "n", F.explode(F.sequence(F.lit(1), last)).alias("years"))
        .groupBy("recruiter_id", "years")
        .agg(F.sum("n").alias("at_risk"), F.sum(F.when(F.col("stayed_years") >= F.col("years"), F.col("n")).otherwise(0)).alias("stayed"))
    )
    so_far = Window.partitionBy("recruiter_id").orderBy("years").rowsBetween(Window.unboundedPreceding, 0)
    return by_year.withColumn("share", F.product(F.col("stayed") / F.col("at_risk")).over(so_far))


def unusual_payees(statements: DataFrame, year: int, earlier: list[int], times: int = 4) -> DataFrame:
    """Payees whose total of ``year`` departs from their own history, and which part of it does.

    ``usual`` is the median of the totals of the ``earlier`` years (an odd number)
    and ``spread`` their median distance from it. A payee is listed if its total lies more than ``times``
    the spread away. ``reason`` is the part, ``fees`` or ``premiums``, that lies further from its own median.
    """
    if len(earlier) % 2 == 0:
        raise ValueError("the median needs an odd number of earlier years")
    middle = lambda values: F.array_sort(values)[len(earlier) // 2]
    now = F.col("year") == year
    parts = {"total": F.col("total"), "fees": F.coalesce("fees", F.lit(0).cast(AMOUNT)), "premiums": F.col("premiums")}
    history = (
        statements.filter((F.col("level") < 3) & F.col("year").isin(year, *earlier))
        .groupBy("level", "org_id")
        .agg(
            F.max_by("org", "year").alias("org"),
            *[F.max(F.when(now, value)).alias(name) for name, value in parts.items()],
            *[F.collect_list(F.when(~now, value)).alias(f"past_{name}") for name, value in parts.items()],
        )
    )
    usual = {name: middle(F.col(f"past_{name}")) for name in parts}
    rows = history.withColumn("usual", usual["total"]).withColumn("spread", middle(F.transform("past_total", lambda t: F.abs(t - F.col("usual")))))
    off = {name: F.abs(F.col(name) - usual[name]) for name in parts}
    return rows.filter(off["total"] > times * F.col("spread")).select(
        "level", "org_id", "org", "total", F.col("usual").cast(AMOUNT).alias("usual"), F.col("spread").cast(AMOUNT).alias("spread"),
        F.when(off["fees"] >= off["premiums"], "fees").otherwise("premiums").alias("reason"),
    )
