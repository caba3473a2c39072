"""The settlement statement: what each payee is owed per run.

Payees are the active branches (less excluded bookkeeping accounts) at level
1 and the active regional umbrellas at level 2; they appear with zeros when
idle. A new member brought in by a recruiter earns the recruiter a premium
and nobody a fee; every other settled member earns its branch and its
umbrella a fee.

All payee figures come from one aggregation over the ledger: each ledger row
is expanded into at most three (payee, role, amount) entries and grouped by
payee. Partial aggregation happens before the shuffle, so a branch holding a
large share of all members costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.functions.money import as_amount, zero_amount
from duesledger.operators.calendar import SettlementRuns
from duesledger.schemas import AMOUNT, STATEMENT


def payee_list(partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """(level, org_id, org) of every organisation on the statement, idle or not."""
    active = F.coalesce(F.col("active"), F.lit(False))
    level = F.when(
        (F.col("org_type") == F.lit(rules.branch_type))
        & ~F.col("id").isin(*rules.excluded_payee_ids),
        F.lit(1),
    ).when(F.col("org_type") == F.lit(rules.umbrella_type), F.lit(2))
    return (
        partners.filter(active)
        .select(level.alias("level"), F.col("id").alias("org_id"), F.col("name").alias("org"))
        .filter(F.col("level").isNotNull())
    )


def is_counted(rules: SettlementRules = DEFAULT_RULES) -> Column:
    """A ledger row earns fees unless it is a new member with a recruiter."""
    recruited_new = (F.col("cohort") == F.lit(rules.new_label)) & (
        F.col("recruiter") != F.lit(rules.unknown_label)
    )
    return ~F.coalesce(recruited_new, F.lit(False))


def counted_members(ledger: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Ledger rows that earn branch and umbrella fees."""
    return ledger.filter(is_counted(rules))


def payee_figures(
    ledger: DataFrame, rules: SettlementRules = DEFAULT_RULES, by: tuple[str, ...] = ("year", "period")
) -> DataFrame:
    """Per (run, payee id): members and fees as branch, as umbrella, and recruits and premiums.

    ``by`` names the columns that tell the runs apart.
    """
    counted = is_counted(rules)
    is_new = F.col("cohort") == F.lit(rules.new_label)

    def entry(role: str, payee: str, amount: str, keep: Column) -> Column:
        return F.when(
            keep,
            F.struct(
                F.lit(role).alias("role"),
                F.col(payee).alias("payee_id"),
                F.col(amount).alias("amount"),
            ),
        )

    entries = F.array_compact(
        F.array(
            entry("branch", "branch_id", "branch_fee", counted),
            entry("umbrella", "umbrella_id", "umbrella_fee", counted),
            entry("recruiter", "recruiter_id", "premium", is_new),
        )
    )
    expanded = ledger.select(*by, F.inline(entries))

    def measures(role: str, count_name: str, sum_name: str) -> list[Column]:
        mine = F.col("role") == F.lit(role)
        return [
            F.count_if(mine).alias(count_name),
            F.sum(F.when(mine, F.col("amount"))).alias(sum_name),
        ]

    return expanded.groupBy(*by, "payee_id").agg(
        *measures("branch", "branch_members", "branch_fees"),
        *measures("umbrella", "umbrella_members", "umbrella_fees"),
        *measures("recruiter", "recruits", "premiums"),
    )


def _statement_rows(spine: DataFrame, figures: DataFrame) -> DataFrame:
    """Payee rows: figures by level, with zeros for idle payees."""
    joined = spine.join(
        figures.withColumnRenamed("payee_id", "org_id"), ["year", "period", "org_id"], "left"
    )
    as_umbrella = F.coalesce(F.col("umbrella_members"), F.lit(0)) > 0
    as_branch = (F.col("level") == 1) & (F.coalesce(F.col("branch_members"), F.lit(0)) > 0)
    members = (
        F.when(as_umbrella, F.col("umbrella_members"))
        .when(as_branch, F.col("branch_members"))
        .otherwise(F.lit(0).cast("bigint"))
    )
    fees = (
        F.when(as_umbrella, as_amount(F.col("umbrella_fees")))
        .when(as_branch, as_amount(F.col("branch_fees")))
        .otherwise(zero_amount())
    )
    premiums = F.coalesce(as_amount(F.col("premiums")), zero_amount())
    return joined.select(
        "year",
        "period",
        "level",
        "org_id",
        "org",
        members.alias("members"),
        fees.alias("fees"),
        F.coalesce(F.col("recruits"), F.lit(0).cast("bigint")).alias("recruits"),
        premiums.alias("premiums"),
    ).withColumn("total", F.coalesce(as_amount(F.col("fees") + F.col("premiums")), zero_amount()))


def visible_payees(statement: DataFrame, rules: SettlementRules = DEFAULT_RULES, level: int | None = None) -> DataFrame:
    """Hide payees named NULL or with a placeholder name; optionally one level only."""
    shown = statement.filter(
        F.col("org").isNotNull() & ~F.col("org").isin(*rules.hidden_payee_names)
    )
    return shown if level is None else shown.filter(F.col("level") == F.lit(level))


def with_grand_total(payee_rows: DataFrame, runs_rows: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Payee rows plus the level-3 TOTAL row of each run, in one aggregation.

    Grouping sets give every payee row unchanged (its own group) and the
    per-run total of fees, premiums and total in the same pass, so the
    ledger below is not evaluated a second time for the total. One empty
    placeholder row per run (from ``runs_rows``) guarantees a TOTAL row
    even for a run without any visible payee; its sums are then NULL.
    """
    keys = ["year", "period", "level", "org_id", "org", "members", "recruits"]
    placeholders = runs_rows.select(
        "year",
        "period",
        F.lit(None).cast("int").alias("level"),
        F.lit(None).cast("bigint").alias("org_id"),
        F.lit(None).cast("string").alias("org"),
        F.lit(None).cast("bigint").alias("members"),
        F.lit(None).cast(AMOUNT).alias("fees"),
        F.lit(None).cast("bigint").alias("recruits"),
        F.lit(None).cast(AMOUNT).alias("premiums"),
        F.lit(None).cast(AMOUNT).alias("total"),
    )
    rows = payee_rows.select(*placeholders.columns).unionByName(placeholders)
    grouped = rows.groupingSets([keys, ["year", "period"]], *keys).agg(
        F.sum("fees").alias("fees"),
        F.sum("premiums").alias("premiums"),
        F.sum("total").alias("total"),
        F.grouping("level").alias("is_total"),
    )
    is_total = F.col("is_total") == 1
    return typed_statement(
        grouped.filter(is_total | F.col("level").isNotNull()).select(
            "year",
            "period",
            F.when(is_total, F.lit(3)).otherwise(F.col("level")).alias("level"),
            "org_id",
            F.when(is_total, F.lit(rules.total_label)).otherwise(F.col("org")).alias("org"),
            "members",
            "fees",
            "recruits",
            "premiums",
            "total",
        )
    )


def typed_statement(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STATEMENT.fields])


def ordered_statement(statement: DataFrame) -> DataFrame:
    """Branches, then umbrellas, then the total; by name (bytes) within each level."""
    return statement.orderBy("year", "period", "level", "org", "org_id")


def settlement_statement(
    ledger: DataFrame,
    partners: DataFrame,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
    figures: DataFrame | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Statement rows of every run: visible payees and the TOTAL row.

    ``figures`` replaces the per-payee figures computed from ``ledger``
    (used by rule variants that route umbrella fees differently). Rows are
    ordered unless ``ordered`` is false, as when they are only stored.
    """
    spine = payee_list(partners, rules).select(F.inline(runs.as_column()), "level", "org_id", "org")
    figures = payee_figures(ledger, rules) if figures is None else figures
    payees = visible_payees(_statement_rows(spine, figures), rules)
    rows = with_grand_total(payees, runs.as_rows(partners.sparkSession), rules)
    return ordered_statement(rows) if ordered else rows


def name_matched_statement(
    ledger: DataFrame,
    partners: DataFrame,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """The statement with premiums and row totals matched to payees by name, not by id.

    Members and fees are matched by id as in :func:`settlement_statement`.
    Premiums are pooled per (recruiter name, premium) over all ledger rows,
    counting new members only, and given to every payee with that name; a
    payee's row total is the fees plus premiums of a payee row with its name,
    0 when NULL. Where several pools or rows share a name, a name-keyed
    update may take any of them; this takes the largest, so the result is
    repeatable.
    Namesakes therefore each receive the pooled premium
    (see :func:`duesledger.operators.audits.audit_payee_names`).
    """
    spine = payee_list(partners, rules).select(F.inline(runs.as_column()), "level", "org_id", "org")
    by_id = _statement_rows(spine, payee_figures(ledger, rules)).drop("recruits", "premiums", "total")
    pools = (
        ledger.groupBy("year", "period", "recruiter", "premium")
        .agg(F.count("new_member_id").alias("recruits"))
        .withColumn("premiums", as_amount(F.col("recruits") * F.col("premium")))
        .groupBy("year", "period", F.col("recruiter").alias("org"))
        .agg(F.max(F.struct("recruits", "premiums")).alias("pool"))
    )
    with_premiums = by_id.join(pools, ["year", "period", "org"], "left").select(
        "year",
        "period",
        "level",
        "org_id",
        "org",
        "members",
        "fees",
        F.coalesce(F.col("pool.recruits"), F.lit(0).cast("bigint")).alias("recruits"),
        F.coalesce(F.col("pool.premiums"), zero_amount()).alias("premiums"),
    )
    visible = visible_payees(with_premiums, rules)
    row_totals = visible.groupBy("year", "period", "org").agg(
        F.max(F.col("fees") + F.col("premiums")).alias("name_total")
    )
    payees = visible.join(row_totals, ["year", "period", "org"], "left").withColumn(
        "total", F.coalesce(as_amount(F.col("name_total")), zero_amount())
    ).drop("name_total")
    return ordered_statement(with_grand_total(payees, runs.as_rows(partners.sparkSession), rules))
