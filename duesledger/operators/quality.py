"""Data-quality reports and staging of the exported membership lines.

Lookups of partner ids go through the distinct ids the lines or links refer
to: those are found missing against the partner table once, and only the
(few) missing ids are matched back, so the large tables are never shuffled
by partner id for a quality check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.plans.storage import store_once

LINE_CHECKS = (
    "repeated_export",
    "null_date_to",
    "date_to_before_from",
    "null_product",
    "unknown_product",
    "unknown_partner",
    "null_state",
    "entered_late",
)

# Quarantine reasons of staged lines, in the order they are tested.
QUARANTINE_REASONS = (
    "null_date_to",
    "date_to_before_from",
    "null_product",
    "unknown_product",
    "unknown_partner",
)

# Lines whose copies one task looks for: its memory stays the same however long the export is.
LINES_PER_TASK = 250_000

PARTNER_CHECKS = (
    "null_active",
    "null_member_since",
    "stale_reason",
    "dangling_default_branch",
    "dangling_chosen_branch",
    "dangling_recruiter",
    "branch_not_type_1",
    "postcode_not_4_digits",
)


def missing_ids(ids: DataFrame, partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """The distinct values of ``ids.id`` that name no partner row.

    They are stored, so that Spark knows how few they are and doesn't shuffle the large tables to match them.
    """
    distinct = ids.filter(F.col("id").isNotNull()).distinct()
    return store_once(distinct.join(partners.select("id"), "id", "left_anti"))


def line_flags(lines: DataFrame, products: DataFrame, partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Each line with one boolean column per line check (except repeated exports)."""
    product_ids = products.select(F.col("id").alias("known_product"))
    unknown_partners = missing_ids(lines.select(F.col("partner_id").alias("id")), partners, rules).select(
        F.col("id").alias("unknown_partner_id")
    )
    flagged = lines.join(product_ids, F.col("product_id") == F.col("known_product"), "left").join(
        unknown_partners, F.col("partner_id") == F.col("unknown_partner_id"), "left"
    )
    checks: dict[str, Column] = {
        "null_date_to": F.col("date_to").isNull(),
        "date_to_before_from": F.coalesce(F.col("date_to") < F.col("date_from"), F.lit(False)),
        "null_product": F.col("product_id").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("known_product").isNull(),
        "unknown_partner": F.col("unknown_partner_id").isNotNull(),
        "null_state": F.col("state").isNull(),
        "entered_late": F.coalesce(
            F.col("created_at") > F.date_add("date_from", 60).cast("timestamp_ntz"), F.lit(False)
        ),
    }
    return flagged.withColumns(checks).drop("known_product", "unknown_partner_id")


def _check_rows(counts: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Turn one row of per-check counts into one row per check."""
    entries = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("failing")) for n in names])
    return counts.select(F.inline(entries))


def membership_line_checks(lines: DataFrame, products: DataFrame, partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """How many lines fail each check: copies beyond the first, and distinct lines per check.

    Lines are first reduced to one row per ``line_id`` with its number of copies
    and, as bits of one number, the checks that it fails; these are then counted.
    """
    flagged = line_flags(lines, products, partners, rules)
    bits = {name: 1 << i for i, name in enumerate(LINE_CHECKS[1:])}
    failed = sum((F.when(F.col(name), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    tasks = lines.count() // LINES_PER_TASK + 1
    per_line = (
        flagged.select("line_id", failed.alias("failed"))
        .repartition(tasks, "line_id")
        .groupBy("line_id")
        .agg(F.count("*").alias("copies"), F.bit_or("failed").alias("failed"))
    )
    counts = per_line.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_export"),
        *[F.count_if(F.col("failed").bitwiseAND(bit) != 0).alias(name) for name, bit in bits.items()],
    )
    return _check_rows(counts, LINE_CHECKS)


def stage_membership_lines(lines: DataFrame, products: DataFrame, partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct line once, with the ``reason`` why it can't be used: NULL, or the first that applies of :data:`QUARANTINE_REASONS`."""
    flagged = line_flags(lines.dropDuplicates(["line_id"]), products, partners, rules)
    reason = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in QUARANTINE_REASONS])
    return flagged.select(*lines.columns, reason.alias("reason"))


def partner_checks(members: DataFrame, partners: DataFrame, lookup: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Counts of member records whose status, dates, links or postcode would disturb settlement.

    ``members`` is the members' table, ``partners`` the full partner table
    and ``lookup`` its rows referred to by links
    (:func:`duesledger.operators.attribution.partner_lookup`).
    """
    link_columns = ("default_branch_id", "chosen_branch_id", "recruiter_id")
    targets = members.select(F.explode(F.array(*[F.col(c) for c in link_columns])).alias("id"))
    missing = missing_ids(targets, partners, rules)
    flagged = members
    for column in link_columns:
        flagged = flagged.join(
            missing.select(F.col("id").alias(f"missing_{column}")),
            F.col(column) == F.col(f"missing_{column}"),
            "left",
        )
    assigned = lookup.select(F.col("id").alias("assigned_id"), F.col("org_type").alias("assigned_type"))
    flagged = flagged.join(assigned, F.col("default_branch_id") == F.col("assigned_id"), "left")
    four_digits = F.coalesce(F.col("postcode").rlike("^[0-9]{4}$") & (F.length("postcode") == 4), F.lit(False))
    checks = {
        "null_active": F.col("active").isNull(),
        "null_member_since": F.col("member_since").isNull(),
        "stale_reason": F.coalesce(F.col("active") & F.col("inactive_reason").isNotNull(), F.lit(False)),
        "dangling_default_branch": F.col("missing_default_branch_id").isNotNull(),
        "dangling_chosen_branch": F.col("missing_chosen_branch_id").isNotNull(),
        "dangling_recruiter": F.col("missing_recruiter_id").isNotNull(),
        # A row of another type, or a member row without a type, is not a branch.
        "branch_not_type_1": F.col("assigned_id").isNotNull()
        & ~F.coalesce(F.col("assigned_type") == F.lit(rules.branch_type), F.lit(False)),
        "postcode_not_4_digits": ~four_digits,
    }
    counts = flagged.agg(*[F.count_if(expr).alias(name) for name, expr in checks.items()])
    return _check_rows(counts, PARTNER_CHECKS)
