"""Membership lines: which terms are paid memberships, and per-member summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules


def paid_membership_lines(
    lines: DataFrame,
    products: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
    one_per_line: bool = False,
) -> DataFrame:
    """Terms that count as paid memberships.

    State exactly ``paid`` and a product flagged as a membership; a NULL or
    unknown product, or a NULL flag, does not count. Lines of ids with no
    partner row are kept, and dates are not checked. With ``one_per_line`` a
    line exported twice (same ``line_id``, identical values) is kept once;
    callers that only take minima, maxima or existence can skip that shuffle.
    """
    membership = products.filter(F.col("is_membership")).select(F.col("id").alias("product_id"))
    paid = lines.filter(F.col("state") == F.lit(rules.paid_state)).join(
        membership, "product_id", "left_semi"
    )
    return paid.dropDuplicates(["line_id"]) if one_per_line else paid


def first_paid_dates(paid_lines: DataFrame) -> DataFrame:
    """Per member: first paid term start, latest paid term end, number of paid lines.

    Over all history: a member with any earlier paid line is not new, even
    after a gap, so history must never be pruned before this step.
    """
    return paid_lines.groupBy("partner_id").agg(
        F.min("date_from").alias("first_paid"),
        F.max("date_to").alias("last_paid_to"),
        F.countDistinct("line_id").alias("paid_lines"),
    )


def cancellation_dates(lines: DataFrame) -> DataFrame:
    """Per member, the latest ``date_cancel`` of any of its lines, any state or product."""
    return (
        lines.filter(F.col("date_cancel").isNotNull())
        .groupBy("partner_id")
        .agg(F.max("date_cancel").alias("canceled_on"))
    )


def effective_payment_dates(paid_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Date each paid term was actually paid.

    Payments settle a term by member and term start; the latest reconciled
    payment date wins, else the term start. Payments are first reduced to one
    row per (member, term start), so a member with many payments cannot
    multiply the lines.
    """
    settled = (
        payments.filter(F.col("reconciled_on").isNotNull())
        .groupBy("partner_id", "date_from")
        .agg(F.max("reconciled_on").alias("last_reconciled"))
    )
    return (
        paid_lines.select("line_id", "partner_id", "date_from")
        .join(settled, ["partner_id", "date_from"], "left")
        .select(
            "line_id",
            "partner_id",
            "date_from",
            F.coalesce("last_reconciled", "date_from").alias("effective_paid_on"),
            F.col("last_reconciled").isNotNull().alias("reconciled"),
        )
    )
