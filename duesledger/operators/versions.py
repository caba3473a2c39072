"""Every version of a member's cohort, with the time at which it held."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.functions.dates import local_time
from duesledger.operators.calendar import SettlementRuns, window_dates
from duesledger.operators.cohorts import eligible_partners, renewal_year_bits, run_cohort
from duesledger.operators.lines import paid_membership_lines


def cohort_versions(
    partners: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """The cohort of each member at any moment, from the lines entered until then.

    One row per run, member and unbroken time with the same cohort, from
    ``valid_from`` until before ``valid_to`` (NULL: until now). Times without a cohort
    have no row. Lines entered at the same moment become known together.

    A member's first paid date can only move back and its renewal years can only
    grow as lines come in, so running minima and unions over the entry times
    give all versions in one pass, without settling anew for each moment.
    """
    span = (runs.first_year, runs.last_year)
    entered = (
        paid_membership_lines(lines, products, rules)
        .select("partner_id", "created_at", "date_from", renewal_year_bits(F.col("date_from"), F.col("date_to"), *span).alias("years"))
        .groupBy("partner_id", "created_at")
        .agg(F.min("date_from").alias("first_paid"), F.bit_or("years").alias("years"))
    )
    so_far = Window.partitionBy("partner_id").orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    members = eligible_partners(partners, rules).select(F.col("id").alias("partner_id"), "member_since")
    known = (
        entered.select("partner_id", "created_at", F.min("first_paid").over(so_far).alias("first_paid"), F.bit_or("years").over(so_far).alias("years"))
        .join(members, "partner_id")
        .select("*", F.inline(runs.as_column()))
        .withColumns(window_dates(F.col("year"), F.col("period")))
        .withColumn("cohort", run_cohort(F.getbit("years", F.col("year") - runs.first_year) == 1, rules))
    )
    in_order = Window.partitionBy("partner_id", "year", "period").orderBy("created_at")
    changes = known.withColumn("before", F.lag("cohort").over(in_order)).filter(~F.col("cohort").eqNullSafe(F.col("before")))
    return (
        changes.withColumn("valid_to", F.lead("created_at").over(in_order))
        .filter("cohort IS NOT NULL")
        .select("year", "period", F.col("partner_id").alias("member_id"), "cohort", F.col("created_at").alias("valid_from"), "valid_to")
    )


def cohort_drift(versions: DataFrame, moment: datetime) -> DataFrame:
    """Members whose cohort at ``moment`` differs from that of now, NULL for none. ``versions`` are those of one run."""
    at = local_time(moment)
    then = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return (
        versions.groupBy("member_id")
        .agg(
            F.max(F.when(then, F.col("cohort"))).alias("then_cohort"),
            F.max(F.when(F.col("valid_to").isNull(), F.col("cohort"))).alias("now_cohort"),
        )
        .filter(~F.col("then_cohort").eqNullSafe(F.col("now_cohort")))
    )
