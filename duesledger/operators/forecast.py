"""How likely each settled member is to be settled again a year later."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.functions.dates import local_time
from duesledger.operators.lines import paid_membership_lines
from duesledger.plans.storage import store_once

TRAITS = ("is_new", "is_ahead", "has_canceled", "is_short", "log_tenure", "log_terms", "chose_branch")


def known_lines(lines: DataFrame, moment: datetime) -> DataFrame:
    """Membership lines as they were known at ``moment``: later entries are left out, later cancellations are open."""
    canceled = F.when(F.col("date_cancel") <= F.lit(moment.date()), F.col("date_cancel"))
    return lines.filter(F.col("created_at") <= local_time(moment)).withColumn("date_cancel", canceled)


def member_traits(
    ledger: DataFrame, partners: DataFrame, lines: DataFrame, products: DataFrame, year: int, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """What is known about the members of a year-end ``ledger`` that bears on their renewal.

    ``lines`` are those known at the end of ``year``. Nothing that the
    administration writes into a member's record afterwards is used.
    """
    next_start, next_cutoff = date(year + 1, 1, 1), date(year + 1, 8, 31)
    history = paid_membership_lines(lines, products, rules).groupBy(F.col("partner_id").alias("member_id")).agg(
        F.min("date_from").alias("first_paid"),
        F.max("date_to").alias("last_end"),
        # Years with a new term; repeated exports of a line don't count twice.
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.year("date_from"), F.lit(63))))).alias("terms"),
        F.coalesce(F.bool_or((F.col("date_from") <= F.lit(next_cutoff)) & (F.col("date_to") > F.lit(next_start))), F.lit(False)).alias("is_ahead"),
    )
    canceled = lines.filter(F.col("date_cancel") >= F.lit(date(year, 1, 1))).select(F.col("partner_id").alias("member_id"), F.lit(1).alias("has_canceled")).distinct()
    own = partners.select(F.col("id").alias("member_id"), F.col("chosen_branch_id").isNotNull().cast("int").alias("chose_branch"))
    return (
        ledger.select("member_id", "branch_id", (F.col("cohort") == rules.new_label).cast("int").alias("is_new"))
        .join(history, "member_id")
        .join(canceled, "member_id", "left")
        .join(own, "member_id")
        .select(
            "member_id",
            "branch_id",
            "is_new",
            F.col("is_ahead").cast("int").alias("is_ahead"),
            F.coalesce("has_canceled", F.lit(0)).alias("has_canceled"),
            F.coalesce((F.col("last_end") < F.lit(date(year, 12, 31))).cast("int"), F.lit(0)).alias("is_short"),
            F.log1p(F.greatest(F.lit(0), year - F.year("first_paid"))).alias("log_tenure"),
            F.log1p("terms").alias("log_terms"),
            "chose_branch",
        )
    )


def renewal_chances(past: DataFrame, returned: DataFrame, current: DataFrame) -> DataFrame:
    """``member_id``, ``branch_id`` and ``chance`` of every ``current`` member, learned from ``past`` ones.

    ``past`` and ``current`` come from :func:`member_traits`; ``returned`` names the past
    members (``member_id``) that were settled again. Alike members are counted
    together, so the logistic model is fitted to a small table however many
    members there are. Without past members every chance is 0.5.
    """
    outcome = past.join(returned.select("member_id", F.lit(1.0).alias("returned")), "member_id", "left").fillna(0.0, ["returned"])
    alike = store_once(outcome.groupBy(*TRAITS, "returned").agg(F.count("*").cast("double").alias("weight")))
    if alike.isEmpty():
        return current.select("member_id", "branch_id", F.lit(0.5).alias("chance"))
    assembled = VectorAssembler(inputCols=list(TRAITS), outputCol="traits")
    model = LogisticRegression(featuresCol="traits", labelCol="returned", weightCol="weight", regParam=1e-4, maxIter=50).fit(assembled.transform(alike))
    scored = model.transform(assembled.transform(current))
    return scored.select("member_id", "branch_id", vector_to_array("probability")[1].alias("chance"))
