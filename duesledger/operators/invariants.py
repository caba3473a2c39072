"""Control checks over a ledger and its statements, one row per run and check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.statement import is_counted

CHECKS = (
    "one_row_per_member",
    "counted_plus_recruited",
    "apr_new_within_dec",
    "total_fees",
    "total_premiums",
    "total_total",
)


def settlement_invariants(ledger: DataFrame, statement: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """(year, period, check, holds, offending) for every run present in ``statement``.

    - one_row_per_member: members with more than one ledger row;
    - counted_plus_recruited: ledger rows that are neither counted nor a recruited new member;
    - apr_new_within_dec: APR new members that are not DEC new members of the same year
      (the same figure on both periods' rows);
    - total_fees, total_premiums, total_total: TOTAL rows that differ from the sum of their column.
    """
    runs = statement.select("year", "period").distinct()
    per_member = ledger.groupBy("year", "period", "member_id").agg(F.count("*").alias("n"))
    duplicates = per_member.groupBy("year", "period").agg(F.count_if(F.col("n") > 1).alias("one_row_per_member"))
    recruited = (F.col("cohort") == F.lit(rules.new_label)) & (F.col("recruiter") != F.lit(rules.unknown_label))
    split = ledger.groupBy("year", "period").agg(
        F.abs(F.count("*") - F.count_if(is_counted(rules)) - F.count_if(recruited)).alias("counted_plus_recruited")
    )
    new = ledger.filter(F.col("cohort") == F.lit(rules.new_label)).select("year", "period", "member_id")
    spring_only = (
        new.filter(F.col("period") == "APR")
        .select("year", "member_id")
        .join(new.filter(F.col("period") == "DEC").select("year", "member_id"), ["year", "member_id"], "left_anti")
        .groupBy("year")
        .agg(F.count("*").alias("apr_new_within_dec"))
    )
    payees = statement.filter(F.col("level") < 3).groupBy("year", "period").agg(
        F.sum("fees").alias("sum_fees"), F.sum("premiums").alias("sum_premiums"), F.sum("total").alias("sum_total")
    )
    totals = (
        statement.filter(F.col("level") == 3)
        .join(payees, ["year", "period"], "left")
        .select(
            "year",
            "period",
            *[
                F.when(F.col(c).eqNullSafe(F.col(f"sum_{c}")), F.lit(0)).otherwise(F.lit(1)).alias(f"total_{c}")
                for c in ("fees", "premiums", "total")
            ],
        )
    )
    figures = (
        runs.join(duplicates, ["year", "period"], "left")
        .join(split, ["year", "period"], "left")
        .join(spring_only, "year", "left")
        .join(totals, ["year", "period"], "left")
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("offending")) for c in CHECKS]
    )
    return figures.select("year", "period", F.inline(entries)).select(
        "year", "period", "check", (F.col("offending") == 0).alias("holds"), "offending"
    )
