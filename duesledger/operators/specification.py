"""What a payee's amount on the statement consists of, member by member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.statement import counted_members, is_counted, payee_list, visible_payees
from duesledger.plans.storage import store_once


def statement_specification(ledger: DataFrame, partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """One row per payee and member that it is paid for, for a ``ledger`` of one run.

    ``kind`` is ``fee`` for a counted member of the branch or umbrella, and
    ``premium`` for a new member that the payee recruited. A branch that serves as
    some member's umbrella is paid as an umbrella, as on the statement. Per payee
    the rows of each kind number the statement's members and recruits and add up
    to its fees and premiums. The ledger is read twice, so pass a stored one.
    """
    umbrellas = counted_members(ledger, rules).select(F.col("umbrella_id").alias("org_id"), F.lit("umbrella").alias("as_umbrella")).distinct()
    # Organisations only. Stored, so that Spark knows their size when it joins the ledger with them.
    payees = store_once(
        visible_payees(payee_list(partners, rules), rules)
        .join(umbrellas, "org_id", "left")
        .withColumn("fee_role", F.coalesce("as_umbrella", F.when(F.col("level") == 1, F.lit("branch"))))
        .drop("as_umbrella")
    )

    def entry(role: str, payee: str, amount: str, applies: Column) -> Column:
        return F.when(applies, F.struct(F.lit(role).alias("role"), F.col(payee).alias("org_id"), F.col(amount).alias("amount")))

    entries = F.array(
        entry("branch", "branch_id", "branch_fee", is_counted(rules)),
        entry("umbrella", "umbrella_id", "umbrella_fee", is_counted(rules)),
        entry("recruiter", "recruiter_id", "premium", F.col("cohort") == F.lit(rules.new_label)),
    )
    premium = F.col("role") == "recruiter"
    return (
        ledger.select("member_id", "cohort", F.inline(F.array_compact(entries)))
        .join(payees, "org_id")
        .filter(premium | (F.col("role") == F.col("fee_role")))
        .select("level", "org_id", "org", "member_id", F.when(premium, "premium").otherwise("fee").alias("kind"), "cohort", "amount")
    )
