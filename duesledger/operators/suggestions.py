"""Branches proposed for settled members that have none, from where their neighbours belong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.attribution import attribute_branch
from duesledger.operators.duplicates import plain_postcode
from duesledger.operators.statement import payee_list
from duesledger.plans.storage import store_once


def branch_suggestions(
    ledger: DataFrame, members: DataFrame, partners: DataFrame, lookup: DataFrame, rules: SettlementRules = DEFAULT_RULES
) -> DataFrame:
    """For each ``ledger`` row without a branch, the one that most people at its postcode belong to.

    ``ledger`` needs the members' ``postcode``. Every row of ``members`` whose own
    branch is on the statement is a neighbour, settled or not. ``neighbours`` counts
    them and ``agreeing`` those in the suggested branch; on a tie the smallest id is
    suggested. Members without neighbours get no suggestion and zeros.
    """
    branches = store_once(payee_list(partners, rules).filter("level = 1").select(F.col("org_id").alias("branch_id"), F.col("org").alias("suggested")))
    homes = attribute_branch(members.select("postcode", "chosen_branch_id", "default_branch_id"), lookup, rules)
    # Counted per postcode and branch first, so a postcode where a third of all members live is no larger than others.
    counted = (
        homes.groupBy(plain_postcode(F.col("postcode")).alias("at"), "branch_id")
        .agg(F.count("*").alias("n"))
        .filter("at IS NOT NULL")
        .join(branches, "branch_id")
    )
    best = F.max(F.struct("n", (-F.col("branch_id")).alias("order"), "suggested"))
    postcodes = store_once(counted.groupBy("at").agg(best.alias("best"), F.sum("n").alias("neighbours")))
    without = ledger.filter("branch_id = 0").select("member_id", plain_postcode(F.col("postcode")).alias("at"))
    return without.join(postcodes, "at", "left").select(
        "member_id",
        (-F.col("best.order")).alias("suggested_id"),
        "best.suggested",
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("agreeing"),
        F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
    )
