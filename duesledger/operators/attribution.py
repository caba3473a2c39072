"""Attribution: which branch, recruiter and umbrella each settled member pays.

All lookups go against the full partner table (members and organisations),
by id, as the administration stores them: the organisation's type and
activity are not checked. Instead of joining the whole partner table five
times, a lookup table holds only the partner rows that some partner refers
to (as branch, recruiter or parent) - in practice the organisations. It is
stored once (:func:`sized_lookup`), so Spark knows its bytes and broadcasts it
while it is small; the member rows then aren't shuffled for the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.functions.money import per_member_amount, zero_fee
from duesledger.plans.storage import store_once

LINK_COLUMNS = ("default_branch_id", "chosen_branch_id", "recruiter_id", "parent_id")


def partner_lookup(partners: DataFrame) -> DataFrame:
    """Partner rows referred to by any partner link, or with id 0, plus their parent's name.

    Columns: id, name, org_type, parent_id, member_rate, recruit_rate,
    parent_found (the parent id names an existing row), parent_name.
    """
    referred = (
        partners.select(
            F.explode(F.array(*[F.col(c) for c in LINK_COLUMNS], F.lit(0).cast("bigint"))).alias("id")
        )
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    # Stored first: Spark then knows that they are few and doesn't shuffle the partner table to find their rows.
    referred = store_once(referred)
    rows = partners.select(
        "id", "name", "org_type", "parent_id", "member_rate", "recruit_rate"
    ).join(referred, "id", "left_semi")
    parents = rows.select(F.col("id").alias("parent_key"), F.col("name").alias("parent_name"))
    return (
        rows.join(parents, rows.parent_id == parents.parent_key, "left")
        .withColumn("parent_found", F.col("parent_key").isNotNull())
        .drop("parent_key")
    )


def sized_lookup(partners: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """:func:`partner_lookup`, stored once, so that Spark knows its bytes when it plans the joins with it."""
    return store_once(partner_lookup(partners))


def _role(lookup: DataFrame, role: str, *columns: str) -> DataFrame:
    """The lookup with columns prefixed by ``role``, for one self-join."""
    return lookup.select(
        F.col("id").alias(f"{role}_id"), *[F.col(c).alias(f"{role}_{c}") for c in columns]
    )


def attribute_branch(members: DataFrame, lookup: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Chosen branch, else assigned branch, else ``0`` / unknown.

    Id and name fall back separately, over the joined rows: a chosen id that
    exists nowhere falls back to the assigned branch, and a chosen row with a
    NULL name takes the assigned branch's name. Adds branch_id, branch and
    the branch row's fields (``b_*``) that the umbrella and fee need.
    """
    with_choice = members.join(
        _role(lookup, "chosen", "name"), F.col("chosen_branch_id") == F.col("chosen_id"), "left"
    ).join(_role(lookup, "assigned", "name"), F.col("default_branch_id") == F.col("assigned_id"), "left")
    with_branch = with_choice.withColumns(
        {
            "branch_id": F.coalesce("chosen_id", "assigned_id", F.lit(0).cast("bigint")),
            "branch": F.coalesce("chosen_name", "assigned_name", F.lit(rules.unknown_label)),
        }
    ).drop("chosen_id", "chosen_name", "assigned_id", "assigned_name")
    branch_row = _role(lookup, "b", "member_rate", "parent_id", "parent_found", "parent_name")
    return with_branch.join(branch_row, F.col("branch_id") == F.col("b_id"), "left")


def attribute_recruiter(members: DataFrame, lookup: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Recruiting organisation and its per-recruit premium (NULL rate is 0.0)."""
    recruiter = _role(lookup, "r", "name", "recruit_rate")
    joined = members.join(recruiter, F.col("recruiter_id") == F.col("r_id"), "left")
    found = F.col("r_id").isNotNull()
    return joined.withColumns(
        {
            "recruiter_id": F.coalesce("r_id", F.lit(0).cast("bigint")),
            "recruiter": F.coalesce("r_name", F.lit(rules.unknown_label)),
            "premium": F.when(
                found,
                per_member_amount(F.coalesce("r_recruit_rate", F.lit(0)), rules.rate_limit),
            ).otherwise(zero_fee()),
        }
    ).drop("r_id", "r_name", "r_recruit_rate")


def attribute_umbrella(members: DataFrame, lookup: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Regional umbrella: the parent of the member's branch, one level up.

    Needs :func:`attribute_branch` first. With a branch row: its parent id
    (0 when NULL) and that parent's name ('' when no such row or no name).
    Without one: a member that is itself a branch keeps its own parent, else
    0 / unknown. The umbrella fee is the umbrella row's member rate, NULL as
    0, rounded per member.
    """
    own = _role(lookup, "own_up", "name")
    joined = members.join(
        own,
        (F.col("parent_id") == F.col("own_up_id")) & (F.col("org_type") == F.lit(rules.branch_type)),
        "left",
    )
    has_branch = F.col("b_id").isNotNull()
    has_own = F.col("own_up_id").isNotNull()
    with_umbrella = joined.withColumns(
        {
            "umbrella_id": F.when(has_branch, F.coalesce("b_parent_id", F.lit(0).cast("bigint")))
            .when(has_own, F.col("own_up_id"))
            .otherwise(F.lit(0).cast("bigint")),
            "umbrella": F.when(has_branch, F.coalesce("b_parent_name", F.lit("")))
            .when(has_own, F.coalesce("own_up_name", F.lit(rules.unknown_label)))
            .otherwise(F.lit(rules.unknown_label)),
        }
    ).drop("own_up_id", "own_up_name")
    rate = _role(lookup, "u", "member_rate")
    return (
        with_umbrella.join(rate, F.col("umbrella_id") == F.col("u_id"), "left")
        .withColumn(
            "umbrella_fee",
            F.when(
                F.col("u_id").isNotNull(),
                per_member_amount(F.coalesce("u_member_rate", F.lit(0)), rules.rate_limit),
            ).otherwise(zero_fee()),
        )
        .drop("u_id", "u_member_rate")
    )


def branch_fee(rules: SettlementRules = DEFAULT_RULES):
    """The branch row's member rate per member; NULL stays NULL, no branch row gives 0.0."""
    return F.when(
        F.col("b_id").isNotNull(), per_member_amount(F.col("b_member_rate"), rules.rate_limit)
    ).otherwise(zero_fee())


def attribute(members: DataFrame, lookup: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Branch, recruiter and umbrella with their per-member amounts."""
    with_branch = attribute_branch(members, lookup, rules).withColumn("branch_fee", branch_fee(rules))
    with_umbrella = attribute_umbrella(with_branch, lookup, rules)
    return attribute_recruiter(with_umbrella, lookup, rules).drop(
        "b_id", "b_member_rate", "b_parent_id", "b_parent_found", "b_parent_name"
    )
