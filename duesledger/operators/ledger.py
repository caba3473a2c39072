"""The member ledger: one row per (run, settled member)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.attribution import attribute, sized_lookup
from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.cohorts import settled_members
from duesledger.schemas import LEDGER
from duesledger.sources.tables import SettlementTables


def ledger_types(
    attributed: DataFrame, rules: SettlementRules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Project attributed members onto the ledger's declared columns and types.

    ``keep`` names further columns of the member (such as
    ``default_branch_id``) to carry along after the ledger columns.
    """
    derived = {
        "new_member_id": F.when(
            F.col("cohort") == F.lit(rules.new_label), F.col("member_id").cast("string")
        ),
        "created_on": F.col("created_at").cast("date"),
        "active": F.col("active").cast("string"),
    }
    with_derived = attributed.withColumns(derived)
    return with_derived.select(
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in LEDGER.fields],
        *keep,
    )


def ledger_from_settled(
    settled: DataFrame,
    partners: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
    lookup: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Ledger rows of already classified members (:func:`settled_members`)."""
    lookup = sized_lookup(partners, rules) if lookup is None else lookup
    return ledger_types(attribute(settled, lookup, rules), rules, keep)


def member_ledger(
    tables: SettlementTables,
    runs: SettlementRuns,
    rules: SettlementRules = DEFAULT_RULES,
    lookup: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cohort, attribution and per-member amounts of every settled member of the runs."""
    settled = settled_members(tables.partners, tables.lines, tables.products, runs, rules)
    return ledger_from_settled(settled, tables.partners, rules, lookup, keep)
