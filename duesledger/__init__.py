"""Membership settlement on Spark.

Classifies paying members of a nature association as new or renewing for a
settlement run (a year and a period, ``APR`` or ``DEC``), attributes each to a
branch, a recruiting organisation and a regional umbrella, applies per-member
fees and recruitment premiums in exact decimals, and builds the member ledger,
the per-payee statement, December payouts and audit reports.

Every step is a ``DataFrame -> DataFrame`` function; entry points that read
tables and write results live in :mod:`duesledger.plans`.
"""

from duesledger.config import SettlementRules
from duesledger.operators.calendar import SettlementRuns, period_calendar

__all__ = ["SettlementRules", "SettlementRuns", "period_calendar"]
