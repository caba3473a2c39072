"""Settlement configuration: the association's codes, labels and limits."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class SettlementRules:
    """Codes and labels that the settlement rules depend on.

    The defaults are those of the association's own administration.
    """

    # Archived partners still count as members for these inactive reasons
    # (a NULL reason counts as 0).
    allowed_inactive_reasons: tuple[int, ...] = (0, 2, 11)
    # Organisation types: local branch and regional umbrella.
    branch_type: int = 1
    umbrella_type: int = 7
    # Branch ids that are bookkeeping accounts, never payees (the suspense account).
    excluded_payee_ids: tuple[int, ...] = (199,)
    # State of a membership line that has been paid.
    paid_state: str = "paid"
    # Labels written into the ledger and the statement.
    unknown_label: str = "unknown"
    no_umbrella_label: str = "no umbrella"
    total_label: str = "TOTAL"
    new_label: str = "new"
    renewal_label: str = "renewal"
    # Per-member amounts are stored as decimal(3,1): a rate that rounds to
    # 100.0 or more cannot be stored and stops the run.
    rate_limit: Decimal = Decimal("99.95")

    @property
    def hidden_payee_names(self) -> tuple[str, str]:
        """Placeholder names that never appear on a statement."""
        return (self.unknown_label, self.no_umbrella_label)


DEFAULT_RULES = SettlementRules()
