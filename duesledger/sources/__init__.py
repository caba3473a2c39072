"""Reading the administration's tables and writing settlement results."""

from duesledger.sources.tables import SettlementTables, read_table

__all__ = ["SettlementTables", "read_table"]
