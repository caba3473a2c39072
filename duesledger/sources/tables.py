"""Input tables, read as Parquet with their declared schemas.

A declared schema keeps a run from silently changing types when an export
changes, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from duesledger.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, src: str, name: str) -> DataFrame:
    """Read one input table ``name`` from folder ``src`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(os.path.join(src, f"{name}.parquet"))


class SettlementTables:
    """The input tables of one administration export, loaded on first use.

    ``partners`` is the full partner table: members and organisations share
    one id space, and every lookup by id (branch, recruiter, umbrella) goes
    against both. ``members`` and ``organisations`` are the two parts.
    Any table can be replaced, for instance by membership lines as they stood
    on an earlier date, with :meth:`replace`.
    """

    def __init__(self, spark: SparkSession, src: str | None, **tables: DataFrame):
        self.spark = spark
        self.src = src
        self._tables: dict[str, DataFrame] = dict(tables)

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.src is None:
                raise KeyError(f"table {name} was not given")
            self._tables[name] = read_table(self.spark, self.src, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "SettlementTables":
        """A copy with some tables replaced; the others are shared."""
        merged = dict(self._tables)
        merged.update(tables)
        merged.pop("all_partners", None)
        return SettlementTables(self.spark, self.src, **merged)

    @property
    def members(self) -> DataFrame:
        return self._get("partners")

    @property
    def organisations(self) -> DataFrame:
        return self._get("organisations")

    @property
    def partners(self) -> DataFrame:
        """Members and organisations together: the table every id lookup uses."""
        if "all_partners" not in self._tables:
            self._tables["all_partners"] = self.members.unionByName(self.organisations)
        return self._tables["all_partners"]

    @property
    def lines(self) -> DataFrame:
        return self._get("membership_lines")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def payments(self) -> DataFrame:
        return self._get("payments")

    @property
    def calendar_overrides(self) -> DataFrame:
        return self._get("calendar_overrides")

    @property
    def umbrella_rules(self) -> DataFrame:
        return self._get("umbrella_rules")
