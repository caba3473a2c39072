"""Settlement runs and their date windows.

A settlement run is a (year, period) pair. Period ``APR`` is the spring
settlement, ``DEC`` the year end; DEC recomputes the whole year, so the
December payout is DEC minus APR. Every window is derived from the year with
whole-month arithmetic (``add_months`` clamps to the end of shorter months).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIODS = ("APR", "DEC")


@dataclass(frozen=True)
class SettlementRuns:
    """An ordered, duplicate-free list of (year, period) settlement runs."""

    runs: tuple[tuple[int, str], ...]

    def __post_init__(self) -> None:
        if not self.runs:
            raise ValueError("at least one settlement run is needed")
        for year, period in self.runs:
            if period not in PERIODS:
                raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
            if not isinstance(year, int) or isinstance(year, bool):
                raise ValueError(f"year must be an int, got {year!r}")
        if len(set(self.runs)) != len(self.runs):
            raise ValueError("settlement runs repeat")

    @classmethod
    def of(cls, years: int | Iterable[int], periods: str | Iterable[str] = PERIODS) -> "SettlementRuns":
        years = [years] if isinstance(years, int) else list(years)
        periods = [periods] if isinstance(periods, str) else list(periods)
        return cls(tuple((int(y), p) for y in years for p in periods))

    @property
    def first_year(self) -> int:
        return min(y for y, _ in self.runs)

    @property
    def last_year(self) -> int:
        return max(y for y, _ in self.runs)

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """The runs as a small DataFrame (year int, period string)."""
        return spark.createDataFrame(list(self.runs), "year int, period string")

    def as_column(self) -> Column:
        """The runs as a literal array of structs, for ``F.inline``."""
        return F.array(
            *[
                F.struct(F.lit(y).cast("int").alias("year"), F.lit(p).alias("period"))
                for y, p in self.runs
            ]
        )


def window_dates(year: Column, period: Column) -> dict[str, Column]:
    """The date windows of a run, as columns derived from its year and period.

    - ``new_from`` .. ``new_to``: first paid term must start here to be new
      (1 January to 30 April for APR, to 31 December for DEC);
    - ``renewal_cutoff``: a renewing term starts by 31 August;
    - ``year_start``: and ends strictly after 1 January;
    - ``tenure_before``: renewing members joined before 1 July of the year before;
    - ``renewal_from`` .. ``renewal_to``: the renewal window of the earlier
      renewal rule (APR: previous 1 September to 31 August, DEC: 1 May to 30 November);
    - ``half_year_back``: 30 June of the year before.
    """
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    year_end = F.make_date(year, F.lit(12), F.lit(31))
    spring = period == F.lit("APR")
    return {
        "year_start": year_start,
        "year_end": year_end,
        "new_from": year_start,
        "new_to": F.when(spring, F.add_months(year_end, -8)).otherwise(year_end),
        "renewal_cutoff": F.add_months(year_end, -4),
        "tenure_before": F.add_months(year_start, -6),
        "renewal_from": F.when(spring, F.add_months(year_start, -4)).otherwise(
            F.add_months(year_start, 4)
        ),
        "renewal_to": F.when(spring, F.add_months(year_end, -4)).otherwise(
            F.add_months(year_end, -1)
        ),
        "half_year_back": F.add_months(year_end, -18),
    }


def period_calendar(spark: SparkSession, runs: SettlementRuns) -> DataFrame:
    """One row per settlement run with all of its date windows."""
    rows = runs.as_rows(spark)
    return rows.withColumns(window_dates(F.col("year"), F.col("period")))


def calendar_override(calendar: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace derived renewal windows by hand-set dates.

    An override row applies to the run with the same year and period (text
    compared exactly); a non-NULL ``renewal_from`` or ``renewal_to`` replaces
    the derived date, NULL keeps it. ``overridden`` tells whether any date
    was replaced. Override rows of other runs are ignored. Repeated override
    rows are copies and count once.
    """
    hand = overrides.select(
        "year",
        "period",
        F.col("renewal_from").alias("set_from"),
        F.col("renewal_to").alias("set_to"),
    ).dropDuplicates(["year", "period"])
    joined = calendar.join(hand, ["year", "period"], "left")
    return joined.withColumns(
        {
            "overridden": F.col("set_from").isNotNull() | F.col("set_to").isNotNull(),
            "renewal_from": F.coalesce("set_from", "renewal_from"),
            "renewal_to": F.coalesce("set_to", "renewal_to"),
        }
    ).drop("set_from", "set_to")
