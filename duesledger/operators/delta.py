"""December payout: the DEC statement minus the APR statement of the same year.

DEC recomputes the whole year from current data, so what is still owed in
December is the difference. A payee missing on one side counts as zeros
there; a NULL ``fees`` on either side stays NULL. Differences may be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.schemas import AMOUNT, PAYOUT

MEASURES = ("members", "fees", "recruits", "premiums", "total")


def settlement_delta(december: DataFrame, april: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Per year and payee (level 1 or 2), and a TOTAL row per year: DEC minus APR."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            F.col("year").alias(f"{tag}_year"),
            F.col("level").alias(f"{tag}_level"),
            F.col("org_id").alias(f"{tag}_org_id"),
            F.col("org").alias(f"{tag}_org"),
            F.lit(True).alias(f"{tag}_present"),
            *[F.col(m).alias(f"{tag}_{m}") for m in MEASURES],
        )

    dec, apr = side(december, "dec"), side(april, "apr")
    # The TOTAL row has a NULL org_id, so the key compares NULL-safely.
    joined = dec.join(
        apr,
        (F.col("dec_year") == F.col("apr_year"))
        & (F.col("dec_level") == F.col("apr_level"))
        & F.col("dec_org_id").eqNullSafe(F.col("apr_org_id")),
        "full",
    )
    year = F.coalesce(F.col("dec_year"), F.col("apr_year"))
    level = F.coalesce(F.col("dec_level"), F.col("apr_level"))
    is_total = level == F.lit(3)

    def value(tag: str, measure: str):
        present = F.coalesce(F.col(f"{tag}_present"), F.lit(False))
        zero = F.lit(0).cast(AMOUNT) if measure in ("fees", "premiums", "total") else F.lit(0).cast("bigint")
        return F.when(present, F.col(f"{tag}_{measure}")).otherwise(zero)

    diffs = {
        m: F.when(is_total & F.lit(m in ("members", "recruits")), F.lit(None)).otherwise(
            value("dec", m) - value("apr", m)
        )
        for m in MEASURES
    }
    result = joined.select(
        year.alias("year"),
        level.alias("level"),
        F.coalesce(F.col("dec_org_id"), F.col("apr_org_id")).alias("org_id"),
        F.coalesce(F.col("dec_org"), F.col("apr_org")).alias("org"),
        *[diffs[m].alias(m) for m in MEASURES],
    )
    return result.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAYOUT.fields])


def ordered_payout(payout: DataFrame) -> DataFrame:
    return payout.orderBy("year", "level", "org", "org_id")
