"""Which payments settle which purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.schemas import RATE


def payment_allocation(lines: DataFrame, payments: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """The money each paid line received, and the day on which its price was complete.

    Reconciled payments of a member and term start fill that member's lines with
    that start: the earliest payment first, into the lines in order of their id.
    One payment may fill several lines, and several payments one line. Money that
    is left over stays unused.

    Running sums place lines and payments on one scale of euros: a line ends where
    the prices up to it end, a payment where the money up to it ends. The payment
    that completes a line is then the next one on the scale, found by one sort.
    Lines without a price above 0 are complete from their start.
    """
    key = ("partner_id", "date_from")
    priced = F.coalesce("member_price", F.lit(0)) > 0
    due = (
        lines.filter(F.col("state") == F.lit(rules.paid_state))
        .dropDuplicates(["line_id"])
        .select(*key, F.lit(1).alias("side"), "line_id", F.lit(None).cast("date").alias("day"), F.col("member_price").alias("price"),
                F.when(priced, F.col("member_price")).otherwise(0).cast("decimal(38,2)").alias("euros"))
    )
    paid = payments.filter(F.col("reconciled_on").isNotNull() & (F.col("amount") > 0)).select(
        *key, F.lit(0).alias("side"), F.col("move_line_id").alias("line_id"), F.col("reconciled_on").alias("day"),
        F.lit(None).cast(RATE).alias("price"), F.col("amount").cast("decimal(38,2)").alias("euros"),
    )
    running = Window.partitionBy(*key, "side").orderBy("day", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    # From the far end: the last payment seen is the first one that reaches at least as far. It stands before a line with the same end.
    backwards = Window.partitionBy(*key).orderBy(F.desc("ends"), "side", F.desc("line_id")).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        due.union(paid)
        .withColumn("ends", F.sum("euros").over(running))
        .withColumn("completed_on", F.last("day", ignorenulls=True).over(backwards))
        .withColumn("money", F.coalesce(F.sum(F.when(F.col("side") == 0, F.col("euros"))).over(Window.partitionBy(*key)), F.lit(0)))
    )
    received = F.least("ends", "money") - F.least(F.col("ends") - F.col("euros"), F.col("money"))
    return placed.filter("side = 1").select(
        "line_id",
        *key,
        "price",
        received.cast(RATE).alias("received"),
        F.when(F.col("euros") > 0, F.col("completed_on")).otherwise(F.col("date_from")).alias("fully_paid_on"),
    )
