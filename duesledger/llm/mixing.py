"""Mixing sources to target weights with hash-threshold histograms.

How much each source contributes is set by its weight, up to a limit of
repeats. Which of its rows make up that amount is decided by a hash of the row:
sizes are summed by source and hash bucket, the bucket in which the running sum
passes the budget is split once more, and all rows below the resulting
threshold are taken. Nothing is sorted, and a rerun takes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesledger.plans.storage import store_once

#: Buckets per level; two levels tell apart about 17 million parts of a source.
BUCKETS = 4096


#: Holds a whole row while it is placed.
KEPT_ROW = "whole row, kept as one column"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and the ``target`` it contributes.

    Sources in code point order (NULL last) take ``weights`` in turn and share
    ``share`` times the total size by weight. A target stops at ``most`` times
    the source's own size, and the excess is shared again by weight until no
    target is above its limit. That leaves ``min(limit, level * weight)`` with
    one common level: the highest one reached when sources are filled up in
    order of ``limit / weight``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so an ordering over all of them is small.
    position = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position + 1).cast("int"))
    ).withColumn("limit", most * F.col("source_size"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    budget_left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighted.withColumn("level", budget_left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _cut(histogram: DataFrame, bucket: str, start: Column) -> DataFrame:
    """``histogram`` with the running size before each bucket, counted from ``start``."""
    earlier = Window.partitionBy("source").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return histogram.withColumn("before", start + F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))


def _place(rows: DataFrame, key: list[str], source: str, size: Column) -> DataFrame:
    """``rows`` with ``_source``, ``_size`` and their place (``_bucket``, ``_part``) by the hash of ``key``."""
    hashed = F.xxhash64(*key)
    return rows.withColumns(
        {
            "_source": F.col(source),
            "_size": F.coalesce(size.cast("bigint"), F.lit(0)),
            "_bucket": F.pmod(hashed, F.lit(BUCKETS)).cast("int"),
            "_part": F.pmod(F.shiftright(hashed, 12), F.lit(BUCKETS)).cast("int"),
        }
    )


def _thresholds(placed: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One stored row per source: ``cut_source``, ``source_size``, ``target``, ``whole`` and the place up to which rows are taken once more."""
    sizes = placed.select(F.col("_source").alias("source"), F.col("_size").alias("size"), "_bucket", "_part")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = store_once(
        source_targets(sizes, weights, share, most)
        .withColumn("whole", whole.cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )

    # First level: the bucket of each source in which the running size passes the rest.
    histogram = sizes.groupBy("source", F.col("_bucket").alias("bucket")).agg(F.sum("size").alias("bucket_size"))
    passed = _cut(histogram, "bucket", F.lit(0)).withColumnRenamed("source", "_source")
    edge = store_once(
        passed.join(budgets, F.col("_source").eqNullSafe(F.col("source")))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bucket_size")))
        .select("source", F.col("bucket").alias("edge"), F.col("before").alias("edge_before"), "rest")
    )
    # Second level: only rows of that bucket; a part is taken if more than half of it fits.
    parts = (
        sizes.join(edge, sizes["source"].eqNullSafe(edge["source"]) & (sizes["_bucket"] == edge["edge"]))
        .groupBy(sizes["source"], F.col("_part").alias("part"))
        .agg(F.sum("size").alias("bucket_size"), F.first("edge_before").alias("edge_before"), F.first("rest").alias("rest"))
    )
    last = (
        _cut(parts, "part", F.col("edge_before"))
        .filter(F.col("before") + F.col("bucket_size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("part").alias("last_part"))
    )
    cuts = budgets.alias("b").join(edge.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left").join(
        last.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left"
    )
    return store_once(
        cuts.select(
            F.col("b.source").alias("cut_source"),
            "source_size",
            "target",
            "whole",
            # A source whose copies reach its target exactly gives nothing more, also no rows of size 0.
            F.when(F.col("b.rest") > 0, F.coalesce("edge", F.lit(0))).otherwise(0).alias("edge"),
            F.when(F.col("b.rest") > 0, F.coalesce("last_part", F.lit(-1))).otherwise(-1).alias("last_part"),
        )
    )


def _copies(cut: str = "") -> Column:
    """How often a placed row joined to its source's thresholds (columns behind the prefix ``cut``) is taken."""
    edge = F.col(f"{cut}edge")
    at_edge = (F.col("_bucket") == edge) & (F.col("_part") <= F.col(f"{cut}last_part"))
    return F.col(f"{cut}whole") + ((F.col("_bucket") < edge) | at_edge).cast("int")


def mix_sources(
    rows: DataFrame,
    key: list[str],
    source: str,
    size: Column,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """For each row: the ``key`` columns, ``size``, ``source``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the row: the whole number of times
    that its source fits into the source's target, and once more when its hash
    lies below the source's threshold. Rows equal in ``key`` are taken alike.
    NULL sizes count as 0; NULL is a source of its own; an empty table gives no rows.
    """
    placed = store_once(_place(rows, key, source, size).select(*key, "_source", "_size", "_bucket", "_part"))
    cuts = _thresholds(placed, weights, share, most)
    return placed.join(cuts, F.col("_source").eqNullSafe(F.col("cut_source"))).select(
        *key,
        F.col("_size").alias("size"),
        F.col("_source").alias("source"),
        "source_size",
        "target",
        _copies().alias("copies"),
    )


def take_mix(
    rows: DataFrame,
    key: list[str],
    source: str,
    size: Column,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """``rows``, each as often as the mix of ``mix_sources`` takes it.

    The thresholds (one row per source) come to the rows, which stay where they are.
    """
    # The row travels as one column, and so do the thresholds: no name can clash.
    whole = rows.withColumn(KEPT_ROW, F.struct("*"))
    placed = _place(whole, key, source, size).select(F.col(KEPT_ROW).alias("row"), "_source", "_size", "_bucket", "_part")
    cuts = _thresholds(store_once(placed.select("_source", "_size", "_bucket", "_part")), weights, share, most)
    cuts = cuts.select(F.struct("*").alias("cut"))
    taken = placed.join(cuts, F.col("_source").eqNullSafe(F.col("cut.cut_source"))).withColumn("copies", _copies("cut."))
    return taken.filter("copies > 0").select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
