"""The organisation tree: everyone's ancestors, and amounts rolled up to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesledger.plans.storage import store_once
from duesledger.schemas import AMOUNT


def ancestors(partners: DataFrame, start: DataFrame) -> DataFrame:
    """Every row that ``start`` (``id``) reaches by following parents, itself included, with its ``distance``.

    Pointers are doubled: each round joins the ancestors found so far with links
    twice as long as those of the round before, so a chain of a thousand levels
    takes ten rounds. A parent that exists nowhere ends a chain. On a cycle every
    row is an ancestor of every other once, at its shortest distance.
    """
    ids = partners.select(F.col("id").alias("to_id"))
    links = store_once(
        partners.filter("parent_id IS NOT NULL").select(F.col("id").alias("from_id"), F.col("parent_id").alias("to_id")).join(ids, "to_id", "left_semi")
    )
    found = store_once(start.select("id", F.col("id").alias("ancestor_id"), F.lit(0).alias("distance")).distinct())
    known, length = found.count(), 1
    while True:
        further = found.join(links, F.col("ancestor_id") == F.col("from_id")).select("id", F.col("to_id").alias("ancestor_id"), F.col("distance") + length)
        found = store_once(found.union(further).groupBy("id", "ancestor_id").agg(F.min("distance").alias("distance")))
        before, known = known, found.count()
        if known == before:
            return found
        half = links.select(F.col("from_id").alias("middle"), F.col("to_id").alias("end"))
        links = store_once(links.join(half, F.col("to_id") == F.col("middle")).select("from_id", F.col("end").alias("to_id")))
        length *= 2


def hierarchy_totals(statement: DataFrame, partners: DataFrame) -> DataFrame:
    """Statement totals rolled up the whole tree: every row with a payee at or below it.

    ``own_total`` is the row's own amount (0.0 if it isn't a payee), ``tree_total``
    that of all ``payees`` under it, each counted once. ``statement`` is that of one run.
    """
    payees = store_once(statement.filter("level < 3").select(F.col("org_id").alias("id"), "total"))
    rolled = (
        ancestors(partners, payees)
        .join(payees, "id")
        .groupBy(F.col("ancestor_id").alias("org_id"))
        .agg(
            F.count("*").alias("payees"),
            F.coalesce(F.sum(F.when(F.col("distance") == 0, F.col("total"))), F.lit(0)).cast(AMOUNT).alias("own_total"),
            F.sum("total").cast(AMOUNT).alias("tree_total"),
        )
    )
    names = partners.select(F.col("id").alias("org_id"), F.col("name").alias("org"))
    return names.join(store_once(rolled), "org_id").select("org_id", "org", "payees", "own_total", "tree_total")


def hierarchy_depth(partners: DataFrame) -> DataFrame:
    """Where the parent chain of every row with a parent ends.

    ``depth`` is the number of links to existing rows, ``top_id`` the last new row
    reached, and ``outcome`` what follows it: ``root`` (no parent), ``dangling`` (a
    parent that exists nowhere) or ``cycle`` (a row already visited).
    """
    below = partners.filter("parent_id IS NOT NULL").select("id")
    ends = store_once(
        ancestors(partners, below).groupBy(F.col("id").alias("org_id")).agg(F.max(F.struct("distance", "ancestor_id")).alias("last"))
    ).select("org_id", F.col("last.distance").alias("depth"), F.col("last.ancestor_id").alias("top_id"))
    # Only the rows that chains end in are looked up.
    tops = partners.join(ends.select(F.col("top_id").alias("id")).distinct(), "id", "left_semi").select("id", "parent_id")
    parents = partners.join(tops.select(F.col("parent_id").alias("id")).distinct(), "id", "left_semi").select(F.col("id").alias("found_id"))
    outcome = F.when(F.col("parent_id").isNull(), "root").when(F.col("found_id").isNull(), "dangling").otherwise("cycle")
    tops = tops.join(parents, F.col("parent_id") == F.col("found_id"), "left").select(F.col("id").alias("top_id"), outcome.alias("outcome"))
    return ends.join(tops, "top_id").select("org_id", "depth", "top_id", "outcome")
