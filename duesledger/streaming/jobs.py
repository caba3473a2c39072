"""Streaming settlement jobs.

- :func:`deduplicate_lines`: deliver each exported line once, however late
  its repeated copy arrives (the delivered ids are kept as state).
- :func:`maintain_paid_profiles`: keep each member's first paid date, last
  paid end, paid line count and renewal years up to date. Each batch's
  changed members are appended to a change table under the batch id, so a
  replayed batch replaces its own rows; the current profile of a member is
  the combination of all its versions (dates only move one way, counts and
  year sets only grow).
- After every batch an optional publisher rebuilds a result from the
  current profiles and the static tables (new-member counts, statement).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duesledger.config import DEFAULT_RULES, SettlementRules
from duesledger.operators.calendar import SettlementRuns
from duesledger.operators.cohorts import renewal_years
from duesledger.operators.lines import paid_membership_lines
from duesledger.plans.storage import new_version, partition_path, partition_values, store_once, write_partitions
from duesledger.schemas import MEMBERSHIP_LINE

DEDUPLICATED_LINE = T.StructType(
    [f for f in MEMBERSHIP_LINE.fields if f.name not in ("date_cancel", "member_price")]
)


def line_stream(spark: SparkSession, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Membership line files matching ``pattern`` as a stream, with the declared schema.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(MEMBERSHIP_LINE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def deduplicate_lines(lines: DataFrame, sink: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Append each line id once to the Parquet table ``sink``.

    The file sink commits each batch exactly once through its own log, and
    the set of delivered line ids lives in the checkpoint, so later copies
    are dropped whenever they arrive, also after a restart.
    """
    writer = (
        lines.select("line_id", "partner_id", "product_id", "date_from", "date_to", "state", "created_at")
        .dropDuplicates(["line_id"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_caught_up:
        _run(query)
    return query


def paid_profiles(lines: DataFrame, products: DataFrame, runs: SettlementRuns, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Streaming aggregate per member of its paid membership lines, each line counted once.

    The renewal years of a line are expanded (at most one row per run year);
    only a line's first expanded row counts towards ``paid_lines``, and the
    year set is bounded by the run years, so the state per member stays
    small however many lines a member has.
    """
    paid = paid_membership_lines(lines, products, rules).dropDuplicates(["line_id"])
    years = renewal_years(F.col("date_from"), F.col("date_to"), runs.first_year, runs.last_year)
    return (
        paid.select("partner_id", "date_from", "date_to", F.posexplode_outer(years).alias("pos", "year"))
        .groupBy("partner_id")
        .agg(
            F.min("date_from").alias("first_paid"),
            F.max("date_to").alias("last_paid_to"),
            F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("paid_lines"),
            F.array_sort(F.collect_set("year")).alias("renewal_years"),
        )
    )


def current_profiles(spark: SparkSession, changes: str, snapshots: str | None = None) -> DataFrame:
    """The latest profile of every member.

    Combines the latest compacted snapshot (if any) with the changes of
    later batches, so the work per read stays bounded by the snapshot size
    plus the changes since it was taken.
    """
    versions = spark.read.parquet(changes)
    taken = [int(v) for v in partition_values(spark, snapshots, "upto")] if snapshots else []
    if taken:
        latest = max(taken)
        snapshot = spark.read.parquet(partition_path(snapshots, upto=latest)).withColumn(
            "batch", F.lit(latest)
        )
        versions = versions.filter(F.col("batch") > latest).unionByName(snapshot)
    return versions.groupBy("partner_id").agg(
        F.min("first_paid").alias("first_paid"),
        F.max("last_paid_to").alias("last_paid_to"),
        F.max("paid_lines").alias("paid_lines"),
        F.max_by("renewal_years", "batch").alias("renewal_years"),
    )


def maintain_paid_profiles(
    lines: DataFrame,
    products: DataFrame,
    runs: SettlementRuns,
    changes: str,
    checkpoint: str,
    publish: Callable[[DataFrame, int], None] | None = None,
    until_caught_up: bool = True,
    rules: SettlementRules = DEFAULT_RULES,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep the member profiles current; after each batch call ``publish(profiles, batch_id)``.

    Every ``compact_every`` batches the current profiles are also written as
    a snapshot (``<changes>_snapshots/upto=<batch>``), which later reads
    start from. A replayed batch rewrites its own change partition and
    snapshot, so replays leave the same tables.
    """
    spark = lines.sparkSession
    snapshots = snapshot_path(changes)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch", F.lit(batch_id)), changes, by=("batch",))
        if (batch_id + 1) % compact_every == 0:
            compacted = current_profiles(spark, changes, snapshots).withColumn("upto", F.lit(batch_id))
            write_partitions(compacted, snapshots, by=("upto",))
        if publish is not None:
            publish(current_profiles(spark, changes, snapshots), batch_id)

    writer = (
        paid_profiles(lines, products, runs, rules)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_caught_up:
        _run(query)
    return query


def snapshot_path(changes: str) -> str:
    return changes.rstrip("/") + "_snapshots"


def membership_ends(lines: DataFrame, products: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Streaming aggregate: since when each end of a member's paid terms is known.

    Lines that are no paid terms share one row without a member, for the latest
    entry time of all lines. Repeated lines and their order change nothing.
    """
    membership = F.broadcast(products.filter("is_membership").select(F.col("id").alias("product_id"), F.lit(True).alias("counts")))
    term = F.col("counts") & (F.col("state") == F.lit(rules.paid_state)) & (F.col("date_to") >= F.col("date_from"))
    return (
        lines.join(membership, "product_id", "left")
        .select(F.when(term, F.struct("partner_id", "date_to")).alias("term"), "created_at")
        .groupBy(F.col("term.partner_id").alias("member_id"), F.col("term.date_to").alias("ended_on"))
        .agg(F.min("created_at").alias("known_from"), F.max("created_at").alias("entered_until"))
    )


def lapse_alerts(ends: DataFrame, days: int = 60) -> DataFrame:
    """Members without a later term when ``days`` days had passed since the end of the last one.

    ``ends`` has, per member and end of a term, the earliest entry time ``known_from``
    (see :func:`membership_ends`). What was entered after the alert fell due doesn't withdraw it,
    and an end entered only after its own due day raises none.
    """
    today = ends.agg(F.max("entered_until").alias("today"))
    later = Window.partitionBy("member_id").orderBy(F.desc("ended_on")).rowsBetween(Window.unboundedPreceding, -1)
    due = F.date_add("ended_on", days)
    at = due.cast("timestamp_ntz")
    return (
        ends.filter("member_id IS NOT NULL")
        .withColumn("continued_from", F.min("known_from").over(later))
        .join(F.broadcast(today), at <= F.col("today"))
        .filter((F.col("known_from") <= at) & (F.col("continued_from").isNull() | (F.col("continued_from") > at)))
        .select("member_id", "ended_on", due.alias("alert_on"))
    )


def maintain_lapse_alerts(
    lines: DataFrame, products: DataFrame, folder: str, days: int = 60, rules: SettlementRules = DEFAULT_RULES
) -> StreamingQuery:
    """Keep the alerts of :func:`lapse_alerts` current; each batch publishes them as a new version in ``folder/alerts``.

    The state is one entry time per end of a term. A batch that is repeated after a
    stop writes the same changes again, so no alert is lost or doubled.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch", F.lit(batch_id)), f"{folder}/ends", by=("batch",))
        ends = batch.sparkSession.read.parquet(f"{folder}/ends").groupBy("member_id", "ended_on")
        current = ends.agg(F.min("known_from").alias("known_from"), F.max("entered_until").alias("entered_until"))
        lapse_alerts(store_once(current), days).write.parquet(new_version(f"{folder}/alerts"))

    ends = membership_ends(lines, products, rules)
    writer = ends.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", f"{folder}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    _run(query)
    return query
