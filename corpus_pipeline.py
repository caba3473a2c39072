"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

``run`` applies the stages in order. Each one reads what its predecessor kept,
and its result is written as a Parquet table in the session's shared folder, so
a lost executor costs only the work of the current stage.

Every stage keeps all columns of the documents. NULL and empty texts pass all
stages; so do documents without an id, of which repeated rows stay once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesledger.llm.decontamination import contamination
from duesledger.llm.mixing import take_mix
from duesledger.llm.queries import held_out
from duesledger.llm.sharding import shard_rows
from duesledger.llm.similarity_join import row_key, similar_groups
from duesledger.llm.toxicity import toxicity_score, train_toxicity
from duesledger.llm.words import count_words
from duesledger.plans.storage import store_once


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, so that no name can clash, with a ``key`` that only repeated rows share."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out(F.col("doc_id")))
    return docs.filter(toxicity_score(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles; repeated rows stay once."""
    keyed = _keyed(docs)
    groups = store_once(similar_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), words=5, percent=80))
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    repeated = store_once(
        groups.filter("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).count().filter("count > 1").select("key")
    )
    kept = keyed.join(copies.union(repeated), "key", "left_anti")
    once = keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return kept.union(once).select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item."""
    keyed = _keyed(docs)
    found = contamination(keyed.select(F.col("key").alias("doc_id"), "row.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(found.filter("n_hit > 0").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: up to twice from sources that are smaller than their weight."""
    return take_mix(docs, ["doc_id", "text"], "source", count_words(F.col("text")))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` (0 to 39, nearly equal bytes) and their ``slot`` in it."""
    return shard_rows(docs, "doc_id", F.octet_length("text") + 16, ["doc_id"], shards=40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_copies),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; returns the sharded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store_once(stage(spark, docs, sf_dir))
    return docs
