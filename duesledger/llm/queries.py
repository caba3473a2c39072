"""The corpus operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesledger.llm.decontamination import contamination
from duesledger.llm.license_scan import scan_licenses
from duesledger.llm.mixing import mix_sources
from duesledger.llm.pseudonyms import count_replaced, personal_values, pseudonym, replace_values
from duesledger.llm.repeated_lines import drop_repeated_lines
from duesledger.llm.sharding import shard_rows
from duesledger.llm.similarity_join import similar_groups
from duesledger.llm.site_style import main_texts
from duesledger.llm.source_divergence import source_divergence
from duesledger.llm.token_counts import count_tokens, read_pieces
from duesledger.llm.toxicity import toxicity_score, train_toxicity
from duesledger.llm.words import count_words


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = shard_rows(rows, "doc_id", F.col("size"), ["doc_id", "text_crc32", "size"], shards=40)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes in which sources weigh 3, 1 and 2 in turn."""
    mixed = mix_sources(_table(spark, folder, "documents"), ["doc_id"], "source", count_words(F.col("text")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The word-piece token count of every document, under the vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return _table(spark, folder, "documents").select("doc_id", count_tokens(F.col("text"), pieces).alias("n_tokens"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels nothing learns from: a fifth, by the checksum of their id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that aren't held out."""
    documents = _table(spark, folder, "documents")
    model = train_toxicity(documents, _table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in runs of ten words that it shares with a benchmark item."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links between texts that share 85% of their four-word shingles."""
    return similar_groups(_table(spark, folder, "documents"), words=4, percent=85)


def pseudonymise_documents(spark: SparkSession, folder: str, key: str = "change this key") -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms; ``n_replaced`` counts them."""
    found = _table(spark, folder, "documents").select("doc_id", "text", personal_values(F.col("text")).alias("found"))
    new = F.transform("found", lambda value: pseudonym(value, key))
    replaced = F.aggregate(F.zip_with("found", "new", count_replaced), F.lit(0), lambda total, n: total + n)
    return found.withColumn("new", new).select(
        "doc_id",
        replace_values(F.col("text"), F.col("found"), F.col("new")).alias("text"),
        F.when(F.col("text").isNotNull(), replaced).otherwise(0).cast("bigint").alias("n_replaced"),
    )


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document already has."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence(_table(spark, folder, "documents"))
