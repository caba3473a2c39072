"""Benchmark decontamination with a positional inverted index.

The index holds postings (term, document, position) of the corpus for the terms
that a search needs. A phrase is found from its two
rarest terms: their posting lists are shifted by the terms' offsets in the
phrase and intersected, which leaves few places, and each of those is compared
with the whole phrase. Common words, however frequent, are only read in
phrases that have nothing rarer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesledger.llm.words import lower_ascii, split_words
from duesledger.plans.storage import store_once

#: Every ASCII character except digits and lower-case letters ends a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms_of(text: Column) -> Column:
    """The lower-cased words of ``text`` as the index has them."""
    return split_words(lower_ascii(text), SEPARATORS)


def phrase_windows(items: DataFrame, length: int = 10) -> DataFrame:
    """The different runs of ``length`` consecutive words: ``phrase`` (array) and ``item_ids`` that contain it.

    An item with fewer words, but not none, is one phrase as a whole.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), terms_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        words.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(length)).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def rarest_terms(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` (``phrase_id``, ``phrase``) with their rarest and second rarest term and those terms' offsets.

    Terms are counted over all documents. Phrases with a term that no document
    has are left out; a phrase of one word has the same term twice.
    """
    terms = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    # Stored, so that Spark knows how few these are and filters the corpus where it is read.
    needed = store_once(terms.select("term").distinct())
    counts = (
        documents.select(F.explode(terms_of(F.col("text"))).alias("term"))
        .join(needed, "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )
    ranked = (
        terms.join(counts, "term", "left")
        .groupBy("phrase_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("ranked"))
        .filter(F.col("ranked")[0]["n"] > 0)
    )
    first, second = F.col("ranked")[0], F.col("ranked")[F.least(F.size("ranked"), F.lit(2)) - 1]
    return phrases.join(
        ranked.select(
            "phrase_id",
            first["term"].alias("first_term"),
            first["offset"].alias("first_offset"),
            second["term"].alias("second_term"),
            second["offset"].alias("second_offset"),
        ),
        "phrase_id",
    )


def index_postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored index: ``term``, ``doc_id`` and ``position`` (from 0) of every occurrence of ``terms`` (column ``term``)."""
    wanted = store_once(terms.select("term").distinct())
    words = documents.select("doc_id", F.posexplode(terms_of(F.col("text"))).alias("position", "term"))
    return store_once(words.join(wanted, "term", "left_semi"))


def find_phrases(documents: DataFrame, items: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """Where phrases of ``items`` (``item_id``, ``text``) occur in ``documents`` (``doc_id``, ``text``).

    Returns the matches: ``doc_id``, ``start``, ``n_words``, ``item_ids`` and
    ``exact``. With a ``slop``, places where the two rarest terms stand up to
    that many words nearer or farther than in the phrase are returned too, with
    ``exact`` false. NULL and empty texts have no words; items without words
    match nothing. Each ``doc_id`` has to stand for one text.
    """
    phrases = store_once(phrase_windows(items, length).withColumn("phrase_id", F.monotonically_increasing_id()))
    probes = store_once(rarest_terms(documents, phrases))
    terms = probes.select(F.explode(F.array("first_term", "second_term")).alias("term")).distinct()
    index = index_postings(documents, terms)

    starts = index.join(probes, index["term"] == probes["first_term"]).select(
        "doc_id",
        "phrase_id",
        "second_term",
        (F.col("position") - F.col("first_offset")).alias("start"),
        F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift"),
        "second_offset",
    )
    starts = starts.filter("start >= 0").withColumn("position", F.col("start") + F.col("second_offset") + F.col("shift"))
    seconds = index.withColumnRenamed("term", "second_term")
    places = (
        starts.join(seconds, ["doc_id", "second_term", "position"], "left_semi")
        .join(phrases, "phrase_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "phrase", "item_ids")).alias("places"))
    )
    same = lambda place: F.slice("words", place["start"] + 1, F.size(place["phrase"])) == place["phrase"]
    matches = (
        documents.select("doc_id", "text")
        .join(places, "doc_id")
        .select("doc_id", terms_of(F.col("text")).alias("words"), "places")
        .select(
            "doc_id",
            F.explode(
                F.transform(
                    "places",
                    lambda place: F.struct(
                        place["start"].alias("start"),
                        F.size(place["phrase"]).alias("n_words"),
                        place["item_ids"].alias("item_ids"),
                        same(place).alias("exact"),
                    ),
                )
            ).alias("match"),
        )
        .select("doc_id", "match.*")
    )
    return matches if slop else matches.filter("exact")


def contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a phrase that items share with it) and the sorted ``item_ids``.

    Every row of ``documents`` gets one row, also repeated rows and rows without
    an id. Rows that share an id are told apart by their text.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    matches = find_phrases(keyed.select(F.col("key").alias("doc_id"), "text"), items, length)
    hit = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("n_words") - 1)))
    hits = matches.groupBy(F.col("doc_id").alias("key")).agg(
        F.size(F.array_distinct(hit)).cast("bigint").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    )
    lengths = keyed.select("doc_id", "key", F.size(terms_of(F.col("text"))).cast("bigint").alias("n_words"))
    return lengths.join(hits, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
