"""Lines that many documents share, such as menus, notices and signatures, are kept in one of them only.

Every line is normalised and hashed. Counting the distinct documents of each
hash shows which lines repeat; these are then dropped from all documents but
the first, and what is left is joined again by position. Only hashes and
positions are grouped, so a line that a third of all documents hold costs
partial counts, not a large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesledger.llm.words import lower_ascii
from duesledger.plans.storage import store_once

WHITE = " \t\n\x0b\x0c\r"


def _kept_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``."""
    # The outer transform names the split lines, so that they are split once and not for every position.
    return F.transform(
        F.array(F.split(text, "\n")),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped), lambda i: F.get(lines, i)), "\n"
        ),
    )[0]


def drop_repeated_lines(documents: DataFrame, least_documents: int = 2, least_chars: int = 10) -> DataFrame:
    """``documents`` without the lines that at least ``least_documents`` of them share.

    ``documents`` has ``doc_id`` and ``text``; all its columns stay. Lines are
    compared without outer ASCII white space and with A to Z lower-cased, and
    shorter ones than ``least_chars`` code points always stay. A repeated line
    stays in the document with the smallest ``doc_id``, as often as it stands
    there. ``n_lines`` counts the lines before and ``n_dropped`` those dropped;
    columns that already have these names are replaced.

    NULL and empty texts are one empty line. Rows that share a ``doc_id`` are one
    document; so are all rows without one, which come last.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"),
        F.col("doc_id").alias("doc"),
        text.alias("text"),
        F.xxhash64(text).alias("version"),
    )
    key = F.btrim("line", F.lit(WHITE))
    # Two hashes of 64 bits: one alone would confuse lines in a corpus of billions.
    lines = (
        rows.select("doc", "version", F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias("position", "line"))
        .filter(F.char_length(key) >= least_chars)
        .select("doc", "version", "position", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("hash2"))
    )
    # Stored: if they are few, the lines needn't be shuffled to find them; else Spark can split a line that is everywhere.
    repeated = store_once(
        lines.groupBy("hash", "hash2")
        .agg(F.count_distinct(F.struct("doc")).alias("documents"), F.min("doc").alias("keeper"))
        .filter(F.col("documents") >= least_documents)
    )
    dropped = (
        lines.join(repeated, ["hash", "hash2"])
        .filter(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc").alias("in_doc"), F.col("version").alias("in_version"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    same = F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version"))
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_kept_lines(F.col("text"), F.col("dropped")))
    others = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return rows.join(dropped, same, "left").select(
        *[kept.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in others],
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
