"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch keeps the k smallest hashes of a text's shingles (runs of five words).
Sketches of parts merge into the sketch of the whole, and two sketches estimate
how much their texts resemble or contain each other, without the texts.
All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept; an estimated resemblance is off by about 1 / (2 * sqrt(K)) at most, in standard deviations.
K = 128
#: Hashes have 48 bits, twelve hexadecimal digits.
HASH_RANGE = float(1 << 48)


def sketch(words: Column, shingle: int = 5, k: int = K) -> Column:
    """The sketch of ``words`` (a column holding an array): sorted hashes.

    Fewer words than a shingle are one shingle; no words have an empty sketch.
    """
    last = F.greatest(F.size(words) - shingle + 1, F.lit(1))
    hashes = F.transform(
        F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, F.lit(shingle))), 16)
    )
    return F.when(F.size(words) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)).otherwise(
        F.array().cast("array<bigint>")
    )


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated shared part of all shingles of both texts (0 to 1); exact below k shingles, 1 for two empty texts."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of different shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * HASH_RANGE / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated part of the first text's shingles that the second has too (0 to 1); 1 for an empty first text."""
    shared = resemblance(a, b, k)
    in_both = shared / (1 + shared) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), in_both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as one string of hexadecimal digits."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 12, "0")), "")


def merge_sketches(sketches: DataFrame, by: list[str], column: str, k: int = K) -> DataFrame:
    """One sketch per ``by`` from the sketches of its parts, merged pairwise where the rows are."""
    hashes = sketches.select(*by, F.explode(column).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*by, "slice").orderBy("hash"))
    sliced = hashes.withColumn("slice", F.pmod(F.col("hash"), F.lit(64)))
    kept = sliced.withColumn("rank", rank).filter(F.col("rank") <= k)
    return kept.groupBy(*by).agg(F.slice(F.sort_array(F.collect_list("hash")), 1, k).alias(column))
