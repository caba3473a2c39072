"""Documents that share most of their word shingles, and the groups they form.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. Small and large sets are joined in different ways:

* A small set lists its subsets of the size that a partner must share. Two sets
  with a common subset link, without further comparison.
* A large set is entered in inverted lists under its rarest shingles, as many as
  it needs so that two similar sets meet in at least one list. Only sets that
  meet are compared.

Where small ends and large begins is decided by the cost of both ways for the
sizes at hand. Texts with equal sets count as one from the start. A list is
first compared with a single member, and in full only between groups that this
leaves apart, so a group of thousands of copies doesn't cost millions of comparisons.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesledger.llm.components import connected_components
from duesledger.llm.words import lower_ascii, split_words
from duesledger.plans.storage import store_once

#: Shingles are counted by this many hash buckets; the counts only decide which lists are short.
COUNTERS = 1 << 20
#: What an entry in an inverted list costs, with the comparisons it leads to, against one listed subset.
ENTRY_COST = 10
#: Small sets never have more shingles than this.
LARGEST_SMALL = 24
#: Ids of up to this many texts (20 bytes each) are sent to every task, so that the texts stay where they are.
SENT_IDS = 1_000_000
#: Shingle counts of this many tasks (64 kB each) are added up at a time.
ADDED_TASKS = 1000


def needed_overlap(a: int, b: int, percent: int) -> int:
    """The least number of common elements with which sets of sizes a and b reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def shingle_set(text: Column, words: int) -> Column:
    """Hashes of the different runs of ``words`` words in ``text`` (a column); fewer words are one run, none an empty set."""
    last = F.greatest(F.size(text) - words + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(text, i, F.lit(words))))
    return F.when(F.size(text) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<bigint>"))


def row_key() -> Column:
    """Tells documents apart that share an id or have none; only repeated rows have the same key."""
    return F.xxhash64("doc_id", "text")


def _with_sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``hashes`` (its shingle set) and ``node`` (a hash of the set) of each document."""
    return (
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            row_key().alias("row_key"),
            split_words(lower_ascii(F.col("text"))).alias("words"),
        )
        .select("doc_id", "row_key", F.sort_array(shingle_set(F.col("words"), words)).alias("hashes"))
        .select("doc_id", "row_key", "hashes", F.xxhash64("hashes").alias("node"))
    )


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each list begins and the last ends."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document without its hashes, and at the end the task's shingle counts in 64 parts."""
    names = ["doc_id", "row_key", "node", "n_shingles", "part", "task", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        values, offsets = _lists(batch.column("hashes"))
        counts += np.bincount(values[offsets[0] : offsets[-1]] & (COUNTERS - 1), minlength=COUNTERS)
        empty = [None] * batch.num_rows
        ids = [batch.column(name) for name in names[:3]]
        columns = [*ids, np.diff(offsets).astype(np.int32), empty, empty, empty]
        yield pa.record_batch([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)
    if counts.any():
        parts = [p.astype("<u4").tobytes() for p in np.split(counts, 64)]
        columns = [*[[None] * 64] * 4, list(range(64)), [TaskContext.get().partitionId()] * 64, parts]
        yield pa.record_batch([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)


def _add_counts(rows):
    """The sum of one part's counts, capped where the type ends (only their order matters)."""
    total = np.zeros(COUNTERS // 64, dtype=np.int64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts, dtype="<u4")
    capped = np.minimum(total, 2**31 - 1).astype("<i4")
    return rows.head(1)[["part", "task"]].assign(counts=[capped.tobytes()])


def subset_count(n: int, largest: int, percent: int) -> int:
    """How many subsets a set of n lists for its partners of up to ``largest`` elements."""
    return sum(math.comb(n, overlap) for *_, overlap in _partners(n, largest, percent))


def _partners(n: int, largest: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(smaller size, larger size, needed overlap) for each size that a partner of a set of n can have."""
    for other in range(1, largest + 1):
        a, b = min(n, other), max(n, other)
        overlap = needed_overlap(a, b, percent)
        if overlap <= a and (a, b) != (overlap, overlap):  # equal sets are one node already
            yield a, b, overlap


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size of small sets, by the total cost of both ways; ``sizes``: number of sets by size."""

    def cost(boundary: int) -> int:
        small = sum(count * subset_count(n, boundary, percent) for n, count in sizes.items() if n <= boundary)
        reach = boundary * percent // 100  # larger small sets can have large partners as well
        large = sum(count * (n - -(-percent * n // 100) + 1) for n, count in sizes.items() if n > reach)
        return small + ENTRY_COST * large

    return min(range(1, LARGEST_SMALL + 1), key=cost)


def _entries(counts: np.ndarray, boundary: int, percent: int):
    """A function from documents' sets to their entries: subsets of small sets, rare shingles of large ones."""
    names = ["small", "key", "node", "size", "place", "priority"]
    kinds = [pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # equal sets of one task are entered once
        for batch in batches:
            values, offsets = _lists(batch.column("hashes"))
            small: list[tuple] = []
            large: list[tuple] = []
            for node, start, end in zip(batch.column("node").to_pylist(), offsets[:-1], offsets[1:]):
                n = int(end - start)
                if n == 0 or node in done:
                    continue
                if len(done) >= 1_000_000:
                    done.clear()
                done.add(node)
                hashes = values[start:end]
                if n <= boundary:
                    for a, b, overlap in _partners(n, boundary, percent):
                        for subset in itertools.combinations(hashes.tolist(), overlap):
                            small.append((True, hash((a, b, subset)), node, n, int(a == b), int(n == a)))
                if n > boundary * percent // 100:
                    how_common = counts[hashes & (COUNTERS - 1)]
                    rarest = np.lexsort((hashes, how_common))[: n - -(-percent * n // 100) + 1]
                    # Texts with few shingles of their own come first: most copies resemble them.
                    large.append((hashes[rarest], node, n, -int(np.median(how_common[rarest]))))
            if small:
                yield pa.record_batch([pa.array(c, type=k) for c, k in zip(zip(*small), kinds)], names=names)
            if large:
                lengths = [len(h) for h, *_ in large]
                repeated = [np.repeat([row[i] for row in large], lengths) for i in (1, 2, 3)]
                places = np.concatenate([np.arange(n) for n in lengths])
                columns = [np.zeros(len(places), bool), np.concatenate([h for h, *_ in large]), *repeated[:2], places, repeated[2]]
                yield pa.record_batch([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=names)

    return entries


def _small_links(entries: DataFrame) -> DataFrame:
    """Links between small sets with a common subset.

    ``place`` is 1 where both sizes are equal, ``priority`` 1 for the smaller
    set of a pair of sizes. Everyone links to one set of the other size, which
    joins all of them.
    """
    of_smaller = F.col("priority") == 1
    shared = entries.groupBy("key").agg(
        F.min(F.when(of_smaller, F.col("node"))).alias("smaller"),
        F.min(F.when((F.col("place") == 1) | ~of_smaller, F.col("node"))).alias("larger"),
        F.min("node").alias("lowest"),
        F.max("node").alias("highest"),
    )
    shared = shared.filter("smaller is not null and larger is not null and lowest < highest")
    other = F.when(of_smaller, F.col("larger")).otherwise(F.col("smaller"))
    return entries.join(shared, "key").select(F.col("node").alias("a"), other.alias("b")).filter("a != b").distinct()


def _can_link(percent: int, other: str) -> Column:
    """Whether two sets whose first common shingle stands at these places can still share enough."""
    overlap = F.ceil(percent * (F.col("size") + F.col(f"{other}_size")) / F.lit(100 + percent))
    return (F.col("place") <= F.col("size") - overlap) & (F.col(f"{other}_place") <= F.col(f"{other}_size") - overlap)


def size_class(size: Column, percent: int) -> Column:
    """Numbers sizes so that a set's larger partners are in its own class or the next."""
    return F.floor(F.ln(size) / math.log(101 / percent))


def _compare(pairs: DataFrame, documents: DataFrame, first: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (nodes ``a``, ``b``) whose whole sets are similar enough."""
    pairs = store_once(pairs)
    wanted = store_once(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(first, "node"))
    ids = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted
    texts = documents.select(row_key().alias("row_key"), "text").join(ids, "row_key")
    # Stored, so that each set is made once and not for each of its pairs.
    sets = store_once(
        texts.select("node", split_words(lower_ascii(F.col("text"))).alias("words")).select(
            "node", shingle_set(F.col("words"), words).alias("shingles")
        )
    )
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(sets.toDF("a", "a_set"), "a")
        .join(sets.toDF("b", "b_set"), "b")
        .filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common))
        .select("a", "b")
    )


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (``doc_id``, ``text``).

    Documents link when their sets of different ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; A to Z are lower-cased.
    ``component_id`` is the smallest id reachable by links. Texts without words
    (also NULL) link with nothing. Rows that share an id are told apart by their
    text. Rows without an id link like others, but can't name a group: one
    without other members has no ``component_id``.
    """
    described = store_once(
        _with_sets(documents, words).mapInArrow(
            _describe, "doc_id long, row_key long, node long, n_shingles int, part int, task int, counts binary"
        )
    )
    members = described.filter("part is null").select("doc_id", "row_key", "node", F.col("n_shingles").cast("bigint").alias("n_shingles"))
    filled = members.filter("n_shingles > 0")
    first = store_once(filled.groupBy("node").agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n")))
    parts = described.filter("part is not null").select("part", "task", "counts")
    for tasks in (F.floor(F.col("task") / ADDED_TASKS), F.lit(0)):
        parts = parts.groupBy("part", tasks.alias("tasks")).applyInPandas(_add_counts, parts.schema)
    found = {r["part"]: r["counts"] for r in parts.collect()}  # 64 parts, 4 MB in all
    empty = bytes(COUNTERS // 64 * 4)
    counts = np.frombuffer(b"".join(found.get(i, empty) for i in range(64)), dtype="<i4")
    sizes = {r["n"]: r["count"] for r in first.filter(F.col("n") <= 2 * LARGEST_SMALL).groupBy("n").count().collect()}

    entries = store_once(
        _with_sets(documents, words)
        .select("node", "hashes")
        .mapInArrow(
            _entries(counts, choose_boundary(sizes, percent), percent),
            "small boolean, key long, node long, size int, place int, priority int",
        )
    )
    links = _small_links(entries.filter("small"))

    # Each inverted list is compared with one of its members first.
    large = entries.filter("not small").drop("small")
    pivot = F.min(F.struct("priority", "node", "size", "place")).alias("pivot")
    shared = large.groupBy("key").agg(pivot, F.min("node").alias("lowest"), F.max("node").alias("highest"))
    lists = store_once(
        large.join(shared.filter("lowest < highest"), "key").select(
            "key",
            "node",
            "size",
            "place",
            F.col("pivot.node").alias("pivot"),
            F.col("pivot.size").alias("pivot_size"),
            F.col("pivot.place").alias("pivot_place"),
        )
    )
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    tried = store_once(
        lists.filter((F.col("node") != F.col("pivot")) & _can_link(percent, "pivot")).select(*ordered("node", "pivot")).distinct()
    )
    links = store_once(links.union(_compare(tried, documents, first.select("node", "row_key"), words, percent)))

    # Then members of different groups are compared with each other.
    groups = store_once(connected_components(links))
    grouped = lists.join(groups, "node", "left").select(
        "key", "node", "size", "place", F.coalesce("component", "node").alias("component")
    )
    apart = grouped.groupBy("key").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
    mixed = store_once(grouped.join(apart.filter("lowest < highest").select("key"), "key"))
    # Lists are split by size, so that a phrase in many unlike texts only pairs those of nearly equal length.
    others = mixed.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "place", "component")])
    others = others.withColumn("class", size_class(F.col("other_size"), percent))
    own = size_class(F.col("size"), percent)
    once = (F.col("size") < F.col("other_size")) | (F.col("size") == F.col("other_size")) & (F.col("node") < F.col("other_node"))
    untried = (
        mixed.withColumn("class", F.explode(F.array(own, own + 1)))
        .join(others, ["key", "class"])
        .filter(once & (F.col("component") != F.col("other_component")) & _can_link(percent, "other"))
        .select(*ordered("node", "other_node"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    more = _compare(untried, documents, first.select("node", "row_key"), words, percent)
    groups = connected_components(links.union(more))

    # The smallest document of each group names it.
    named = filled.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    nodes = first.select("node").join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    names = store_once(nodes.join(names, "component").select("node", "component_id"))
    return members.join(names, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
