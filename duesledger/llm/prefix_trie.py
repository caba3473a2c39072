"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by their turns and dealt into ranges. Neighbours in
that order share the longest beginnings, so within a range the edges between
neighbours, taken from the longest common prefix to the shortest, build the
trie bottom-up: a union-find joins the two sides of each edge, and each join
makes a branching node. All measures of a node are sums over its members, so
the few nodes that reach over the border of a range are added up afterwards.

Equal conversations are counted before sorting, and only digests and sizes of
turns are sorted, never their texts.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from duesledger.plans.storage import store_once

#: Hexadecimal digits of a turn's digest in a path.
DIGITS = 32

PARTIAL = (
    "part int, ref int, node string, conv_id long, depth long, parent_conv_id long, parent_ref int, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, sequence string"
)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``path`` (the digests of its turns in order) and their ``sizes``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered
    by number, NULL first; those with the same number keep a fixed order of
    their own. NULL roles and texts are empty. ``conversations`` may name ids
    (``conv_id``) without any turn. Turns without a ``conv_id`` belong to no
    conversation. A conversation has to fit a row as digests.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType)))
    said = F.sort_array(F.collect_list("said"))
    return (
        rows.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(said.alias("said"))
        .select("conv_id", F.array_join("said.digest", "").alias("path"), F.col("said.size").alias("sizes"))
    )


def common_turns(one: str, other: str) -> int:
    """How many turns two paths share from the start."""
    shared, most = 0, min(len(one), len(other))
    while shared < most and one[shared : shared + DIGITS] == other[shared : shared + DIGITS]:
        shared += DIGITS
    return shared // DIGITS


@pandas_udf(T.IntegerType())
def _common_turns(one: pd.Series, other: pd.Series) -> pd.Series:
    """:func:`common_turns`, or -1 where a side is NULL."""
    return pd.Series([-1 if a is None or b is None else common_turns(a, b) for a, b in zip(one, other)], dtype="int32")


class _Node:
    """A branching node or the end of a path, with sums over its members in this range."""

    __slots__ = ("depth", "first", "last", "conv", "convs", "leaves", "size", "branches", "parent")

    def __init__(self, depth, first, last, conv, convs, leaves, size):
        self.depth, self.first, self.last, self.conv = depth, first, last, conv
        self.convs, self.leaves, self.size, self.branches, self.parent = convs, leaves, size, 0, None

    def take(self, branch: "_Node", shared: int) -> None:
        """Add the members of ``branch``, the next one to the right; ``shared`` is the size of the turns up to here."""
        self.last = branch.last
        self.conv = min(self.conv, branch.conv)
        self.convs += branch.convs
        self.leaves += branch.leaves
        self.size += branch.size + shared
        self.branches += 1


def range_nodes(paths: list[str], sizes: list[list[int]], convs: list[int], counts: list[int], before: int, after: int) -> list[tuple]:
    """The trie nodes of one range of different, sorted paths, each with its measures over this range.

    ``convs`` is the smallest conversation with each path and ``counts`` their
    number. ``before`` and ``after`` are the turns that the first and the last path
    share with the neighbouring range, -1 if there is none. Nodes down to
    these depths are shared with it: their rows have a ``ref`` (the depth, negative
    for nodes that don't hold the first path) and the digest ``node`` of their turns.
    """
    n = len(paths)
    length = [len(p) // DIGITS for p in paths]
    # sums[i][d]: bytes of the first d turns.
    sums = []
    for row in sizes:
        total = [0]
        for size in row:
            total.append(total[-1] + int(size))
        sums.append(total)
    lcp = [before, *(common_turns(paths[i - 1], paths[i]) for i in range(1, n)), after]

    # The sizes of all members' texts, less that of each different turn once, add up from the ends to the root.
    nodes = [_Node(length[i], i, i, convs[i], counts[i], int(lcp[i + 1] < length[i]), (counts[i] - 1) * sums[i][-1]) for i in range(n)]
    made = list(nodes)
    above = list(range(n))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    # Of edges of equal depth the left one comes first, so the right side of an edge is always deeper.
    for i in sorted(range(1, n), key=lambda i: -lcp[i]):
        depth, left, right = lcp[i], top(i - 1), top(i)
        joined, branch = nodes[left], nodes[right]
        if joined.depth > depth:
            side = joined
            joined = side.parent = _Node(depth, side.first, side.last, side.conv, side.convs, side.leaves, side.size)
            made.append(joined)
        branch.parent = joined
        joined.take(branch, sums[i][depth])
        above[right] = left
        nodes[left] = joined

    def refer(node: _Node, depth: int) -> int | None:
        if node.first == 0 and depth <= before or node.last == n - 1 and depth <= after:
            return depth if node.first == 0 else -depth
        return None

    rows = []
    for node in made:
        first, parent = node.first, node.parent
        for depth in range(node.depth, parent.depth if parent else -1, -1):
            up = parent if parent and parent.depth == depth - 1 else node
            ref, up_ref = refer(node, depth), refer(up, depth - 1) if depth else None
            ends = length[first] == depth
            digest = hashlib.md5(paths[first][: depth * DIGITS].encode()).hexdigest() if ends or ref is not None else None
            # The first member's turns count from here on, less those that the range before has too.
            new = lcp[first] <= depth < length[first]
            saved = node.size + sums[first][max(lcp[first], depth - 1, 0)] - node.convs * sums[first][max(depth - 1, 0)]
            rows.append((
                ref, digest if ref is not None else None, node.conv, depth, up.conv if depth and up_ref is None else None, up_ref,
                node.convs, new + (node.branches if depth == node.depth else 0), node.leaves, saved, digest if ends else None,
            ))
    return rows


def _range_forest(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("path")
    before, after = int(rows["before"].iloc[0]), int(rows["after"].iloc[0])
    found = range_nodes(*(rows[c].tolist() for c in ("path", "sizes", "conv_id", "n_convs")), before, after)
    names = [field.split()[0] for field in PARTIAL.split(", ")]
    forest = pd.DataFrame(found, columns=names[1:], dtype="object")
    forest.insert(0, "part", int(rows["part"].iloc[0]))
    return forest


def prefix_trie(sequences: DataFrame, turns_per_range: int = 500_000) -> DataFrame:
    """One row per different beginning of the conversations in ``sequences`` (see :func:`turn_sequences`).

    - ``conv_id``: the smallest conversation that begins so; its first ``depth`` turns are the beginning;
    - ``parent_conv_id``: the same of the beginning that is one turn shorter, NULL for the root (depth 0);
    - ``n_convs``: conversations that begin so, ``n_children``: different next turns, ``n_leaves``: different
      conversations below that no other one continues;
    - ``saved_bytes``: bytes of text that needn't be processed again when shared turns from here on are processed once;
    - ``sequence``: the MD5 digest of the path of the conversations that end here, NULL if none does.

    An empty table has no nodes, not even a root.
    """
    different = store_once(
        sequences.groupBy("path", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    )
    total = different.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    dealt = different.repartitionByRange(1 + total // turns_per_range, "path")
    ranges = store_once(dealt.withColumn("part", F.spark_partition_id()))
    # One row per range.
    order = Window.orderBy("part")
    borders = ranges.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = borders.select("part", "low", "high", F.lag("high").over(order).alias("previous"), F.lead("low").over(order).alias("next"))
    borders = borders.select("part", _common_turns("previous", "low").alias("before"), _common_turns("high", "next").alias("after"))
    partial = store_once(ranges.join(F.broadcast(borders), "part").groupBy("part").applyInPandas(_range_forest, PARTIAL))

    # Nodes that several ranges share: their smallest conversation is known only now.
    shared = partial.filter("ref IS NOT NULL")
    whole = shared.groupBy("node").agg(F.min("conv_id").alias("whole_conv_id"))
    names = shared.select(F.col("part").alias("in_part"), F.col("ref").alias("in_ref"), "node").join(whole, "node").drop("node")
    named = partial.join(names, (F.col("part") == F.col("in_part")) & (F.col("parent_ref") == F.col("in_ref")), "left").withColumn(
        "parent_conv_id", F.coalesce("whole_conv_id", "parent_conv_id")
    )
    measures = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    merged = named.filter("ref IS NOT NULL").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(m).alias(m) for m in measures],
        F.max("sequence").alias("sequence"),
    )
    columns = ("conv_id", "depth", "parent_conv_id", *measures, "sequence")
    return named.filter("ref IS NULL").select(*columns).union(merged.select(*columns))
