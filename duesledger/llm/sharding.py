"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every row's key is hashed to one of ``cells`` equal arcs of a ring. Each shard
owns many points (virtual nodes) on the same ring, and a cell belongs to the
next point clockwise. A shard that has no room left passes the cell on to the
next point whose shard has room, so no shard exceeds its bound, while adding a
shard or changing some rows moves few others.

Only the load of each cell (at most ``cells`` rows of three numbers, whatever
the size of the data) reaches the driver. The rows themselves are read twice
and shuffled once, by cell, to be numbered.
"""

from __future__ import annotations

import bisect
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 17


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[float, int]]:
    """The (position from 0 to 1, shard) of every virtual node, in clockwise order."""
    def position(name: str) -> float:
        return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big") / 2**64

    return sorted((position(f"{shard}/{node}"), shard) for shard in range(shards) for node in range(virtual_nodes))


def place_cells(loads: dict[int, int], shards: int, virtual_nodes: int, slack: float, cells: int) -> dict[int, int]:
    """The shard of each cell, given the cells' loads.

    No shard takes more than ``1 + slack`` times the mean load. Heavy cells
    choose first (ties by cell number), so the light ones fill what is left.
    A cell too large for every shard goes to the emptiest one.
    """
    points = ring_points(shards, virtual_nodes)
    positions = [p for p, _ in points]
    room = [sum(loads.values()) * (1 + slack) / shards] * shards
    placed = {}
    for cell, load in sorted(loads.items(), key=lambda item: (-item[1], item[0])):
        if load > max(room):
            shard = room.index(max(room))
        else:
            at = bisect.bisect_left(positions, cell / cells) % len(points)
            while room[points[at][1]] < load:
                at = (at + 1) % len(points)
            shard = points[at][1]
        room[shard] -= load
        placed[cell] = shard
    return placed


def shard_rows(
    rows: DataFrame,
    key: str,
    size: Column,
    order: list[str],
    shards: int = 40,
    virtual_nodes: int = 256,
    slack: float = 0.001,
    cells: int = CELLS,
) -> DataFrame:
    """``rows`` with their ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    ``size`` is what is balanced; NULL counts as 0. Rows that share a key, and
    rows without one, share a cell and so a shard. Slots follow the cells and,
    inside a cell, ``order`` (give columns that tell rows apart). An empty
    table stays empty; columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    # The row travels as one column, so no name can clash.
    celled = rows.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(key), F.lit(cells)).cast("int").alias("_cell"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("_size"),
    )
    loads = celled.groupBy("_cell").agg(F.sum("_size").alias("load"), F.count("*").alias("n")).toArrow().to_pydict()
    counts = dict(zip(loads["_cell"], loads["n"]))
    placed = place_cells(dict(zip(loads["_cell"], loads["load"])), shards, virtual_nodes, slack, cells)

    next_slot = [0] * shards
    table = {"_cell": sorted(placed), "shard": [], "_first": []}
    for cell in table["_cell"]:
        shard = placed[cell]
        table["shard"].append(shard)
        table["_first"].append(next_slot[shard])
        next_slot[shard] += counts[cell]
    schema = pa.schema([("_cell", pa.int32()), ("shard", pa.int32()), ("_first", pa.int64())])
    cell_table = spark.createDataFrame(pa.table(table, schema=schema))  # at most ``cells`` rows

    in_cell = F.row_number().over(Window.partitionBy("_cell").orderBy(*[f"row.{c}" for c in order]))
    return (
        celled.withColumn("_row", in_cell)
        .join(F.broadcast(cell_table), "_cell")
        .select("row.*", "shard", (F.col("_first") + F.col("_row") - 1).alias("slot"))
    )
