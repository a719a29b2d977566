"""Shards of equal size that keep documents with similar metadata together.

A k-d tree over metadata columns: the documents of a node are cut at a weighted
median along the column in which they spread most, until each leaf has the
size of one shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeshore.llm.common import free_name, number_rows, stored

BINS = 1 << 14
SCALE = (1 << 30) - 1


def _axes(docs: DataFrame, dims: list[str], tie: Column) -> list[Column]:
    """Each metadata column as a whole number: its value in 30 bits, then 32 bits that part equal values.

    Numbers keep their order and are scaled to their range; other types are
    hashed, which keeps equal values together. NULL is the smallest.
    """
    numeric = [d for d in dims if isinstance(docs.schema[d].dataType, NumericType)]
    ranges = docs.agg(F.lit(0), *[f(F.col(d).cast("double")) for d in numeric for f in (F.min, F.max)]).first()[1:]
    axes = []
    for d in dims:
        if d in numeric:
            low, high = ranges[2 * numeric.index(d):][:2]
            value = (F.col(d).cast("double") - (low or 0)) / ((high or 0) - (low or 0) or 1) * SCALE
        else:
            value = F.pmod(F.xxhash64(d), F.lit(SCALE + 1))
        value = F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)).cast("long"), F.lit(0))
        axes.append(F.shiftleft(F.when(F.col(d).isNull(), 0).otherwise(value).cast("long"), 32) + tie)
    return axes


@dataclass
class _Node:
    """Some shards in a row. Once cut, keys below ``cut`` on the axis are in node ``left``, the others in the next."""

    first: int
    shards: int
    axis: int = 0
    cut: int = 0
    left: int = -1


@dataclass
class _Search:
    """Where to cut one node: the median lies between ``low`` and ``high`` on the axis."""

    axis: int
    low: int
    high: int
    goal: float  # what shall lie below the cut
    near: float  # what may lie between the cut and the median
    below: float = 0

    def narrow(self, found: Row | None) -> int | None:
        """The cut, once the range with the median is small; otherwise look into that range next."""
        before, inside, low, high = found or (0, 0, self.low, self.low)
        self.below += before
        if low == high or inside <= self.near:
            return high + 1 if self.below + inside - self.goal < self.goal - self.below else low
        self.low, self.high = low, high + 1
        return None


def _keys(rows: pa.Array) -> np.ndarray:
    """A column of arrays, one number for each axis, as a table."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _walk(nodes: list[_Node]) -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds the node each row of keys is in."""
    axis, cut, left = (np.array([getattr(n, f) for n in nodes], np.int64) for f in ("axis", "cut", "left"))

    def walk(keys: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(keys), np.int64), np.arange(len(keys))
        while (inner := left[at] >= 0).any():
            at = np.where(inner, left[at] + (keys[rows, axis[at]] >= cut[at]), at)
        return at

    return walk


def _medians(rows: DataFrame, keys: Column, size: str, nodes: list[_Node], searches: dict[int, _Search]) -> dict[int, Row]:
    """For each node searched, the narrow range with its median: the sizes before and inside, the least and largest key."""
    walk = _walk(nodes)
    axis, low, high = np.zeros((3, len(nodes)), np.int64)
    step, goal = np.ones(len(nodes), np.int64), np.zeros(len(nodes))
    for i, s in searches.items():
        axis[i], low[i], high[i], step[i], goal[i] = s.axis, s.low, s.high, -(-(s.high - s.low) // BINS), s.goal - s.below

    @F.arrow_udf("struct<node:int,bin:long,key:long,goal:double>")
    def place(column: pa.Array) -> pa.Array:
        table = _keys(column)
        at = walk(table)
        key = table[np.arange(len(at)), axis[at]]
        parts = [at.astype(np.int32), (key - low[at]) // step[at], key, goal[at]]
        return pa.StructArray.from_arrays([pa.array(x) for x in parts], ["node", "bin", "key", "goal"],
                                          mask=pa.array((key < low[at]) | (key >= high[at])))

    placed = rows.select(place(keys).alias("at"), F.coalesce(size, F.lit(0)).alias("size"))
    sums = placed.groupBy("at.node", "at.bin").agg(F.sum("size").alias("inside"), F.min("at.key").alias("low"),
                                                   F.max("at.key").alias("high"), F.first("at.goal").alias("goal"))
    earlier = Window.partitionBy("node").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("inside").over(earlier), F.lit(0)))
    found = sums.filter("before < goal or before = 0").groupBy("node").agg(
        F.max_by(F.struct("before", "inside", "low", "high"), "bin").alias("median"))
    return {r["node"]: r["median"] for r in found.collect()}


def assign(docs: DataFrame, dims: list[str], size: str, shards: int, tie: list[str], name: str = "shard") -> DataFrame:
    """Add the shard, 0 to ``shards`` - 1, of each row, so that the sums of ``size`` are nearly equal.

    ``dims`` are the metadata columns and ``tie`` the columns that tell rows with
    equal metadata apart, so a value that many rows share is cut as well. Rows that
    repeat in all of these stay together. To fill shards of a target size, ask for
    the total size divided by it; there may be hundreds of thousands. A NULL size counts as 0.

    All nodes of a level are cut at the same time. Each cut is found by summing sizes in
    ranges of the column and looking closer into the range that holds the median; one
    row for each node leaves the executors, and the tree of cuts travels with the tasks.
    """
    hashed = F.pmod(F.xxhash64(*tie), F.lit(1 << 32))
    key = free_name(docs, "_keys")
    rows = stored(docs.withColumn(key, F.array(*_axes(docs, dims, hashed))), "shards")
    nodes = [_Node(0, shards)]
    level = [0]

    def column(values: list[int]) -> Column:
        """For each row, the value of the node that it is in."""
        walk, of_node = _walk(nodes), np.array(values, np.int32)

        @F.arrow_udf("int")
        def look_up(keys: pa.Array) -> pa.Array:
            return pa.array(of_node[walk(_keys(keys))])

        return look_up(key)

    while level := [i for i in level if nodes[i].shards > 1]:
        spread = [f(F.shiftright(F.col(key)[i], 32)) for i in range(len(dims)) for f in (F.min, F.max)]
        found = {r[0]: r[1:] for r in rows.groupBy(column(list(range(len(nodes)))).alias("node")).agg(
            F.coalesce(F.sum(size), F.lit(0)), *spread).collect()}
        searches = {}
        for i in level:
            total, *ends = found.get(i, (0, *[0] * len(spread)))
            widest = max(range(len(dims)), key=lambda d: ends[2 * d + 1] - ends[2 * d])
            n = nodes[i].shards
            searches[i] = _Search(widest, ends[2 * widest] << 32, (ends[2 * widest + 1] + 1) << 32,
                                  total * (n // 2) / n, total / n / 1000)
        cuts = {}
        while searches:
            medians = _medians(rows, F.col(key), size, nodes, searches)
            for i, search in list(searches.items()):
                cut = search.narrow(medians.get(i))
                if cut is not None:
                    cuts[i] = (search.axis, cut)
                    del searches[i]
        parents, level = level, []
        for i in parents:
            node, half = nodes[i], nodes[i].shards // 2
            (node.axis, node.cut), node.left = cuts[i], len(nodes)
            level += [len(nodes), len(nodes) + 1]
            nodes += [_Node(node.first, half), _Node(node.first + half, node.shards - half)]
    return rows.withColumn(name, column([n.first for n in nodes])).drop(key)


def number_in_shards(docs: DataFrame, order: list[str], shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap."""
    return number_rows(docs, shard, order, name)
