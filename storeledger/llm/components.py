"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storeledger.session import written

_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: each node but the smallest of its tree, with that smallest one."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    rows = [(x, r) for x in list(parent) if (r := find(x)) != x]
    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [[], []], schema=_SCHEMA)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root. Nodes that are their own root are left out.

    links has two bigint columns. Each round joins the links that meet in a partition by union-find, then lets every node
    skip to its root's root, so long chains halve with each round. No node's links are gathered in one row, and what is left
    after a round is written before the next one.
    """
    edges = links.toDF("node", "root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    while True:
        trees = written(edges.repartition("node").mapInArrow(_forest, "node long, root long"), "components")
        roots = trees.groupBy("node").agg(F.min("root").alias("up"), F.count("*").alias("n"))
        higher = roots.select(F.col("node").alias("root"), "up")
        edges = trees.join(higher, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
        unsettled = roots.where("n > 1").select("node").unionAll(trees.join(higher, "root", "left_semi").select("node"))
        if unsettled.isEmpty():
            return trees


def smallest_members(roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """The smallest value in each linked node's component: node, smallest. roots come from components; nodes has each node with its value, first."""
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()).join(nodes, "node")
    smallest = members.groupBy("root").agg(F.min("first").alias("smallest"))
    return members.join(smallest, "root").select("node", "smallest")
