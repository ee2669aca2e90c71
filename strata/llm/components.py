"""Connected components of a graph of numbered nodes, in rounds of joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

#: Links a task contracts at a time.
CONTRACT_ROWS = 1 << 20


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by stars around each local component's smallest node: fewer links, same components."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(p, p)
        return x

    def stars() -> pa.RecordBatch:
        links = [(x, r) for x in parent if (r := root(x)) != x]
        parent.clear()
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["node", "near"])

    for b in batches:
        for x, y in zip(b["node"].to_pylist(), b["near"].to_pylist()):
            x, y = root(x), root(y)
            parent[max(x, y)] = min(x, y)
        if len(parent) >= CONTRACT_ROWS:
            yield stars()
    yield stars()


def _smallest_near(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among its neighbours and itself, beside each of its links.

    The minimum is an aggregate joined back, so a node with very many links is
    pre-aggregated by every task and its join can be split.
    """
    least = links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    ``links`` has the long columns ``node`` and ``near``, in either direction,
    repeated or not. Each round attaches the larger neighbours of every node, then
    the smaller ones, to the smallest node near it, until nothing changes. The
    number of rounds grows with the logarithm of the longest path. No links: an
    empty result.
    """
    now = stored(links.where("node <> near").mapInArrow(_contract, "node long, near long"), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select("node", F.col("near").alias("component"))
        seen = mark
        both = now.union(now.select("near", "node"))
        large = _smallest_near(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        down = large.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).where("node <> near")
        small = _smallest_near(down)
        now = stored(small.select(F.col("near").alias("node"), F.col("least").alias("near"))
                     .union(small.select("node", "least")).where("node <> near").distinct(), "links")
