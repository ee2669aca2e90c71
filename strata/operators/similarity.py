"""Similar sets and the groups that chains of links form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def alike_sets(sets: DataFrame, within: list[str], name: str, pieces: str, percent: int) -> DataFrame:
    """Pairs ``(name, near)`` of sets that share at least ``percent`` of their united pieces; ``name`` is the larger.

    Only sets that agree in ``within`` are compared, and empty ones with none. Sets
    so alike must share one of their rarest pieces, the first few of each when pieces are
    sorted by how often they occur. So only those are looked up, and no pair is missed.
    """
    rows = sets.where(F.size(pieces) > 0).select(*within, name, F.explode(F.array_distinct(pieces)).alias("_piece"))
    known = rows.groupBy("_piece").agg(F.count("*").alias("_uses"))
    ranked = (rows.join(known, "_piece").groupBy(*within, name).agg(F.sort_array(F.collect_list(F.struct("_uses", "_piece")))["_piece"].alias("_pieces"))
              .withColumn("_n", F.size("_pieces")))
    first = F.col("_n") - F.ceil(F.col("_n") * percent / 100).cast("int") + 1
    ranked = stored(ranked.withColumn("_first", F.slice("_pieces", F.lit(1), first)), "ranked-sets")
    looked_up = ranked.withColumn("_piece", F.explode("_first"))
    a, b = looked_up.alias("a"), looked_up.alias("b")
    match = F.col("a._piece") == F.col("b._piece")
    for c in within:
        match = match & (F.col(f"a.{c}") == F.col(f"b.{c}"))
    sizes = F.least("a._n", "b._n") * 100 >= F.greatest("a._n", "b._n") * percent
    # Sets that share several of them are compared at the first one only.
    once = F.get(F.array_intersect("a._first", "b._first"), F.lit(0)) == F.col("a._piece")
    shared = F.size(F.array_intersect("a._pieces", "b._pieces"))
    return (a.join(b, match & (F.col(f"a.{name}") > F.col(f"b.{name}")) & sizes & once)
            .where(shared * 100 >= (F.col("a._n") + F.col("b._n") - shared) * percent)
            .select(F.col(f"a.{name}").alias(name), F.col(f"b.{name}").alias("near")))


def _to_least(links: DataFrame, keep: Column) -> DataFrame:
    """Links from each node's neighbours that ``keep`` admits to the smallest node around it."""
    least = links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return links.join(least, "node").where(keep).select(F.col("near").alias("node"), F.col("least").alias("near"))


def chained_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``links`` (columns ``node``, ``near``): the smallest node that a chain of links leads to.

    Every round moves links towards the smallest nodes, first from larger neighbours,
    then from smaller ones. The number of rounds grows with the logarithm of the longest chain.
    """
    now, seen = stored(links.where("node <> near").select("node", "near").distinct(), "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.select("node", F.col("near").alias("group"))
        seen = mark
        both = now.union(now.select("near", "node"))
        down = _to_least(both, F.col("near") > F.col("node")).where("node <> near")
        # Here every link leads to a smaller node, and a node's least takes in all its others and itself.
        small = down.groupBy("node").agg(F.min("near").alias("least"))
        moved = down.join(small, "node")
        now = stored(moved.select(F.col("near").alias("node"), F.col("least").alias("near")).union(moved.select("node", "least"))
                     .where("node <> near").distinct(), "links")
