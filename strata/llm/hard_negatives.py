"""Hard negatives: rows of another label that score almost as high for an anchor as its positives do.

Anchors are compared with all rows, block by block. The anchors of a group form a
minimum spanning tree. An anchor's score for a row differs from its parent's by at
most the length of the edge between them times the row's norm, so only rows whose
bounds reach into the wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read, stored

#: Anchors in one tree, and rows that meet them in one task at a time. They bound memory, not results.
GROUP_ANCHORS = 1_024
BLOCK_ROWS = 4_096
#: Longest vector, after scaling, whose inner products always fit 64 bits.
LONGEST = 2 ** 31


def spanning_tree(x: np.ndarray) -> list[tuple[int, int, float]]:
    """``(row, parent, edge length)`` of a minimum spanning tree, parents first; the root's parent is -1."""
    near, parent, out = np.full(len(x), np.inf), np.full(len(x), -1), []
    left = np.ones(len(x), bool)
    now = 0
    for _ in range(len(x)):
        out.append((now, int(parent[now]), float(near[now]) if parent[now] >= 0 else 0.0))
        left[now] = False
        far = np.sqrt(((x - x[now]) ** 2).sum(1))
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], now
        now = int(np.argmin(np.where(left, near, np.inf)))
    return out


def tree_scores(anchors: np.ndarray, x: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the rows it wants and their exact scores.

    ``wanted(anchor, low, high)`` tells from bounds on the scores which rows may matter.
    """
    norms = np.sqrt((x ** 2).sum(1))
    # Floating point adds whole numbers exactly up to 2^53.
    exact = norms.max(initial=0) * np.sqrt((anchors ** 2).sum(1)).max(initial=0) < 2 ** 53
    rows, points = (x, anchors) if exact else (x.astype(np.int64), anchors.astype(np.int64))
    tree = spanning_tree(anchors)
    children = np.bincount([p for _, p, _ in tree if p >= 0], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for a, parent, edge in tree:
        if parent < 0:
            low = high = np.full(len(x), np.nan)
            mask = np.ones(len(x), bool)
        else:
            reach = edge * norms * (1 + 1e-9) + 1
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
            mask = wanted(a, low, high)
        if parent < 0 or 4 * mask.sum() > len(x):
            score = rows @ points[a]
            low = high = score.astype(np.float64)
            at = np.flatnonzero(wanted(a, low, high))
            score = score[at]
        else:
            at = np.flatnonzero(mask)
            score = rows[at] @ points[a]
            low[at] = high[at] = score
        if children[a]:
            bounds[a] = low, high
        yield a, at, score.astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i, n in enumerate(names)})


def _positives(k: int):
    """The best rows of each anchor's own label, within one block."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")  # so that equal scores stay in the order of ids
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            names, own = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == own[a]) & (ids != names[a])
                if same.sum() <= k:
                    return same
                return same & (high >= np.partition(low[same], -k)[-k])

            for a, at, score in tree_scores(_matrix(anchors["vector"]), _matrix(rows["vector"]), wanted):
                best = np.argsort(-score, kind="stable")[:k]
                found.append((np.full(len(best), names[a]), ids[at[best]], score[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(k: int, share: int):
    """The best rows of other labels below each positive's score, within one block."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            names, own, positives = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()

            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                scores = [p["positive_score"] for p in positives[a]]
                return (labels != own[a]) & (low <= max(scores)) & (high >= min(scores) * share / 100 - 1)

            for a, at, score in tree_scores(_matrix(anchors["vector"]), _matrix(rows["vector"]), wanted):
                order = np.argsort(-score, kind="stable")
                at, score = at[order], score[order]
                for p in positives[a]:
                    top = p["positive_score"]
                    start = np.searchsorted(-score, -top)
                    best = slice(start, start + int(np.searchsorted(-score[start:start + k], -(-(-share * top // 100)), side="right")))
                    n = len(score[best])
                    found.append((np.full(n, names[a]), np.full(n, p["positive_id"]), np.full(n, top), ids[at[best]], score[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels that reach ``share`` percent of the positive's score but not more than it.

    Scores are inner products of the vectors' components times ``scale``, rounded down.
    Positives are the best other rows of the anchor's label. Equal scores go by the
    smaller id. Rows with a null id, label or vector, or a null or non-finite component
    take no part, nor do vectors whose length is not the most common one or whose
    norm, after scaling, is 2^31 or more. Of rows with equal ids the smallest by label and vector
    counts. An empty table gives an empty result. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    v = F.col("vector")
    known = v.isNotNull() & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    rows = (vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
            .select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"), F.col("_anchor").alias("asks"),
                    F.transform(F.col(vector_column), lambda e: e.cast("double")).alias("vector")).where(known & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .withColumn("vector", F.transform("vector", lambda e: F.floor(F.when(F.abs(e) < LONGEST / scale, e) * scale).cast("int")))
            .where(F.forall("vector", lambda e: e.isNotNull())
                   & (F.aggregate("vector", F.lit(0.0), lambda s, e: s + e.cast("double") * e) < float(LONGEST) ** 2)))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "labelled-vectors")
    shape = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("anchors")).orderBy(F.desc("n"), "size").first()
    size, blocks, groups = (shape.size, -(-shape.n // BLOCK_ROWS), max(1, -(-shape.anchors // GROUP_ANCHORS))) if shape else (0, 1, 1)
    rows = rows.where(F.size("vector") == size)

    def dealt(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)

    def spread(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    # Every group of anchors meets every block of rows once.
    candidates = rows.select("vec_id", "label", "vector", dealt("block", blocks), spread("group", groups)).groupBy("group", "block")

    def meet(anchors: DataFrame, work, schema: str) -> DataFrame:
        tiles = anchors.select("*", dealt("of_group", groups), spread("to_block", blocks))
        return tiles.groupBy("of_group", "to_block").cogroup(candidates).applyInArrow(work, schema)

    anchors = rows.where("asks").select("vec_id", "label", "vector")
    scored = meet(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
              .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asking = stored(anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = meet(asking, _negatives(negatives, share), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five hard negatives for each of five positives of every hundredth embedding; every seventh embedding moves on to the next of ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
