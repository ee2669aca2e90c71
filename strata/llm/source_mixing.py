"""Mixing sources to target weights by pivotal dependent rounding.

Each document should appear a fractional number of times. Rounding every document
on its own would let a source's word count drift; here two documents of a source
meet, words of copy probability move from one to the other until one probability
is 0 or 1, and the other goes on. The source's expected words stay exact through
every meeting. Tasks reduce their share of a source to one open document, and the
open ones meet again in a tree of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import batch, read, stored

#: Documents that one task rounds together.
GROUP_ROWS = 50_000
#: Groups whose open documents meet in one task of the next level.
FAN_IN = 200
#: Settled documents of each power of two in size that a group passes on, as change for the last open one.
CHANGE = 4

_OUT = pa.schema([("source", pa.string()), ("group", pa.int64()), ("id", pa.int64()), ("size", pa.int64()),
                  ("p", pa.float64()), ("passed", pa.bool_())])
_OUT_SQL = "source string, group long, id long, size long, p double, passed boolean"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        words = [len(x.split()) if x else 0 for x in b["text"].cast(pa.binary()).to_pylist()]  # of bytes: ASCII white space only
        yield pa.RecordBatch.from_arrays([b["id"], b["source"], pa.array(words, pa.int64())], ["id", "source", "size"])


def round_pairs(size: np.ndarray, p: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round copy probabilities until at most one is fractional; ``size @ p`` stays as it was.

    Neighbours meet in pairs, level by level. Each probability keeps its
    expectation, as the direction of a move is drawn in proportion to the other
    direction's length.
    """
    p = p.copy()
    open_ = np.flatnonzero((p > 0) & (p < 1))
    while len(open_) > 1:
        a, b = open_[0:len(open_) - 1:2], open_[1::2]
        up = np.minimum((1 - p[a]) * size[a], p[b] * size[b])
        down = np.minimum(p[a] * size[a], (1 - p[b]) * size[b])
        moved = np.where(rng.random(len(a)) * (up + down) < down, up, -down)
        p[a] += moved / size[a]
        p[b] -= moved / size[b]
        p[np.abs(p) < 1e-9] = 0
        p[np.abs(p - 1) < 1e-9] = 1
        open_ = open_[(p[open_] > 0) & (p[open_] < 1)]
    return p


def _round_group(last: bool, seed: int):
    """Round one group; at the top of the tree also settle the source's last open document against the change."""

    def run(group: pa.Table) -> pa.Table:
        size, p, ids = (group[c].to_numpy() for c in ("size", "p", "id"))
        order = np.lexsort((ids, -size))
        size, p, ids = size[order], p[order], ids[order]
        rng = np.random.default_rng([seed, len(ids), int(size.sum()), int(ids[0]) & 0xFFFFFFFF])
        p = round_pairs(size, p, rng)
        open_ = (p > 0) & (p < 1)
        if last:
            short = float((size * p)[open_].sum())
            p[open_] = np.round(p[open_])
            short -= float((size * p)[open_].sum())
            for i in np.flatnonzero(~open_):  # largest first
                if size[i] <= abs(short) and p[i] == (short < 0):
                    short += size[i] if short < 0 else -size[i]
                    p[i] = 1 - p[i]
            passed = np.zeros(len(ids), bool)
        else:
            kind = np.log2(size).astype(int) * 2 + (p >= 0.5)
            by_kind = np.argsort(kind, kind="stable")
            first = np.searchsorted(kind[by_kind], kind[by_kind])
            passed = np.zeros(len(ids), bool)
            passed[by_kind[np.arange(len(ids)) - first < CHANGE]] = True
            passed |= open_
        return pa.Table.from_batches([batch(_OUT, {
            "source": group["source"].to_pylist(), "group": group["group"].to_numpy(), "id": ids, "size": size, "p": p, "passed": passed})])

    return run


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, cap: float) -> DataFrame:
    """``(source, source_size, target)``: words each source should give.

    ``share`` times all words are shared by weight. No target exceeds ``cap`` times
    its source's words; the excess is shared again by weight among the others until
    none is above. Sorted by the weight at which a source reaches its cap, the
    sources that stop there are the first ones, which two running sums find without
    a loop. There is one row per source here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = totals.join(weights, totals.source.eqNullSafe(weights.source)).select(totals.source, "source_size", "weight")
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    def left(column: str):
        return F.sum(column).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))

    level = ((share - cap) * F.sum("source_size").over(everything) + cap * left("source_size")) / left("weight")
    rows = rows.withColumns({"level": level, "place": F.row_number().over(order)})
    open_place = F.when(F.col("level") * F.col("weight") < cap * F.col("source_size"), F.col("place"))
    rows = rows.withColumns({"first": F.min(open_place).over(everything), "shared": F.min_by("level", open_place).over(everything)})
    return rows.select("source", "source_size", F.when(F.col("place") >= F.col("first"), F.col("shared") * F.col("weight"))
                       .otherwise(cap * F.col("source_size")).cast("double").alias("target"))


def repeating_weights(docs: DataFrame, weights: list[float], source_column: str = "source") -> DataFrame:
    """``(source, weight)``: the weights in turn over the sources sorted by code point, null last."""
    names = docs.select(F.col(source_column).cast("string").alias("source")).distinct()
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double").alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, cap: int = 2, seed: int = 7,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document, so that each source's words meet its target.

    ``weights`` has ``source`` and ``weight``, a row for each source (null is a
    source). Columns: the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``, a whole number up to ``cap``. The words taken from a source miss
    its target by less than its largest document, mostly by a few words. The choice
    depends on the rows and the seed alone, so reruns agree. Null and empty texts
    have size 0 and are taken once if their source gives at least half its words. Rows that repeat an
    id share its number of copies. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                               F.col(text_column).cast("string").alias("text"))
                   .mapInArrow(_count_words, "id long, source string, size long"), "sizes")
    targets = stored(source_targets(sizes, weights, share, cap), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rated = F.broadcast(targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn("p", F.greatest(rate - F.floor(rate + 1e-12), F.lit(0.0))))
    rows = sizes.join(rated, sizes.source.eqNullSafe(rated.source)).drop(rated.source)

    groups = max(1, -(-sizes.count() // GROUP_ROWS))
    level = (rows.where("size > 0 AND p > 0 AND id IS NOT NULL").groupBy("id", "source").agg(F.max("p").alias("p"), F.sum("size").alias("size"))
             .select("source", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), "id", "size", "p"))
    rounded, updates = None, []
    while True:
        out = stored(level.groupBy("source", "group").applyInArrow(_round_group(groups == 1, seed), _OUT_SQL), "rounded")
        rounded, updates = (out, updates) if rounded is None else (rounded, [*updates, out])
        if groups == 1:
            break
        groups = -(-groups // FAN_IN)
        level = out.where("passed").withColumn("group", F.pmod("group", F.lit(groups))).drop("passed")
    settled = rounded.select("id", "source", F.col("p").alias("extra"), F.lit(0).alias("turn"))
    for turn, later in enumerate(updates, 1):
        settled = settled.union(later.select("id", "source", "p", F.lit(turn)))
    settled = settled.groupBy("id", "source").agg(F.max_by("extra", "turn").alias("extra"))
    extra = F.coalesce("extra", F.when(F.col("p") >= 0.5, 1).otherwise(0))
    return (rows.join(settled.withColumnsRenamed({"id": "id_", "source": "source_"}),
                      (F.col("id") == F.col("id_")) & F.col("source").eqNullSafe(F.col("source_")), "left")
            .select(F.col("id").alias(id_column), "source", "size", "source_size", "target",
                    (F.col("whole") + F.round(extra)).cast("int").alias("copies")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix takes from each document: half as many again as there are, by weights 5, 2, 1 over the sources."""
    docs = read(spark, tables_dir, "documents")
    return (mix_sources(docs, repeating_weights(docs, [5, 2, 1]), share=1.5, cap=2)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))
