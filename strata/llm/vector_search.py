"""Nearest neighbours with learned partitions.

A sample's neighbour graph is cut into balanced parts that keep neighbours
together. A small classifier then learns which part a vector belongs to. It
assigns every vector of the table to one part, and sends every query to the
most probable ones, where all candidates are ranked by the exact inner product.
How many parts that takes is measured on vectors the classifier has not seen.
Queries of neighbouring parts are compared in groups. The candidates pass by each group in
a fixed number of streams, so a query's results do not multiply with the parts it searches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read, stored

#: Vectors that the partition is learned from, at most: those of smallest hash. All vectors are indexed.
SAMPLE_ROWS = 20_000
#: Different vectors that one part should hold.
PART_ROWS = 2_000
MOST_PARTS = 512
#: Each group of queries meets its candidates in so many tasks.
SHARES = 8
#: Bytes of the vectors in a group of queries, on average.
GROUP_BYTES = 16 << 20
GRAPH_NEIGHBOURS = 10


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row by inner product, in blocks."""
    out, x = [], x.astype(np.float32)
    for i in range(0, len(x), 128):  # few rows at a time, as this runs on the driver
        near = x[i:i + 128] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """A part for each row: seeds grow along the graph, at most 1.1 times the mean size each.

    In each round every row asks for the part that most of its neighbours are in (nearness to the
    part's centre decides among equals); where too many ask, those with the most neighbours there come first.
    """
    most = int(np.ceil(1.1 * len(x) / parts))
    centres = x[rng.choice(len(x), parts, replace=False)]
    part = np.argmax(x @ centres.T, axis=1)
    both = np.concatenate([np.c_[np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()], np.c_[graph.ravel(), np.repeat(np.arange(len(x)), graph.shape[1])]])
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), np.float32)
        np.add.at(votes, (both[:, 0], part[both[:, 1]]), 1)
        centres = np.stack([x[part == p].mean(0) if (part == p).any() else x[rng.integers(len(x))] for p in range(parts)])
        votes += x @ (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)).T
        wish, free, new = np.argsort(-votes, axis=1), np.full(parts, most), np.full(len(x), -1)
        for choice in range(parts):
            open_ = np.flatnonzero(new < 0)
            if not len(open_):
                break
            asked = wish[open_, choice]
            order = np.lexsort((-votes[open_, asked], asked))
            asked = asked[order]
            place = np.arange(len(asked)) - np.searchsorted(asked, asked)
            taken = place < free[asked]
            new[open_[order[taken]]] = asked[taken]
            free -= np.bincount(asked[taken], minlength=parts)
        if (new == part).all():
            break
        part = new
    return part


def train_classifier(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 150) -> np.ndarray:
    """Weights of a softmax regression from vectors to parts (last row: intercepts)."""
    x, goal = np.c_[x, np.ones(len(x))], np.eye(parts)[part]
    w, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    scale = 4.0 / max(1e-9, float((x ** 2).sum(1).mean()))
    for _ in range(steps):
        z = x @ w
        p = np.exp(z - z.max(1, keepdims=True))
        speed = 0.9 * speed + scale * x.T @ (goal - p / p.sum(1, keepdims=True)) * parts / len(x)
        w += 0.3 * speed
    return w


def probes_needed(w: np.ndarray, x: np.ndarray, k: int, share: float) -> int:
    """How many of its most probable parts a row must search to meet ``share`` of all rows' ``k`` nearest others."""
    order = np.argsort(-(x @ w[:-1] + w[-1]), axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    near = neighbour_graph(x, k)
    return int(np.quantile(place[np.arange(len(x))[:, None], order[near, 0]], share, method="higher")) + 1


def _route(w: np.ndarray, most: int):
    """Each query with its most probable parts, each other vector with its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = _matrix(b["vector"])
                best = np.argsort(-(x @ w[:-1] + w[-1]), axis=1, kind="stable")[:, :most].astype(np.int32)
                parts = [row if asks else row[:1] for row, asks in zip(best, b["asks"].to_pylist())]
                yield pa.RecordBatch.from_arrays([b["node"], b["asks"], pa.array(parts, pa.list_(pa.int32()))], ["routed", "searches", "parts"])

    return run


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different parts that each group of queries searches."""
    for b in batches:
        pairs = np.unique(np.stack([b["group"].to_numpy()[pc.list_parent_indices(b["parts"]).to_numpy()], b["parts"].flatten().to_numpy()]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int32()) for column in pairs], ["group", "part"])


def _matrix(vectors) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


class _Group:
    """Queries with the nearest candidates seen so far, of equal ones those of smallest id."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self.names, self.x = queries["node"].to_numpy(), _matrix(queries["vector"])
        lists = queries["parts"].combine_chunks()
        self.searches = np.zeros((len(self.x), int(pc.max(lists.flatten()).as_py()) + 1), bool)
        self.searches[pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()] = True
        self.scores, self.nodes = np.full((len(self.x), k), -np.inf), np.full((len(self.x), k), -1)

    def compare(self, part: int, x: np.ndarray, names: np.ndarray) -> None:
        asking = np.flatnonzero(self.searches[:, part]) if part < self.searches.shape[1] else []
        step = max(1, 2_000_000 // len(x))
        for i in range(0, len(asking), step):
            self._compare(asking[i:i + step], x, names)

    def _compare(self, asking: np.ndarray, x: np.ndarray, names: np.ndarray) -> None:
        k, q = self.scores.shape[1], self.x[asking]
        near = q @ x.T
        slack = lambda least: least - 1e-9 * np.maximum(1, np.abs(least))
        least = slack(self.scores[asking, -1])
        fit = near >= least[:, None]
        many = np.flatnonzero(fit.sum(axis=1) > 2 * k)
        if len(many):
            least = np.maximum(least[many], slack(np.partition(near[many], -k, axis=1)[:, -k]))
            fit[many] = near[many] >= least[:, None]
        row, found = np.nonzero(fit)
        if not len(row):
            return
        # Summed in one order wherever a vector stands, so that equal pairs score equally.
        scores = np.concatenate([(q[row[i:i + 65_536]] * x[found[i:i + 65_536]]).sum(-1) for i in range(0, len(row), 65_536)])
        changed, row = np.unique(row, return_inverse=True)
        at = asking[changed]
        row = np.append(np.repeat(np.arange(len(at)), k), row)
        scores, nodes = np.append(self.scores[at], scores), np.append(self.nodes[at], names[found])
        order = np.lexsort((nodes, -scores, row))
        best = order[np.searchsorted(row[order], np.arange(len(at)))[:, None] + np.arange(k)]
        self.scores[at], self.nodes[at] = scores[best], nodes[best]

    def nearest(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(self.names[row]), pa.array(self.nodes[row, place]), pa.array(self.scores[row, place])], ["query", "node", "score"])


def _search(k: int):
    """The nearest candidates of each query. Rows are sorted by group and share, with the queries, in part -1, before the candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, queries, group = None, [], None
        for b in batches:
            keys = np.stack([b[n].to_numpy() for n in ("group", "share", "part")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                rows, part = b.slice(start, end - start), int(keys[start, 2])
                if tuple(keys[start, :2]) != key:
                    if group:
                        yield group.nearest()
                    key, queries, group = tuple(keys[start, :2]), [], None
                if part < 0:
                    queries.append(rows)
                    continue
                group = group or _Group(pa.Table.from_batches(queries), k)
                group.compare(part, _matrix(rows["vector"]), rows["node"].to_numpy())
        if group:
            yield group.nearest()

    return run


def search_parts(points: DataFrame, routes: DataFrame, size: int, k: int) -> DataFrame:
    """``(query, node, score)``: candidates of each query, its ``k`` nearest in the parts it searches among them, at most ``k * SHARES``.

    ``points`` are different vectors of length ``size`` by ``node``. ``routes`` gives for each ``routed`` node whether
    it ``searches`` and its ``parts``: a query's are those it searches, and every vector is in its first.
    """
    part = F.col("parts")[0]
    asking = routes.where("searches")
    sizes = asking.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("n")
    sizes = F.broadcast(sizes.select("part", "n", before.alias("before")))  # a row for each of at most MOST_PARTS
    group = F.floor((F.col("before") + F.pmod(F.xxhash64("routed"), "n")) / max(1, GROUP_BYTES // (8 * size))).cast("int")
    asking = asking.join(sizes, part == F.col("part")).select("routed", "parts", group.alias("group"))
    searched = F.broadcast(asking.select("group", "parts").mapInArrow(_searched, "group int, part int").distinct())
    queries = (points.join(asking, F.col("node") == F.col("routed"))
               .select("group", F.explode(F.array(*map(F.lit, range(SHARES)))).alias("share"), F.lit(-1).alias("part"), "node", "vector", "parts"))
    candidates = (points.join(routes.select("routed", part.alias("part")), F.col("node") == F.col("routed")).join(searched, "part")
                  .select("group", F.pmod(F.xxhash64("node"), F.lit(SHARES)).cast("int").alias("share"), "part", "node", "vector", F.lit(None).cast("array<int>").alias("parts")))
    return (queries.union(candidates).repartition("group", "share").sortWithinPartitions("group", "share", "part")
            .mapInArrow(_search(k), "query long, node long, score double"))


def nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows found nearest to each query row, by inner product in double precision.

    Each query searches as many parts as it takes to find the share ``recall`` of held-out vectors' neighbours, all parts if need be.
    ``is_query`` is a condition over the input's columns. A query is no candidate of its own; equal scores go by the
    smaller id. Equal vectors are one point of the index, so a vector repeated many
    times costs one comparison, and stands for its ``k + 1`` smallest ids, as no more of them can be among ``k`` results. Vectors that are null, zero,
    or hold a null or non-finite component take no part, nor do vectors whose length is not the most common one. Columns: ``query_id``, ``rank`` from 1,
    the id, ``score``. An empty table gives an empty result.
    """
    v = F.col("vector")
    fit = v.isNotNull() & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists(v, lambda e: e != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.transform(F.col(vector_column), lambda e: e.cast("double") + F.lit(0.0)).alias("vector")).where(fit & F.col("id").isNotNull())
    shape = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = stored(rows.where(F.size("vector") == (shape.n if shape else 0)), "vectors")
    points = stored(rows.groupBy("vector").agg(F.min("id").alias("node"), F.max("asks").alias("asks")), "points")
    n = points.count()
    parts = max(1, min(n // PART_ROWS, MOST_PARTS))
    if parts > 1:
        sample = points.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").toArrow()
        x, rng = _matrix(sample["vector"]), np.random.default_rng(5)
        held, x = x[::5], np.delete(x, np.s_[::5], axis=0)
        w = train_classifier(x, balanced_parts(x, neighbour_graph(x, GRAPH_NEIGHBOURS), parts, rng), parts)
        # Among fewer vectors, fewer are as near as the ``k`` nearest of the table.
        probes = probes_needed(w, held, min(len(held) - 1, -(-k * len(held) // n)), recall)
    else:
        probes, w = 1, np.zeros(((shape.n if shape else 1) + 1, 1))
    routes = stored(points.mapInArrow(_route(w, probes), "routed long, searches boolean, parts array<int>"), "routes")
    found = search_parts(points, routes, shape.n if shape else 1, k + 1)
    first = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place")

    members = rows.select("vector", "id", "asks").join(points.select("vector", "node"), "vector").select("node", "id", "asks")
    smallest = (members.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("place") <= k + 1)
                .select(F.col("node").alias("node_"), F.col("id").alias("found_id")))
    near = found.join(smallest, F.col("node") == F.col("node_")).select("query", "score", "found_id")
    short = near.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found_id"))).where(F.col("place") <= k + 1)
    lists = short.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "found_id", "score"))).alias("near"))
    asked = members.where("asks").join(lists, F.col("node") == F.col("query"))
    own = F.filter("near", lambda e: e["found_id"] != F.col("id"))
    return (asked.select(F.col("id").alias("query_id"), F.posexplode(F.slice(own, 1, k)).alias("place", "one"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.found_id").alias(id_column), F.col("one.score").alias("score")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
