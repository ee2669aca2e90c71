"""Near duplicates among embeddings by Euclidean p-stable hashing.

Each table projects the normalised vectors onto a few random directions and cuts
the results into steps of fixed width; near vectors mostly share all steps of some
table. Only buckets' short sign sketches travel for all vectors. Vectors with a
likely partner meet again, whole, and are compared by their exact cosine.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read, stored
from strata.llm.components import components

#: Step width of a projection; vectors have length 1.
WIDTH = 2.0
#: Share of pairs at the very threshold that some table brings together; nearer pairs are missed less often.
RECALL = 0.9999
SKETCH_BITS = 128
#: Pairs this near to the threshold are decided in higher precision.
ROUNDING = 1e-12
#: Sketches compared within one bucket; all vectors of a larger bucket are taken for likely.
BUCKET_ROWS = 16_384
#: Vectors of a bucket that meet in one task; a larger bucket is compared in pairs of parts.
PART_ROWS = 2_048


def collision_chance(distance: float) -> float:
    """Chance that a random projection puts two points this far apart into one step."""
    u = WIDTH / max(distance, 1e-9)
    return math.erf(u / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * u) * (1 - math.exp(-u * u / 2))


def table_shape(n: int, cosine: float) -> tuple[int, int]:
    """``(projections a table, tables)`` for ``n`` vectors.

    More projections keep unrelated vectors (at right angles) apart in larger tables, at most about 16,000
    to a bucket; more tables then hold the recall.
    """
    projections = max(6, math.ceil(math.log(max(n, 1) / 16_000) / -math.log(collision_chance(math.sqrt(2)))))
    together = collision_chance(math.sqrt(max(0.0, 2 - 2 * cosine))) ** projections
    return projections, max(1, math.ceil(math.log(1 - RECALL) / math.log1p(-min(together, 1 - 1e-9))))


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _signatures(size: int, projections: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        directions = rng.standard_normal((size, projections * tables))
        shifts = rng.uniform(0, WIDTH, projections * tables)
        factors = rng.integers(1, 1 << 62, (tables, projections), np.int64) | 1
        signs = rng.standard_normal((size, SKETCH_BITS))
        for b in batches:
            if not b.num_rows:
                continue
            x = unit_vectors(b["vector"])
            steps = np.floor((x @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(x), tables, projections)
            buckets = (steps * factors).sum(axis=2) + np.arange(tables) * 0x9E3779B97F4A7C1  # wraps around
            buckets[buckets == 0] = 1  # zero stands for no bucket
            sketch = np.packbits(x @ signs > 0, axis=1).view(np.int64)
            raw = b["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) + 0.0  # no negative zeros
            print_ = np.frombuffer(b"".join([hashlib.blake2b(r.tobytes(), digest_size=16).digest() for r in raw]), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [b["id"], pa.array(print_[:, 0]), pa.array(print_[:, 1]), pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
                 pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), buckets.ravel())],
                ["id", "p1", "p2", "s1", "s2", "buckets"])

    return run


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Sorted rows as tables of whole runs of equal keys, with the runs' bounds.

    Where a run outgrows ``most`` rows, it comes in pieces instead, marked True.
    """
    held: pa.Table | None = None
    passing = None
    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([b])
        held = rows if held is None else pa.concat_tables([held, rows])
        columns = [held[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        if passing is not None:
            same = tuple(c[0] for c in columns) == passing
            end = (cuts[0] if len(cuts) else held.num_rows) if same else 0
            if end:
                yield held.slice(0, end), np.array([0, end]), True
            held, cuts = held.slice(end), cuts[cuts > end] - end
            columns = [c[end:] for c in columns]
            if not held.num_rows:
                continue
            passing = None
        last = cuts[-1] if len(cuts) else 0
        if last:
            yield held.slice(0, last), np.concatenate([[0], cuts]), False
            held = held.slice(last)
        if most and held.num_rows > most:
            passing = tuple(c[-1] for c in columns)
            yield held, np.array([0, held.num_rows]), True
            held = None
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows]), False


def _likely(most_bits: int):
    """Of each bucket, the vectors whose sketch is near another's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds, large in _runs(batches, ["bucket"], BUCKET_ROWS):
            found = np.full(rows.num_rows, large)
            if not large:
                s1, s2 = (rows[c].to_numpy().view(np.uint64) for c in ("s1", "s2"))
                two = bounds[:-1][np.diff(bounds) == 2]
                near = np.bitwise_count(s1[two] ^ s1[two + 1]) + np.bitwise_count(s2[two] ^ s2[two + 1]) <= most_bits
                found[two[near]] = found[two[near] + 1] = True
                for a, z in zip(bounds[:-1], bounds[1:]):
                    if z - a > 2:
                        for i in range(a, z, 256):
                            j = min(i + 256, z)  # each row against all from its own slice on
                            close = (np.bitwise_count(s1[i:j, None] ^ s1[i:z]) + np.bitwise_count(s2[i:j, None] ^ s2[i:z])) <= most_bits
                            close[np.arange(j - i), np.arange(j - i)] = False
                            found[i:j] |= close.any(axis=1)
                            found[i:z] |= close.any(axis=0)
            yield from rows.filter(pa.array(found)).select(["node", "place", "bucket"]).combine_chunks().to_batches()

    return run


def _at_least(x: np.ndarray, p: np.ndarray, q: np.ndarray, cosine: float) -> np.ndarray:
    """Whether pairs of original vectors have this cosine, without the rounding of a division by each one's length."""
    found = np.zeros(len(p), bool)
    for i in range(0, len(p), 4096):
        a, b = (np.ldexp(v, -np.frexp(np.abs(v).max(axis=1, keepdims=True))[1]).astype(np.longdouble) for v in (x[p[i:i + 4096]], x[q[i:i + 4096]]))
        found[i:i + 4096] = ((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))).astype(np.float64) >= cosine
    return found


def _unite(heads: np.ndarray, p: np.ndarray, q: np.ndarray) -> None:
    """Bring the groups of each linked pair together in ``heads``, which names every row's group by its first row."""
    while True:
        a, b = heads[p], heads[q]
        apart = a != b
        if not apart.any():
            return
        p, q, a, b = p[apart], q[apart], a[apart], b[apart]
        np.minimum.at(heads, np.maximum(a, b), np.minimum(a, b))
        while (heads[heads] != heads).any():
            heads[:] = heads[heads]


def _links(cosine: float):
    """Within each tile, every vector's number of links found here first, and a link to the first vector of its local group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds, _ in _runs(batches, ["bucket", "low", "high"]):
            out = []
            for a, z in zip(bounds[:-1], bounds[1:]):
                if z - a < 2:
                    continue
                tile = rows.slice(a, z - a).combine_chunks()
                vectors = tile["vector"].combine_chunks()
                x, nodes, copies, part = unit_vectors(vectors), *(tile[c].to_numpy() for c in ("node", "copies", "part"))
                raw = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1).astype(np.float64)
                shared = tile["shared"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
                place, whole = tile["place"][0].as_py(), tile["low"][0] == tile["high"][0]
                counts, heads = np.zeros(len(x), np.int64), np.arange(len(x))
                for i in range(0, len(x), 256):
                    near = x[i:i + 256] @ x.T
                    p, q = np.nonzero(near >= cosine - ROUNDING)
                    close = near[p, q] < cosine + ROUNDING
                    p += i
                    # Pairs within a part meet in that part's own tile.
                    keep = (p < q) & (whole | (part[p] != part[q]))
                    close = np.flatnonzero(keep & close)
                    keep[close] = _at_least(raw, p[close], q[close], cosine)
                    p, q = p[keep], q[keep]
                    _unite(heads, p, q)
                    earlier = ((shared[p, :place] == shared[q, :place]) & (shared[p, :place] != 0)).any(axis=1)
                    p, q = p[~earlier], q[~earlier]
                    np.add.at(counts, p, copies[q])
                    np.add.at(counts, q, copies[p])
                linked = np.flatnonzero((counts > 0) | (heads != np.arange(len(x))))
                out.append((nodes[linked], nodes[heads[linked]], counts[linked]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "near", "links"])

    return run


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: how many others are linked to it, its group's smallest id, and whether it is that one.

    Vectors link at a cosine of at least ``cosine``; no pair below it does, and at least
    ``RECALL`` of the pairs at the threshold are found, nearly all nearer ones. Equal vectors are one point with
    a number of copies. Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do vectors whose length is not the most common
    one. Rows with a null id are left out. An empty table gives an empty result.
    Columns: the id, ``n_links``, ``component_id``, ``kept``.
    """
    v = F.col("vector")
    fit = v.isNotNull() & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists(v, lambda e: e != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id IS NOT NULL")
    shape = rows.where(fit).groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size, n = (shape.size, shape.n) if shape else (1, 0)
    projections, tables = table_shape(n, cosine)
    fitting = rows.where(fit & (F.size("vector") == size))
    signed = stored(fitting.mapInArrow(_signatures(size, projections, tables), "id long, p1 long, p2 long, s1 long, s2 long, buckets array<long>"), "signatures")
    points = stored(signed.groupBy("p1", "p2").agg(F.min(F.struct("id", "s1", "s2", "buckets")).alias("one"), F.count("*").alias("copies"))
                    .select("p1", "p2", F.col("one.id").alias("node"), "one.s1", "one.s2", "one.buckets", "copies"), "points")

    turned = math.acos(max(-1.0, min(1.0, cosine))) / math.pi  # chance that one bit of the sketches differs, at the threshold
    bits = math.ceil(SKETCH_BITS * turned + 4 * math.sqrt(SKETCH_BITS * turned * (1 - turned)))
    likely = stored(points.select("node", "s1", "s2", F.posexplode("buckets").alias("place", "bucket"))
                    .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_likely(bits), "node long, place int, bucket long"), "likely")
    # One row for each PART_ROWS likely vectors at most.
    large = likely.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1")
    at = F.map_from_entries(F.collect_list(F.struct("place", "bucket")))
    again = likely.groupBy("node").agg(at.alias("at"))
    met = (again.join(points.select("node", "copies"), "node").join(fitting.withColumnRenamed("id", "node"), "node")
           .dropDuplicates(["node"]).withColumn("shared", F.transform(F.sequence(F.lit(0), F.lit(tables - 1)), lambda t: F.coalesce(F.try_element_at("at", t), F.lit(0))))
           .select("node", "copies", "vector", "shared", F.explode("at").alias("place", "bucket"))
           .join(F.broadcast(large), "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
           .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "place", "part", "node", "copies", "vector", "shared"))
    tile = ["bucket", "low", "high"]
    links = stored(met.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_links(cosine), "node long, near long, links long"), "embedding-links")

    groups = components(links.select("node", "near")).withColumnRenamed("node", "linked")
    counts = links.groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("links"))
    named = (points.join(counts, F.col("node") == F.col("counted"), "left").join(groups, F.col("node") == F.col("linked"), "left")
             .where("copies > 1 OR counted IS NOT NULL")
             .select("p1", "p2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    others = rows.where(~F.coalesce(fit & (F.size("vector") == size), F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = (signed.select("id", "p1", "p2").join(named, ["p1", "p2"], "left")
              .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")).union(others))
    return result.select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, linked at a cosine of 0.9 or more."""
    return embedding_duplicates(read(spark, tables_dir, "embeddings"), cosine=0.9)
