"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Two fingerprints that differ in at most r bits must agree on at least one of
2^(r+1) - 1 bit masks built from linear equations over GF(2): each bit position
carries a non-zero vector of r + 1 bits, mask v keeps the positions whose vector
has an odd product with v, and r differing positions always leave a v whose
products are all even. So no pair within the radius is missed, unlike with random
masks. Equal fingerprints are one node, and buckets send stars instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read, stored
from strata.llm.components import components

#: Fingerprints compared directly in one bucket; a larger bucket is covered again by a second set of masks.
BUCKET_ROWS = 4096


def fingerprint(text: bytes, shingle: int = 3) -> bytes:
    """The 8-byte SimHash of a text's word shingles; a text without words has all bits 0."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return bytes(8)
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces[shingle - 1:].tolist(), len(line)]
    digest = xxhash.xxh64_digest
    hashed = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in zip(starts, ends)]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashed[i:i + 65536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashed), 65536))
    return np.packbits(2 * ones > len(hashed)).tobytes()


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = b"".join(fingerprint(x or b"", shingle) for x in b["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(np.frombuffer(prints, ">i8").astype(np.int64))], ["id", "print"])

    return run


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Bit masks over 64 bits, one of which hides all differences of any pair within the radius.

    ``turn`` selects another assignment of vectors to bits, for covering a bucket again.
    """
    vectors = (1 << (radius + 1)) - 1
    at = [(5 * i + 6 * (i // vectors) if turn else i) % vectors + 1 for i in range(64)]
    return [sum(1 << i for i, m in enumerate(at) if (m & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _buckets(within: list[Column], radius: int, turn: int) -> Column:
    """The buckets of a fingerprint, one for each mask. Masks that meet in a bucket by chance only add comparisons."""
    return F.explode(F.array(*[F.xxhash64(*within, F.lit(v), F.col("print").bitwiseAND(F.lit(_signed(m))))
                               for v, m in enumerate(covering_masks(radius, turn))]))


def _stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Of distinct fingerprints: every one that is linked to others, with the first of its chain."""
    members, roots, left = [], [], prints
    while len(left) > 1:
        first, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count(left ^ todo.pop()) <= radius
            if near.any():
                found = left[near]
                left = left[~near]
                todo.extend(found)
                members.append(found)
                roots.append(np.full(len(found), first))
    none = np.zeros(0, prints.dtype)
    return np.concatenate([none, *members]), np.concatenate([none, *roots])


def _link(radius: int, most: int | None):
    """Links within buckets, whose rows come sorted; a bucket of over ``most`` rows passes through, to be covered again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_b, held_p, passing = np.zeros(0, np.int64), np.zeros(0, np.uint64), None

        def out(node, near, again) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(node.astype(np.int64)), pa.array(near.astype(np.int64)),
                                               pa.array(np.full(len(node), again))], ["node", "near", "again"])

        def linked(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(buckets)) + 1
            a, b = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(buckets)]])
            two = a[b - a == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius]
            found = [(prints[two + 1], prints[two])] + [_stars(prints[i:j], radius) for i, j in zip(a[b - a > 2], b[b - a > 2])]
            return out(*(np.concatenate(x) for x in zip(*found)), False)

        for batch_ in batches:
            buckets = np.concatenate([held_b, batch_["bucket"].to_numpy()])
            prints = np.concatenate([held_p, batch_["print"].to_numpy().view(np.uint64)])
            if passing is not None:
                n = np.searchsorted(buckets != passing, True)
                yield out(prints[:n], buckets[:n], True)
                buckets, prints = buckets[n:], prints[n:]
            if not len(buckets):
                held_b, held_p = buckets, prints
                continue
            passing = None
            if most:
                values, first, sizes = np.unique(buckets, return_index=True, return_counts=True)
                large = np.isin(buckets, values[sizes > most])
                if large.any():
                    yield out(prints[large], buckets[large], True)
                    passing = buckets[-1] if large[-1] else None
                    buckets, prints = buckets[~large], prints[~large]
            last = len(buckets) if passing is not None or not len(buckets) else int(np.flatnonzero(buckets == buckets[-1])[0])
            held_b, held_p = buckets[last:], prints[last:]
            if last:
                yield linked(buckets[:last], prints[:last])
        if len(held_b):
            yield linked(held_b, held_p)

    return run


_LINKS = "node long, near long, again boolean"


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(node, near)`` that join all distinct fingerprints (column ``print``) within the radius, directly or by way of others.

    A bucket keeps about half of the 64 bits fixed, a bucket covered twice about
    three quarters, so the second covering bounds what one bucket can hold.
    """
    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket", "print")

    first = stored(dealt(prints.select("print", _buckets([], radius, 0).alias("bucket")))
                   .mapInArrow(_link(radius, BUCKET_ROWS), _LINKS), "bucket-links")
    large = first.where("again").select(F.col("node").alias("print"), F.col("near").alias("within"))
    second = dealt(large.select("print", _buckets([F.col("within")], radius, 1).alias("bucket"))).mapInArrow(_link(radius, None), _LINKS)
    return first.where("NOT again").union(second).select("node", "near")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its fingerprint and the smallest id it is linked to.

    Fingerprints take word shingles of the lower-cased whole text, repeats
    included; fewer words than a shingle are one shingle. Documents are linked when
    their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id reachable over links. Null and empty texts have fingerprint zero and
    are linked like any other. A row with a null id has its group's component. An
    empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
                    .mapInArrow(_fingerprints(shingle), "id long, print long"), "simhash")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("least")), "simhash-nodes")
    parts = components(near_links(nodes, radius)).withColumnRenamed("node", "print")
    groups = nodes.join(parts, "print", "left").select("print", "least", F.coalesce("component", "print").alias("component"))
    first = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(first, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read(spark, tables_dir, "documents"), shingle=3, radius=3)
