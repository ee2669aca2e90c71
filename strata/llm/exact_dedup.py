"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

Every partition sorts the fingerprints of its documents and sends each range of
them, Golomb-coded, to the range's owner (about five bytes a document). The
owner answers with a bitmap of the fingerprints that occur more than once. Only
documents flagged this way are read again, and Spark groups them by the whole
text, so a fingerprint shared by chance never joins different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import batch, read, single_spaced, stored, whole_text

#: Fingerprints are the first 48 bits of the text's SHA-256.
FINGERPRINT_BITS = 48
#: Fingerprints a partition sorts and sends at a time, and about as many as one owner receives in all.
CHUNK_ROWS = 1 << 20
#: Flagged document ids that are sent to all executors at most (8 bytes each); beyond it Spark joins by shuffle.
BROADCAST_IDS = 1_000_000


def golomb_encode(values: np.ndarray, low: int, width: int) -> tuple[int, bytes]:
    """Sorted distinct integers from ``[low, low + 2**width)`` as Golomb-coded gaps.

    The divisor is a power of two near the mean gap. All quotients come first, in
    unary, then all remainders in binary, so both ends decode without a loop.
    Returns the number of remainder bits and the code.
    """
    if not len(values):
        return 0, b""
    gaps = np.diff(values.astype(np.int64), prepend=low - 1) - 1
    k = max(0, int(np.log2(max(1.0, 0.69 * (1 << width) / len(values)))))
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(k)) & 1
    return k, np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes, n: int, k: int, low: int) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    if not n:
        return np.zeros(0, np.int64)
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits[: len(bits) - (n * k + 7) // 8 * 8])[:n]
    rest = bits[len(bits) - (n * k + 7) // 8 * 8:][: n * k].reshape(n, k).astype(np.int64)
    gaps = ((np.diff(ends, prepend=-1) - 1) << k) + rest @ (1 << np.arange(k, dtype=np.int64))
    return np.cumsum(gaps + 1) + low - 1


_SENT = pa.schema([("chunk", pa.string()), ("owner", pa.int32()), ("n", pa.int32()), ("k", pa.int32()),
                   ("code", pa.binary()), ("repeated", pa.binary()), ("runs", pa.binary()), ("ids", pa.binary())])
_ANSWER = pa.schema([("chunk", pa.string()), ("owner", pa.int32()), ("duplicated", pa.binary())])


def _send(owner_bits: int):
    """Sort a partition's fingerprints and code them for their owners."""
    width = FINGERPRINT_BITS - owner_bits

    def chunk(part: list[pa.RecordBatch], name: str) -> pa.RecordBatch:
        t = pa.Table.from_batches(part)
        prints = np.frombuffer(b"".join(x[:8] for x in t["digest"].to_pylist()), ">u8").astype(np.uint64)
        prints = (prints >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)
        ids = t["id"].to_numpy()
        order = np.argsort(prints, kind="stable")
        values, first, runs = np.unique(prints[order], return_index=True, return_counts=True)
        ids, owners = ids[order], values >> width
        cuts = np.flatnonzero(np.diff(owners, prepend=-1))
        out: dict[str, list] = {f.name: [] for f in _SENT}
        for a, b in zip(cuts, [*cuts[1:], len(values)]):
            k, code = golomb_encode(values[a:b], int(owners[a]) << width, width)
            end = first[b] if b < len(values) else len(ids)
            for name_, v in zip(out, (name, int(owners[a]), b - a, k, code, np.packbits(runs[a:b] > 1).tobytes(),
                                      runs[a:b].astype("<u4").tobytes(), ids[first[a]:end].astype("<i8").tobytes())):
                out[name_].append(v)
        return batch(_SENT, out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, number, task = [], 0, 0, TaskContext.get().partitionId()
        for b in batches:
            held.append(b)
            rows += b.num_rows
            if rows >= CHUNK_ROWS:
                yield chunk(held, f"{task}-{number}")
                held, rows, number = [], 0, number + 1
        if rows:
            yield chunk(held, f"{task}-{number}")

    return run


def _answer(owner_bits: int):
    """For each chunk that an owner received, a bit for each fingerprint: does it occur twice anywhere?"""
    width = FINGERPRINT_BITS - owner_bits

    def run(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        sent = [golomb_decode(r["code"], r["n"], r["k"], r["owner"] << width) for r in rows]
        values, where, times = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        again = np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8))[: r["n"]] for r in rows])
        twice = (times > 1) | (np.bincount(where, again, len(values)) > 0)
        parts = np.split(twice[where], np.cumsum([r["n"] for r in rows])[:-1])
        return pa.Table.from_batches([batch(_ANSWER, {
            "chunk": [r["chunk"] for r in rows], "owner": [r["owner"] for r in rows],
            "duplicated": [np.packbits(p).tobytes() for p in parts]})])

    return run


def _flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids behind the set bits."""
    for b in batches:
        for r in b.to_pylist():
            runs = np.frombuffer(r["runs"], "<u4")
            bits = np.unpackbits(np.frombuffer(r["duplicated"], np.uint8))[: len(runs)]
            ids = np.frombuffer(r["ids"], "<i8")[np.repeat(bits, runs) > 0]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64())], ["id"])


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: which document of the same text stays.

    Texts are equal when they are identical after each run of white space is
    replaced by one space; a null text is an empty text. The smallest id of a group
    stays. Columns: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text compared). A row with a null id cannot be named by
    others: it stays, with group size 1. Rows repeated under one id stay or go
    together. An empty table gives an empty result.
    """
    text = single_spaced(whole_text(text_column))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    digests = stored(docs.select("id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    owner_bits = min(20, max(3, (digests.count() // CHUNK_ROWS).bit_length()))

    sent = stored(digests.where("id IS NOT NULL").mapInArrow(
        _send(owner_bits), "chunk string, owner int, n int, k int, code binary, repeated binary, runs binary, ids binary"),
        "fingerprints")
    answers = (sent.select("chunk", "owner", "n", "k", "code", "repeated").groupBy("owner")
               .applyInArrow(_answer(owner_bits), "chunk string, owner int, duplicated binary"))
    flagged = stored(sent.select("chunk", "owner", "runs", "ids").join(answers, ["chunk", "owner"])
                     .mapInArrow(_flagged, "id long"), "flagged")
    few = flagged.count() <= BROADCAST_IDS
    groups = (docs.join(F.broadcast(flagged) if few else flagged, "id", "left_semi")
              .groupBy("text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    named = F.col("id").isNotNull()
    keep = F.when(named, F.coalesce("keep_id", "id"))
    return digests.join(groups, "digest", "left").select(
        F.col("id").alias(id_column), keep.alias("keep_id"),
        F.when(named, F.coalesce("group_size", F.lit(1))).otherwise(F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read(spark, tables_dir, "documents"))
