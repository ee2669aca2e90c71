"""Packing documents into training sequences of fixed length by bin completion.

Best fit gives a first packing. If it needs more sequences than the total length
demands, a branch-and-bound search completes one sequence at a time around the
largest document left, trying only fillings that no other filling dominates, and
gives up a branch once its wasted room exceeds what a better packing may waste.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import batch, read, stored
from strata.llm.tokens import encoder

#: Tokens that a task packs at a time.
WINDOW_TOKENS = 4_000_000
#: Steps of each search before it settles for the best packing so far.
EFFORT = 5_000
#: Sequences that a search packs anew together, at least; more if these have less than one sequence's room left over.
SEARCHED = 24
#: Tasks whose last sequences are packed again together.
TASKS_TOGETHER = 2_048

_PIECES = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                     ("token_ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int32()), ("task", pa.int64())])
_PIECES_SQL = "id long, piece int, start long, length int, token_ids binary, sequence_id long, offset int, task long"


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still has room."""
    free: list[tuple[int, int]] = []
    out: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(free, (length, -1))
        if at == len(free):
            left, number = room, len(out)
            out.append([])
        else:
            left, number = free.pop(at)
        out[number].append(length)
        if left > length:
            insort(free, (left - length, number))
    return out


def fillings(rest: list[int], room: int, budget: list[int]) -> Iterator[list[int]]:
    """Undominated ways to fill ``room`` from the sorted lengths ``rest``, longest items first.

    A filling is left out if another item still fits, or if one of its items can be
    replaced by a longer one: whatever packs the rest then also packs it after the exchange.
    ``budget`` holds the steps left and stops the enumeration at 0.
    """
    have = Counter(rest)
    sizes = sorted(have)

    def grow(room: int, most: int, chosen: list[int]) -> Iterator[list[int]]:
        at = bisect_right(sizes, min(room, most)) - 1
        ended = True
        while at >= 0 and budget[0]:
            budget[0] -= 1
            size = sizes[at]
            if have[size]:
                ended = False
                have[size] -= 1
                yield from grow(room - size, size, [*chosen, size])
                have[size] += 1
            at -= 1
        if ended:
            free = next((s for s in sizes if have[s]), None)
            if (free is None or free > room) and not any(
                    any(have[s] for s in sizes[bisect_right(sizes, c):bisect_right(sizes, c + room)]) for c in set(chosen)):
                yield chosen

    return grow(room, room, [])


def complete_bins(lengths: list[int], room: int, effort: int = EFFORT) -> list[list[int]]:
    """``lengths`` in few groups of at most ``room``.

    While there are more groups than the total length demands, they are searched for a better packing, the
    emptiest first, as many at a time as could together do with one group less. All take part; each search takes
    ``effort`` steps at most, so the result may still have more groups than needed.
    """
    left, done, least = sorted(best_fit(lengths, room), key=sum), [], -(-sum(lengths) // room)
    while left and len(done) + len(left) > least:
        size = free = 0
        while size < len(left) and (size < SEARCHED or free < room):
            free += room - sum(left[size])
            size += 1
        packed, left = sorted(_search(left[:size], room, effort), key=sum), left[size:]
        # The emptier half has another try, beside groups it was not searched with.
        again = packed[:size // 2] if left else []
        done += packed[len(again):]
        left = again + left
    return done + left


def _search(best: list[list[int]], room: int, effort: int) -> list[list[int]]:
    """The groups packed anew by branch and bound, or as they are if ``effort`` steps find nothing better."""
    budget = [effort]
    lengths = [length for group in best for length in group]
    total = sum(lengths)
    least = -(-total // room)
    path: list[tuple[list[int], list[int], int, Iterator[list[int]]]] = []

    def enter(rest: list[int], wasted: int) -> None:
        path.append(([], rest, wasted, fillings(rest[:-1], room - rest[-1], budget)))

    if len(best) > least:
        enter(sorted(lengths), 0)
    while path and budget[0] and len(best) > least:
        _, rest, wasted, options = path[-1]
        filling = next(options, None)
        if filling is None:
            path.pop()
            continue
        chosen = [rest[-1], *filling]
        waste = wasted + room - sum(chosen)
        if waste > (len(best) - 1) * room - total:
            continue
        path[-1] = (chosen, rest, wasted, options)
        left = rest.copy()
        for c in chosen:
            del left[bisect_left(left, c)]
        if left:
            enter(left, waste)
        elif len(path) < len(best):
            best = [p[0] for p in path]
    return best


def _place(pieces: list[tuple], room: int, first: int) -> list[tuple]:
    """Pieces ``(id, piece, start, length, ids)`` with sequence and offset; sequences that end up fullest come first."""
    by_length: dict[int, list[tuple]] = {}
    for p in pieces:
        by_length.setdefault(p[3], []).append(p)
    full = [[room]] * len(by_length.get(room, ()))
    groups = full + sorted(complete_bins([p[3] for p in pieces if p[3] < room], room), key=sum, reverse=True)
    out = []
    for number, group in enumerate(groups, first):
        offset = 0
        for length in group:
            out.append((*by_length[length].pop(), number, offset))
            offset += length
    return out


def _batches(rows: list[tuple], task: int) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), 2_000):
        part = rows[i:i + 2_000]
        yield batch(_PIECES, dict(zip(_PIECES.names, [*zip(*part), [task] * len(part)])))


def _encode_and_pack(path: str, end: int, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(path), TaskContext.get().partitionId()
        closing, number, held, tokens = np.uint32(end).tobytes(), task << 32, [], 0
        for b in batches:
            for doc, text in zip(b["id"].to_pylist(), b["text"].to_pylist()):
                ids = encode(text) + closing
                for piece, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at:at + 4 * room]
                    held.append((doc, piece, at // 4, len(part) // 4, part))
                tokens += len(ids) // 4
                if tokens >= WINDOW_TOKENS:
                    placed = _place(held, room, number)
                    last = placed[-1][5]  # the emptiest sequence goes on to the next window
                    held = [p[:5] for p in placed if p[5] == last]
                    tokens, number = sum(p[3] for p in held), last
                    yield from _batches([p for p in placed if p[5] != last], -1)
        if held:
            placed = _place(held, room, number)
            last = placed[-1][5]
            yield from _batches([p for p in placed if p[5] != last], -1)
            yield from _batches([p for p in placed if p[5] == last], task)

    return run


def _pack_again(room: int):
    def run(group: pa.Table) -> pa.Table:
        rows = sorted((tuple(r[c] for c in _PIECES.names[:5]) for r in group.to_pylist()), key=lambda r: (r[0] is None, r[0], r[1]))
        together = group["task"][0].as_py() // TASKS_TOGETHER
        return pa.Table.from_batches(_batches(_place(rows, room, (1 << 62) + (together << 32)), -1), schema=_PIECES)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents as pieces of training sequences of at most ``room`` tokens.

    Each document is its token ids and ``end_id``. Only documents longer than ``room`` are cut. Every task packs its own
    documents; the last, partly filled sequence of each task is packed again with
    those of other tasks, so the number of tasks does not cost room. Columns: the id, ``piece``, ``start`` (tokens
    of the document before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id``, ``offset``. Null
    and empty texts are one end token. Repeated rows are packed as often as they
    occur. An empty table gives an empty result.
    """
    first = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
                   .mapInArrow(_encode_and_pack(tokenizer_file, end_id, room), _PIECES_SQL), "sequences")
    again = (first.where("task >= 0").groupBy(F.floor(F.col("task") / TASKS_TOGETHER)).applyInArrow(_pack_again(room), _PIECES_SQL))
    return first.where("task < 0").union(again).drop("task").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), end_id=1, room=4096)
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))
