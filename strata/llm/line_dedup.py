"""Repeated passages, found as chunks of whole lines around content-defined boundaries.

A minimum that rolls over the hashes of a document's lines picks a boundary for every chunk of enough
words: its line of least hash. Text put in before a passage does not move the boundaries inside it, so
copies share them, and most text, whose boundary lines occur once, goes no further. Chunks around a repeated boundary are
hashed. Those whose hash occurs more than once are compared with the first one by SHA-256 of their
bytes, and later copies are removed from their documents. A chunk is the shortest that starts or ends with some line, so the
chunks of a repeated passage cover all its lines. Everything here is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read, stored

#: Rows of two or three numbers that are sent to all executors at most; beyond it Spark joins by shuffle.
BROADCAST_ROWS = 500_000


def _checked(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _chunks(lines: Column, least_words: int) -> Column:
    """``(at, lines, hash, edge, edge_at, passage)`` of the shortest chunks of ``least_words`` words that start or end with each line.

    ``edge`` is the hash of the chunk's boundary line, ``edge_at`` that line's place in the document,
    ``passage`` the SHA-256 of the chunk's text.
    """
    def reach(words: Column) -> Column:
        """How many of the first lines have enough words; null if all have too few."""
        return F.aggregate(words, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), lambda r, w: F.when(r["words"] >= least_words, r).otherwise(
            F.struct((r["words"] + w).alias("words"), (r["lines"] + 1).alias("lines"))), lambda r: F.when(r["words"] >= least_words, r["lines"]))

    # Each line counts as a word at least, so no window has more than ``least_words`` lines. A window is one number until doubles are gone.
    code = lambda at, n: at.cast("long") * (least_words + 1) + n
    # Spark computes an expression anew wherever a lambda names it. Arrays of one element bind a value to a name instead, so that each text is split once.
    marks = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("h"), (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words"), line.alias("line")))
    bound = F.transform(F.array(marks), lambda m: F.struct(m["h"].alias("h"), m["words"].alias("words"), m["line"].alias("line")))
    starting = lambda one: F.transform(one["words"], lambda _, i: code(i, reach(F.slice(one["words"], i + 1, least_words))))

    def ending(one: Column) -> Column:
        first = lambda i: F.greatest(i + 1 - least_words, F.lit(0))
        back = F.transform(one["words"], lambda _, i: reach(F.reverse(F.slice(one["words"], first(i) + 1, i + 1 - first(i)))))
        return F.transform(back, lambda n, i: code(i + 1 - n, n))

    def window(one: Column, c: Column) -> Column:
        at, n = F.floor(c / (least_words + 1)).cast("int"), (c % (least_words + 1)).cast("int")
        part = F.transform(F.array(F.slice(one["h"], at + 1, n)), lambda h: F.struct(F.xxhash64(h).alias("hash"), F.array_min(h).alias("edge"), h.alias("h")))
        return F.transform(part, lambda p: F.struct(at.alias("at"), n.alias("lines"), p["hash"].alias("hash"), p["edge"].alias("edge"),
                                                    (at + F.array_position(p["h"], p["edge"]) - 1).alias("edge_at"),
                                                    F.unhex(F.sha2(F.array_join(F.slice(one["line"], at + 1, n), "\n"), 256)).alias("passage")))[0]

    return F.flatten(F.transform(bound, lambda one: F.transform(F.array_compact(F.array_distinct(F.concat(starting(one), ending(one)))), lambda c: window(one, c))))


def drop_repeated_passages(docs: DataFrame, least_words: int = 50,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the passages that occur earlier, in another document or the same one.

    A passage is a run of whole lines with ``least_words`` words or more, counted by spaces; an empty line counts as one.
    The copy in the smallest id, and there the first, stays. Columns: the id, the text, ``removed_lines``.
    Null texts stay null; rows with a null id stay whole; rows that repeat an id lose the same lines. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    lines = F.split("text", "\n")
    # For a plain explode, Spark would compute the chunks again to filter out texts without any. No text travels with them.
    chunks = stored(docs.where("id IS NOT NULL AND text IS NOT NULL").select("id", F.explode_outer(_chunks(lines, least_words)).alias("c"))
                    .where("c IS NOT NULL").select("id", "c.*"), "chunks")
    place = F.xxhash64("id", "edge_at")
    edges = stored(chunks.groupBy("edge").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other").select("edge"), "boundaries")
    near = chunks.join(_checked(edges), "edge", "left_semi")
    repeated = stored(near.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "passages")
    found = stored(near.join(_checked(repeated), "hash").select("id", "at", "lines", "hash", "first", "passage"), "repeats")
    is_first = (F.col("id") == F.col("first.id")) & (F.col("at") == F.col("first.at"))
    firsts = found.where(is_first).groupBy("hash").agg(F.first("passage").alias("kept"))
    # A copy that overlaps the first one is part of what stays.
    apart = (F.col("id") != F.col("first.id")) | (F.col("at") >= F.col("first.at") + F.col("lines"))
    later = found.where(apart).join(firsts, "hash").where("passage = kept")
    gone = stored(later.select("id", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("lines") - 1)).alias("line"))
                  .groupBy("id").agg(F.collect_set("line").alias("gone")), "removals")
    kept = F.get(F.transform(F.array(lines), lambda all_: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), "gone"), lambda i: F.get(all_, i))), 0)
    few = gone.agg(F.coalesce(F.sum(F.size("gone")), F.lit(0))).first()[0] <= BROADCAST_ROWS
    return docs.join(F.broadcast(gone) if few else gone, "id", "left").select(
        F.col("id").alias(id_column), F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text_column),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each passage kept once."""
    return drop_repeated_passages(read(spark, tables_dir, "documents"))
