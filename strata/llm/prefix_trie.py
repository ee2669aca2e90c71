"""How conversations share their openings, as a trie of turns.

Identical conversations collapse into one weighted sequence first, so only distinct
sequences walk the trie. A node is known by its depth and two 64-bit hashes over all
turns up to it, which are combined from any split of a conversation. The node that
several sequences share belongs to the one with the smallest id; as that one then owns
every deeper node of its path too, each sequence owns one unbroken stretch at its end,
and sums over subtrees turn into sums over the sequences that pass through a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD, read, stored

NO_ENDS = hashlib.sha256(b"").hexdigest()
KEY = ["depth", "k1", "k2"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns as ``(conv_id, part, row, content, words)``: ``row`` counts up in turn order, without gaps within a ``part``.

    Sorted over all tasks, so a conversation of any length is split between them.
    Null turns come first; turns of equal number go by a hash of role and text. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", "turn", "content"]
    # Stored first, as a sort over all tasks reads its input twice.
    turns = stored(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.regexp_count(text, F.lit(WORD)).alias("words")), "turn-hashes")
    rows = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    # The id holds the task's number in its upper bits.
    return stored(rows.select("conv_id", F.shiftright("row", 33).alias("part"), "row", "content", "words"), "turns")


def shared_openings(turns: DataFrame, family: int, longest: int) -> DataFrame:
    """Turns ``(conv_id, position, part, content, words)`` after each conversation took over the opening of its family's first.

    Of every ``family`` consecutive ids, the first lends its first h turns to each, which
    replace that conversation's own first h: h is the crc32 of the decimal id, modulo
    ``longest + 1``. A missing lender lends nothing, a short one all it has. ``position``
    counts from 1; every conversation also has a textless row at position 0.
    ``family=1`` leaves conversations as they are.
    """
    one = Window.partitionBy("base", "conv_id").orderBy("part")
    all_ = Window.partitionBy("base")
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    parts = (turns.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .withColumn("base", F.col("conv_id") - F.col("conv_id") % family).repartition("base")
             .withColumn("upto", F.sum("n").over(one)).withColumn("past", F.col("upto") - F.col("n"))
             .withColumn("h", taken)
             .withColumn("lent", F.least("h", F.coalesce(F.max(F.when(F.col("conv_id") == F.col("base"), F.col("upto"))).over(all_), F.lit(0))))
             # At most one entry for each conversation of the family.
             .withColumn("takers", F.collect_list(F.when(F.col("past") == 0, F.struct("conv_id", "h"))).over(all_))
             .select("conv_id", "part", "first", "past", "h", "lent",
                     F.when((F.col("conv_id") == F.col("base")) & (F.col("past") < longest), F.col("takers")).alias("takers")))
    place = F.col("past") + F.col("row") - F.col("first") + 1

    def row(conv: Column, position: Column, part: Column, content: Column, words: Column) -> Column:
        return F.struct(conv.alias("conv_id"), position.cast("long").alias("position"), part.cast("long").alias("part"),
                        content.alias("content"), words.cast("long").alias("words"))

    content, words, first = F.col("content"), F.col("words"), F.lit(-1)
    root = F.when(F.col("place") == 1, F.array(row(F.col("conv_id"), F.lit(0), first, F.lit(b""), F.lit(0))))
    own = F.when(F.col("place") > F.col("h"), F.array(row(F.col("conv_id"), F.col("place") - F.col("h") + F.col("lent"), F.col("part"), content, words)))
    lent = F.transform(F.filter("takers", lambda t: t["h"] >= F.col("place")), lambda t: row(t["conv_id"], F.col("place"), first, content, words))
    none = F.array().cast("array<struct<conv_id:bigint,position:bigint,part:bigint,content:binary,words:bigint>>")
    return (turns.join(parts, ["conv_id", "part"]).withColumn("place", place)
            .select(F.inline(F.concat(*[F.coalesce(x, none) for x in (root, own, lent)]))))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal sequences, with the hash of its ids; rows come sorted, so only one hash is open at a time."""
    now, digest, first, n = None, None, 0, 0
    names = ["conv_id", "weight", "ends_sha256"]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.int64(), pa.string()])], names)

    for b in batches:
        done = []
        for key, c in zip(zip(*(b[k].to_pylist() for k in KEY)), b["conv_id"].to_pylist()):
            if key == now:
                digest.update(b",%d" % c)
                n += 1
                continue
            if now:
                done.append((first, n, digest.hexdigest()))
            now, digest, first, n = key, hashlib.sha256(b"%d" % c), c, 1
        yield batch(done)
    if now:
        yield batch([(first, n, digest.hexdigest())])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie over ``turns``, the output of :func:`shared_openings`.

    A node is a distinct sequence of first turns, named by its smallest member and its
    depth; the root has depth 0 and no parent. ``n_convs`` counts the members,
    ``n_children`` the distinct next turns, ``n_leaves`` the childless nodes at or below,
    ``saved_tokens`` the words that need not be read again if every shared turn at or
    below is read once, ``ends_sha256`` the ids that end here, ascending, joined by
    commas. Repeated conversations count as often as they occur. No turns: no rows.
    """
    # Hashes and words up to each turn, within one part of its conversation.
    upto = Window.partitionBy("conv_id", "part").orderBy("position")
    chains = stored(turns.withColumn("g1", F.xxhash64("position", "content")).withColumn("g2", F.xxhash64("content", "position"))
                    .select("conv_id", "part", F.col("position").alias("depth"), "words", "g1", "g2", F.bit_xor("g1").over(upto).alias("x1"),
                            F.bit_xor("g2").over(upto).alias("x2"), F.sum("words").over(upto).alias("read"),
                            F.lead("position").over(upto).isNull().alias("last")), "chains")

    # A conversation has at most as many parts as the turns had tasks.
    parts = F.sort_array(F.collect_list(F.struct("part", "depth", "x1", "x2", "read")))

    def total(entries: Column, field: str) -> Column:
        def add(a: Column, e: Column) -> Column:
            return a + e[field] if field == "read" else a.bitwiseXOR(e[field])
        return F.aggregate(entries, F.lit(0).cast("long"), add)

    whole = stored(chains.where("last").groupBy("conv_id").agg(parts.alias("parts"))
                   .select("conv_id", "parts", F.array_max(F.col("parts.depth")).alias("depth"), total(F.col("parts"), "x1").alias("k1"),
                           total(F.col("parts"), "x2").alias("k2"), total(F.col("parts"), "read").alias("all_read")), "conversations")
    # Whole-sequence collapse: of identical conversations the first goes on, with their number.
    ends = whole.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(_ends, "conv_id long, weight long, ends_sha256 string")
    sequences = stored(whole.join(ends, "conv_id").withColumnRenamed("depth", "length"), "sequences")
    before = F.transform("parts", lambda e, i: F.struct(e["part"].alias("part"), *[total(F.slice("parts", 1, i), f).alias(f"{f}_before") for f in ("x1", "x2", "read")]))

    def paths(sequences: DataFrame) -> DataFrame:
        """Every sequence's nodes, from the root down."""
        pieces = sequences.select("*", F.inline(before)).drop("parts", "k1", "k2")
        return (chains.join(pieces, ["conv_id", "part"])
                .withColumn("k1", F.col("x1").bitwiseXOR(F.col("x1_before"))).withColumn("k2", F.col("x2").bitwiseXOR(F.col("x2_before")))
                .withColumn("above", F.col("read_before") + F.col("read") - F.col("words")))

    up = F.struct("conv_id", "above", F.col("k1").bitwiseXOR(F.col("g1")).alias("up1"), F.col("k2").bitwiseXOR(F.col("g2")).alias("up2"))
    nodes = stored(paths(sequences).groupBy(*KEY).agg(F.min(up).alias("owner"), F.max(F.col("depth") < F.col("length")).alias("inner"))
                   .select(*KEY, "owner.*", "inner"), "nodes")
    # A sequence that is a proper prefix of another is no leaf.
    leaves = (sequences.select(F.col("length").alias("depth"), "k1", "k2", "conv_id")
              .join(nodes.where("inner").select(*KEY), KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf")))
    tops = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "above", "up1", "up2")).alias("top")).select("conv_id", "top.*")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv_id").alias("parent"))
    tops = (tops.join(parents, ["depth", "up1", "up2"], "left")
            .select("conv_id", F.col("depth").alias("top"), F.col("above").alias("top_above"), "parent"))
    walks = paths(stored(sequences.join(tops, "conv_id", "left").join(leaves, "conv_id", "left"), "walks"))

    # Owned nodes are read once, all others of the path belong to sequences with smaller ids.
    owned = F.col("depth") >= F.col("top")
    left = F.col("all_read") - F.col("above")
    once = F.when(owned, left).otherwise(F.coalesce(F.col("all_read") - F.col("top_above"), F.lit(0)))
    return walks.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(F.col("depth") == F.col("top"), F.col("parent")).when(owned, F.col("conv_id"))).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum(((F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("top"))).cast("long")).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0)).cast("long")).alias("n_leaves"),
        F.sum(F.col("weight") * left - once).alias("saved_tokens"),
        F.coalesce(F.max(F.when(F.col("depth") == F.col("length"), F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    ).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each opening with up to three turns of the first of its twenty."""
    return prefix_trie(shared_openings(ordered_turns(read(spark, tables_dir, "conversations")), family=20, longest=3))
