"""Star-schema building blocks: dimension members, keyed upserts and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import fingerprint64
from strata.operators.joins import broadcast_if_small, exact_on, null_safe_on


def distinct_members(df: DataFrame, cols: list[str], count: str | None = None) -> DataFrame:
    """Distinct value combinations of ``cols`` (NULL a value of its own), optionally counted."""
    if count:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count))
    return df.select(*cols).distinct()


def upsert_dimension(dim: DataFrame, members: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Add ``members`` missing from ``dim`` (null-safe, exact text) with new 64-bit keys.

    Existing rows never change. A new key is the fingerprint of the member's
    values; the rare member whose fingerprint is already taken, by the dimension
    or by another new member, is re-keyed from an independent salted fingerprint.
    The output has the dimension's columns.
    """
    small_dim = broadcast_if_small(dim)
    fresh = members.select(*cols).distinct()
    fresh = fresh.join(small_dim, null_safe_on(fresh, small_dim, cols), "left_anti")
    fresh = fresh.withColumn(key, fingerprint64(*cols))
    taken = small_dim.select(F.col(key).alias("_taken")).distinct()
    shared = F.count(F.lit(1)).over(Window.partitionBy(key))
    fresh = (fresh.withColumn("_shared", shared)
             .join(taken, F.col(key) == F.col("_taken"), "left"))
    clash = (F.col("_shared") > 1) | F.col("_taken").isNotNull()
    fresh = fresh.withColumn(key, F.when(clash, fingerprint64(*cols, salt=1)).otherwise(F.col(key)))
    return dim.unionByName(fresh.select(*dim.columns))


def lookup_key(rows: DataFrame, dim: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Inner join of ``rows`` to the dimension on exact ``cols`` (NULL matches nothing).

    Adds the dimension's ``key``; rows with no member are dropped and a member held
    twice yields two rows. The dimension is broadcast once its size is proven.
    """
    small = broadcast_if_small(dim.select(key, *cols))
    r = rows.alias("r")
    j = r.join(small.alias("d"), exact_on(r, small, cols), "inner")
    return j.select("r.*", F.col(f"d.{key}").alias(key))


def star_join(fact: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Each fact row joined to every dimension row with an equal, non-NULL key."""
    small = broadcast_if_small(dim.select(key, *attrs))
    return fact.join(small, key, "inner").select(*fact.columns, *attrs)
