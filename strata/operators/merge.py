"""Type-1 slowly changing dimension merges on plain DataFrames.

A merge matches the target to a source holding one row per key, keeps every
target row (merges never delete), inserts source rows whose key the target lacks,
and overwrites chosen columns of matched target rows whose compared columns
differ. It is planned as a left outer join plus an anti join rather than a full
outer join, so no join buffers all rows of a hot key and adaptive execution can
split a skewed target key. The result is a new DataFrame; publishing it is the
table store's job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUSES = ("new", "changed", "unchanged", "target_only")


def differs(left: Column, right: Column, null_safe: bool = True) -> Column:
    """True when two values differ.

    Null-safe: NULL equals NULL and differs from every value. Plain: any
    comparison with NULL counts as no difference, as SQL ``!=`` in a condition.
    """
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))


def any_differs(t: str, s: str, cols: list[str], null_safe: bool = True) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | differs(F.col(f"{t}.{c}"), F.col(f"{s}.{c}"), null_safe)
    return cond


def changed_names(t: str, s: str, cols: list[str], null_safe: bool = True) -> Column:
    """Names of the differing columns, in the order given."""
    return F.array_compact(F.array(*[
        F.when(differs(F.col(f"{t}.{c}"), F.col(f"{s}.{c}"), null_safe), F.lit(c)) for c in cols
    ]))


def _key_on(keys: list[str]) -> Column:
    cond = None
    for k in keys:
        term = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = term if cond is None else cond & term
    return cond


def presence_marker(source: DataFrame, keys: list[str], name: str = "_in_s",
                    unique: bool = True, what: str = "merge source") -> DataFrame:
    """Add a TRUE marker column; with ``unique``, computing it fails if two rows share a key.

    The count runs in a window partitioned by the key, which the following join
    on the same key reuses, so the check adds no extra pass or shuffle. It lives
    in the marker the merge reads, so the optimizer cannot prune it away.
    """
    if not unique:
        return source.withColumn(name, F.lit(True))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    msg = F.lit(f"{what} holds two rows for one key ({', '.join(keys)})")
    return source.withColumn(name, n).withColumn(
        name, F.when(F.col(name) > 1, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))


def scd1_merge(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    compare: list[str],
    update: list[str],
    *,
    null_safe: bool = True,
    stamp: str | None = None,
    stamp_value: Column | None = None,
    stamp_on_insert: bool = True,
    derived: dict[str, Callable[[Callable[[str], Column]], Column]] | None = None,
    require_unique_source: bool = True,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    * target rows whose key is absent from the source, or that equal their source
      row on ``compare``, are kept unchanged;
    * target rows that differ take the source values of ``update``, ``stamp`` is
      set to ``stamp_value`` and each ``derived`` column is recomputed from the
      updated row (``derived[name](col)`` gets a lookup of the new values);
    * source rows whose key is absent from the target are inserted with their own
      values; ``stamp`` is set on insert when ``stamp_on_insert``.

    Target rows sharing a key are each treated so; source rows with a NULL key
    are ignored. The output has the target's columns in the target's order.

    The plan is a left outer join of the target to the source, which holds one
    row per key, plus a left anti join of the source to the target's distinct
    keys. Neither buffers more than one source row per key, and adaptive
    execution can split a target key that holds a large share of the rows.
    """
    cols = target.columns
    src_cols = set(source.columns)
    # A NULL key never matches and cannot be stored under a required key, so such
    # source rows are left out. Filtering them here also keeps the two uses of the
    # source identical, so it is computed and shuffled once.
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    s = presence_marker(source.where(has_key), keys, unique=require_unique_source).alias("s")
    t = target.alias("t")
    j = t.join(s, _key_on(keys), "left_outer")
    in_s = F.col("s._in_s").isNotNull()
    changed = in_s & any_differs("t", "s", compare, null_safe)

    values = {}
    for c in cols:
        if c in keys:
            values[c] = F.col(f"t.{c}")
        elif c == stamp and stamp_value is not None:
            values[c] = F.when(changed, stamp_value).otherwise(F.col(f"t.{c}"))
        elif c in update and c in src_cols:
            values[c] = F.when(changed, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            values[c] = F.col(f"t.{c}")
    if derived:
        for name, fn in derived.items():
            fresh = fn(lambda c: values[c])
            values[name] = F.when(changed, fresh).otherwise(values[name])
    kept = j.select(*[values[c].cast(target.schema[c].dataType).alias(c) for c in cols])

    target_keys = target.select(*keys).distinct()
    fresh_rows = s.where(F.col("s._in_s")).join(
        target_keys.alias("k"), [F.col(f"s.{k}") == F.col(f"k.{k}") for k in keys], "left_anti")

    def inserted(c: str) -> Column:
        if c == stamp and stamp_value is not None and stamp_on_insert:
            v = stamp_value
        elif c in src_cols:
            v = F.col(f"s.{c}")
        else:
            v = F.lit(None)
        return v.cast(target.schema[c].dataType).alias(c)

    return kept.unionByName(fresh_rows.select(*[inserted(c) for c in cols]))


def classify_keys(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """One status per distinct key of target or source, counted per status.

    ``new``: source only; ``target_only``: target only; ``changed``: both, and
    some target row of the key differs from the source row, null-safely;
    ``unchanged``: both, no difference. All four statuses appear, with 0 keys if need be.

    The source holds one row per key. Target rows are reduced to the least and the
    greatest version of their key: both equal the source row only if all do. So each
    side is read once, and the outer join meets one row per key on either side.
    """
    version = F.struct(*compare)
    t = target.groupBy(*keys).agg(F.min(version).alias("least"), F.max(version).alias("greatest")).alias("t")
    s = source.select(*keys, version.alias("version")).alias("s")
    same = F.col("version").eqNullSafe(F.col("least")) & F.col("version").eqNullSafe(F.col("greatest"))
    # A struct of columns is never NULL itself, so NULL means that the side has no such key.
    status = (F.when(F.col("least").isNull(), "new").when(F.col("version").isNull(), "target_only")
              .when(same, "unchanged").otherwise("changed"))
    counts = (t.join(s, _key_on(keys), "full_outer").groupBy(status.alias("status"))
              .agg(F.count(F.lit(1)).alias("keys")))
    all_statuses = target.sparkSession.createDataFrame([(x,) for x in STATUSES], "status string")
    # At most four rows, so the broadcast is bounded by construction.
    return (all_statuses.join(F.broadcast(counts), "status", "left")
            .select("status", F.coalesce("keys", F.lit(0)).cast("long").alias("keys")))


def changed_rows(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    compare: list[str],
    carry: list[str],
    null_safe: bool = True,
    changed: str = "changed",
) -> DataFrame:
    """Target rows whose key has a source row that differs, with the differing names.

    ``carry`` lists target columns to keep beside the key.
    """
    t = target.select(*keys, *[c for c in carry if c not in keys],
                      *[c for c in compare if c not in carry]).alias("t")
    s = source.select(*keys, *compare).alias("s")
    j = t.join(s, _key_on(keys), "inner")
    out = j.select(*[F.col(f"t.{k}").alias(k) for k in keys],
                   *[F.col(f"t.{c}").alias(c) for c in carry if c not in keys],
                   changed_names("t", "s", compare, null_safe).alias(changed))
    return out.where(F.size(changed) > 0)
