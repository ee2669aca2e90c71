"""Grouped measures and top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.measures import finish_measures, mean_measures


def measure_summary(df: DataFrame, by: list[Column | str], count_name: str) -> DataFrame:
    """Row count and rounded means per group; NULL keys form groups of their own.

    Aggregation is partial before the shuffle, so a hot group costs one row per
    map task, not one row per record.
    """
    grouped = df.groupBy(*by).agg(*mean_measures(count_name))
    keys = [c for c in grouped.columns if c != count_name and not c.startswith("_")]
    return finish_measures(grouped, keys, count_name)


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    Spark plans the ordered limit as a per-partition top-k merged at the end, so
    nothing is globally sorted; the rank is numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("long"))


def marginal_summary(df: DataFrame, cols: list[str], count_name: str,
                     level: str = "level", member: str = "member") -> DataFrame:
    """Measures for each column of ``cols`` on its own, in one pass with grouping sets.

    ``level`` names the column and ``member`` holds its value.
    """
    grouped = df.groupingSets([[c] for c in cols], *cols).agg(
        *mean_measures(count_name), F.grouping_id(*cols).alias("_gid"))
    n = len(cols)
    level_expr = None
    member_expr = None
    for i, c in enumerate(cols):
        # grouping_id has a 0 bit for the column that is grouped.
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        level_expr = (F.when(cond, F.lit(c)) if level_expr is None
                      else level_expr.when(cond, F.lit(c)))
        member_expr = (F.when(cond, F.col(c)) if member_expr is None
                       else member_expr.when(cond, F.col(c)))
    labelled = grouped.select(level_expr.alias(level), member_expr.cast("string").alias(member),
                              *[c for c in grouped.columns if c == count_name or c.startswith("_")])
    return finish_measures(labelled, [level, member], count_name)
