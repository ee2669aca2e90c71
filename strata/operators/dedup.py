"""Deduplication: one row per key, chosen by an explicit total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the first row under ``order``.

    ``order`` must settle every tie that matters. The filter on ``row_number() = 1``
    lets Spark insert a partial window-group limit before the shuffle, so each map
    task forwards at most one row per key: repeats of a hot key collapse early.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
