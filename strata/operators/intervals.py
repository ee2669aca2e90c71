"""Pairs of periods that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of a time bin. A period meets only those that hold in the bin where it starts.
BIN_DAYS = 366


def overlapping_pairs(periods: DataFrame, same: list[str], name: list[str], start: str = "valid_from", end: str = "valid_to",
                      bin_days: int = BIN_DAYS) -> DataFrame:
    """Each pair of periods that overlap, agree in ``same`` (none null) and differ in ``name``, once.

    A period runs from its ``start`` date to the day before its ``end``, a null end being
    later than any date. Columns: ``same``, the smaller name, the larger one as
    ``other_...``, ``overlap_from`` and ``overlap_to``, null if neither has ended.

    Two periods overlap where the later one starts, so that start alone looks for
    partners: every pair is found in one bin, once.
    """
    day = F.unix_date(F.col(start))
    newest = periods.agg(F.max(start)).first()[0]
    if newest is None:
        newest = "1970-01-01"
    until = F.least(F.coalesce(F.date_sub(end, 1), F.lit(newest).cast("date")), F.lit(newest).cast("date"))
    rows = periods.where(F.coalesce(F.col(end) > F.col(start), F.lit(True)) & F.col(start).isNotNull()).select(
        *same, F.struct(*name).alias("name"), F.col(start).alias("since"), F.col(end).alias("until"),
        F.floor(day / bin_days).alias("first_bin"), F.floor(F.unix_date(until) / bin_days).alias("last_bin"))
    later = rows.withColumnRenamed("first_bin", "bin").drop("last_bin").alias("a")
    holding = rows.withColumn("bin", F.explode(F.sequence("first_bin", F.greatest("first_bin", "last_bin")))).drop("first_bin", "last_bin").alias("b")
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    match = a("bin") == b("bin")
    for c in same:
        match = match & (a(c) == b(c))
    begins = (a("since") > b("since")) | ((a("since") == b("since")) & (a("name") > b("name")))
    pairs = later.join(holding, match & (a("name") != b("name")) & begins & F.coalesce(a("since") < b("until"), F.lit(True)))
    one, two = F.least(a("name"), b("name")), F.greatest(a("name"), b("name"))
    return pairs.select(*[a(c) for c in same], *[one[c].alias(c) for c in name], *[two[c].alias(f"other_{c}") for c in name],
                        a("since").alias("overlap_from"), F.least(a("until"), b("until")).alias("overlap_to"))
