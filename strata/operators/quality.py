"""Data-quality rules, reject reports, not-null checks and key audits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """A named row predicate; a row breaks the rule unless the predicate is true.

    A NULL predicate (an unparseable or missing value) counts as broken.
    """

    name: str
    predicate: Column

    def passed(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the names of broken rules, in rule order."""
    return F.array_compact(F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in rules]))


def passes_all(rules: list[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passed()
    return cond


def reject_rows(df: DataFrame, rules: list[Rule], reasons: str = "reasons") -> DataFrame:
    """Rows breaking at least one rule, unchanged, plus the names of all broken rules."""
    return df.withColumn(reasons, broken_rules(rules)).where(F.size(reasons) > 0)


def reject_summary(df: DataFrame, rules: list[Rule], any_name: str = "any") -> DataFrame:
    """Rejected rows and rate per rule and for any rule, in one pass over ``df``.

    Repeated rows all count; a row breaking several rules counts under each.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.passed()).alias(f"_r{i}") for i, r in enumerate(rules)]
    aggs.append(F.count_if(~passes_all(rules)).alias("_any"))
    totals = df.agg(*aggs)
    entries = [F.struct(F.lit(r.name).alias("rule"), F.col(f"_r{i}").alias("rejected"))
               for i, r in enumerate(rules)]
    entries.append(F.struct(F.lit(any_name).alias("rule"), F.col("_any").alias("rejected")))
    return (
        totals.select(F.col("_rows"), F.inline(F.array(*entries)))
        .select(
            "rule",
            F.col("rejected").cast("long").alias("rejected"),
            F.when(F.col("_rows") > 0, F.col("rejected") / F.col("_rows")).alias("rate"),
        )
    )


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per required column: NULL rows and whether the column passes."""
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(c).cast("long").alias("null_rows")) for c in columns]
    return totals.select(F.inline(F.array(*entries))).withColumn(
        "passed", F.col("null_rows") == 0)


class NullKeyError(ValueError):
    """A required column holds NULL; the table version is not published."""


def duplicate_keys(df: DataFrame, key: str, extra: list[Column] | None = None) -> DataFrame:
    """Key values held by two or more rows, plus the NULL key if any row has it."""
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *(extra or []))
    return grouped.where((F.col("rows") >= 2) | F.col(key).isNull())


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose non-NULL ``key`` matches no dimension row."""
    keys = broadcast_if_small(dim.select(key).where(F.col(key).isNotNull()).distinct())
    return fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*fact.columns)
