"""Studies of sales over time and place: version history, assessment fairness and a price index."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parse import parse_instant
from strata.operators.dedup import latest_per_key
from strata.plans import sales
from strata.plans.catalog import read_table


# -- version history ---------------------------------------------------------------------------
def sale_history_of(bronze: DataFrame) -> DataFrame:
    """Every version of each sale with the ingestion runs between which it held.

    A run serves the whole source, so a sale missing from one was withdrawn and its
    period ends there. Runs with no ingestion date are left out.
    """
    runs = bronze.select(sales.ingestion_run().alias("run_date")).where("run_date IS NOT NULL").distinct()
    # One row per run: numbering them in one task is fine.
    in_order = Window.orderBy("run_date")
    runs = runs.select("run_date", F.row_number().over(in_order).alias("_run"), F.lead("run_date").over(in_order).alias("_next"))
    kept = sales.kept_sales(bronze, [F.col(sales.INGESTION_STAMP), sales.ingestion_run().alias("run_date")])
    order = sales.newest_first(parse_instant(sales.INGESTION_STAMP)) + [F.col(sales.INGESTION_STAMP).asc_nulls_first()]
    served = latest_per_key(kept, ["run_date", *sales.MERGE_KEY], order).join(runs, "run_date")

    values = F.struct(*sales.SILVER_TRACKED)
    # One row per run and sale is left, so no sale's window outgrows the number of runs.
    by_run = Window.partitionBy(*sales.MERGE_KEY).orderBy("_run")
    goes_on = (F.lag("_run").over(by_run) == F.col("_run") - 1) & F.lag(values).over(by_run).eqNullSafe(values)
    periods = (served.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
               .withColumn("_period", F.sum("_starts").over(by_run))
               .groupBy(*sales.MERGE_KEY, "_period")
               .agg(*[F.first(c).alias(c) for c in sales.SILVER_TRACKED], F.min("run_date").alias("valid_from"),
                    F.max(F.struct("_run", "_next")).alias("_last")))
    return periods.select(*sales.MERGE_KEY, *sales.SILVER_TRACKED, "valid_from", F.col("_last._next").alias("valid_to"),
                          F.col("_last._next").isNull().alias("is_current"))


def sale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of each sale before and after every correction or withdrawal at the source."""
    return sale_history_of(read_table(spark, tables_dir, "bronze_sales"))


# -- assessment fairness ---------------------------------------------------------------------------
# Ratios within about a thousandth of each other share a bin.
BINS_PER_LOG_UNIT = 1000


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of positive ``value`` per group, for groups of any size.

    Counting rows in narrow bins first shows which bins hold the middle rows; only
    those are ranked, as distinct values with counts. No task holds a whole group.
    Groups are told apart by ``keys``, NULL being a value of its own. Returns the
    keys, ``median`` and ``rows``.
    """
    def same(left: str, right: str, columns: list[str]) -> Column:
        cond = F.lit(True)
        for c in columns:
            cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        return cond

    # A quotient too small for a double is 0 and has no logarithm: it goes below all others.
    binned = rows.withColumn("_bin", F.coalesce(F.floor(F.log(value) * BINS_PER_LOG_UNIT), F.lit(-(1 << 40))))
    bins = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The middle rows have ranks (n + 1) // 2 and n // 2 + 1, the same one if n is odd.
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    middle = (bins.withColumn("_upto", F.sum("_n").over(upto))
              .withColumn("rows", F.sum("_n").over(Window.partitionBy(*keys)))
              .withColumn("_before", F.col("_upto") - F.col("_n"))
              .where((F.col("_upto") >= low) & (F.col("_before") < high)))
    found = (binned.groupBy(*keys, "_bin", value).agg(F.count(F.lit(1)).alias("_copies")).alias("v")
             .join(middle.alias("m"), same("v", "m", [*keys, "_bin"]))
             .select("v.*", "m._before", "m.rows"))
    ranked = Window.partitionBy(*keys, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_before") + F.sum("_copies").over(ranked)
    placed = found.withColumn("_to", last).withColumn("_from", F.col("_to") - F.col("_copies"))
    holds = placed.where((F.col("_to") >= low) & (F.col("_from") < high))
    # At most two distinct values hold the middle ranks.
    return holds.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias("median"), F.max("rows").alias("rows"))


def sales_ratio_study_of(fact: DataFrame) -> DataFrame:
    """Per town and list year: typical assessment ratio, its spread, and its lean towards dear or cheap property.

    Only sales with positive, finite amounts count. ``dispersion`` is the mean distance
    from the median ratio in percent of it. A ``price_differential`` above 1 means that
    dear properties are assessed lower than cheap ones.
    """
    def usable(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < float("inf"))

    group = ["town", "list_year"]
    rows = (fact.where(usable("assessed_value") & usable("sale_amount"))
            .select(*group, "assessed_value", "sale_amount", (F.col("assessed_value") / F.col("sale_amount")).alias("ratio")))
    medians = group_medians(rows, group, "ratio").alias("m")
    both = rows.alias("r").join(medians, F.col("r.town").eqNullSafe(F.col("m.town"))
                                & F.col("r.list_year").eqNullSafe(F.col("m.list_year")))
    return both.groupBy("r.town", "r.list_year").agg(
        F.count(F.lit(1)).alias("sales"), F.first("median").alias("median_ratio"),
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median"))) / F.first("median")).alias("dispersion"),
        (F.avg("ratio") / (F.sum("assessed_value") / F.sum("sale_amount"))).alias("price_differential"))


def sales_ratio_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fairly each town assesses property, per list year."""
    return sales_ratio_study_of(read_table(spark, tables_dir, "fact_real_estate"))


# -- price index ---------------------------------------------------------------------------------------
def resale_pairs(silver: DataFrame) -> DataFrame:
    """Consecutive sales of one property in different years, summed per pair of years.

    A property is a town and address, both known. Rows of one day are one sale at
    the highest amount, so a property has at most one row a day.
    """
    def known(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).isin("", "nan", "none")

    sold = (silver.where(known("town") & known("address") & (F.col("sale_amount") > 0) & (F.col("sale_amount") < float("inf")))
            .groupBy("town", "address", "date_recorded").agg(F.max("sale_amount").alias("amount")))
    later = Window.partitionBy("town", "address").orderBy("date_recorded")
    pairs = sold.select(sales.recorded_year().alias("year"), "amount",
                        F.lead(sales.recorded_year()).over(later).alias("later_year"),
                        F.lead("amount").over(later).alias("later_amount"))
    growth = F.log("later_amount") - F.log("amount")
    return (pairs.where("later_year > year").groupBy("year", "later_year")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum(growth).alias("growth")))


def fit_index(pairs: list[tuple[int, int, int, float]]) -> list[tuple[int, int, float | None]]:
    """(year, pairs, index) from (year, later year, pairs, summed log growth).

    The least-squares index, 100 in the first year; None where no chain of pairs
    leads to the first year.
    """
    years = sorted({y for p in pairs for y in p[:2]})
    at = {y: i for i, y in enumerate(years)}
    weights, growth = np.zeros((len(years), len(years))), np.zeros(len(years))
    for year, later, n, total in pairs:
        a, b = at[year], at[later]
        weights[a, b] += n
        weights[b, a] += n
        growth[a] -= total
        growth[b] += total
    linked, todo = {0}, [0]
    while todo:
        new = set(np.flatnonzero(weights[todo.pop()]).tolist()) - linked
        linked |= new
        todo += new
    # The first year is fixed, which leaves one solution for the years linked to it.
    free = sorted(linked - {0})
    level = dict.fromkeys([0], 0.0)
    if free:
        normal = np.diag(weights.sum(axis=1)) - weights
        level.update(zip(free, np.linalg.solve(normal[np.ix_(free, free)], growth[free]).tolist()))
    return [(y, int(weights[i].sum()), 100 * math.exp(level[i]) if i in level else None) for y, i in at.items()]


def repeat_sales_index_of(silver: DataFrame) -> DataFrame:
    """Yearly price index from properties sold more than once."""
    # One row per pair of calendar years reaches the driver.
    pairs = [tuple(r) for r in resale_pairs(silver).collect()]
    return silver.sparkSession.createDataFrame(fit_index(pairs) if pairs else [],
                                               "recorded_year bigint, pairs bigint, price_index double")


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level per year that does not move with the mix of properties sold."""
    return repeat_sales_index_of(read_table(spark, tables_dir, "silver_sales"))


# -- reference SQL (DuckDB dialect), used by the tests ------------------------------
_KEY = ", ".join(sales.MERGE_KEY)
_VALUES = ", ".join(sales.SILVER_TRACKED)
SALE_HISTORY_SQL = f"""
WITH runs AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS idx, lead(run_date) OVER (ORDER BY run_date) AS next_run
  FROM (SELECT DISTINCT {sales.sql_run_date()} AS run_date FROM bronze_sales) WHERE run_date IS NOT NULL),
served AS (
  SELECT * FROM ({sales.KEPT_SQL}) k JOIN runs USING (run_date)
  QUALIFY row_number() OVER (PARTITION BY run_date, {_KEY}
    ORDER BY TRY_CAST(ingestion_timestamp AS TIMESTAMPTZ) DESC NULLS LAST,
      {", ".join(f"{c} ASC NULLS FIRST" for c in sales.SILVER_TRACKED)}, ingestion_timestamp ASC NULLS FIRST) = 1),
islands AS (
  SELECT *, idx - row_number() OVER (PARTITION BY {_KEY}, {_VALUES} ORDER BY idx) AS island FROM served)
SELECT {_KEY}, {_VALUES}, min(run_date) AS valid_from, max({{'run': idx, 'until': next_run}}).until AS valid_to,
  max({{'run': idx, 'until': next_run}}).until IS NULL AS is_current
FROM islands GROUP BY {_KEY}, {_VALUES}, island
"""
SALES_RATIO_STUDY_SQL = """
WITH r AS (
  SELECT town, list_year, assessed_value AS a, sale_amount AS s, assessed_value / sale_amount AS ratio
  FROM fact_real_estate
  WHERE assessed_value > 0 AND sale_amount > 0 AND isfinite(assessed_value) AND isfinite(sale_amount)),
m AS (SELECT *, median(ratio) OVER (PARTITION BY town, list_year) AS mid FROM r)
SELECT town, list_year, count(*) AS sales, any_value(mid) AS median_ratio,
  100 * avg(abs(ratio - mid)) / any_value(mid) AS dispersion, avg(ratio) / (sum(a) / sum(s)) AS price_differential
FROM m GROUP BY town, list_year
"""
