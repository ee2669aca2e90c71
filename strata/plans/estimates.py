"""Figures that come from small summaries: shared sales of ingestion runs, and a price index from a regression."""

from __future__ import annotations

import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import sales
from strata.plans.catalog import read_table
from strata.plans.profiling import SALE_IDENTITY
from strata.session import scratch_folder

#: Keeps up to 2^16 hashes a run (half a megabyte), for a standard error of 0.4% of all sales compared.
SKETCH_SIZE = 16


# -- sales that ingestion runs share ---------------------------------------------------------------
def run_sketches(bronze: DataFrame) -> DataFrame:
    """One small summary of the sales in each ingestion run: ``(run_date, sketch)``."""
    identity = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in SALE_IDENTITY]
    sale = F.sha2(F.to_json(F.array(*identity)), 256)  # NULL and 'n' stay apart
    return (sales.with_record_fields(bronze).select(sales.ingestion_run().alias("run_date"), sale.alias("sale")).where("run_date IS NOT NULL")
            .groupBy("run_date").agg(F.theta_sketch_agg("sale", SKETCH_SIZE).alias("sketch")))


def add_run_sketches(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Store the summaries of runs that ``path`` does not hold yet; only those runs' rows are summarised. Returns all."""
    try:
        known = spark.read.parquet(path)
        new = bronze.join(F.broadcast(known.select("run_date")), sales.ingestion_run() == F.col("run_date"), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        new = bronze
    run_sketches(new).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def shared_sales(sketches: DataFrame, runs: list) -> int:
    """Estimated number of sales present in every one of ``runs``."""
    chosen = sketches.where(F.col("run_date").isin(runs))
    return chosen.agg(F.theta_sketch_estimate(F.theta_intersection_agg("sketch")).alias("n")).first().n


def run_overlaps(sketches: DataFrame) -> DataFrame:
    """For each pair of runs, the estimated sales in both and in either."""
    a = sketches.select(F.col("run_date").alias("run_a"), F.col("sketch").alias("a"))
    b = sketches.select(F.col("run_date").alias("run_b"), F.col("sketch").alias("b"))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    either = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_SIZE))
    # One row a run on either side, and a pair of runs is what is asked for.
    return a.join(b, F.col("run_a") < F.col("run_b")).select("run_a", "run_b", both.alias("approx_shared"), either.alias("approx_either"))


def run_overlap_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much ingestion runs repeat one another, from one stored summary each."""
    path = scratch_folder(spark, "run-sketches")
    return run_overlaps(add_run_sketches(spark, read_table(spark, tables_dir, "bronze_sales"), path))


# -- price index at a constant mix ---------------------------------------------------------------------
def year_equations(silver: DataFrame) -> DataFrame:
    """The least-squares equations for years and categories, with the towns' effects eliminated.

    One row for each pair of levels that some town holds: ``(left, right, weight, total)``.
    A level is a year or a category pair; ``total`` stands beside equal levels only. As towns are
    eliminated here, one by one, the equations do not grow with their number.
    """
    rows = (silver.where((F.col("sale_amount") > 0) & (F.col("sale_amount") < float("inf"))).select(*sales.SILVER_COLUMNS[:-1]).distinct()
            .select("town", F.struct(sales.recorded_year().alias("year"), F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("kind")).alias("y"),
                    F.struct(F.lit(None).cast("long").alias("year"), F.col("property_type").alias("type"), F.col("residential_type").alias("kind")).alias("c"),
                    F.log("sale_amount").alias("value")))
    cells = rows.groupBy("town", "y", "c").agg(F.count("*").alias("n"), F.sum("value").alias("value"))

    def levels(*by: Column) -> DataFrame:
        return cells.groupBy("town", *by).agg(F.sum("n").alias("n"), F.sum("value").alias("value"))

    # Sales of a town at one level; a town has at most one row for each year and category.
    one = levels(F.col("y").alias("level")).union(levels(F.col("c").alias("level")))
    whole = Window.partitionBy("town")
    share = one.withColumn("all", F.sum("n").over(whole) / 2).withColumn("mean", F.sum("value").over(whole) / 2 / F.col("all"))
    a, b = share.alias("a"), share.alias("b")
    towns = (a.join(b, F.col("a.town").eqNullSafe(F.col("b.town")))
             .select(F.col("a.level").alias("left"), F.col("b.level").alias("right"), (-F.col("a.n") * F.col("b.n") / F.col("a.all")).alias("weight"),
                     F.when(F.col("a.level").eqNullSafe(F.col("b.level")), F.col("a.value") - F.col("a.n") * F.col("a.mean")).otherwise(0.0).alias("total")))
    zero = F.lit(0.0).alias("total")
    n = F.col("n").cast("double").alias("weight")
    own = one.select(F.col("level").alias("left"), F.col("level").alias("right"), n, zero)
    cross = cells.select(F.col("y").alias("left"), F.col("c").alias("right"), n, zero).union(cells.select(F.col("c").alias("left"), F.col("y").alias("right"), n, zero))
    return towns.union(own).union(cross).groupBy("left", "right").agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))


def solve_years(equations: list[tuple]) -> dict[int, float | None]:
    """Each year's effect beyond the first year's, or None where the equations leave it open."""
    levels = sorted({tuple(e[0]) for e in equations}, key=repr)
    at = {level: i for i, level in enumerate(levels)}
    matrix, totals = np.zeros((len(levels), len(levels))), np.zeros(len(levels))
    for left, right, weight, total in equations:
        matrix[at[tuple(left)], at[tuple(right)]] += weight
        totals[at[tuple(left)]] += total
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    fixed = values > 1e-9 * max(1.0, values.max(initial=0))
    effects = vectors[:, fixed] @ ((vectors[:, fixed].T @ totals) / values[fixed])
    years = sorted(level[0] for level in levels if level[0] is not None)
    out: dict[int, float | None] = {}
    for year in years:
        i, first = at[year, None, None], at[years[0], None, None]
        # A difference is open if some change that the equations cannot see would alter it.
        open_ = np.abs(vectors[i, ~fixed] - vectors[first, ~fixed]).max(initial=0) > 1e-6
        out[year] = None if open_ else float(effects[i] - effects[first])
    return out


def quality_adjusted_index_of(silver: DataFrame) -> DataFrame:
    """Yearly price index, 100 in the first year, with the effects of town and category taken out.

    Logarithms of sale amounts are fitted by least squares as the sum of a year's, a town's and a
    category's effect. Only the equations between years and categories reach the driver.
    """
    equations = [tuple(r) for r in year_equations(silver).collect()]
    effects = solve_years(equations) if equations else {}
    index = silver.sparkSession.createDataFrame([(y, None if e is None else 100 * math.exp(e)) for y, e in effects.items()], "year long, price_index double")
    counted = (silver.where((F.col("sale_amount") > 0) & (F.col("sale_amount") < float("inf"))).select(*sales.SILVER_COLUMNS[:-1]).distinct()
               .groupBy(sales.recorded_year().alias("recorded_year")).agg(F.count("*").alias("sales")))
    return counted.join(F.broadcast(index), F.col("year") == F.col("recorded_year")).select("recorded_year", "sales", "price_index")


def quality_adjusted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level per year at a constant mix of towns and categories."""
    return quality_adjusted_index_of(read_table(spark, tables_dir, "silver_sales"))
