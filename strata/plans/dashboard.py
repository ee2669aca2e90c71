"""Dashboard summaries over the gold star schema.

The three core views (by recording year, by category pair, top towns) plus
finer cuts. Each counts rows and averages assessed value, sale amount and the
per-row sales ratio, rounded half away from zero to 2 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.star import star_join
from strata.operators.summaries import marginal_summary, measure_summary, top_k
from strata.plans import sales
from strata.plans.catalog import read_table

YEARLY_COLUMNS = ["recorded_year", "listing_freq", "avg_assessed_value", "avg_sale_amount",
                  "avg_sales_ratio"]


# -- operators over DataFrames ------------------------------------------------------
def yearly(fact: DataFrame) -> DataFrame:
    """Rows and rounded means per year of ``date_recorded``, as ``recorded_year``."""
    return measure_summary(fact, [sales.recorded_year().alias("recorded_year")], "listing_freq")


def categorised(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their category pair, without NULL or 'unspecified' categories."""
    joined = star_join(fact, dim, "property_id", sales.TYPE_PAIR)
    known = F.lit(True)
    for c in sales.TYPE_PAIR:
        known = known & F.col(c).isNotNull() & (F.col(c) != sales.UNSPECIFIED)
    return joined.where(known)


def by_type(fact: DataFrame, dim: DataFrame) -> DataFrame:
    return measure_summary(categorised(fact, dim), sales.TYPE_PAIR, "sales_frequency")


def by_town(fact: DataFrame) -> DataFrame:
    return measure_summary(fact, ["town"], "listing_freq")


def top_towns_of(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` towns with the highest rounded average assessed value, then sale amount."""
    order = [F.col("avg_assessed_value").desc_nulls_last(), F.col("avg_sale_amount").desc_nulls_last(),
             F.col("town").asc_nulls_last()]
    ranked = top_k(by_town(fact), order, k)
    return ranked.select("rank", "town", "listing_freq", "avg_assessed_value", "avg_sale_amount",
                         "avg_sales_ratio")


# -- jobs over the warehouse tables ---------------------------------------------------
def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend by recording year over every fact row."""
    return yearly(read_table(spark, tables_dir, "fact_real_estate"))


def type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures per known category pair."""
    return by_type(read_table(spark, tables_dir, "fact_real_estate"),
                   read_table(spark, tables_dir, "dim_property"))


def town_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures per town, NULL towns forming one group."""
    return by_town(read_table(spark, tables_dir, "fact_real_estate"))


def top_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten towns with the highest average assessed value, then sale amount."""
    return top_towns_of(read_table(spark, tables_dir, "fact_real_estate"))


def type_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures for each property type and each residential type on its own."""
    rows = categorised(read_table(spark, tables_dir, "fact_real_estate"),
                       read_table(spark, tables_dir, "dim_property"))
    return marginal_summary(rows, sales.TYPE_PAIR, "sales_frequency")


def yearly_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures per recording year and property type."""
    rows = categorised(read_table(spark, tables_dir, "fact_real_estate"),
                       read_table(spark, tables_dir, "dim_property"))
    return measure_summary(rows, [sales.recorded_year().alias("recorded_year"), "property_type"],
                           "sales_frequency")


def town_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures per town and recording year."""
    fact = read_table(spark, tables_dir, "fact_real_estate")
    return measure_summary(fact, ["town", sales.recorded_year().alias("recorded_year")],
                           "listing_freq")


def star_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows joined to their category pair through ``property_id``."""
    return star_join(read_table(spark, tables_dir, "fact_real_estate"),
                     read_table(spark, tables_dir, "dim_property"), "property_id", sales.TYPE_PAIR)


def exclude_unspecified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined sales whose two categories are both known."""
    return categorised(read_table(spark, tables_dir, "fact_real_estate"),
                       read_table(spark, tables_dir, "dim_property"))


def yearly_from_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Yearly measures straight from raw bronze, with no writes and no deduplication.

    Rows are typed and filtered as silver is built, and given the fact's
    recomputed ratio. The category lookup of the fact is skipped: the dimension
    is first extended with every pair in use, so the lookup keeps every row and
    the yearly measures do not depend on the key it adds.
    """
    return yearly(sales.fact_measures(sales.kept_sales(bronze)))


def yearly_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship slice: raw bronze to the yearly dashboard measures."""
    return yearly_from_bronze_rows(read_table(spark, tables_dir, "bronze_sales"))


# -- reference SQL (DuckDB dialect), used by the tests ------------------------------
_YEAR = "CAST(year(date_recorded) AS BIGINT)"
CATEGORISED_SQL = """
SELECT f.utid, f.serial_number, f.list_year, f.date_recorded, f.town, f.address, f.property_id,
  f.assessed_value, f.sale_amount, f.sales_ratio, d.property_type, d.residential_type
FROM fact_real_estate f JOIN dim_property d ON f.property_id = d.property_id
WHERE d.property_type IS NOT NULL AND d.residential_type IS NOT NULL
  AND d.property_type <> 'unspecified' AND d.residential_type <> 'unspecified'
"""
STAR_JOIN_SQL = """
SELECT f.utid, f.serial_number, f.list_year, f.date_recorded, f.town, f.address, f.property_id,
  f.assessed_value, f.sale_amount, f.sales_ratio, d.property_type, d.residential_type
FROM fact_real_estate f JOIN dim_property d ON f.property_id = d.property_id
"""
YEARLY_SUMMARY_SQL = (f"SELECT {_YEAR} AS recorded_year, {sales.sql_measures('listing_freq')} "
                      "FROM fact_real_estate GROUP BY 1")
TYPE_SUMMARY_SQL = (f"SELECT property_type, residential_type, {sales.sql_measures('sales_frequency')} "
                    f"FROM ({CATEGORISED_SQL}) c GROUP BY 1, 2")
TOWN_SUMMARY_SQL = f"SELECT town, {sales.sql_measures('listing_freq')} FROM fact_real_estate GROUP BY 1"
TOP_TOWNS_SQL = f"""
SELECT rank, town, listing_freq, avg_assessed_value, avg_sale_amount, avg_sales_ratio FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_assessed_value DESC NULLS LAST,
    avg_sale_amount DESC NULLS LAST, town ASC NULLS LAST) AS BIGINT) AS rank, *
  FROM ({TOWN_SUMMARY_SQL}) t) WHERE rank <= 10
"""
TYPE_MARGINALS_SQL = f"""
SELECT 'property_type' AS level, property_type AS member, {sales.sql_measures('sales_frequency')}
FROM ({CATEGORISED_SQL}) c GROUP BY property_type
UNION ALL
SELECT 'residential_type' AS level, residential_type AS member, {sales.sql_measures('sales_frequency')}
FROM ({CATEGORISED_SQL}) c GROUP BY residential_type
"""
YEARLY_TYPE_SUMMARY_SQL = (f"SELECT {_YEAR} AS recorded_year, property_type, "
                           f"{sales.sql_measures('sales_frequency')} FROM ({CATEGORISED_SQL}) c GROUP BY 1, 2")
TOWN_YEAR_SUMMARY_SQL = (f"SELECT town, {_YEAR} AS recorded_year, {sales.sql_measures('listing_freq')} "
                         "FROM fact_real_estate GROUP BY 1, 2")
YEARLY_FROM_BRONZE_SQL = f"""
SELECT {_YEAR} AS recorded_year, {sales.sql_measures('listing_freq')}
FROM (SELECT date_recorded, assessed_value, sale_amount, {sales.sql_ratio()} AS sales_ratio
      FROM ({sales.KEPT_SQL}) k) r
GROUP BY 1
"""
