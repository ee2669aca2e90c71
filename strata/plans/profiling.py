"""Profiles of raw bronze text: spellings, stand-in tokens, parse failures, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parse import parse_date_prefix, parse_decimal, parse_whole_number
from strata.functions.text import clean_text, default_category
from strata.plans import sales
from strata.plans.catalog import read_table

# Stand-in texts a pandas-based loader writes for a missing key and for a JSON null.
MISSING_TOKEN = "nan"
NULL_TOKEN = "None"


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_sales")


def clean_town_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw town spelling, what it cleans to, and its row count.

    Rows are counted per spelling first, so the cleaning expression runs once per
    distinct spelling rather than once per row.
    """
    per_text = _bronze(spark, tables_dir).groupBy("town").agg(F.count(F.lit(1)).alias("rows"))
    return per_text.select("town", clean_text("town").alias("town_clean"), "rows")


def town_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned towns reached from two or more raw spellings, and how rows split."""
    spellings = clean_town_names(spark, tables_dir).where(F.col("town").isNotNull())
    per_clean = spellings.groupBy("town_clean").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("rows"),
        # Most rows first, then the smallest text.
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("town").alias("text"))).alias("_main"))
    return per_clean.where(F.col("spellings") >= 2).select(
        "town_clean", F.col("spellings").cast("long"), F.col("rows").cast("long"),
        F.col("_main.text").alias("main_spelling"),
        (-F.col("_main.neg_rows") / F.col("rows")).alias("main_share"))


def category_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category pairs, the cleaned pair each becomes, and their row counts."""
    bronze = sales.with_record_fields(_bronze(spark, tables_dir))
    per_pair = bronze.groupBy("propertytype", "residentialtype").agg(F.count(F.lit(1)).alias("rows"))
    return per_pair.select(
        "propertytype", "residentialtype",
        default_category("propertytype", sales.UNSPECIFIED).alias("property_type"),
        default_category("residentialtype", sales.UNSPECIFIED).alias("residential_type"), "rows")


PARSED_FIELDS = [
    ("serialnumber", parse_whole_number),
    ("listyear", parse_whole_number),
    ("daterecorded", parse_date_prefix),
    ("assessedvalue", parse_decimal),
    ("saleamount", parse_decimal),
    ("salesratio", parse_decimal),
]


def unparseable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL raw values of the numeric and date fields that fail to parse, counted.

    Each row emits only its failing fields, so the shuffle carries defects only.
    """
    bronze = sales.with_record_fields(_bronze(spark, tables_dir))
    failures = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & parse(c).isNull(),
               F.struct(F.lit(c).alias("field"), F.col(c).alias("value")))
        for c, parse in PARSED_FIELDS]))
    bad = bronze.select(F.explode(failures).alias("f")).select("f.field", "f.value")
    return bad.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def bronze_null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze column: rows, real NULLs, 'nan', 'None' and blank texts, in one pass."""
    bronze = _bronze(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(bronze.columns):
        col = F.col(c).cast("string")
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"),
                 F.count_if(col == MISSING_TOKEN).alias(f"m{i}"),
                 F.count_if(col == NULL_TOKEN).alias(f"z{i}"),
                 F.count_if(col.rlike(r"^ *\z")).alias(f"e{i}")]
    totals = bronze.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                        F.col(f"n{i}").alias("null_rows"), F.col(f"m{i}").alias("nan_rows"),
                        F.col(f"z{i}").alias("none_rows"), F.col(f"e{i}").alias("empty_rows"))
               for i, c in enumerate(bronze.columns)]
    out = totals.select(F.inline(F.array(*entries)))
    return out.select("column_name", *[F.col(c).cast("long").alias(c) for c in
                                       ["rows", "null_rows", "nan_rows", "none_rows", "empty_rows"]])


def bronze_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion run and bronze column: rows of the run and rows where it is filled."""
    bronze = _bronze(spark, tables_dir)
    cols = [c for c in bronze.columns if c != sales.INGESTION_STAMP]
    per_run = bronze.groupBy(sales.ingestion_run().alias("run_date")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"f{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").alias("filled_rows"))
               for i, c in enumerate(cols)]
    return per_run.select("run_date", "rows", F.inline(F.array(*entries))).select(
        "column_name", "run_date", F.col("rows").cast("long"), F.col("filled_rows").cast("long"))


SALE_IDENTITY = ["serialnumber", "listyear", "daterecorded", "town"]


def duplicate_ingestion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, distinct sales, repeats within the run and sales seen in earlier runs."""
    bronze = sales.with_record_fields(_bronze(spark, tables_dir))
    per_sale = bronze.groupBy(sales.ingestion_run().alias("run_date"), *SALE_IDENTITY).agg(
        F.count(F.lit(1)).alias("_n"))
    first = F.min("run_date").over(Window.partitionBy(*SALE_IDENTITY))
    per_sale = per_sale.withColumn("_first", first)
    per_run = per_sale.groupBy("run_date").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_sales"),
        F.count_if(F.col("_first") < F.col("run_date")).cast("long").alias("seen_before"))
    return per_run.select("run_date", "rows", "distinct_sales",
                          (F.col("rows") - F.col("distinct_sales")).alias("repeated_rows"), "seen_before")


# -- reference SQL (DuckDB dialect), used by the tests ------------------------------
CLEAN_TOWN_NAMES_SQL = f"SELECT town, {sales.sql_clean('town')} AS town_clean, count(*) AS rows FROM bronze_sales GROUP BY town"
TOWN_NAME_VARIANTS_SQL = f"""
SELECT town_clean, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(rows) AS BIGINT) AS rows,
  arg_min(town, (-rows, town)) AS main_spelling, max(rows) / sum(rows) AS main_share
FROM ({CLEAN_TOWN_NAMES_SQL}) c WHERE town IS NOT NULL
GROUP BY town_clean HAVING count(*) >= 2
"""
CATEGORY_NORMALIZATION_SQL = f"""
SELECT propertytype, residentialtype, {sales.sql_category('propertytype')} AS property_type,
  {sales.sql_category('residentialtype')} AS residential_type, count(*) AS rows
FROM bronze_sales GROUP BY propertytype, residentialtype
"""
_PARSERS_SQL = {"serialnumber": sales.sql_whole, "listyear": sales.sql_whole, "daterecorded": sales.sql_date,
                "assessedvalue": sales.sql_decimal, "saleamount": sales.sql_decimal,
                "salesratio": sales.sql_decimal}
UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, {c} AS value, count(*) AS rows FROM bronze_sales "
    f"WHERE {c} IS NOT NULL AND ({parse(c)}) IS NULL GROUP BY {c}"
    for c, parse in _PARSERS_SQL.items())
BRONZE_NULL_TOKEN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS null_rows, "
    f"count_if({c} = 'nan') AS nan_rows, count_if({c} = 'None') AS none_rows, "
    f"count_if(regexp_full_match({c}, ' *')) AS empty_rows FROM bronze_sales"
    for c in sales.BRONZE_COLUMNS)
BRONZE_SCHEMA_EVOLUTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {sales.sql_run_date()} AS run_date, count(*) AS rows, "
    f"count({c}) AS filled_rows FROM bronze_sales GROUP BY 2"
    for c in sales.RECORD_FIELDS)
DUPLICATE_INGESTION_REPORT_SQL = f"""
WITH per_sale AS (
  SELECT {sales.sql_run_date()} AS run_date, serialnumber, listyear, daterecorded, town, count(*) AS n
  FROM bronze_sales GROUP BY ALL),
firsts AS (SELECT *, min(run_date) OVER (PARTITION BY serialnumber, listyear, daterecorded, town) AS first_run
           FROM per_sale)
SELECT run_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_sales,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count_if(first_run < run_date) AS seen_before
FROM firsts GROUP BY run_date
"""
