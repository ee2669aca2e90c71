"""Audits of the stored tables: unenforced keys, required columns, drift between layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.merge import any_differs, changed_names
from strata.operators.star import distinct_members
from strata.plans import sales
from strata.plans.catalog import read_table


def silver_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys silver holds more than once, telling exact copies from separate sales.

    Rows are first collapsed to distinct versions (partially, before the shuffle),
    so a key repeated many times costs one row per version downstream.
    """
    silver = read_table(spark, tables_dir, "silver_sales")
    versions = silver.groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*sales.MERGE_KEY).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count_distinct("town").alias("towns"),
        (F.count(F.lit(1)) == 1).alias("exact_copies"))
    return per_key.where(F.col("rows") >= 2).select(
        *sales.MERGE_KEY, "rows", F.col("towns").cast("long"), "exact_copies")


def fact_utid_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """utid values held by two or more fact rows, and the NULL utid, with their merge keys."""
    fact = read_table(spark, tables_dir, "fact_real_estate")
    audit = quality.duplicate_keys(
        fact, "utid", [F.count_distinct(F.struct(*sales.MERGE_KEY)).alias("merge_keys")])
    return audit.select("utid", F.col("rows").cast("long"), F.col("merge_keys").cast("long"))


def dim_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """property_id values held by two or more dimension rows, and NULL, with their pairs."""
    dim = read_table(spark, tables_dir, "dim_property")
    pair = F.concat(F.coalesce("property_type", F.lit("")), F.lit("|"),
                    F.coalesce("residential_type", F.lit("")))
    audit = quality.duplicate_keys(dim, "property_id", [F.sort_array(F.collect_list(pair)).alias("pairs")])
    return audit.select("property_id", F.col("rows").cast("long"), "pairs")


def fact_orphan_property_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose non-NULL property_id has no dimension row."""
    return quality.orphans(read_table(spark, tables_dir, "fact_real_estate"),
                           read_table(spark, tables_dir, "dim_property"), "property_id")


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the declared required columns of silver, dimension and fact."""
    parts = [
        quality.null_counts(read_table(spark, tables_dir, "silver_sales"), "silver_sales",
                            list(sales.SILVER_REQUIRED)),
        quality.null_counts(read_table(spark, tables_dir, "dim_property"), "dim_property",
                            list(sales.DIM_REQUIRED)),
        quality.null_counts(read_table(spark, tables_dir, "fact_real_estate"), "fact_real_estate",
                            list(sales.FACT_REQUIRED)),
    ]
    return reduce(DataFrame.unionByName, parts)


def silver_fact_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and key counts of silver and the fact, and keys found on one side only."""
    s = read_table(spark, tables_dir, "silver_sales").groupBy(*sales.MERGE_KEY).agg(
        F.count(F.lit(1)).alias("s_rows")).alias("s")
    f = read_table(spark, tables_dir, "fact_real_estate").groupBy(*sales.MERGE_KEY).agg(
        F.count(F.lit(1)).alias("f_rows")).alias("f")
    on = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}")) for k in sales.MERGE_KEY])
    # Both sides hold one row per key, so the outer join buffers at most one row per key.
    j = s.join(f, on, "full_outer")
    in_s, in_f = F.col("s.s_rows").isNotNull(), F.col("f.f_rows").isNotNull()
    return j.agg(
        F.coalesce(F.sum("s.s_rows"), F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce(F.sum("f.f_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count_if(in_s).cast("long").alias("silver_keys"),
        F.count_if(in_f).cast("long").alias("fact_keys"),
        F.count_if(in_s & ~in_f).cast("long").alias("silver_only_keys"),
        F.count_if(in_f & ~in_s).cast("long").alias("fact_only_keys"))


DRIFT_COLUMNS = ["town", "address", "assessed_value", "sale_amount"]


def silver_fact_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair of a silver row and a fact row of one merge key that differ, by column.

    Both sides are collapsed to distinct versions with their counts before the
    join, so repeated rows are joined once; each differing pair of versions is
    then emitted as many times as the rows behind it.
    """
    cols = sales.MERGE_KEY + DRIFT_COLUMNS
    s = read_table(spark, tables_dir, "silver_sales").groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n")).alias("s")
    f = read_table(spark, tables_dir, "fact_real_estate").groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n")).alias("f")
    on = reduce(lambda a, b: a & b, [F.col(f"s.{k}") == F.col(f"f.{k}") for k in sales.MERGE_KEY])
    j = s.join(f, on, "inner").where(any_differs("s", "f", DRIFT_COLUMNS))
    out = j.select(*[F.col(f"s.{k}").alias(k) for k in sales.MERGE_KEY],
                   F.col("s.town").alias("silver_town"), F.col("f.town").alias("fact_town"),
                   changed_names("s", "f", DRIFT_COLUMNS).alias("changed"),
                   (F.col("s._n") * F.col("f._n")).alias("_pairs"))
    return out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_pairs").cast("long")))
                          ).drop("_pairs", "_copy")


def fact_ratio_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose stored ratio differs from assessed value over sale amount."""
    fact = read_table(spark, tables_dir, "fact_real_estate")
    expected = sales.fact_ratio()
    return (fact.select(*sales.MERGE_KEY, "sales_ratio", expected.alias("expected_ratio"))
            .where(~F.col("sales_ratio").eqNullSafe(F.col("expected_ratio"))))


def distinct_type_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct category pairs of silver with their row counts."""
    return distinct_members(read_table(spark, tables_dir, "silver_sales"), sales.TYPE_PAIR, "rows")


# -- reference SQL (DuckDB dialect), used by the tests ------------------------------
_KEY = "serial_number, list_year, date_recorded"
SILVER_KEY_AUDIT_SQL = f"""
SELECT {_KEY}, CAST(sum(n) AS BIGINT) AS rows, CAST(count(DISTINCT town) AS BIGINT) AS towns,
  count(*) = 1 AS exact_copies
FROM (SELECT *, count(*) AS n FROM silver_sales GROUP BY ALL) v
GROUP BY {_KEY} HAVING sum(n) >= 2
"""
FACT_UTID_AUDIT_SQL = f"""
SELECT utid, count(*) AS rows, CAST(count(DISTINCT ({_KEY})) AS BIGINT) AS merge_keys
FROM fact_real_estate GROUP BY utid HAVING count(*) >= 2 OR utid IS NULL
"""
DIM_KEY_AUDIT_SQL = """
SELECT property_id, count(*) AS rows,
  list_sort(list(coalesce(property_type, '') || '|' || coalesce(residential_type, ''))) AS pairs
FROM dim_property GROUP BY property_id HAVING count(*) >= 2 OR property_id IS NULL
"""
FACT_ORPHAN_PROPERTY_IDS_SQL = """
SELECT f.* FROM fact_real_estate f
WHERE f.property_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_property d WHERE d.property_id = f.property_id)
"""
NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows, "
    f"count_if({c} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in [("silver_sales", sales.SILVER_REQUIRED), ("dim_property", sales.DIM_REQUIRED),
                    ("fact_real_estate", sales.FACT_REQUIRED)] for c in cols)
SILVER_FACT_RECONCILE_SQL = f"""
WITH s AS (SELECT {_KEY}, count(*) AS n FROM silver_sales GROUP BY ALL),
f AS (SELECT {_KEY}, count(*) AS n FROM fact_real_estate GROUP BY ALL),
j AS (SELECT s.n AS sn, f.n AS fn FROM s FULL OUTER JOIN f
      ON s.serial_number IS NOT DISTINCT FROM f.serial_number AND s.list_year IS NOT DISTINCT FROM f.list_year
      AND s.date_recorded IS NOT DISTINCT FROM f.date_recorded)
SELECT CAST(coalesce(sum(sn), 0) AS BIGINT) AS silver_rows, CAST(coalesce(sum(fn), 0) AS BIGINT) AS fact_rows,
  CAST(count(sn) AS BIGINT) AS silver_keys, CAST(count(fn) AS BIGINT) AS fact_keys,
  CAST(count_if(sn IS NOT NULL AND fn IS NULL) AS BIGINT) AS silver_only_keys,
  CAST(count_if(fn IS NOT NULL AND sn IS NULL) AS BIGINT) AS fact_only_keys
FROM j
"""
SILVER_FACT_DRIFT_SQL = f"""
SELECT * FROM (
  SELECT s.serial_number, s.list_year, s.date_recorded, s.town AS silver_town, f.town AS fact_town,
    list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in DRIFT_COLUMNS)}],
      lambda x: x IS NOT NULL) AS changed
  FROM silver_sales s JOIN fact_real_estate f ON s.serial_number = f.serial_number
    AND s.list_year = f.list_year AND s.date_recorded = f.date_recorded) d
WHERE len(changed) > 0
"""
FACT_RATIO_AUDIT_SQL = f"""
SELECT * FROM (SELECT {_KEY}, sales_ratio, {sales.sql_ratio()} AS expected_ratio FROM fact_real_estate) f
WHERE sales_ratio IS DISTINCT FROM expected_ratio
"""
DISTINCT_TYPE_PAIRS_SQL = "SELECT property_type, residential_type, count(*) AS rows FROM silver_sales GROUP BY 1, 2"
