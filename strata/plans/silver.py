"""Silver-layer jobs: typing, quality rules, deduplication and the silver merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.dedup import latest_per_key
from strata.operators.merge import changed_rows, classify_keys, scd1_merge
from strata.functions.parse import parse_instant
from strata.plans import sales
from strata.plans.catalog import open_store, read_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_sales")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_sales")


# -- typing and rules ------------------------------------------------------------------
def typed_bronze(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Every bronze row typed and cleaned as silver stores it; nothing filtered."""
    return sales.type_sales(_bronze(spark, tables_dir), run_time)


def reject_rows_of(bronze: DataFrame) -> DataFrame:
    bronze = sales.with_record_fields(bronze)
    return quality.reject_rows(bronze, sales.sales_rules())


def reject_summary_of(bronze: DataFrame) -> DataFrame:
    return quality.reject_summary(sales.with_record_fields(bronze), sales.sales_rules())


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows silver rejects, unchanged, with the names of every broken rule."""
    return reject_rows_of(_bronze(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and rate per rule and for any rule, in one pass over bronze."""
    return reject_summary_of(_bronze(spark, tables_dir))


def bronze_to_silver(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Replace silver with the kept bronze rows; returns the published table.

    The new version is written beside the current one and published only when the
    write completed and no key column holds NULL.
    """
    store = open_store(spark, tables_dir, "bronze_to_silver", ["silver_sales"])
    rows = sales.bronze_to_silver_rows(_bronze(spark, tables_dir), run_time)
    store.replace("silver_sales", rows, sales.SILVER_SCHEMA, sales.SILVER_REQUIRED,
                  partition_by=sales.PARTITION_COLUMN)
    return store.read("silver_sales")


# -- deduplication ----------------------------------------------------------------------
def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid version of each merge key over all ingestion runs."""
    return sales.latest_sales(_bronze(spark, tables_dir))


def merge_key_conflicts_of(bronze: DataFrame) -> DataFrame:
    """Merge keys holding several distinct versions within one ingestion run."""
    rows = sales.kept_sales(bronze, [sales.ingestion_run().alias("run_date")])
    versions = rows.select("run_date", *sales.MERGE_KEY, *sales.SILVER_TRACKED).distinct()
    per_key = versions.groupBy("run_date", *sales.MERGE_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct("town") + F.max(F.col("town").isNull().cast("int"))).alias("towns"))
    return per_key.where(F.col("versions") >= 2).select(
        "run_date", *sales.MERGE_KEY, "versions", F.col("towns").cast("long").alias("towns"))


def merge_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that name different sales within one run, such as one key in two towns."""
    return merge_key_conflicts_of(_bronze(spark, tables_dir))


# -- silver merge -------------------------------------------------------------------------
def merge_into_silver(target: DataFrame, source: DataFrame, run_time=None, stamp_column: str | None = None) -> DataFrame:
    """Insert new sales, overwrite changed ones (null-safe), stamp what changed.

    The stamp is ``run_time``, or each source row's ``stamp_column`` if one is named.
    """
    stamp = F.col(f"s.{stamp_column}") if stamp_column else sales.time_literal(run_time)
    return scd1_merge(
        target, source.select(*sales.SILVER_COLUMNS[:-1], *([stamp_column] if stamp_column else [])), sales.MERGE_KEY,
        compare=sales.SILVER_TRACKED, update=sales.SILVER_TRACKED,
        stamp="process_timestamp", stamp_value=stamp)


def scd1_merge_silver(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Upsert the newest valid bronze versions into silver; returns the new version."""
    store = open_store(spark, tables_dir, "scd1_merge_silver", ["silver_sales"])
    merged = merge_into_silver(store.read("silver_sales"), sales.latest_sales(_bronze(spark, tables_dir)),
                               run_time)
    store.replace("silver_sales", merged, sales.SILVER_SCHEMA, sales.SILVER_REQUIRED,
                  partition_by=sales.PARTITION_COLUMN)
    return store.read("silver_sales")


def literal_silver_merge(target: DataFrame, bronze: DataFrame) -> DataFrame:
    """A plain-comparison silver merge on a non-empty target.

    Plain comparisons (a change to or from NULL goes unseen), residential type is
    compared but never updated, no processing time is set, and every kept source
    row of a new key is inserted, repeats included. A matched key takes its newest
    version, since several source rows cannot update one target row.
    """
    latest = sales.latest_sales(bronze).select(*sales.SILVER_COLUMNS[:-1])
    keys = target.select(*sales.MERGE_KEY).distinct()
    matched = latest.join(keys, sales.MERGE_KEY, "left_semi")
    updated = scd1_merge(target, matched, sales.MERGE_KEY, compare=sales.SILVER_TRACKED,
                         update=sales.SILVER_UPDATED_LITERAL, null_safe=False)
    fresh = (sales.kept_sales(bronze).join(keys, sales.MERGE_KEY, "left_anti")
             .withColumn("process_timestamp", F.lit(None).cast("timestamp")))
    return updated.unionByName(fresh.select(*sales.SILVER_COLUMNS))


def scd1_merge_silver_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain silver merge, kept for comparison with the null-safe merge."""
    return literal_silver_merge(_silver(spark, tables_dir), _bronze(spark, tables_dir))


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows that differ from the newest source version, with the differing columns."""
    return changed_rows(_silver(spark, tables_dir), sales.latest_sales(_bronze(spark, tables_dir)),
                        sales.MERGE_KEY, sales.SILVER_TRACKED, carry=["town"])


def merge_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per merge status: new, changed, unchanged or target-only."""
    return classify_keys(_silver(spark, tables_dir), sales.latest_sales(_bronze(spark, tables_dir)),
                         sales.MERGE_KEY, sales.SILVER_TRACKED)


# -- runs ------------------------------------------------------------------------------------
def withdrawn_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose sale has no kept row in the latest ingestion run."""
    bronze = _bronze(spark, tables_dir)
    latest = bronze.agg(F.max(sales.ingestion_run()).alias("run_date"))
    served = (sales.kept_sales(bronze, [sales.ingestion_run().alias("run_date")])
              # A global aggregate is exactly one row, so broadcasting it is safe.
              .join(F.broadcast(latest), "run_date").select(*sales.MERGE_KEY).distinct())
    return _silver(spark, tables_dir).join(served, sales.MERGE_KEY, "left_anti")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run date of every valid sale and its lag after recording, in days."""
    rows = sales.kept_sales(_bronze(spark, tables_dir), [sales.ingestion_run().alias("run_date")])
    first = rows.groupBy(*sales.MERGE_KEY).agg(F.min("run_date").alias("first_seen"))
    return first.withColumn("lag_days", F.datediff("first_seen", "date_recorded").cast("long"))


def run_over_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run after the first: keys new, dropped, changed or unchanged against the run before."""
    bronze = _bronze(spark, tables_dir)
    runs = (bronze.select(sales.ingestion_run().alias("run_date")).where(F.col("run_date").isNotNull())
            .distinct())
    # A handful of runs: numbering them in one task is fine, and adaptive
    # execution broadcasts the table from its runtime size.
    runs = runs.withColumn("idx", F.row_number().over(Window.orderBy("run_date")))
    rows = sales.kept_sales(bronze, [F.col(sales.INGESTION_STAMP), sales.ingestion_run().alias("run_date")])
    order = sales.newest_first(parse_instant(sales.INGESTION_STAMP)) + [
        F.col(sales.INGESTION_STAMP).asc_nulls_first()]
    per_run = latest_per_key(rows, ["run_date"] + sales.MERGE_KEY, order).join(runs, "run_date")
    cols = sales.MERGE_KEY + sales.SILVER_TRACKED
    cur = per_run.select("idx", *cols).alias("c")
    prev = per_run.select((F.col("idx") + 1).alias("idx"), *cols).alias("p")
    on = F.col("c.idx") == F.col("p.idx")
    for k in sales.MERGE_KEY:
        on = on & (F.col(f"c.{k}") == F.col(f"p.{k}"))
    # Each side holds one row per run and key, so the outer join buffers at most one row each.
    j = cur.join(prev, on, "full_outer")
    in_c = F.col("c.idx").isNotNull()
    in_p = F.col("p.idx").isNotNull()
    same = F.lit(True)
    for c in sales.SILVER_TRACKED:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}"))
    counts = j.groupBy(F.coalesce("c.idx", "p.idx").alias("idx")).agg(
        F.count_if(in_c & ~in_p).alias("new_keys"),
        F.count_if(in_p & ~in_c).alias("dropped_keys"),
        F.count_if(in_c & in_p & ~same).alias("changed_keys"),
        F.count_if(in_c & in_p & same).alias("unchanged_keys"))
    out = runs.where(F.col("idx") > 1).join(counts, "idx", "left")
    return out.select("run_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                    ["new_keys", "dropped_keys", "changed_keys", "unchanged_keys"]])


def approx_distinct_sales_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows and an estimate of distinct sales per recording year.

    HyperLogLog++ with a 1% relative standard deviation keeps the estimate
    within a few percent with mergeable fixed-size sketches per partition; it
    is capped at the exact row count.
    """
    rows = sales.kept_sales(_bronze(spark, tables_dir))
    per_year = rows.groupBy(sales.recorded_year().alias("recorded_year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*sales.MERGE_KEY), 0.01).alias("approx_sales"))
    return per_year.select("recorded_year", "rows",
                           F.least("approx_sales", "rows").cast("long").alias("approx_sales"))


# -- reference SQL (DuckDB dialect), used by the tests ------------------------------
_KEY = "serial_number, list_year, date_recorded"
_KEY_EQ = " AND ".join(f"a.{k} = b.{k}" for k in sales.MERGE_KEY)
_BRONZE_COLS = ", ".join(sales.BRONZE_COLUMNS)

REJECT_ROWS_SQL = f"""
SELECT {_BRONZE_COLS}, list_filter([{", ".join(
    f"CASE WHEN NOT ({cond}) THEN '{name}' END" for name, cond in sales.RULES_SQL.items())}],
  lambda x: x IS NOT NULL) AS reasons
FROM ({sales.PARSED_BRONZE_SQL}) p
WHERE NOT ({sales.ALL_RULES_SQL})
"""
REJECT_SUMMARY_SQL = "WITH c AS (SELECT count(*) AS n, " + ", ".join(
    f"count_if(NOT ({cond})) AS r_{name}" for name, cond in sales.RULES_SQL.items()
) + f", count_if(NOT ({sales.ALL_RULES_SQL})) AS r_any FROM ({sales.PARSED_BRONZE_SQL}) p)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, CAST(r_{name} AS BIGINT) AS rejected, "
        f"CASE WHEN n > 0 THEN CAST(r_{name} AS DOUBLE) / n END AS rate FROM c"
        for name in list(sales.RULES_SQL) + ["any"])
DEDUP_LATEST_SQL = sales.LATEST_SQL
MERGE_KEY_CONFLICTS_SQL = f"""
SELECT run_date, {_KEY}, count(*) AS versions,
  CAST(count(DISTINCT town) + max(CASE WHEN town IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS towns
FROM (SELECT DISTINCT run_date, {_KEY}, {", ".join(sales.SILVER_TRACKED)} FROM ({sales.KEPT_SQL}) k) v
GROUP BY run_date, {_KEY} HAVING count(*) >= 2
"""
_DIFF_NAMES = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sales.SILVER_TRACKED)
_ANY_DIFF = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in sales.SILVER_TRACKED)
DETECT_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT a.serial_number, a.list_year, a.date_recorded, a.town,
    list_filter([{_DIFF_NAMES}], lambda x: x IS NOT NULL) AS changed
  FROM silver_sales a JOIN ({sales.LATEST_SQL}) b ON {_KEY_EQ}) d
WHERE len(changed) > 0
"""
MERGE_CLASSIFICATION_SQL = f"""
WITH j AS (
  SELECT coalesce(a.serial_number, b.serial_number) AS serial_number,
    coalesce(a.list_year, b.list_year) AS list_year, coalesce(a.date_recorded, b.date_recorded) AS date_recorded,
    a._t IS NOT NULL AS in_t, b._s IS NOT NULL AS in_s,
    a._t IS NOT NULL AND b._s IS NOT NULL AND ({_ANY_DIFF}) AS diff
  FROM (SELECT *, true AS _t FROM silver_sales) a
  FULL OUTER JOIN (SELECT *, true AS _s FROM ({sales.LATEST_SQL}) l) b ON {_KEY_EQ}),
k AS (SELECT {_KEY}, bool_or(in_t) AS in_t, bool_or(in_s) AS in_s, bool_or(diff) AS diff FROM j GROUP BY {_KEY}),
s AS (SELECT CASE WHEN NOT in_t THEN 'new' WHEN NOT in_s THEN 'target_only'
                  WHEN diff THEN 'changed' ELSE 'unchanged' END AS status FROM k)
SELECT st.status, CAST(coalesce(c.keys, 0) AS BIGINT) AS keys
FROM (VALUES ('new'), ('changed'), ('unchanged'), ('target_only')) st(status)
LEFT JOIN (SELECT status, count(*) AS keys FROM s GROUP BY status) c ON st.status = c.status
"""
WITHDRAWN_SALES_SQL = f"""
SELECT a.* REPLACE (timezone('UTC', a.process_timestamp) AS process_timestamp) FROM silver_sales a
WHERE NOT EXISTS (
  SELECT 1 FROM ({sales.KEPT_SQL}) b
  WHERE b.run_date = (SELECT max({sales.sql_run_date()}) FROM bronze_sales) AND {_KEY_EQ})
"""
LATE_ARRIVALS_SQL = f"""
SELECT {_KEY}, min(run_date) AS first_seen, CAST(datediff('day', date_recorded, min(run_date)) AS BIGINT) AS lag_days
FROM ({sales.KEPT_SQL}) k GROUP BY {_KEY}
"""
_SAME = " AND ".join(f"c.{x} IS NOT DISTINCT FROM p.{x}" for x in sales.SILVER_TRACKED)
RUN_OVER_RUN_CHANGES_SQL = f"""
WITH per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, {_KEY}
      ORDER BY TRY_CAST(ingestion_timestamp AS TIMESTAMPTZ) DESC NULLS LAST, town ASC NULLS FIRST,
        address ASC NULLS FIRST, assessed_value ASC NULLS FIRST, sale_amount ASC NULLS FIRST,
        sales_ratio ASC NULLS FIRST, property_type ASC NULLS FIRST, residential_type ASC NULLS FIRST,
        ingestion_timestamp ASC NULLS FIRST) AS rn
    FROM ({sales.KEPT_SQL}) k) WHERE rn = 1),
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS idx
         FROM (SELECT DISTINCT {sales.sql_run_date()} AS run_date FROM bronze_sales) WHERE run_date IS NOT NULL),
cur AS (SELECT r.idx, p.* FROM per_run p JOIN runs r ON p.run_date = r.run_date),
j AS (
  SELECT coalesce(c.idx, p.idx + 1) AS idx, c.idx IS NOT NULL AS in_c, p.idx IS NOT NULL AS in_p,
    coalesce({_SAME}, false) AS same
  FROM cur c FULL OUTER JOIN cur p ON c.idx = p.idx + 1 AND c.serial_number = p.serial_number
    AND c.list_year = p.list_year AND c.date_recorded = p.date_recorded),
n AS (
  SELECT idx, count_if(in_c AND NOT in_p) AS new_keys, count_if(in_p AND NOT in_c) AS dropped_keys,
    count_if(in_c AND in_p AND NOT same) AS changed_keys, count_if(in_c AND in_p AND same) AS unchanged_keys
  FROM j GROUP BY idx)
SELECT r.run_date, CAST(coalesce(n.new_keys, 0) AS BIGINT) AS new_keys,
  CAST(coalesce(n.dropped_keys, 0) AS BIGINT) AS dropped_keys,
  CAST(coalesce(n.changed_keys, 0) AS BIGINT) AS changed_keys,
  CAST(coalesce(n.unchanged_keys, 0) AS BIGINT) AS unchanged_keys
FROM runs r LEFT JOIN n ON r.idx = n.idx WHERE r.idx > 1
"""


def typed_bronze_sql(run_time: str) -> str:
    """Reference SQL of :func:`typed_bronze` for a given run time."""
    return f"""
SELECT serial_number, list_year, date_recorded, town_clean AS town, address_clean AS address,
  {sales.sql_round('assessed_raw', 2)} AS assessed_value, {sales.sql_round('sale_raw', 2)} AS sale_amount,
  {sales.sql_round('ratio_raw', 3)} AS sales_ratio, property_type, residential_type,
  timezone('UTC', TIMESTAMPTZ '{run_time}') AS process_timestamp
FROM ({sales.PARSED_BRONZE_SQL}) p
"""


def bronze_to_silver_sql(run_time: str) -> str:
    """Reference SQL of :func:`bronze_to_silver` for a given run time."""
    return f"""
SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
  property_type, residential_type, timezone('UTC', TIMESTAMPTZ '{run_time}') AS process_timestamp
FROM ({sales.KEPT_SQL}) k
"""


def scd1_merge_silver_sql(run_time: str) -> str:
    """Reference SQL of :func:`scd1_merge_silver` for a given run time."""
    stamp = f"timezone('UTC', TIMESTAMPTZ '{run_time}')"
    changed = f"(b._s IS NOT NULL AND ({_ANY_DIFF}))"
    kept = ", ".join(
        f"CASE WHEN {changed} THEN b.{c} ELSE a.{c} END AS {c}" for c in sales.SILVER_TRACKED)
    return f"""
WITH l AS (SELECT *, true AS _s FROM ({sales.LATEST_SQL}) x)
SELECT a.serial_number, a.list_year, a.date_recorded, {kept},
  CASE WHEN {changed} THEN {stamp} ELSE timezone('UTC', a.process_timestamp) END AS process_timestamp
FROM silver_sales a LEFT JOIN l b ON {_KEY_EQ}
UNION ALL
SELECT serial_number, list_year, date_recorded, {", ".join(sales.SILVER_TRACKED)}, {stamp}
FROM l b WHERE NOT EXISTS (SELECT 1 FROM silver_sales a WHERE {_KEY_EQ})
"""


_PLAIN_CHANGED = ("(b._s IS NOT NULL AND (" + " OR ".join(
    f"coalesce(a.{c} <> b.{c}, false)" for c in sales.SILVER_TRACKED) + "))")
SCD1_MERGE_SILVER_LITERAL_SQL = f"""
WITH l AS (SELECT *, true AS _s FROM ({sales.LATEST_SQL}) x)
SELECT a.serial_number, a.list_year, a.date_recorded,
  {", ".join(f"CASE WHEN {_PLAIN_CHANGED} THEN b.{c} ELSE a.{c} END AS {c}"
             for c in sales.SILVER_UPDATED_LITERAL)},
  a.residential_type, timezone('UTC', a.process_timestamp) AS process_timestamp
FROM silver_sales a LEFT JOIN l b ON {_KEY_EQ}
UNION ALL
SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
  property_type, residential_type, CAST(NULL AS TIMESTAMP)
FROM ({sales.KEPT_SQL}) b WHERE NOT EXISTS (SELECT 1 FROM silver_sales a WHERE {_KEY_EQ})
"""
