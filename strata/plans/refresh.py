"""Whole refreshes: land, rebuild silver with one row per sale, then the star and summaries."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import parse_instant
from strata.plans import dashboard, sales
from strata.plans.catalog import open_store, read_table
from strata.plans.gold import refresh_star
from strata.plans.ingest import iso_now, land_pages
from strata.sources.tables import TableStore

log = logging.getLogger(__name__)


def newest_conflicts(kept: DataFrame) -> DataFrame:
    """Merge keys whose kept rows at the newest ingestion instant hold different versions.

    ``kept`` holds typed, valid rows with their ingestion stamp. Copies collapse
    to distinct versions first (aggregated before the shuffle), and the newest
    instant per key is an aggregate, so a key repeated many times costs one row
    per version.
    """
    rows = kept.withColumn("_at", parse_instant(sales.INGESTION_STAMP))
    versions = rows.select(*sales.MERGE_KEY, "_at", *sales.SILVER_TRACKED).distinct()
    newest = versions.groupBy(*sales.MERGE_KEY).agg(F.max("_at").alias("_newest"))
    top = versions.join(newest, sales.MERGE_KEY).where(F.col("_at").eqNullSafe(F.col("_newest")))
    return (top.groupBy(*sales.MERGE_KEY).agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def rebuild_silver(store: TableStore, run_time: str) -> DataFrame:
    """Replace silver with the newest valid row per merge key of all stored bronze."""
    # Bronze is typed and filtered once; the kept rows serve both passes below
    # (lineage stays, so lost blocks are recomputed) and are released after.
    kept = sales.kept_with_stamp(store.read("bronze_sales")).persist(StorageLevel.MEMORY_AND_DISK)
    store.replace("silver_conflicts", newest_conflicts(kept))
    n = store.manifest("silver_conflicts").get("rows", 0)
    if n:
        log.warning("%d merge keys hold different newest versions; the smallest was kept", n)
    silver = sales.latest_of(kept).withColumn("process_timestamp", sales.time_literal(run_time))
    store.replace("silver_sales", silver, sales.SILVER_SCHEMA, sales.SILVER_REQUIRED,
                  partition_by=sales.PARTITION_COLUMN)
    kept.unpersist()
    return store.read("silver_sales")


def full_refresh_silver(spark: SparkSession, tables_dir: str, run_time: str | None = None) -> DataFrame:
    """Land complete page runs, then rebuild silver with one newest valid row per sale."""
    run_time = run_time or iso_now()
    store = open_store(spark, tables_dir, "full_refresh_silver", ["bronze_sales", "silver_sales"])
    land_pages(store, read_table(spark, tables_dir, "api_pages"), run_time)
    return rebuild_silver(store, run_time)


def silver_per_run(store: TableStore, keep: int) -> DataFrame:
    """Publish silver after each ingestion run of the stored bronze, keeping only the newest ``keep`` versions.

    Each version adds one run to the one before it. Bronze rows without an ingestion
    date belong to no run. Returns the versions that can still be read: the run that
    published each, its rows, and whether it is the current one.
    """
    bronze = store.read("bronze_sales")
    run = sales.ingestion_run()
    published = {}
    # One row per ingestion run reaches the driver.
    for r in bronze.select(run.alias("run_date")).where("run_date IS NOT NULL").distinct().orderBy("run_date").collect():
        rows = sales.kept_with_stamp(bronze.where(run == F.lit(r.run_date)))
        if published:
            rows = store.read("silver_sales").unionByName(rows)
        store.replace("silver_sales", sales.latest_of(rows), required=sales.SILVER_REQUIRED, partition_by=sales.PARTITION_COLUMN)
        published[store.versions("silver_sales")[-1]] = r.run_date
        store.expire("silver_sales", keep)
    left = store.versions("silver_sales")
    return store.spark.createDataFrame([(published[v], store.read("silver_sales", v).count(), v == left[-1]) for v in left],
                                       "run_date date, row_count bigint, is_current boolean")


def expire_table_versions(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Silver refreshed run by run with bounded storage; returns the versions still readable."""
    return silver_per_run(open_store(spark, tables_dir, "expire_table_versions", ["bronze_sales"]), keep)


def write_summaries(store: TableStore, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Store the yearly, category and top-town summaries; one row per table written."""
    counts = []
    for name, df in [("yearly_summary", dashboard.yearly(fact)),
                     ("type_summary", dashboard.by_type(fact, dim)),
                     ("top_towns", dashboard.top_towns_of(fact))]:
        counts.append((name, store.replace(name, df)))
    return fact.sparkSession.createDataFrame(counts, "summary string, row_count long")


def full_refresh(spark: SparkSession, tables_dir: str, run_time: str | None = None) -> DataFrame:
    """Land pages, rebuild silver, extend the dimension, rebuild the fact and summaries.

    Each table is published only after it is completely written; returns the fact.
    """
    run_time = run_time or iso_now()
    store = open_store(spark, tables_dir, "full_refresh",
                       ["bronze_sales", "silver_sales", "dim_property"])
    land_pages(store, read_table(spark, tables_dir, "api_pages"), run_time)
    silver = rebuild_silver(store, run_time)
    fact = refresh_star(store, silver)
    write_summaries(store, fact, store.read("dim_property"))
    return fact


def materialize_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three dashboard summaries so readers need not rescan the fact."""
    store = open_store(spark, tables_dir, "materialize_summaries", [])
    return write_summaries(store, read_table(spark, tables_dir, "fact_real_estate"),
                           read_table(spark, tables_dir, "dim_property"))


MATERIALIZE_SUMMARIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS summary, count(*) AS row_count FROM ({sql}) s"
    for name, sql in [("yearly_summary", dashboard.YEARLY_SUMMARY_SQL),
                      ("type_summary", dashboard.TYPE_SUMMARY_SQL),
                      ("top_towns", dashboard.TOP_TOWNS_SQL)])
