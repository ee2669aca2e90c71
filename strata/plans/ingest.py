"""Jobs over the raw page table: reports on fetch runs and landing into bronze."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import normalize_key_column
from strata.operators.dedup import latest_per_key
from strata.operators.merge import classify_keys
from strata.plans import sales
from strata.plans.catalog import open_store, read_table
from strata.sources import pages as pg
from strata.sources.paged_json import fetch_requests

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def iso_now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


# -- records ---------------------------------------------------------------------------
def json_records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable page exploded to one row per record, one text column per key."""
    parsed = pg.with_records(_pages(spark, tables_dir)).where(F.col("records").isNotNull())
    recs = pg.explode_records(parsed, pg.PAGE)
    keys = pg.order_keys(pg.discover_keys(recs), sales.RECORD_FIELDS)
    return pg.records_as_columns(recs, pg.PAGE, {k: k for k in keys}, keys)


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record key, its column name, whether it clashes, and records carrying it."""
    parsed = pg.with_records(_pages(spark, tables_dir)).where(F.col("records").isNotNull())
    keys = (pg.explode_records(parsed, []).select(F.explode(F.map_keys("rec")).alias("raw_key"))
            .groupBy("raw_key").agg(F.count(F.lit(1)).alias("records")))
    named = keys.withColumn("column_name", normalize_key_column("raw_key"))
    clash = F.count(F.lit(1)).over(Window.partitionBy("column_name")) > 1
    return named.select("raw_key", "column_name", clash.alias("clash"),
                        F.col("records").cast("long"))


# -- page and run reports -------------------------------------------------------------
def page_status(pages: DataFrame) -> DataFrame:
    """Per requested page: attempts, readability and the last readable record count."""
    p = pg.with_array_length(pages)
    readable = pg.ok_status() & F.col("n_elements").isNotNull()
    return p.groupBy(*pg.PAGE).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.bool_or(readable), F.lit(False)).alias("readable"),
        F.max(F.when(readable, F.struct("received_at", "n_elements"))).alias("_last"),
        F.count_if(~pg.ok_status() | F.col("http_status").isNull()).alias("failed"),
        F.count_if(pg.ok_status() & F.col("n_elements").isNull()).alias("unreadable"),
    ).withColumn("records", F.col("_last.n_elements").cast("long")).drop("_last")


# Record offsets per bucket of a running total (about 4 million, so thousands of
# pages at common page sizes); a run's buckets are summed in one small window.
OFFSETS_PER_BUCKET = 1 << 22


def running_totals(per_page: DataFrame, value: str, out: str) -> DataFrame:
    """Running sum of ``value`` over each fetch run in offset order, split into buckets.

    A run can hold a large share of all pages, so the sum is not one window over
    the run: pages are grouped into offset buckets, bucket totals are prefix-summed
    (one row per bucket), and each bucket is summed on its own.
    """
    b = per_page.withColumn("_bucket", F.floor(F.col("page_offset") / F.lit(OFFSETS_PER_BUCKET)))
    totals = b.groupBy(*pg.RUN, "_bucket").agg(F.sum(value).alias("_bt"))
    before = (Window.partitionBy(*pg.RUN).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = totals.select(*pg.RUN, "_bucket", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy(*pg.RUN, "_bucket").orderBy("page_offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (b.withColumn("_inside", F.sum(value).over(inside)).join(prefix, [*pg.RUN, "_bucket"])
            .withColumn(out, F.col("_before") + F.col("_inside")).drop("_bucket", "_before", "_inside"))


def page_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, readability, record count and running total of each requested page."""
    pages = _pages(spark, tables_dir)
    per_page = page_status(pages).withColumn(
        "_counted", F.when(F.col("readable"), F.col("records")).otherwise(F.lit(0)))
    summed = running_totals(per_page, "_counted", "_running")
    return summed.select(*pg.PAGE, F.col("attempts").cast("long"), "readable", "records",
                         F.when(F.col("readable"), F.col("_running")).cast("long").alias("running_total"))


def failed_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: pages, failed requests, unreadable bodies, records, completeness."""
    pages = _pages(spark, tables_dir)
    per_run = page_status(pages).groupBy(*pg.RUN).agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.sum("failed").cast("long").alias("failed_requests"),
        F.sum("unreadable").cast("long").alias("unreadable"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.max("page_offset").alias("last_offset"))
    done = pg.complete_runs(pages).select(*pg.RUN, F.lit(True).alias("complete"))
    return per_run.join(done, pg.RUN, "left").withColumn(
        "complete", F.coalesce("complete", F.lit(False)))


def fetch_run_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: requests, retries, first and last arrival, elapsed seconds, completeness.

    Sizes the pause between requests and the number of parallel readers: a run's
    retries and elapsed time show how hard the source pushes back. A retry is an attempt
    received after a failed one of the same page; a page delivered twice is none.
    """
    pages = _pages(spark, tables_dir)
    # A page's attempts are few, and equal ones are one request.
    failed = F.min(F.when(~F.coalesce(pg.ok_status(), F.lit(False)), F.col("received_at"))).over(Window.partitionBy(*pg.PAGE))
    attempts = (pages.groupBy(*pg.PAGE, "http_status", "received_at").agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("retry", F.coalesce(F.col("received_at") > failed, F.lit(False))))
    per_run = attempts.groupBy(*pg.RUN).agg(
        F.sum("copies").alias("requests"), F.count_if("retry").alias("retries"),
        F.count_distinct("page_offset").alias("pages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    done = pg.complete_runs(pages).select(*pg.RUN, F.lit(True).alias("complete"))
    return per_run.join(done, pg.RUN, "left").select(
        *pg.RUN, F.col("requests").cast("long"), F.col("pages").cast("long"),
        F.col("retries").cast("long"),
        "first_received", "last_received",
        ((F.unix_micros("last_received") - F.unix_micros("first_received")) / F.lit(1e6))
        .alias("elapsed_seconds"),
        F.coalesce("complete", F.lit(False)).alias("complete"))


def page_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records served at two or more offsets of one fetch run, by their four identity texts."""
    parsed = pg.with_array_records(_pages(spark, tables_dir))
    last = pg.last_delivery(parsed, pg.ok_status() & F.col("records").isNotNull())
    recs = pg.explode_records(last, pg.PAGE).where(F.col("rec").isNotNull())
    ident = ["serialnumber", "listyear", "daterecorded", "town"]
    rows = recs.select(*pg.PAGE, *[F.col("rec")[k].alias(k) for k in ident])
    out = rows.groupBy(*pg.RUN, *ident).agg(
        F.count_distinct("page_offset").cast("long").alias("pages"),
        F.count(F.lit(1)).cast("long").alias("copies"))
    return out.where(F.col("pages") >= 2)


def quarantined_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that cannot be landed: HTTP errors, empty bodies and bad JSON."""
    return pg.quarantine(_pages(spark, tables_dir))


def paged_fetch_until_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a sequential reader would load: offsets 0, limit, 2 * limit, ... of each run,
    stopping at the first offset without a usable status-200 page or with an empty one.

    The stop of each run is found by aggregation, not by walking the run in order:
    it is the smallest of the offsets whose last status-200 page is unusable, the
    offsets right after a usable page that have no status-200 page, and 0 when
    offset 0 has none. Pages before the stop are read.
    """
    pages = _pages(spark, tables_dir)
    last = pg.last_delivery(pg.with_array_records(pages), pg.ok_status())
    mult = last.where((F.col("page_offset") >= 0) & (F.col("page_limit") > 0)
                      & (F.col("page_offset") % F.col("page_limit") == 0))
    usable = F.col("records").isNotNull() & (F.size("records") > 0)
    good = mult.where(usable)
    bad = mult.where(~usable).select(*pg.RUN, F.col("page_offset").alias("stop"))
    present = last.select(*pg.RUN, F.col("page_offset").alias("next_offset"))
    gaps = (good.select(*pg.RUN, (F.col("page_offset") + F.col("page_limit")).alias("next_offset"))
            .join(present, [*pg.RUN, "next_offset"], "left_anti")
            .select(*pg.RUN, F.col("next_offset").alias("stop")))
    runs = pages.select(*pg.RUN).distinct()
    no_start = (runs.join(present.where(F.col("next_offset") == 0), pg.RUN, "left_anti")
                .select(*pg.RUN, F.lit(0).cast("long").alias("stop")))
    stops = bad.unionByName(gaps).unionByName(no_start).groupBy(*pg.RUN).agg(F.min("stop").alias("stop"))
    visited = good.join(stops, pg.RUN).where(F.col("page_offset") < F.col("stop"))
    recs = pg.explode_records(visited, pg.PAGE).where(F.col("rec").isNotNull())
    fields = ["serialnumber", "listyear", "daterecorded", "town", "saleamount"]
    return recs.select(*pg.PAGE, *[F.col("rec")[k].alias(k) for k in fields])


# -- landing ---------------------------------------------------------------------------------
def landed_rows(pages: DataFrame, run_time: str, columns: list[str] | None = None,
                keep: list[str] | None = None, stand_in_tokens: bool = False) -> DataFrame:
    """The bronze rows a landing of ``pages`` appends, stamped ``run_time``.

    Complete runs only; per offset the last-received record array; keys
    normalised to column names (a clash raises); every value as JSON text.
    ``columns`` are bronze's current columns, which come first; ``keep`` adds
    page columns in front; ``stand_in_tokens`` writes missing and null values as
    the texts ``nan`` and ``None``.
    """
    return page_rows(pg.landable_pages(pages), run_time, columns, keep, stand_in_tokens)


def page_rows(pages: DataFrame, run_time: str, columns: list[str] | None = None,
              keep: list[str] | None = None, stand_in_tokens: bool = False) -> DataFrame:
    """``landed_rows`` of pages already chosen for landing, one delivery per offset."""
    recs = pg.explode_records(pages, keep or [])
    names = pg.normalised_names(pg.discover_keys(recs))
    base = [c for c in (sales.RECORD_FIELDS if columns is None else columns)
            if c != sales.INGESTION_STAMP]
    extra = sorted(set(names.values()) - set(base))
    rows = pg.records_as_columns(recs, keep or [], names, base + extra, stand_in_tokens)
    return rows.withColumn(sales.INGESTION_STAMP, F.lit(run_time))


def land_pages(store, pages: DataFrame, run_time: str) -> int:
    """Append complete runs of ``pages`` to the stored bronze and keep the side reports.

    Bodies are parsed once and kept for the job's passes (quarantine, key
    discovery, rows, per-page counts), then released. Writes ``landing_quarantine`` (status-200 bodies that are not record arrays),
    ``landing_incomplete_runs`` and ``landing_page_counts`` (records per landed
    page). Returns the rows appended.
    """
    columns = store.read("bronze_sales").columns if store.exists("bronze_sales") else None
    pages = pg.parse_once(pages)
    rows = landed_rows(pages, run_time, columns)
    quarantined = pg.quarantine(pages).where(F.col("reason") != "http_error")
    store.replace("landing_quarantine", quarantined)
    complete = pg.complete_runs(pages).select(*pg.RUN)
    incomplete = pages.select(*pg.RUN).distinct().join(complete, pg.RUN, "left_anti")
    store.replace("landing_incomplete_runs", incomplete)
    # One row per incomplete fetch run: a handful, so they are logged from the driver.
    for r in store.read("landing_incomplete_runs").collect():
        log.warning("fetch run %s at %s is incomplete; nothing landed from it", r.endpoint, r.fetched_at)
    counts = (pg.landable_pages(pages).select(*pg.PAGE, F.size("records").cast("long").alias("records")))
    store.replace("landing_page_counts", counts)
    appended = store.append("bronze_sales", rows)
    pages.unpersist()
    return appended


class IncompleteFetchError(IOError):
    """A fetch did not get every page up to the empty one."""


def append_runs(store, pages: DataFrame, run_time: str, keep: list[str]) -> DataFrame:
    """Append the records of whole fetch runs to the stored bronze; return the rows written per page.

    ``pages`` carry ``records``, one status-200 row per offset or, if a request was
    repeated, the last one counts. Pages count up to the first empty one. A run
    that lacks one of them, or has no empty page, fails the job before anything is
    written. A page whose body is no record array writes 0 rows. ``keep`` names
    page columns for the result (``landing_page_counts`` in the store).
    """
    pages = pages.persist(StorageLevel.MEMORY_AND_DISK)
    good = pg.ok_status()
    ends = pages.groupBy(*pg.RUN).agg(F.min(F.when(good & (F.size("records") == 0), F.col("page_offset"))).alias("end"),
                                      F.min("page_limit").alias("limit"))
    before = pages.where(good).join(ends, pg.RUN).where("page_offset >= 0 AND page_offset < end AND page_offset % limit = 0")
    got = before.groupBy(*pg.RUN).agg(F.count_distinct("page_offset").alias("got"))
    broken = (ends.join(got, pg.RUN, "left").where("end IS NULL OR coalesce(got, 0) < ceil(end / limit)")
              .select("endpoint", F.col("fetched_at").cast("string")).limit(5).collect())
    if broken:
        pages.unpersist()
        raise IncompleteFetchError("pages are missing, nothing was landed: " + ", ".join(f"{r[0]} of {r[1]}" for r in broken))
    last = latest_per_key(before, pg.PAGE, [F.col("received_at").desc_nulls_last(), F.xxhash64(F.to_json("records"))])
    columns = store.read("bronze_sales").columns if store.exists("bronze_sales") else None
    store.append("bronze_sales", page_rows(last, run_time, columns))
    written = F.greatest(F.coalesce(F.size("records"), F.lit(0)), F.lit(0)).cast("long")
    store.replace("landing_page_counts", last.select(*pg.PAGE, *keep, written.alias("rows_written")))
    pages.unpersist()
    return store.read("landing_page_counts")


def fetched_once(store, pages: DataFrame) -> DataFrame:
    """Freshly fetched pages, stored so that no later step asks the source again.

    Bodies that are not record arrays are listed in ``landing_quarantine``.
    """
    store.replace("fetched_pages", pages)
    pages = store.read("fetched_pages")
    store.replace("landing_quarantine", pg.quarantine(pages).where("reason <> 'http_error'"))
    return pages


def ingest_with_counts(store, pages: DataFrame, run_time: str | None = None) -> DataFrame:
    """Fetch whole runs (``pages`` from ``format("paged_json")``) and append them to the stored bronze.

    Returns per page, in offset order up to the empty one, the rows written, their
    running total and the run's total, to reconcile bronze with the source.
    """
    pages = pg.with_records(fetched_once(store, pages)).drop("body")
    counts = append_runs(store, pages, run_time or iso_now(), [])
    totals = counts.groupBy(*pg.RUN).agg(F.sum("rows_written").alias("total_rows"))
    return (running_totals(counts, "rows_written", "running_total").join(totals, pg.RUN)
            .select("endpoint", "page_offset", "rows_written", "running_total", "total_rows"))


def missing_pages(pages: DataFrame, usable: DataFrame) -> DataFrame:
    """The requests that finish each run of ``pages``, given its usable deliveries.

    These are the gaps before the run's empty page. A run without one also needs
    whatever follows its last usable page (``read_on``).
    """
    known = usable.groupBy(*pg.RUN).agg(F.min(F.when(F.size("records") == 0, F.col("page_offset"))).alias("end"),
                                        F.max("page_offset").alias("last"))
    runs = pages.groupBy(*pg.RUN).agg(F.min("page_limit").alias("page_limit")).join(known, pg.RUN, "left")
    step = F.col("page_limit").cast("long")
    stop = F.coalesce("end", F.col("last") + step, F.lit(0).cast("long"))
    wanted = (runs.withColumn("page_offset", F.explode(F.sequence(F.lit(0).cast("long"), stop, step)))
              .withColumn("read_on", F.col("end").isNull() & (F.col("page_offset") == stop)))
    return (wanted.join(usable.select(*pg.PAGE), pg.PAGE, "left_anti")
            .select(*pg.PAGE, "page_limit", "read_on"))


def resume_fetch(store, pages: DataFrame, source: dict[str, str], run_time: str | None = None) -> DataFrame:
    """Finish the broken-off runs among ``pages`` and append them whole to the stored bronze.

    Only pages without a usable delivery are requested, from the paged source that
    ``source`` describes. Returns the rows written per page, and whether it was requested now.
    """
    broken = pg.with_records(pages.join(pg.complete_runs(pages), pg.RUN, "left_anti"))
    usable = pg.last_delivery(broken, pg.ok_status() & F.col("records").isNotNull())
    # Offsets between the multiples of the page limit belong to no page of the run.
    usable = usable.where("page_offset >= 0 AND page_offset % page_limit = 0")
    fetched = fetched_once(store, fetch_requests(missing_pages(broken, usable), source))
    fetched = pg.with_records(fetched).drop("body").withColumn("requested", F.lit(True))
    whole = usable.withColumn("requested", F.lit(False)).unionByName(fetched)
    return append_runs(store, whole, run_time or iso_now(), ["requested"]).select(*pg.PAGE, "requested", "rows_written")


def land_api_pages(spark: SparkSession, tables_dir: str, run_time: str | None = None) -> DataFrame:
    """Land complete fetch runs into bronze; returns the rows appended."""
    run_time = run_time or iso_now()
    store = open_store(spark, tables_dir, "land_api_pages", [], optional=("bronze_sales",))
    before = store.versions("bronze_sales")
    land_pages(store, _pages(spark, tables_dir), run_time)
    after = store.manifest("bronze_sales")
    if after is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in sales.BRONZE_COLUMNS))
    if after["version"] in before:
        return spark.createDataFrame([], store.read("bronze_sales").schema)
    schema = store.read("bronze_sales").schema
    return spark.read.schema(schema).parquet(after["segments"][-1])


def landing_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a landing takes from each page of every complete fetch run, with the
    running total of the run: the per-page counts a loader reconciles with the source.
    """
    landable = pg.landable_pages(_pages(spark, tables_dir)).select(
        *pg.PAGE, "page_limit", F.size("records").cast("long").alias("records"))
    summed = running_totals(landable, "records", "running_total")
    return summed.select(*pg.PAGE, "records", F.col("running_total").cast("long"))


def pending_page_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What landing the pages would change in silver: keys new, changed, unchanged, absent."""
    # Only the known sale fields are needed, so keys are normalised inside each
    # record and no pass is spent listing them: the bodies are parsed once.
    recs = pg.with_normalised_keys(pg.explode_records(pg.landable_pages(_pages(spark, tables_dir)),
                                                      ["fetched_at"]))
    rows = recs.select("fetched_at", *[F.col("rec")[k].alias(k) for k in sales.RECORD_FIELDS])
    kept = sales.kept_sales(rows, [F.col("fetched_at")])
    order = sales.newest_first(F.col("fetched_at"))
    source = latest_per_key(kept, sales.MERGE_KEY, order)
    return classify_keys(read_table(spark, tables_dir, "silver_sales"), source, sales.MERGE_KEY,
                         sales.SILVER_TRACKED)


# -- reference SQL (DuckDB dialect), used by the tests ------------------------------
_IS_ARRAY = ("(CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) "
             "THEN json_type(body) = 'ARRAY' ELSE false END)")
_IS_RECORDS = (f"(CASE WHEN {_IS_ARRAY} THEN coalesce(list_bool_and(list_transform("
               "json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true) ELSE false END)")
QUARANTINED_PAGES_SQL = f"""
SELECT endpoint, timezone('UTC', fetched_at) AS fetched_at, page_offset, http_status,
  timezone('UTC', received_at) AS received_at,
  CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
       WHEN body IS NULL THEN 'no_body' ELSE 'bad_json' END AS reason,
  CAST(length(body) AS BIGINT) AS body_chars
FROM api_pages
WHERE NOT {_IS_RECORDS}
"""
_PAGE_STATUS_SQL = f"""
SELECT endpoint, fetched_at, page_offset, count(*) AS attempts,
  coalesce(bool_or(ok), false) AS readable,
  CAST(max(CASE WHEN last_ok = 1 THEN n END) AS BIGINT) AS records,
  count_if(http_status IS NULL OR http_status <> 200) AS failed,
  count_if(http_status = 200 AND NOT ok) AS unreadable
FROM (
  SELECT *, CASE WHEN ok THEN row_number() OVER (PARTITION BY endpoint, fetched_at, page_offset, ok
                                                ORDER BY received_at DESC, n DESC) END AS last_ok
  FROM (SELECT *, coalesce({_IS_ARRAY}, false) AS ok,
               CASE WHEN {_IS_ARRAY} THEN json_array_length(body) END AS n
        FROM api_pages) p) q
GROUP BY endpoint, fetched_at, page_offset
"""
PAGE_ROW_COUNTS_SQL = f"""
SELECT endpoint, timezone('UTC', fetched_at) AS fetched_at, page_offset, attempts, readable, records,
  CASE WHEN readable THEN CAST(sum(CASE WHEN readable THEN records END) OVER (
    PARTITION BY endpoint, fetched_at ORDER BY page_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS running_total
FROM ({_PAGE_STATUS_SQL}) s
"""
_COMPLETE_RUNS_SQL = """
WITH ok AS (SELECT * FROM api_pages WHERE http_status = 200),
ends AS (SELECT endpoint, fetched_at, min(page_offset) AS end_offset FROM ok
         WHERE regexp_full_match(body, '\\s*\\[\\s*\\]\\s*') GROUP BY ALL),
lim AS (SELECT e.*, (SELECT min(page_limit) FROM ok o WHERE o.endpoint = e.endpoint
          AND o.fetched_at = e.fetched_at AND o.page_offset = e.end_offset) AS lim FROM ends e)
SELECT l.endpoint, l.fetched_at FROM lim l
WHERE (SELECT count(DISTINCT page_offset) FROM ok o WHERE o.endpoint = l.endpoint AND o.fetched_at = l.fetched_at
       AND o.page_offset >= 0 AND o.page_offset < l.end_offset AND o.page_offset % l.lim = 0)
      = ceil(l.end_offset / l.lim)
"""
FAILED_FETCH_REPORT_SQL = f"""
WITH s AS ({_PAGE_STATUS_SQL}), done AS ({_COMPLETE_RUNS_SQL})
SELECT s.endpoint, timezone('UTC', s.fetched_at) AS fetched_at, count(*) AS pages, CAST(sum(failed) AS BIGINT) AS failed_requests,
  CAST(sum(unreadable) AS BIGINT) AS unreadable, CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
  max(page_offset) AS last_offset,
  bool_or(d.endpoint IS NOT NULL) AS complete
FROM s LEFT JOIN done d ON s.endpoint = d.endpoint AND s.fetched_at = d.fetched_at
GROUP BY s.endpoint, s.fetched_at
"""
_LAST_RECORD_PAGES_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint, fetched_at, page_offset
                               ORDER BY received_at DESC, length(body) DESC) AS rn
  FROM api_pages WHERE {_IS_RECORDS}) WHERE rn = 1
"""
_LAST_ARRAY_PAGES_SQL = _LAST_RECORD_PAGES_SQL.replace(_IS_RECORDS, _IS_ARRAY)
PAGE_OVERLAP_REPORT_SQL = f"""
WITH r AS (SELECT endpoint, fetched_at, page_offset, unnest(json_extract(body, '$[*]')) AS rec
           FROM ({_LAST_ARRAY_PAGES_SQL}) l),
i AS (SELECT endpoint, fetched_at, page_offset, json_extract_string(rec, '$.serialnumber') AS serialnumber,
             json_extract_string(rec, '$.listyear') AS listyear,
             json_extract_string(rec, '$.daterecorded') AS daterecorded,
             json_extract_string(rec, '$.town') AS town FROM r WHERE json_type(rec) = 'OBJECT')
SELECT endpoint, timezone('UTC', fetched_at) AS fetched_at, serialnumber, listyear, daterecorded, town,
  count(DISTINCT page_offset) AS pages, count(*) AS copies
FROM i GROUP BY ALL HAVING count(DISTINCT page_offset) >= 2
"""
PAGED_FETCH_UNTIL_STOP_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, fetched_at, page_offset
                                              ORDER BY received_at DESC, length(body) DESC) AS rn
                 FROM api_pages WHERE http_status = 200) WHERE rn = 1),
good AS (SELECT * FROM last WHERE page_offset >= 0 AND page_offset % page_limit = 0
         AND {_IS_ARRAY} AND json_array_length(body) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY endpoint, fetched_at ORDER BY page_offset) - 1 AS pos
           FROM good),
visited AS (SELECT * FROM ranked WHERE page_offset = pos * page_limit),
r AS (SELECT endpoint, fetched_at, page_offset, unnest(json_extract(body, '$[*]')) AS rec FROM visited)
SELECT endpoint, timezone('UTC', fetched_at) AS fetched_at, page_offset,
  json_extract_string(rec, '$.serialnumber') AS serialnumber, json_extract_string(rec, '$.listyear') AS listyear, json_extract_string(rec, '$.daterecorded') AS daterecorded,
  json_extract_string(rec, '$.town') AS town, json_extract_string(rec, '$.saleamount') AS saleamount
FROM r WHERE json_type(rec) = 'OBJECT'
"""
# Record keys are listed explicitly here; the DataFrame job discovers them.
JSON_RECORDS_TO_TABLE_SQL = f"""
WITH r AS (SELECT endpoint, fetched_at, page_offset, unnest(json_extract(body, '$[*]')) AS rec
           FROM api_pages WHERE {_IS_RECORDS})
SELECT endpoint, timezone('UTC', fetched_at) AS fetched_at, page_offset,
  {", ".join(f"json_extract_string(rec, '$.{k}') AS {k}" for k in sales.RECORD_FIELDS)}
FROM r
"""
FETCH_RUN_LATENCY_SQL = f"""
WITH done AS ({_COMPLETE_RUNS_SQL}),
f AS (SELECT endpoint, fetched_at, page_offset, min(received_at) AS failed FROM api_pages WHERE http_status IS DISTINCT FROM 200 GROUP BY ALL),
again AS (SELECT endpoint, fetched_at, count(*) AS retries FROM (
  SELECT DISTINCT endpoint, fetched_at, page_offset, http_status, received_at FROM api_pages JOIN f USING (endpoint, fetched_at, page_offset)
  WHERE received_at > failed) GROUP BY ALL),
r AS (SELECT endpoint, fetched_at, count(*) AS requests, count(DISTINCT page_offset) AS pages,
        min(received_at) AS first_received, max(received_at) AS last_received
      FROM api_pages GROUP BY endpoint, fetched_at)
SELECT r.endpoint, timezone('UTC', r.fetched_at) AS fetched_at, r.requests, r.pages,
  coalesce(again.retries, 0) AS retries, timezone('UTC', r.first_received) AS first_received,
  timezone('UTC', r.last_received) AS last_received,
  (epoch_us(r.last_received) - epoch_us(r.first_received)) / 1e6 AS elapsed_seconds,
  d.endpoint IS NOT NULL AS complete
FROM r LEFT JOIN done d ON r.endpoint = d.endpoint AND r.fetched_at = d.fetched_at
LEFT JOIN again ON r.endpoint = again.endpoint AND r.fetched_at = again.fetched_at
"""
_WS = "[ \\t\\n\\r\\f\\v]"
NORMALIZE_COLUMN_NAMES_SQL = f"""
WITH r AS (SELECT unnest(json_extract(body, '$[*]')) AS rec FROM api_pages WHERE {_IS_RECORDS}),
k AS (SELECT unnest(json_keys(rec)) AS raw_key FROM r),
c AS (SELECT raw_key, count(*) AS records FROM k GROUP BY raw_key),
n AS (SELECT *, regexp_replace(lower(regexp_replace(raw_key, '^{_WS}+|{_WS}+$', '', 'g')),
                               '[^a-z0-9]+', '_', 'g') AS column_name FROM c)
SELECT raw_key, column_name, count(*) OVER (PARTITION BY column_name) > 1 AS clash, records FROM n
"""
LANDING_PAGE_COUNTS_SQL = f"""
WITH done AS ({_COMPLETE_RUNS_SQL}),
l AS (SELECT p.endpoint, p.fetched_at, p.page_offset, CAST(json_array_length(p.body) AS BIGINT) AS records
      FROM ({_LAST_RECORD_PAGES_SQL}) p JOIN done d ON p.endpoint = d.endpoint AND p.fetched_at = d.fetched_at)
SELECT endpoint, timezone('UTC', fetched_at) AS fetched_at, page_offset, records,
  CAST(sum(records) OVER (PARTITION BY endpoint, fetched_at ORDER BY page_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM l
"""
_LANDED_FIELDS_SQL = f"""
WITH done AS ({_COMPLETE_RUNS_SQL}),
lp AS (SELECT p.* FROM ({_LAST_RECORD_PAGES_SQL}) p
       JOIN done d ON p.endpoint = d.endpoint AND p.fetched_at = d.fetched_at),
r AS (SELECT fetched_at, unnest(json_extract(body, '$[*]')) AS rec FROM lp)
SELECT fetched_at, '' AS ingestion_timestamp,
  {", ".join(f"json_extract_string(rec, '$.{k}') AS {k}" for k in sales.RECORD_FIELDS)}
FROM r
"""
_PENDING_KEPT_SQL = sales.KEPT_SQL.replace("FROM bronze_sales", f"FROM ({_LANDED_FIELDS_SQL}) landed").replace(
    "ingestion_timestamp, run_date", "ingestion_timestamp, run_date, fetched_at")
_PENDING_DIFF = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in sales.SILVER_TRACKED)
_PENDING_KEY_EQ = " AND ".join(f"a.{k} = b.{k}" for k in sales.MERGE_KEY)
PENDING_PAGE_CHANGES_SQL = f"""
WITH src AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY serial_number, list_year, date_recorded
      ORDER BY fetched_at DESC, town ASC NULLS FIRST, address ASC NULLS FIRST, assessed_value ASC NULLS FIRST,
        sale_amount ASC NULLS FIRST, sales_ratio ASC NULLS FIRST, property_type ASC NULLS FIRST,
        residential_type ASC NULLS FIRST) AS rn
    FROM ({_PENDING_KEPT_SQL}) k) WHERE rn = 1),
j AS (SELECT coalesce(a.serial_number, b.serial_number) AS s, coalesce(a.list_year, b.list_year) AS y,
        coalesce(a.date_recorded, b.date_recorded) AS dr, a._t IS NOT NULL AS in_t, b._s IS NOT NULL AS in_s,
        a._t IS NOT NULL AND b._s IS NOT NULL AND ({_PENDING_DIFF}) AS diff
      FROM (SELECT *, true AS _t FROM silver_sales) a
      FULL OUTER JOIN (SELECT *, true AS _s FROM src) b ON {_PENDING_KEY_EQ}),
per AS (SELECT s, y, dr, bool_or(in_t) AS in_t, bool_or(in_s) AS in_s, bool_or(diff) AS diff FROM j GROUP BY ALL),
st AS (SELECT CASE WHEN NOT in_t THEN 'new' WHEN NOT in_s THEN 'target_only' WHEN diff THEN 'changed'
                   ELSE 'unchanged' END AS status FROM per)
SELECT v.status, CAST(coalesce(c.keys, 0) AS BIGINT) AS keys
FROM (VALUES ('new'), ('changed'), ('unchanged'), ('target_only')) v(status)
LEFT JOIN (SELECT status, count(*) AS keys FROM st GROUP BY status) c ON v.status = c.status
"""
