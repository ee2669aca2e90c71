"""Watching a paged source while it is fetched: errors over time, stalled fetch runs, answered retries.

Pages can be read in any order and more than once. The arrival time ``received_at`` decides
alone, so the final result does not depend on how the pages were split into batches.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.plans.catalog import table_path
from strata.session import scratch_folder
from strata.sources.pages import is_empty_page
from strata.sources.tables import TableStore
from strata.streaming.counts import stream_counts
from strata.streaming.source import run_available, stream_table

REQUEST = ["endpoint", "fetched_at", "page_offset", "http_status", "received_at"]
_SECOND = 1_000_000  # in microseconds, the unit of all times below

Row = tuple
#: From a key's sorted rows, the rows to report. Each ends with the time from which it holds if nothing else arrives.
Report = Callable[[list[Row]], list[Row]]


def _stream(spark: SparkSession, tables_dir: str, pages_path: str | None, max_files: int | None) -> DataFrame:
    return stream_table(spark, pages_path or table_path(tables_dir, "api_pages"), max_files)


# -- errors over time ------------------------------------------------------------------------------
def stream_request_errors(spark: SparkSession, tables_dir: str, folder: str | None = None, pages_path: str | None = None,
                          max_files: int | None = None, window: str = "5 minutes") -> DataFrame:
    """Requests and failed ones per endpoint and window of arrival, kept current as pages arrive.

    A page counts in its own window however late it is read, so windows stay open: the state holds
    one slim row per request. A request read twice counts once.
    """
    folder = folder or scratch_folder(spark, "stream_request_errors")
    requests = _stream(spark, tables_dir, pages_path, max_files).select(*REQUEST).dropDuplicates(REQUEST)
    counts = requests.groupBy("endpoint", F.window("received_at", window).alias("window")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("http_status") != 200).alias("errors"))

    def finish(rows: DataFrame) -> DataFrame:
        return rows.select("endpoint", F.col("window.start").alias("window_start"), "requests", "errors")

    return stream_counts(spark, counts, TableStore(spark, folder), "request_errors", finish, "request_errors", folder)


# -- reports about one run or page ---------------------------------------------------------------------
def _keep_reporting(columns: list[str], names: list[str], report: Report):
    """Keeps a key's distinct rows as state and sends what its report says anew, numbered by ``step``."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows, sent, step = (json.loads(state.get[0]) if state.exists else ([], [], 0))
        known = {tuple(r) for r in rows}
        for frame in frames:
            known.update(zip(*(frame[c].tolist() for c in columns)))
        rows = sorted(known)
        found = report(rows)
        new = [r for r in found if list(r) not in sent]
        state.update((json.dumps([rows, [list(r) for r in found], step + 1]),))
        if new:
            yield pd.DataFrame([(*key, *r, step) for r in new], columns=names).astype(object)

    return run


def keyed_reports(pages: DataFrame, keys: list[str], columns: list[str], schema: str, report: Report, folder: str) -> DataFrame:
    """Run ``report`` over each key's rows whenever some arrive; returns all it sent so far.

    State and output files belong to one checkpoint, so a restart neither loses nor repeats a report.
    Of rows about the same thing, the one with the highest ``step`` holds. Silence needs no timer: what
    it will mean is sent ahead, with the time ``due`` from which it holds.
    """
    names = [*keys, *[c.split()[0] for c in schema.split(", ")], "due", "step"]
    types = ", ".join([f"{k} {pages.schema[k].dataType.simpleString()}" for k in keys] + [schema, "due long", "step long"])
    sent = pages.select(*keys, *columns).groupBy(*keys).applyInPandasWithState(
        _keep_reporting(columns, names, report), types, "rows string", "append", GroupStateTimeout.NoTimeout)
    run_available(sent.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/reports"), f"{folder}/_checkpoints/reports")
    return pages.sparkSession.read.schema(types).parquet(f"{folder}/reports")


def is_due(c: str) -> Column:
    return F.col(c) <= F.unix_micros(F.current_timestamp())


def _slim(pages: DataFrame) -> DataFrame:
    """Without bodies, and with times as whole numbers."""
    return pages.select("endpoint", F.unix_micros("fetched_at").alias("fetched"), "page_offset", F.col("page_limit").cast("long").alias("page_limit"),
                        F.col("http_status").cast("long").alias("status"), F.unix_micros("received_at").alias("received"),
                        is_empty_page().cast("long").alias("ends"))


def is_complete(pages: set[int], ends: dict[int, int]) -> bool:
    """Whether a run has an empty page and every page before it; ``ends`` gives the page length at each empty page."""
    if not ends:
        return False
    end = min(ends)
    return ends[end] > 0 and all(offset in pages for offset in range(0, end, ends[end]))


def first_stall(wait: int) -> Report:
    """A run's first arrival that nothing followed for ``wait`` while pages were missing."""

    def report(rows: list[Row]) -> list[Row]:
        pages: set[int] = set()
        ends: dict[int, int] = {}
        for i, (received, offset, limit, status, empty) in enumerate(rows):
            if status == 200:
                pages.add(offset)
                if empty:
                    ends[offset] = min(limit, ends.get(offset, limit))
            silent = i + 1 == len(rows) or rows[i + 1][0] - received > wait
            if silent and not is_complete(pages, ends):
                return [(received, len(pages), received + wait)]
        # No stall, or none any more once pages that were read late are counted in.
        return [(None, 0, 0)]

    return report


def stream_stalled_fetches(spark: SparkSession, tables_dir: str, folder: str | None = None, pages_path: str | None = None,
                           max_files: int | None = None, wait_seconds: int = 300) -> DataFrame:
    """Fetch runs whose pages stopped arriving for ``wait_seconds`` before they were complete, at their first stall.

    A run counts as stalled as soon as the time has passed without a page. The state
    holds a slim row for each of its requests.
    """
    folder = folder or scratch_folder(spark, "stream_stalled_fetches")
    pages = _slim(_stream(spark, tables_dir, pages_path, max_files))
    sent = keyed_reports(pages, ["endpoint", "fetched"], ["received", "page_offset", "page_limit", "status", "ends"],
                         "stalled long, pages long", first_stall(wait_seconds * _SECOND), folder)
    last = (sent.groupBy("endpoint", "fetched").agg(F.max_by(F.struct("stalled", "pages", "due"), "step").alias("r"))
            .where((F.col("r.stalled").isNotNull()) & is_due("r.due")))
    return last.select("endpoint", F.timestamp_micros("fetched").alias("fetched_at"), F.timestamp_micros("r.stalled").alias("last_received_at"), "r.pages")


def answers(wait: int) -> Report:
    """Each failed request of a page with the first delivery within ``wait`` after it, or none once that time has passed."""

    def report(rows: list[Row]) -> list[Row]:
        delivered = [received for received, status in rows if status == 200]
        found = []
        for received, status in rows:
            if status != 200:
                after = bisect_right(delivered, received)
                answered = after < len(delivered) and delivered[after] <= received + wait
                found.append((status, received, delivered[after], 0) if answered else (status, received, None, received + wait))
        return found

    return report


def stream_answered_retries(spark: SparkSession, tables_dir: str, folder: str | None = None, pages_path: str | None = None,
                            max_files: int | None = None, wait_seconds: int = 3600) -> DataFrame:
    """Every failed request with the delivery that answered it within ``wait_seconds``, and how long that took.

    An answered request is reported with its answer, an unanswered one when the time is up.
    """
    folder = folder or scratch_folder(spark, "stream_answered_retries")
    pages = _slim(_stream(spark, tables_dir, pages_path, max_files))
    sent = keyed_reports(pages, ["endpoint", "fetched", "page_offset"], ["received", "status"],
                         "status long, failed long, answered long", answers(wait_seconds * _SECOND), folder)
    last = (sent.groupBy("endpoint", "fetched", "page_offset", "status", "failed")
            .agg(F.max_by(F.struct("answered", "due"), "step").alias("r")).where(is_due("r.due")))
    return last.select("endpoint", F.timestamp_micros("fetched").alias("fetched_at"), "page_offset", F.col("status").cast("int").alias("http_status"),
                       F.timestamp_micros("failed").alias("failed_at"), F.timestamp_micros("r.answered").alias("answered_at"),
                       ((F.col("r.answered") - F.col("failed")) / _SECOND).alias("wait_seconds"))


# -- reference SQL (DuckDB dialect), used by the tests ------------------------------
STREAM_REQUEST_ERRORS_SQL = """
SELECT endpoint, time_bucket(INTERVAL 5 MINUTES, received_at) AS window_start, count(*), count(*) FILTER (http_status <> 200)
FROM (SELECT DISTINCT endpoint, fetched_at, page_offset, http_status, received_at FROM api_pages) GROUP BY ALL
"""
STREAM_ANSWERED_RETRIES_SQL = """
WITH f AS (SELECT DISTINCT endpoint, fetched_at, page_offset, http_status, received_at AS failed_at FROM api_pages WHERE http_status <> 200)
SELECT *, (epoch_us(answered_at) - epoch_us(failed_at)) / 1e6 AS wait_seconds FROM (
  SELECT f.*, min(received_at) AS answered_at
  FROM f LEFT JOIN api_pages a ON a.endpoint = f.endpoint AND a.fetched_at = f.fetched_at AND a.page_offset = f.page_offset
    AND a.http_status = 200 AND a.received_at > failed_at AND a.received_at <= failed_at + INTERVAL 1 HOUR
  GROUP BY ALL)
"""
STREAM_STALLED_FETCHES_SQL = r"""
WITH r AS (
  SELECT endpoint, fetched_at, received_at, list({'o': page_offset, 'l': page_limit, 'ok': http_status = 200,
      'e': http_status = 200 AND coalesce(regexp_full_match(body, '\s*\[\s*\]\s*'), false)}) AS pages
  FROM api_pages GROUP BY ALL),
upto AS (
  SELECT endpoint, fetched_at, received_at, flatten(list(pages) OVER w) AS seen,
    lead(received_at) OVER (PARTITION BY endpoint, fetched_at ORDER BY received_at) AS following
  FROM r WINDOW w AS (PARTITION BY endpoint, fetched_at ORDER BY received_at)),
judged AS (
  SELECT *, list_min([p.o FOR p IN seen IF p.e]) AS done, list_distinct([p.o FOR p IN seen IF p.ok]) AS got, seen[1].l AS step FROM upto)
SELECT endpoint, fetched_at, received_at, len(got) AS pages FROM judged
WHERE (following IS NULL OR following > received_at + INTERVAL 5 MINUTES)
  AND (done IS NULL OR len([o FOR o IN got IF o < done AND o % step = 0]) < ceil(done / step))
QUALIFY row_number() OVER (PARTITION BY endpoint, fetched_at ORDER BY received_at) = 1
"""
