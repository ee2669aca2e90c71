"""A Spark data source that fetches a paged JSON API on the executors.

The source asks for pages with a record limit and a growing offset, as the
upstream API expects (``$limit`` and ``$offset`` query parameters). Spark plans
the offsets up front, so the caller names how many pages to request
(``pages``, or ``total_rows`` with ``page_limit``); one or more requests past
the last record return the empty page ``[]`` that marks a complete run. Without
either, the record count is found on the driver with one-record requests,
doubling the offset until a page is empty and then bisecting, which takes
about 2 log2(n) small requests.
Partitions are contiguous offset ranges, each fetched by one task with a pause
between requests and a bounded number of retries, and ``max_partitions`` caps
how many tasks hit the API at once. The task with the last range reads on until
the empty page, so a source that grows in the meantime is still read to its end.
``order`` names the sort order to ask for; without one, an API may serve a record
on two pages or on none.

Every request attempt becomes one row shaped like the raw page table:
``endpoint, fetched_at, page_offset, page_limit, http_status, received_at,
body``. Failed attempts are kept (status and NULL body), so the landing jobs can
refuse incomplete runs and the reports can count retries.

The transport is pluggable: ``http(s)://`` URLs are fetched with the standard
library; ``file://`` folders holding ``<offset>.json`` files stand in for the
API in tests and replays. There ``past_end.json`` answers every offset without a
file; if it is missing too, the request fails with a 404.

``fetch_requests`` asks for single pages listed in a DataFrame in the same way.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("endpoint string, fetched_at timestamp, page_offset bigint, page_limit int, "
          "http_status int, received_at timestamp, body string")


def find_record_count(records_at: Callable[[int], int | None]) -> int:
    """The number of records a source serves, from probes of one record each.

    ``records_at(offset)`` returns how many records (0 or 1) a one-record request
    at ``offset`` returns, or None when the request fails. Offsets are doubled
    until an empty answer, then the boundary is bisected.
    """
    def has(offset: int) -> bool:
        n = records_at(offset)
        if n is None:
            raise IOError(f"probe at offset {offset} failed")
        return n > 0

    if not has(0):
        return 0
    low, high = 0, 1
    while has(high):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if has(mid):
            low = mid
        else:
            high = mid
    return high


class OffsetRange(InputPartition):
    def __init__(self, offsets: list[int], read_on: bool):
        self.offsets = offsets
        self.read_on = read_on


def fetch_page(base: str, endpoint: str, limit: int, offset: int, timeout: float,
               order: str | None = None) -> tuple[int, str | None]:
    """One request: (status, body). Network errors give status 0 and no body."""
    if base.startswith("file://"):
        folder = Path(base[len("file://"):]) / endpoint
        for path in (folder / f"{offset}.json", folder / "past_end.json"):
            if path.exists():
                return 200, path.read_text(encoding="utf-8")
        return 404, None
    asked = {"$limit": limit, "$offset": offset, **({"$order": order} if order else {})}
    url = f"{base.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(asked)}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, None
    except (urllib.error.URLError, TimeoutError, OSError):
        return 0, None


class PageFetcher:
    """Requests with the retries, pause and sort order that the options name."""

    def __init__(self, options: dict[str, str]):
        self.base = options["url"]
        self.timeout = float(options.get("timeout_seconds", "60"))
        self.pause = float(options.get("pause_seconds", "0.25"))
        self.retries = int(options.get("retries", "2"))
        self.order = options.get("order")

    def page(self, endpoint: str, limit: int, offset: int) -> tuple[int, str | None]:
        return fetch_page(self.base, endpoint, limit, offset, self.timeout, self.order)

    def attempts(self, endpoint: str, limit: int, offsets: list[int], read_on: bool) -> Iterator[tuple]:
        """(offset, status, arrival, body) of every attempt.

        With ``read_on``, the offsets after the last one follow until a page is empty
        or keeps failing.
        """
        todo = iter(offsets)
        offset = next(todo, None)
        while offset is not None:
            for _ in range(self.retries + 1):
                status, body = self.page(endpoint, limit, offset)
                yield offset, status, dt.datetime.now(dt.timezone.utc), body
                if self.pause:
                    time.sleep(self.pause)
                if status == 200:
                    break
            after = next(todo, None)
            if after is None and read_on and status == 200 and not re.fullmatch(r"\s*\[\s*\]\s*", body):
                after = offset + limit
            offset = after


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.fetcher = PageFetcher(options)
        self.endpoint = options.get("endpoint", "")
        self.limit = int(options.get("page_limit", "50000"))
        if "pages" in options:
            self.pages = int(options["pages"])
        else:
            if "total_rows" in options:
                total = int(options["total_rows"])
            else:
                total = find_record_count(self._probe)
            # One extra request past the last record returns the closing empty page.
            self.pages = math.ceil(total / self.limit) + 1
        self.max_partitions = int(options.get("max_partitions", "4"))
        fetched = options.get("fetched_at")
        self.fetched_at = (dt.datetime.fromisoformat(fetched) if fetched
                           else dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None)

    def _probe(self, offset: int) -> int | None:
        status, body = self.fetcher.page(self.endpoint, 1, offset)
        if status != 200 or body is None:
            return None
        return len(json.loads(body))

    def partitions(self) -> list[OffsetRange]:
        offsets = [i * self.limit for i in range(max(1, self.pages))]
        size = math.ceil(len(offsets) / max(1, min(self.max_partitions, len(offsets))))
        return [OffsetRange(offsets[i:i + size], i + size >= len(offsets)) for i in range(0, len(offsets), size)]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        for offset, status, received, body in self.fetcher.attempts(
                self.endpoint, self.limit, partition.offsets, partition.read_on):
            yield self.endpoint, self.fetched_at, offset, self.limit, status, received.replace(tzinfo=None), body


def fetch_requests(requests: DataFrame, options: dict[str, str]) -> DataFrame:
    """Page deliveries for rows of (endpoint, fetched_at, page_offset, page_limit, read_on).

    Rows with ``read_on`` also fetch what follows, until the empty page. At most
    ``max_partitions`` tasks send requests at once. Times travel as microseconds,
    since Python's local times are ambiguous when clocks are set back.
    """
    fetcher = PageFetcher(options)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                for offset, status, received, body in fetcher.attempts(r.endpoint, r.page_limit, [r.page_offset], r.read_on):
                    yield pd.DataFrame({"endpoint": [r.endpoint], "run": [r.run], "page_offset": [offset],
                                        "page_limit": [r.page_limit], "http_status": [status],
                                        "arrival": [int(received.timestamp() * 1e6)], "body": [body]})

    asked = requests.select("endpoint", F.unix_micros("fetched_at").alias("run"), "page_offset", "page_limit", "read_on")
    pages = asked.repartition(int(options.get("max_partitions", "4"))).mapInPandas(
        fetch, "endpoint string, run bigint, page_offset bigint, page_limit int, http_status int, arrival bigint, body string")
    return pages.select("endpoint", F.timestamp_micros("run").alias("fetched_at"), "page_offset", "page_limit",
                        "http_status", F.timestamp_micros("arrival").alias("received_at"), "body")


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json")``: raw page deliveries of a paged JSON API."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedJsonReader:
        return PagedJsonReader(dict(self.options))


def register(spark) -> None:
    """Make ``format("paged_json")`` available in this session."""
    spark.dataSource.register(PagedJsonDataSource)
