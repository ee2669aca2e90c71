"""Landing into a warehouse without bronze, and what counts as a retry. The pages are made up for the test."""

import datetime as dt

from strata.plans import ingest
from strata.session import scratch_folder

PAGES = "endpoint string, fetched_at timestamp, page_offset long, page_limit int, http_status int, received_at timestamp, body string"


def stored_pages(spark, requests):
    at = dt.datetime(2024, 1, 1)
    rows = [("sales", at, offset, 2, status, at + dt.timedelta(seconds=second), body) for offset, status, second, body in requests]
    folder = scratch_folder(spark, "pages")
    spark.createDataFrame(rows, PAGES).write.parquet(f"{folder}/api_pages.parquet")
    return folder


def test_first_landing_creates_bronze(spark):
    page = '[{"serialnumber": "1", "town": "Avon"}, {"serialnumber": "2"}]'
    landed = ingest.land_api_pages(spark, stored_pages(spark, [(0, 200, 1, page), (2, 200, 2, "[]")]), "t").collect()
    assert sorted((r.serialnumber, r.town, r.ingestion_timestamp) for r in landed) == [("1", "Avon", "t"), ("2", None, "t")]
    unfinished = ingest.land_api_pages(spark, stored_pages(spark, [(0, 200, 1, page)]), "t")
    assert unfinished.count() == 0 and "serialnumber" in unfinished.columns


def test_only_attempts_after_a_failure_are_retries(spark):
    folder = stored_pages(spark, [(0, 200, 1, "[{}]"), (0, 200, 1, "[{}]"), (0, 200, 5, "[{}]"), (2, 503, 2, None), (2, 429, 3, None), (2, 200, 4, "[]")])
    (run,) = ingest.fetch_run_latency(spark, folder).collect()
    assert (run.requests, run.pages, run.retries, run.complete) == (6, 2, 2, True)


def test_an_array_without_records_is_a_readable_page(spark):
    """It replaces an older delivery of its page, and a sequential reader goes on behind it."""
    one = '[{"serialnumber": "1", "saleamount": 5}, {"serialnumber": "2"}]'
    folder = stored_pages(spark, [(0, 200, 1, one), (2, 200, 2, one), (2, 200, 3, "[1, 2]"), (4, 200, 4, '[{"serialnumber": "1"}, 7]'), (6, 200, 5, "[]")])
    assert [(r.serialnumber, r.pages, r.copies) for r in ingest.page_overlap_report(spark, folder).collect()] == [("1", 2, 2)]
    read = ingest.paged_fetch_until_stop(spark, folder).collect()
    assert sorted((r.page_offset, r.serialnumber, r.saleamount) for r in read) == [(0, "1", "5"), (0, "2", None), (4, "1", None)]
