"""Streams that watch the source give one result however pages are split, read again or interrupted."""

import pytest

from strata.session import scratch_folder
from strata.streaming import requests
from tests.sql_harness import norm_rows, run_sql

CASES = {
    "errors": (requests.stream_request_errors, requests.STREAM_REQUEST_ERRORS_SQL),
    "stalled": (requests.stream_stalled_fetches, requests.STREAM_STALLED_FETCHES_SQL),
    "retries": (requests.stream_answered_retries, requests.STREAM_ANSWERED_RETRIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    d = str(data_root / folder)
    got, want = norm_rows(job(spark, d).collect()), norm_rows(run_sql(d, sql))
    assert got == want and got


@pytest.mark.parametrize("name", sorted(CASES))
def test_resumes_with_pages_in_any_order_and_read_twice(spark, sf_mid, name):
    job, sql = CASES[name]
    pages = spark.read.parquet(f"{sf_mid}/api_pages.parquet")
    arrivals, folder = scratch_folder(spark, "arrivals"), scratch_folder(spark, "state")
    first, second = pages.randomSplit([0.5, 0.5], seed=3)
    first.repartition(2).write.parquet(arrivals)
    job(spark, sf_mid, folder=folder, pages_path=arrivals, max_files=1)
    second.union(first.limit(5)).repartition(2).write.mode("append").parquet(arrivals)
    got = job(spark, sf_mid, folder=folder, pages_path=arrivals, max_files=1)
    want = norm_rows(run_sql(sf_mid, sql))
    assert norm_rows(got.collect()) == want
    again = job(spark, sf_mid, folder=folder, pages_path=arrivals, max_files=1)  # nothing new
    assert norm_rows(again.collect()) == want


def test_a_silent_run_stalls_once_its_time_is_up():
    rows = [(0, 0, 10, 200, 0), (5, 10, 10, 503, 0)]
    stalled = requests.first_stall(100)
    assert stalled(rows) == [(5, 1, 105)]
    whole = [(0, 0, 10, 200, 0), (5, 10, 10, 200, 1)]
    assert stalled(whole) == [(None, 0, 0)]
    assert stalled([*whole[:1], (300, 10, 10, 200, 1)]) == [(0, 1, 100)]


def test_an_unanswered_request_waits_until_its_time_is_up():
    answers = requests.answers(100)
    assert answers([(0, 503)]) == [(503, 0, None, 100)]
    assert answers([(0, 200), (0, 503), (40, 429), (90, 200)]) == [(503, 0, 90, 0), (429, 40, 90, 0)]
