"""The paged JSON data source over a folder of page files (no server needed).

The records are made up for the test.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.plans.ingest import landed_rows
from strata.session import scratch_folder
from strata.sources.paged_json import register


def write_pages(root: Path, endpoint: str, records: list[dict], limit: int, skip: set[int] = frozenset()):
    folder = root / endpoint
    folder.mkdir(parents=True)
    offsets = range(0, len(records) + limit, limit)
    for off in offsets:
        if off in skip:
            continue
        (folder / f"{off}.json").write_text(json.dumps(records[off:off + limit]))


def read(spark, root, endpoint, total, limit=2, partitions=2):
    register(spark)
    return (spark.read.format("paged_json").option("url", f"file://{root}").option("endpoint", endpoint)
            .option("page_limit", str(limit)).option("total_rows", str(total))
            .option("max_partitions", str(partitions)).option("pause_seconds", "0")
            .option("retries", "1").option("fetched_at", "2026-01-01T06:00:00").load())


def test_five_records_land_in_pages_of_two(spark):
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    recs = [{"serialnumber": str(i), "town": f"T{i}"} for i in range(5)]
    write_pages(root, "res", recs, 2)
    pages = read(spark, root, "res", 5)
    assert sorted(r.page_offset for r in pages.collect()) == [0, 2, 4, 6]
    rows = landed_rows(pages, "2026-01-02T00:00:00+00:00")
    assert sorted(r.serialnumber for r in rows.collect()) == ["0", "1", "2", "3", "4"]


def test_missing_page_is_retried_and_blocks_landing(spark):
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    recs = [{"serialnumber": str(i)} for i in range(5)]
    write_pages(root, "res", recs, 2, skip={2})
    pages = read(spark, root, "res", 5)
    failed = [r for r in pages.collect() if r.page_offset == 2]
    assert [r.http_status for r in failed] == [404, 404]
    assert landed_rows(pages, "t").count() == 0


def test_fetch_and_land_with_counts(spark):
    from strata.plans.ingest import ingest_with_counts
    from strata.sources.tables import TableStore
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    recs = [{"serialnumber": str(i), "town": f"T{i}", "listyear": None} for i in range(5)]
    write_pages(root, "res", recs, 2)
    store = TableStore(spark, scratch_folder(spark, "landing"))
    per_page = ingest_with_counts(store, read(spark, root, "res", 5), "2026-01-02T00:00:00+00:00")
    assert sorted(tuple(r) for r in per_page.collect()) == [("res", 0, 2, 2, 5), ("res", 2, 2, 4, 5), ("res", 4, 1, 5, 5)]
    assert store.read("bronze_sales").count() == 5


def test_source_that_grew_after_counting_is_read_to_its_end(spark):
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    write_pages(root, "res", [{"serialnumber": str(i)} for i in range(9)], 2)
    assert sorted(r.page_offset for r in read(spark, root, "res", 3).collect()) == [0, 2, 4, 6, 8, 10]


def test_fetch_that_keeps_failing_lands_nothing(spark):
    from strata.plans.ingest import IncompleteFetchError, ingest_with_counts
    from strata.sources.tables import TableStore
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    write_pages(root, "res", [{"serialnumber": str(i)} for i in range(5)], 2, skip={2})
    store = TableStore(spark, scratch_folder(spark, "landing"))
    with pytest.raises(IncompleteFetchError, match="res"):
        ingest_with_counts(store, read(spark, root, "res", 5), "t")
    assert not store.exists("bronze_sales")


def test_unreadable_page_writes_nothing_and_does_not_end_the_run(spark):
    from strata.plans.ingest import ingest_with_counts
    from strata.sources.tables import TableStore
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    write_pages(root, "res", [{"serialnumber": str(i)} for i in range(5)], 2)
    (root / "res" / "2.json").write_text('[{"serialnumber": "2"}, 7]')
    store = TableStore(spark, scratch_folder(spark, "landing"))
    per_page = ingest_with_counts(store, read(spark, root, "res", 5), "t")
    assert sorted(r.rows_written for r in per_page.collect()) == [0, 1, 2]
    assert [r.page_offset for r in store.read("landing_quarantine").collect()] == [2]


def test_resuming_requests_only_what_the_run_lacks(spark):
    from strata.plans.ingest import resume_fetch
    from strata.sources.tables import TableStore
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    write_pages(root, "res", [{"serialnumber": f"now{i}"} for i in range(9)], 2)

    def page(offset, body, status=200, run="2026-01-01 06:00:00"):
        return "res", run, offset, 2, status, "2026-01-01 06:01:00", body
    full = '[{"serialnumber": "then"}, {"serialnumber": "then"}]'
    got = [page(0, full), page(2, None, 500), page(4, full), page(6, full[:-9]),
           page(0, full, run="2026-01-02 06:00:00"), page(2, "[]", run="2026-01-02 06:00:00")]
    pages = spark.createDataFrame(got, "endpoint string, fetched_at string, page_offset bigint, page_limit int, http_status int, "
                                       "received_at string, body string").withColumns(
        {c: F.to_timestamp(c) for c in ("fetched_at", "received_at")})
    store = TableStore(spark, scratch_folder(spark, "landing"))
    out = resume_fetch(store, pages, {"url": f"file://{root}", "pause_seconds": "0"}, "t")
    assert sorted((r.page_offset, r.requested, r.rows_written) for r in out.collect()) == [
        (0, False, 2), (2, True, 2), (4, False, 2), (6, True, 2), (8, True, 1)]
    assert sorted(r.serialnumber for r in store.read("bronze_sales").collect()) == [
        "now2", "now3", "now6", "now7", "now8", "then", "then", "then", "then"]


def test_requests_carry_limit_offset_and_order(monkeypatch):
    import io
    import urllib.error
    from strata.sources import paged_json
    asked = []

    def urlopen(url, timeout):
        asked.append(url)
        if len(asked) == 1:
            raise urllib.error.HTTPError(url, 503, "busy", {}, None)
        answer = io.BytesIO(b"[]" if "offset=2" in url else b'[{"a": 1}]')
        answer.status = 200
        return answer
    monkeypatch.setattr(paged_json.urllib.request, "urlopen", urlopen)
    fetcher = paged_json.PageFetcher({"url": "https://api.example", "order": "id", "pause_seconds": "0"})
    got = [(offset, status) for offset, status, _, _ in fetcher.attempts("res", 2, [0], True)]
    assert got == [(0, 503), (0, 200), (2, 200)]
    assert asked[-1] == "https://api.example/res?%24limit=2&%24offset=2&%24order=id"


def test_stand_in_tokens(spark):
    root = Path(scratch_folder(spark, "pages").replace("file:", ""))
    write_pages(root, "res", [{"a": "1", "b": None}, {"a": "2"}], 2)
    pages = read(spark, root, "res", 2)
    rows = landed_rows(pages, "t", ["a", "b"], stand_in_tokens=True)
    assert sorted((r.a, r.b) for r in rows.collect()) == [("1", "None"), ("2", "nan")]


def test_record_count_is_found_by_doubling_and_bisection():
    from strata.sources.paged_json import find_record_count
    for n in [0, 1, 2, 3, 5, 64, 1000, 50001]:
        calls = []

        def records_at(offset, n=n, calls=calls):
            calls.append(offset)
            return 1 if offset < n else 0
        assert find_record_count(records_at) == n
        assert len(calls) <= 2 * max(n, 1).bit_length() + 2
    with pytest.raises(IOError):
        find_record_count(lambda offset: None)
