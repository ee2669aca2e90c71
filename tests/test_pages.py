"""Page classification, run completeness and landing on made-up page deliveries.

All pages, keys and values below are invented for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.plans.ingest import landed_rows
from strata.sources import pages as pg

T0 = dt.datetime(2026, 1, 1, 6, 0)
DDL = ("endpoint string, fetched_at timestamp, page_offset long, page_limit int, http_status int, "
       "received_at timestamp, body string")


def page(offset, body, status=200, secs=0, run=T0, limit=2):
    return ("res/x.json", run, offset, limit, status, run + dt.timedelta(seconds=secs + offset), body)


def records(*recs):
    return json.dumps(list(recs))


def frame(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_five_records_in_pages_of_two(spark):
    rows = [page(0, records({"a": "1"}, {"a": "2"})), page(2, records({"a": "3"}, {"a": "4"})),
            page(4, records({"a": "5"})), page(6, "[]")]
    out = landed_rows(frame(spark, rows), "2026-01-02T00:00:00+00:00", ["a"])
    assert sorted(r.a for r in out.collect()) == ["1", "2", "3", "4", "5"]


def test_incomplete_run_lands_nothing(spark):
    rows = [page(0, records({"a": "1"}, {"a": "2"})), page(2, None, status=500), page(4, "[]")]
    assert pg.complete_runs(frame(spark, rows)).count() == 0
    assert landed_rows(frame(spark, rows), "t", ["a"]).count() == 0


def test_retry_and_redelivery_count_once(spark):
    body = records({"a": "1"}, {"a": "2"})
    rows = [page(0, None, status=503), page(0, body, secs=5), page(0, body, secs=5), page(2, "[]")]
    assert landed_rows(frame(spark, rows), "t", ["a"]).count() == 2


def test_cut_off_body_is_quarantined(spark):
    rows = [page(0, '[{"a":"1"},{"a":'), page(0, None, status=429, secs=1), page(2, "[]"),
            page(4, '{"a":"1"}'), page(6, "[1, 2]")]
    reasons = sorted(r.reason for r in pg.quarantine(frame(spark, rows)).collect())
    assert reasons == ["bad_json", "bad_json", "bad_json", "http_error"]


def test_values_become_json_text(spark):
    rows = [page(0, '[{"a":"  Mixed Case ","n":2021,"g":{"type":"Point","coordinates":[-72.5,41.5]},'
                    '"z":null,"b":true}]'), page(2, "[]")]
    (r,) = landed_rows(frame(spark, rows), "t", ["a", "n", "g", "z", "b"]).collect()
    assert r.a == "  Mixed Case " and r.n == "2021" and r.z is None and r.b == "true"
    assert json.loads(r.g) == {"type": "Point", "coordinates": [-72.5, 41.5]}


def test_missing_key_reads_null_and_keys_normalise(spark):
    rows = [page(0, records({" Sale Amount ": "5", ":@region-1": "x"}, {"2nd": "y"})), page(2, "[]")]
    out = landed_rows(frame(spark, rows), "t", [])
    assert {"sale_amount", "_region_1", "2nd", "ingestion_timestamp"} <= set(out.columns)
    got = sorted(((r.sale_amount, r["2nd"]) for r in out.collect()), key=str)
    assert got == [("5", None), (None, "y")]


def test_clashing_keys_raise_with_both_names(spark):
    rows = [page(0, records({"a-b": "1"}, {"a b": "2"})), page(2, "[]")]
    with pytest.raises(pg.KeyClashError, match="a-b"):
        landed_rows(frame(spark, rows), "t", [])


def test_empty_source_lands_nothing(spark):
    rows = [page(0, "[]")]
    assert pg.complete_runs(frame(spark, rows)).count() == 1
    assert landed_rows(frame(spark, rows), "t", ["a"]).count() == 0


def test_overlapping_pages_keep_both_copies(spark):
    rows = [page(0, records({"a": "1"}, {"a": "2"})), page(2, records({"a": "2"}, {"a": "3"})),
            page(4, "[]")]
    assert landed_rows(frame(spark, rows), "t", ["a"]).where(F.col("a") == "2").count() == 2


def test_key_normalisation_agrees_in_python_and_spark(spark):
    from strata.functions.text import normalize_key, normalize_key_column
    keys = [" Sale Amount ", ":@region-1", "2nd", "\tTab\n", "a-b", "a b", "ÄÖ", "x "]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.n for r in df.select(normalize_key_column("k").alias("n")).collect()]
    assert got == [normalize_key(k) for k in keys]
    assert got[:4] == ["sale_amount", "_region_1", "2nd", "tab"]


def test_in_record_normalisation_fails_on_clashing_keys(spark):
    rows = [page(0, records({"A-B": "1", "a b": "2"})), page(2, "[]")]
    recs = pg.with_normalised_keys(pg.explode_records(pg.landable_pages(frame(spark, rows)), []))
    with pytest.raises(Exception):
        recs.collect()
    ok = [page(0, records({" Sale Amount ": "5"})), page(2, "[]")]
    got = pg.with_normalised_keys(pg.explode_records(pg.landable_pages(frame(spark, ok)), []))
    assert got.select(F.col("rec")["sale_amount"]).first()[0] == "5"


def test_running_totals_cross_buckets_in_offset_order(spark):
    from strata.plans import ingest
    span = ingest.OFFSETS_PER_BUCKET
    offsets = [0, 1000, span - 1000, span, span + 1000, 3 * span]
    df = spark.createDataFrame([("e", T0, o, 1000, 1) for o in offsets],
                               "endpoint string, fetched_at timestamp, page_offset long, page_limit int, n long")
    got = sorted((r.page_offset, r.total) for r in ingest.running_totals(df, "n", "total").collect())
    assert got == [(o, i + 1) for i, o in enumerate(offsets)]


def test_text_after_the_array_makes_a_body_unreadable(spark):
    # Made-up damaged bodies.
    bodies = ['[{"a":"1"}]', ' [{"a":"1"}] \n', '[]', '[{"a":"1"}] x', '[{"a":"1"}][]', '[{"a":"1"}', '[{"a":"1"}],"end":1', '{"a":"1"}', '', None]
    df = frame(spark, [page(i, b) for i, b in enumerate(bodies)])
    got = df.select("page_offset", pg.parsed_records().isNotNull().alias("r"), pg.array_length().isNotNull().alias("n")).collect()
    assert {r.page_offset for r in got if r.r} == {0, 1, 2}
    assert {r.page_offset for r in got if r.n} == {0, 1, 2}
