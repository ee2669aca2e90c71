"""Parsers agree with plain-Python definitions of the formats on random text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions.parse import parse_date_prefix, parse_decimal, parse_whole_number
from strata.functions.text import clean_text

NUMERIC = st.text(alphabet="0123456789+-.eE ,$nax", max_size=12)
DATES = st.one_of(
    st.text(alphabet="0123456789-T:/ ", max_size=16),
    st.builds(lambda y, m, d, tail: f"{y:04d}-{m}-{d}{tail}", st.integers(0, 9999), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["", "T00:00:00.000", " 12:00", "x"])))


def py_whole(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def py_decimal(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def py_date(s):
    if s is None:
        return None
    head = s[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", head):
        return None
    y, m, d = (int(x) for x in head.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None  # includes year 0, outside the 0001-9999 range of dates


def py_clean(s):
    return None if s is None else re.sub(r"[^a-z0-9 ]", "", s.lower()).strip(" ")


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.v for r in df.select("i", expr("s").alias("v")).orderBy("i").collect()]


@settings(max_examples=10, deadline=None)
@given(st.lists(NUMERIC, min_size=1, max_size=60))
def test_numbers(spark, values):
    assert run(spark, values, parse_whole_number) == [py_whole(v) for v in values]
    assert run(spark, values, parse_decimal) == [py_decimal(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(DATES, min_size=1, max_size=60))
def test_dates(spark, values):
    assert run(spark, values, parse_date_prefix) == [py_date(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ019 .,#&'-\t_é", max_size=14), min_size=1, max_size=60))
def test_clean_text(spark, values):
    assert run(spark, values, clean_text) == [py_clean(v) for v in values]


ROW = st.tuples(st.integers(1, 3), st.sampled_from(["2024-10-15T06:00:00+00:00", "2024-11-01T06:00:00+00:00",
                                                    "2024-11-01T07:00:00+01:00", "bad stamp"]),
                st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 2.0, None]))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_latest_version_matches_brute_force(spark, rows):
    from pyspark.sql import functions as F
    from strata.functions.parse import parse_instant
    from strata.operators.dedup import latest_per_key
    df = spark.createDataFrame(rows, "k int, stamp string, town string, amount double")
    order = [parse_instant("stamp").desc_nulls_last(), F.col("town").asc_nulls_first(),
             F.col("amount").asc_nulls_first(), F.col("stamp").asc_nulls_first()]
    got = {r.k: (r.stamp, r.town, r.amount) for r in latest_per_key(df, ["k"], order).collect()}

    def instant(s):
        try:
            return dt.datetime.fromisoformat(s).timestamp()
        except ValueError:
            return None

    def sort_key(r):
        t = instant(r[1])
        return ((0, -t) if t is not None else (1, 0), (r[2] is not None, r[2] or ""),
                (r[3] is not None, r[3] or 0.0), r[1])

    want = {}
    for k in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == k), key=sort_key)[0]
        want[k] = (best[1], best[2], best[3])
    assert got == want


PART = st.one_of(st.none(), st.text(alphabet="ab|:v1n ", max_size=4))
