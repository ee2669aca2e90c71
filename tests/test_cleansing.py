"""Typing, cleansing and rule edge cases on hand-built bronze rows.

Every value here is made up for the test; each case changes one field of a base row.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import sales
from strata.operators.quality import broken_rules

BASE = {
    "serialnumber": "200001", "listyear": "2000", "daterecorded": "2021-04-14T00:00:00.000",
    "town": "Northfield", "address": "12 Oak St", "assessedvalue": "140000.00",
    "saleamount": "200000.00", "salesratio": "0.7", "propertytype": "Residential",
    "residentialtype": "Single Family", "ingestion_timestamp": "2026-04-15T06:00:00.000001+00:00",
}
FIELD_OF = {"assessedvalue": "assessed_value", "saleamount": "sale_amount", "salesratio": "sales_ratio",
            "daterecorded": "date_recorded", "listyear": "list_year", "serialnumber": "serial_number",
            "town": "town", "address": "address", "propertytype": "property_type",
            "residentialtype": "residential_type"}
REJECT = "reject"
CASES = [
    ("assessedvalue", "2000", 2000.0), ("assessedvalue", "1999.999", REJECT),
    ("assessedvalue", "2250000", 2250000.0), ("assessedvalue", "2250000.01", REJECT),
    ("assessedvalue", "nan", REJECT), ("saleamount", "2000", 2000.0), ("saleamount", "1999.99", REJECT),
    ("saleamount", "3050000", 3050000.0), ("saleamount", "3050000.01", REJECT),
    ("saleamount", "200,000", REJECT), ("salesratio", "0", 0.0), ("salesratio", "-0.1", REJECT),
    ("salesratio", "1.4", 1.4), ("salesratio", "1.4004", REJECT), ("salesratio", "0.66666", 0.667),
    ("daterecorded", "2001-01-01", dt.date(2001, 1, 1)), ("daterecorded", "2000-12-31", REJECT),
    ("daterecorded", "2025-01-01T23:59:59", dt.date(2025, 1, 1)), ("daterecorded", "2025-01-02", REJECT),
    ("daterecorded", "2021-02-30", REJECT), ("listyear", "2021", 2021), ("listyear", "2022", REJECT),
    ("listyear", None, REJECT), ("serialnumber", "A12", REJECT),
    ("town", " St. Mary's-Ford ", "st marysford"), ("town", "Café", "caf"), ("town", None, None),
    ("address", "12 Oak & Elm #4", "12 oak  elm 4"), ("propertytype", None, "unspecified"),
    ("propertytype", "", ""), ("propertytype", "nan", "nan"),
    ("residentialtype", " Two-Family ", "two-family"),
]


def _bronze(spark, rows):
    cols = list(BASE)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 ", ".join(f"{c} string" for c in cols))


def test_edge_cases(spark):
    rows = []
    for field, value, _ in CASES:
        r = dict(BASE)
        r[field] = value
        if field == "daterecorded" and value and value.startswith("2021-02"):
            r["listyear"] = "2020"
        if field == "listyear" and value == "2021":
            r["daterecorded"] = "2021-04-14"
        rows.append(r)
    bronze = _bronze(spark, rows).withColumn("_i", F.monotonically_increasing_id())
    typed = bronze.select("_i", *sales.typed_columns(stamp=False),
                          broken_rules(sales.sales_rules()).alias("reasons")).orderBy("_i").collect()
    for (field, value, expected), row in zip(CASES, typed):
        if expected == REJECT:
            assert row.reasons, (field, value)
        else:
            assert not row.reasons, (field, value, row.reasons)
            assert row[FIELD_OF[field]] == expected, (field, value, row[FIELD_OF[field]])


@pytest.mark.parametrize("text,expected", [
    ("12", 12), ("+12", 12), ("-7", -7), (" 12", None), ("12.0", None), ("1e3", None),
    ("0x1A", None), ("99999999999999999999", None), ("", None), (None, None)])
def test_whole_numbers(spark, text, expected):
    from strata.functions.parse import parse_whole_number
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_whole_number("s").alias("v")).first().v == expected


@pytest.mark.parametrize("text,expected", [
    ("1.5", 1.5), ("1e3", 1000.0), ("-2.50", -2.5), ("1.5d", None), ("nan", None), ("Infinity", None),
    ("$5", None), ("5.", None), (".5", None), ("1,000", None), ("np.float64(1.5)", None)])
def test_decimals(spark, text, expected):
    from strata.functions.parse import parse_decimal
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_decimal("s").alias("v")).first().v == expected


@pytest.mark.parametrize("text,expected", [
    ("2020-1-5", dt.date(2020, 1, 5)), ("2020-01-05T00:00:00.000", dt.date(2020, 1, 5)),
    ("2020-1-15T00:00:00", None), ("01/05/2020", None), ("2021-02-30", None), ("nan", None),
    ("2020-13-01", None), ("0000-01-05", None), ("0001-01-05", dt.date(1, 1, 5))])
def test_dates(spark, text, expected):
    from strata.functions.parse import parse_date_prefix
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date_prefix("s").alias("v")).first().v == expected


def test_rounding_is_half_away_from_zero(spark):
    from strata.functions.measures import round_half_away
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,)], "x double")
    assert [r.v for r in df.select(round_half_away("x", 2).alias("v")).collect()] == [1.01, -1.01, 2.68]


def test_null_tokens_become_the_default(spark):
    from strata.functions.text import default_category
    df = spark.createDataFrame([("nan",), ("None",), (" Condo ",), (None,)], "c string")
    got = [r.v for r in df.select(default_category("c", null_tokens=("nan", "None")).alias("v")).collect()]
    assert got == ["unspecified", "unspecified", "condo", "unspecified"]
