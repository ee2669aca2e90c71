"""Run overlaps against exact counts, and the adjusted index against a plain regression."""

import datetime as dt
from itertools import combinations

import duckdb
import numpy as np
import pytest

from strata.plans import estimates, sales
from strata.session import scratch_folder


def runs_by_hand(path):
    rows = duckdb.sql(f"SELECT left(ingestion_timestamp, 10), serialnumber, listyear, daterecorded, town FROM read_parquet('{path}')").fetchall()
    runs = {}
    for run, *sale in rows:
        runs.setdefault(dt.date.fromisoformat(run), set()).add(tuple(sale))
    return runs


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_run_overlaps_are_close_to_exact_counts(spark, data_root, folder):
    runs = runs_by_hand(data_root / folder / "bronze_sales.parquet")
    got = {(r.run_a, r.run_b): (r.approx_shared, r.approx_either) for r in estimates.run_overlap_estimate(spark, str(data_root / folder)).collect()}
    assert sorted(got) == sorted(combinations(sorted(runs), 2)) and got
    for (a, b), (shared, either) in got.items():
        off = 0.02 * len(runs[a] | runs[b])
        assert abs(shared - len(runs[a] & runs[b])) <= off and abs(either - len(runs[a] | runs[b])) <= off


def test_a_new_run_adds_only_its_summary(spark, sf_mid):
    path, bronze = scratch_folder(spark, "sketches"), spark.read.parquet(f"{sf_mid}/bronze_sales.parquet")
    runs = runs_by_hand(f"{sf_mid}/bronze_sales.parquet")
    last = max(runs)
    assert estimates.add_run_sketches(spark, bronze.where(sales.ingestion_run() < last), path).count() == len(runs) - 1
    every = estimates.add_run_sketches(spark, bronze, path)
    assert every.count() == len(runs)
    assert estimates.add_run_sketches(spark, bronze, path).count() == len(runs)
    assert abs(estimates.shared_sales(every, list(runs)) - len(set.intersection(*runs.values()))) <= 0.02 * len(set.union(*runs.values()))


def plain_regression(rows):
    """Index by least squares over one column per year, town and category."""
    rows = [r for r in dict.fromkeys(rows) if r[8] and 0 < r[8] < float("inf")]
    names = sorted({k for r in rows for k in (("y", r[2].year), ("t", r[3]), ("c", r[-2], r[-1]))}, key=repr)
    at = {k: i for i, k in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        x[i, [at["y", r[2].year], at["t", r[3]], at["c", r[-2], r[-1]]]] = 1
    effects = np.linalg.lstsq(x, np.log([r[8] for r in rows]), rcond=None)[0]
    years = sorted({r[2].year for r in rows})
    return {y: (sum(r[2].year == y for r in rows), 100 * np.exp(effects[at["y", y]] - effects[at["y", years[0]]])) for y in years}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_equals_a_plain_regression(spark, data_root, folder):
    d = str(data_root / folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/silver_sales.parquet").select(
        "serial_number", "list_year", "date_recorded", "town", "address", "assessed_value", "sales_ratio", "list_year", "sale_amount",
        "property_type", "residential_type").collect()]
    got = {r.recorded_year: (r.sales, r.price_index) for r in estimates.quality_adjusted_index(spark, d).collect()}
    want = plain_regression(rows)
    assert {y: n for y, (n, _) in got.items()} == {y: n for y, (n, _) in want.items()}
    assert [got[y][1] for y in sorted(got)] == pytest.approx([want[y][1] for y in sorted(want)], rel=1e-6)


def test_index_is_null_where_years_share_no_town_or_category(spark):
    rows = [(1, 2001, dt.date(2001, 5, 1), "avon", "a", 1.0, 100.0, 0.5, "condo", None), (2, 2002, dt.date(2002, 5, 1), "avon", "a", 1.0, 200.0, 0.5, "condo", None),
            (3, 2003, dt.date(2003, 5, 1), "bolton", "a", 1.0, 300.0, 0.5, "land", None)]
    silver = spark.createDataFrame(rows, "serial_number long, list_year long, date_recorded date, town string, address string, "
                                   "assessed_value double, sale_amount double, sales_ratio double, property_type string, residential_type string")
    got = {r.recorded_year: r.price_index for r in estimates.quality_adjusted_index_of(silver).collect()}
    assert got == {2001: pytest.approx(100), 2002: pytest.approx(200), 2003: None}
    assert estimates.quality_adjusted_index_of(silver.limit(0)).count() == 0
