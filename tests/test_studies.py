"""Version history, assessment fairness and the price index, on small hand-made rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import sales, studies
from tests.sql_harness import norm_rows, run_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(studies.sale_history, studies.SALE_HISTORY_SQL),
                                      (studies.sales_ratio_study, studies.SALES_RATIO_STUDY_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = str(data_root / folder)
    assert norm_rows(job(spark, d).collect()) == norm_rows(run_sql(d, sql))


def bronze(spark, served):
    """Made-up bronze rows from (run, serial, town)."""
    rows = [(serial, "2010", "2011-05-02", town, "1 Elm St", "100000", "200000", "0.5", None, None, f"{run}T06:00:00+00:00")
            for run, serial, town in served]
    names = sales.RECORD_FIELDS[:10] + [sales.INGESTION_STAMP]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))


def test_history_closes_a_period_at_a_change_and_at_a_withdrawal(spark):
    a, b, c, d = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    served = [(a, "1", "Avon"), (b, "1", "Avon"), (b, "1", "Avon"), (c, "1", "Bolton"), (d, "1", "Avon"),
              (a, "2", "Avon"), (c, "2", "Avon"), (d, "2", "Avon")]
    out = studies.sale_history_of(bronze(spark, served)).orderBy("serial_number", "valid_from").collect()
    assert [(r.serial_number, r.town, r.valid_from, r.valid_to, r.is_current) for r in out] == [
        (1, "avon", a, c, False), (1, "bolton", c, d, False), (1, "avon", d, None, True),
        (2, "avon", a, b, False), (2, "avon", c, None, True)]


def test_ratio_study_of_few_rows(spark):
    rows = [("avon", 2010, 50.0, 100.0), ("avon", 2010, 70.0, 100.0), ("avon", 2010, 90.0, 100.0), ("avon", 2010, 180.0, 200.0),
            (None, 2010, 3.0, 7.0), ("avon", 2011, 0.0, 5.0), ("avon", 2012, float("nan"), 5.0), ("avon", 2012, 1.0, float("inf"))]
    out = studies.sales_ratio_study_of(spark.createDataFrame(
        rows, "town string, list_year bigint, assessed_value double, sale_amount double")).orderBy(F.col("town").desc()).collect()
    assert [(r.town, r.list_year, r.sales) for r in out] == [("avon", 2010, 4), (None, 2010, 1)]
    assert out[0][3:] == pytest.approx((0.8, 100 * 0.15 / 0.8, 0.75 / (390 / 500)))
    assert out[1][3:] == pytest.approx((3 / 7, 0, 1))


def sold(spark, rows):
    return spark.createDataFrame([(t, a, dt.date.fromisoformat(d), float(p)) for t, a, d, p in rows],
                                 "town string, address string, date_recorded date, sale_amount double")


def test_index_of_linked_and_unlinked_years(spark):
    rows = [("avon", "1 elm st", "2001-05-01", 100), ("avon", "1 elm st", "2001-05-01", 90), ("avon", "1 elm st", "2003-05-01", 200),
            ("avon", "1 elm st", "2003-09-01", 400), ("avon", "2 elm st", "2005-01-01", 10), ("avon", "2 elm st", "2006-01-01", 30),
            ("avon", "nan", "2001-01-01", 1), ("avon", "nan", "2002-01-01", 9), ("avon", None, "2001-01-01", 1)]
    out = studies.repeat_sales_index_of(sold(spark, rows)).orderBy("recorded_year").collect()
    assert [(r.recorded_year, r.pairs) for r in out] == [(2001, 1), (2003, 1), (2005, 1), (2006, 1)]
    assert [r.price_index for r in out] == [100, pytest.approx(200), None, None]
    assert studies.repeat_sales_index_of(sold(spark, rows[:1])).count() == 0


def test_index_equals_least_squares_over_single_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [("avon", f"{rng.integers(60)} elm st", f"{rng.integers(2001, 2009)}-{rng.integers(1, 13):02}-15", rng.integers(90, 900))
            for _ in range(300)]
    best = {}
    for _, address, day, price in rows:
        days = best.setdefault(address, {})
        days[day] = max(days.get(day, 0), price)
    pairs = [(int(a[:4]), int(b[:4]), math.log(days[b] / days[a])) for days in best.values()
             for a, b in zip(sorted(days), sorted(days)[1:]) if a[:4] != b[:4]]
    design = np.array([[(b == y) - (a == y) for y in range(2002, 2009)] for a, b, _ in pairs], dtype=float)
    level = np.linalg.lstsq(design, np.array([g for _, _, g in pairs]), rcond=None)[0]
    got = studies.repeat_sales_index_of(sold(spark, rows)).orderBy("recorded_year").collect()
    assert [r.price_index for r in got] == pytest.approx([100, *(100 * np.exp(level))])
    assert sum(r.pairs for r in got) == 2 * len(pairs)
