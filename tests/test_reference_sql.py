"""Each job with a reference SQL text returns exactly what DuckDB computes from it."""

import pytest

from strata.plans import  silver
from tests.sql_harness import norm_rows, run_sql


RUN = "2027-01-01T06:00:00+00:00"
STAMPED = {
    "typed_bronze": (silver.typed_bronze, silver.typed_bronze_sql),
    "bronze_to_silver": (silver.bronze_to_silver, silver.bronze_to_silver_sql),
    "scd1_merge_silver": (silver.scd1_merge_silver, silver.scd1_merge_silver_sql),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STAMPED))
def test_stamped_jobs_match_reference_sql(spark, data_root, folder, name):
    job, sql = STAMPED[name]
    d = str(data_root / folder)
    got = norm_rows(job(spark, d, RUN).collect())
    want = norm_rows(run_sql(d, sql(RUN)))
    assert len(got) == len(want)
    assert got == want
