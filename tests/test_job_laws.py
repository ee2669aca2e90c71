"""Laws the jobs promise, checked on the shared tables."""

import pytest
from pyspark.sql import functions as F

from strata.plans import audits, dashboard, ingest, profiling, refresh, sales, silver
from strata.plans.catalog import read_table
from strata.sources import pages as pg

RUN = "2027-01-01T06:00:00+00:00"


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_kept_plus_rejected_is_bronze(spark, sf_mid):
    bronze = read_table(spark, sf_mid, "bronze_sales").count()
    kept = silver.bronze_to_silver(spark, sf_mid, RUN)
    assert kept.count() + silver.reject_rows(spark, sf_mid).count() == bronze
    bad = kept.where(~F.col("assessed_value").between(2000, 2250000) | ~F.col("sale_amount").between(2000, 3050000)
                     | ~F.col("sales_ratio").between(0, 1.4) | (F.col("list_year") > F.year("date_recorded"))
                     | ~F.col("town").rlike("^([a-z0-9]([a-z0-9 ]*[a-z0-9])?)?$"))
    assert bad.count() == 0


def test_dedup_has_one_row_per_key(spark, sf_mid):
    d = silver.dedup_latest(spark, sf_mid)
    assert d.count() == d.select(*sales.MERGE_KEY).distinct().count()


def test_silver_merge_laws(spark, sf_mid):
    target = read_table(spark, sf_mid, "silver_sales")
    source = silver.dedup_latest(spark, sf_mid)
    once = silver.scd1_merge_silver(spark, sf_mid, RUN)
    new_keys = source.select(*sales.MERGE_KEY).distinct().join(
        target.select(*sales.MERGE_KEY).distinct(), sales.MERGE_KEY, "left_anti").count()
    assert once.count() == target.count() + new_keys
    assert rows_of(silver.merge_into_silver(once, source, RUN)) == rows_of(once)


def test_landing_counts_and_stamp(spark, sf_mid):
    landed = ingest.land_api_pages(spark, sf_mid, RUN)
    records = pg.landable_pages(read_table(spark, sf_mid, "api_pages")).agg(F.sum(F.size("records"))).first()[0]
    assert landed.count() == records
    assert landed.select("ingestion_timestamp").distinct().collect()[0][0] == RUN


def test_summary_laws(spark, sf_mid):
    fact_rows = read_table(spark, sf_mid, "fact_real_estate").count()
    assert dashboard.yearly_summary(spark, sf_mid).agg(F.sum("listing_freq")).first()[0] == fact_rows
    silver_rows = read_table(spark, sf_mid, "silver_sales").count()
    assert audits.distinct_type_pairs(spark, sf_mid).agg(F.sum("rows")).first()[0] == silver_rows
    stored = {r.summary: r.row_count for r in refresh.materialize_summaries(spark, sf_mid).collect()}
    assert stored == {"yearly_summary": dashboard.yearly_summary(spark, sf_mid).count(),
                      "type_summary": dashboard.type_summary(spark, sf_mid).count(),
                      "top_towns": dashboard.top_towns(spark, sf_mid).count()}


def test_classification_covers_every_key(spark, sf_mid):
    keys = (read_table(spark, sf_mid, "silver_sales").select(*sales.MERGE_KEY)
            .unionByName(silver.dedup_latest(spark, sf_mid).select(*sales.MERGE_KEY)).distinct().count())
    statuses = {r.status: r.keys for r in silver.merge_classification(spark, sf_mid).collect()}
    assert set(statuses) == {"new", "changed", "unchanged", "target_only"}
    assert sum(statuses.values()) == keys


def test_approx_distinct_is_close_and_capped(spark, sf_mid):
    exact = (sales.kept_sales(read_table(spark, sf_mid, "bronze_sales"))
             .groupBy(sales.recorded_year().alias("recorded_year"))
             .agg(F.count_distinct(*sales.MERGE_KEY).alias("exact")))
    got = silver.approx_distinct_sales_per_year(spark, sf_mid).join(exact, "recorded_year")
    for r in got.collect():
        assert r.approx_sales <= r.rows
        assert abs(r.approx_sales - r.exact) <= 0.05 * r.exact


def test_schema_evolution_shows_late_field(spark, sf_mid):
    evo = profiling.bronze_schema_evolution(spark, sf_mid)
    assert evo.where(F.col("filled_rows") > F.col("rows")).count() == 0
    first = evo.agg(F.min("run_date")).first()[0]
    geo = evo.where((F.col("column_name") == "geo_coordinates") & (F.col("run_date") == first)).first()
    assert geo.filled_rows == 0


def test_late_arrival_lag(spark, sf_mid):
    late = silver.late_arrivals(spark, sf_mid)
    assert late.where(F.col("lag_days") != F.datediff("first_seen", "date_recorded")).count() == 0
    assert late.count() == silver.dedup_latest(spark, sf_mid).count()


def test_landing_page_counts_sum_to_landed_rows(spark, sf_mid):
    counts = ingest.landing_page_counts(spark, sf_mid)
    landed = ingest.land_api_pages(spark, sf_mid, RUN).count()
    assert counts.agg(F.sum("records")).first()[0] == landed
    last = counts.orderBy(F.col("page_offset").desc()).first()
    assert last.running_total == landed


def test_command_line_runs_a_job(spark, sf_small, tmp_path):
    from strata.__main__ import main
    out = str(tmp_path / "yearly")
    main(["yearly_summary", sf_small, "--output", out])
    assert spark.read.parquet(out).count() == dashboard.yearly_summary(spark, sf_small).count()


def test_job_catalogue_is_complete():
    from strata.jobs import JOBS
    assert len(JOBS) == 79 and all(callable(f) for f in JOBS.values())


def test_loading_the_same_pages_twice_doubles_bronze_not_silver(spark, sf_small):
    from strata.plans.catalog import open_store
    store = open_store(spark, sf_small, "twice", [])
    pages = read_table(spark, sf_small, "api_pages")
    first = ingest.land_pages(store, pages, "2027-01-01T06:00:00+00:00")
    once = sales.latest_sales(store.read("bronze_sales")).count()
    second = ingest.land_pages(store, pages, "2027-01-15T06:00:00+00:00")
    assert first == second and store.read("bronze_sales").count() == 2 * first
    assert sales.latest_sales(store.read("bronze_sales")).count() == once


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf_small, partitions):
    bronze = read_table(spark, sf_small, "bronze_sales")
    jobs = {
        "dedup": lambda b: sales.latest_sales(b),
        "yearly": lambda b: dashboard.yearly_from_bronze_rows(b),
        "rejects": lambda b: silver.reject_summary_of(b),
        "merge": lambda b: silver.merge_into_silver(read_table(spark, sf_small, "silver_sales"),
                                                    sales.latest_sales(b), RUN),
    }
    want = {k: rows_of(f(bronze)) for k, f in jobs.items()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        spread = bronze.repartition(int(partitions) + 2)
        got = {k: rows_of(f(spread)) for k, f in jobs.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want
