"""Streaming jobs give the batch answer however input files are split, and resume."""

from pyspark.sql import functions as F

from strata.plans import dashboard, sales, silver
from strata.plans.ingest import land_api_pages
from strata.session import scratch_folder
from strata.streaming import counts, landing, merge

RUN = "2027-01-01T00:00:00+00:00"


def split_copy(spark, src, parts):
    """Copy a table into ``parts`` files of one folder, so that they arrive one per batch."""
    folder = scratch_folder(spark, "split")
    df = spark.read.parquet(src)
    df.repartition(parts).write.parquet(folder)
    return folder


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_reject_counts_over_split_input(spark, sf_small):
    src = split_copy(spark, f"{sf_small}/bronze_sales.parquet", 3)
    got = counts.stream_reject_counts(spark, sf_small, bronze_path=src, max_files=1)
    want = (counts.rule_breaks(spark.read.parquet(f"{sf_small}/bronze_sales.parquet"))
            .groupBy("run_date", "rule").agg(F.sum("broke").cast("long").alias("rejected")))
    assert rows_of(got) == rows_of(want)
    per_rule = {r.rule: r.s for r in got.groupBy("rule").agg(F.sum("rejected").alias("s")).collect()}
    assert per_rule == {r.rule: r.rejected for r in silver.reject_summary(spark, sf_small).collect()}


def test_yearly_stream_matches_batch(spark, sf_small):
    src = split_copy(spark, f"{sf_small}/bronze_sales.parquet", 3)
    got = counts.stream_yearly_from_bronze(spark, sf_small, bronze_path=src, max_files=1)
    assert rows_of(got) == rows_of(dashboard.yearly_from_bronze(spark, sf_small))


def test_silver_stream_equals_one_merge_and_resumes(spark, sf_small):
    full = spark.read.parquet(f"{sf_small}/bronze_sales.parquet")
    src = scratch_folder(spark, "arrivals")
    first, second = full.randomSplit([0.5, 0.5], seed=7)
    first.repartition(2).write.parquet(src)
    folder = scratch_folder(spark, "stream-state")
    merge.stream_silver_upsert(spark, sf_small, RUN, folder=folder, bronze_path=src, max_files=1)
    second.repartition(2).write.mode("append").parquet(src)
    got = merge.stream_silver_upsert(spark, sf_small, RUN, folder=folder, bronze_path=src, max_files=1)
    assert rows_of(got) == rows_of(silver.scd1_merge_silver(spark, sf_small, RUN))


def test_replayed_batch_changes_nothing(spark, sf_small):
    from strata.plans.catalog import table_path
    from strata.sources.tables import TableStore
    store = TableStore(spark, scratch_folder(spark, "replay"))
    store.register("silver_sales", [table_path(sf_small, "silver_sales")])
    merger = merge.SilverMerger(store, RUN)
    batch = spark.read.parquet(f"{sf_small}/bronze_sales.parquet")
    merger(batch, 0)
    once = rows_of(store.read("silver_sales"))
    versions = store.versions("silver_sales")
    merger(batch, 0)
    assert store.versions("silver_sales") == versions
    merger(batch, 1)
    assert rows_of(store.read("silver_sales")) == once


def test_source_served_again_changes_nothing(spark, sf_small):
    from strata.plans.catalog import table_path
    from strata.sources.tables import TableStore
    store = TableStore(spark, scratch_folder(spark, "served-again"))
    for name in ["silver_sales", "dim_property", "fact_real_estate"]:
        store.register(name, [table_path(sf_small, name)])
    batch = spark.read.parquet(f"{sf_small}/bronze_sales.parquet")
    merge.SilverMerger(store, RUN, with_star=True)(batch, 0)
    once, versions = rows_of(store.read("silver_sales")), store.versions("silver_sales")
    again = merge.SilverMerger(store, "2027-01-15T00:00:00+00:00", with_star=True)
    again(batch, 1)
    assert store.versions("silver_sales") == versions
    assert rows_of(store.read("silver_sales")) == once
    # One sale moves to another town: only its row is stamped with the later time.
    sale = sales.latest_sales(batch).first()
    moved = (batch.where(sales.parse_whole_number("serialnumber") == sale.serial_number)
             .where(sales.parse_whole_number("listyear") == sale.list_year)
             .where(F.col("ingestion_timestamp") == sale.ingestion_timestamp)
             .withColumns({"town": F.lit("Elsewhere"), "ingestion_timestamp": F.lit("2027-01-10T00:00:00+00:00")}))
    again(moved, 2)
    stamped = store.read("silver_sales").where("process_timestamp = '2027-01-15'").collect()
    assert stamped and {(r.serial_number, r.list_year, r.town) for r in stamped} == {(sale.serial_number, sale.list_year, "elsewhere")}
    assert len(store.versions("merge_winners")) == 2


def test_incremental_refresh_matches_whole_merge(spark, sf_small):
    src = split_copy(spark, f"{sf_small}/bronze_sales.parquet", 3)
    got = merge.incremental_refresh(spark, sf_small, RUN, bronze_path=src, max_files=1)
    assert rows_of(got) == rows_of(silver.scd1_merge_silver(spark, sf_small, RUN))


def test_page_stream_lands_what_batch_lands(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/api_pages.parquet")
    src = scratch_folder(spark, "page-arrivals")
    # One delivery per file, in arrival order reversed, to arrive out of order.
    pages.orderBy(F.col("received_at").desc()).repartition(pages.count(), "received_at", "page_offset") \
        .write.parquet(src)
    got = landing.stream_land_pages(spark, sf_small, RUN, pages_path=src, max_files=1)
    want = land_api_pages(spark, sf_small, RUN)
    assert rows_of(got) == rows_of(want)


def test_page_repaired_after_its_run_ended_is_landed(spark):
    from strata.plans.ingest import landed_rows
    from strata.sources.tables import TableStore
    from tests.test_pages import frame, page, records
    # Made-up deliveries: offset 2 is cut off at first and arrives whole after the empty page.
    first = [page(0, records({"a": "1"}, {"a": "2"})), page(2, '[{"a": "3"}, {"a"'), page(4, "[]")]
    repaired = page(2, records({"a": "3"}, {"a": "4"}), secs=60)
    want = rows_of(landed_rows(frame(spark, [*first, repaired]), RUN, ["a"]))
    assert len(want) == 4
    for number, batches in enumerate([[first, [repaired]], [[repaired], first], [first[2:], first[:2], [repaired], [repaired]]]):
        store = TableStore(spark, scratch_folder(spark, f"repaired-{number}"))
        store.replace("bronze_sales", spark.createDataFrame([], "a string, ingestion_timestamp string"))
        for epoch, rows in enumerate(batches):
            landing.PageLander(store, RUN)(frame(spark, rows), epoch)
            landing.PageLander(store, RUN)(frame(spark, rows), epoch)  # a replay
        assert rows_of(store.read("bronze_sales")) == want
        assert store.read("page_buffer").isEmpty()


def test_batch_rewrites_only_the_years_it_touches(spark, sf_small):
    from strata.plans.catalog import table_path
    from strata.sources.tables import TableStore
    store = TableStore(spark, scratch_folder(spark, "years"))
    store.register("silver_sales", [table_path(sf_small, "silver_sales")])
    merger = merge.SilverMerger(store, RUN)
    bronze = spark.read.parquet(f"{sf_small}/bronze_sales.parquet")
    merger(bronze.where(F.col("listyear") != "2019"), 0)
    before = store.manifest("silver_sales")["parts"]
    merger(bronze.where(F.col("listyear") == "2019"), 1)
    after = store.manifest("silver_sales")["parts"]
    changed = {k.split("/")[0] for k in after if after[k] != before.get(k)}
    assert changed == {"2019"}
    whole = silver.scd1_merge_silver(spark, sf_small, RUN)
    assert rows_of(store.read("silver_sales")) == rows_of(whole)


def test_batch_rewrites_only_the_buckets_it_touches(spark, sf_small):
    from strata.plans.catalog import table_path
    from strata.sources.tables import TableStore
    store = TableStore(spark, scratch_folder(spark, "buckets"))
    store.register("silver_sales", [table_path(sf_small, "silver_sales")])
    merger = merge.SilverMerger(store, RUN, buckets=4)
    bronze = spark.read.parquet(f"{sf_small}/bronze_sales.parquet")
    one_sale = bronze.where(F.col("serialnumber").rlike("^[0-9]+$")).select("serialnumber").first()[0]
    merger(bronze.where(F.col("serialnumber") != one_sale), 0)
    before = store.manifest("silver_sales")["parts"]
    assert len({k.split("/")[1] for k in before}) == 4
    merger(bronze.where(F.col("serialnumber") == one_sale), 1)
    after = store.manifest("silver_sales")["parts"]
    changed = [k for k in after if after[k] != before.get(k)]
    assert 1 <= len(changed) <= 2
    assert store.read("silver_sales").columns == sales.SILVER_COLUMNS
    assert rows_of(store.read("silver_sales")) == rows_of(silver.scd1_merge_silver(spark, sf_small, RUN))


def test_older_versions_arriving_later_do_not_win(spark, sf_small):
    full = spark.read.parquet(f"{sf_small}/bronze_sales.parquet")
    newest = full.agg(F.max(F.substring("ingestion_timestamp", 1, 10))).first()[0]
    is_newest = F.substring("ingestion_timestamp", 1, 10) == newest
    src = scratch_folder(spark, "reversed")
    full.where(is_newest).coalesce(1).write.parquet(src)
    folder = scratch_folder(spark, "reversed-state")
    merge.stream_silver_upsert(spark, sf_small, RUN, folder=folder, bronze_path=src, max_files=1)
    full.where(~is_newest).coalesce(1).write.mode("append").parquet(src)
    got = merge.stream_silver_upsert(spark, sf_small, RUN, folder=folder, bronze_path=src, max_files=1)
    assert rows_of(got) == rows_of(silver.scd1_merge_silver(spark, sf_small, RUN))
