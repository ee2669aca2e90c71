"""Physical plans keep the properties that matter at scale."""

import pytest

from strata.plans import dashboard, ingest, sales, silver
from strata.plans.catalog import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast_and_aggregation_partial(spark, sf_small):
    p = plan(dashboard.type_summary(spark, sf_small))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "partial_sum" in p and "partial_count" in p


def test_no_python_in_typing_or_summaries(spark, sf_small):
    for df in [silver.typed_bronze(spark, sf_small), dashboard.yearly_from_bronze(spark, sf_small),
               silver.reject_rows(spark, sf_small), silver.dedup_latest(spark, sf_small)]:
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_top_k_has_no_global_sort(spark, sf_small):
    p = plan(dashboard.top_towns(spark, sf_small))
    assert "TakeOrderedAndProject" in p
    assert "RangePartitioning" not in p


def test_dedup_limits_each_key_before_the_shuffle(spark, sf_small):
    p = plan(silver.dedup_latest(spark, sf_small))
    exchange = p.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in p[exchange:]


def test_merge_uses_no_full_outer_join(spark, sf_small):
    merged = silver.merge_into_silver(read_table(spark, sf_small, "silver_sales"),
                                      sales.latest_sales(read_table(spark, sf_small, "bronze_sales")))
    p = plan(merged)
    assert "FullOuter" not in p
    assert "LeftOuter" in p and "LeftAnti" in p


def test_scans_read_only_needed_columns(spark, sf_small):
    p = plan(dashboard.yearly_summary(spark, sf_small))
    assert "ReadSchema: struct<date_recorded:date,assessed_value:double,sale_amount:double,sales_ratio:double>" in p
    p = plan(silver.dedup_latest(spark, sf_small))
    assert "assessorremarks" not in p and "geo_coordinates" not in p


def test_partitioned_reads_prune_to_touched_folders(spark, sf_small):
    from strata.session import scratch_folder
    from strata.sources.tables import TableStore
    from strata.streaming.merge import LAYOUT, BUCKET_COLUMN, in_folders, with_bucket
    store = TableStore(spark, scratch_folder(spark, "plans"))
    silver_rows = with_bucket(read_table(spark, sf_small, "silver_sales"), 2)
    store.replace("s", silver_rows, partition_by=LAYOUT, hidden=[BUCKET_COLUMN])
    folders = sorted(store.manifest("s")["parts"])
    df = store.read("s", hidden=True).where(in_folders(folders[:1]))
    p = plan(df)
    assert "PartitionFilters" in p and "merge_bucket" in p
    assert df.count() == silver_rows.where(in_folders(folders[:1])).count()


def test_partitioned_write_is_rebalanced(spark, sf_small):
    df = read_table(spark, sf_small, "silver_sales").hint("rebalance", "list_year")
    p = plan(df)
    assert "REBALANCE_PARTITIONS_BY_COL" in p or "RebalancePartitions" in p


@pytest.mark.parametrize("job", [ingest.page_overlap_report, ingest.quarantined_pages, ingest.normalize_column_names])
def test_page_bodies_are_parsed_in_one_place(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if "from_json" in line]
    assert len(parsing) == 1 and parsing[0].count("from_json") <= 3, plan


def test_classification_reads_each_table_once(spark, sf_small):
    assert plan(silver.merge_classification(spark, sf_small)).split("Initial Plan")[0].count("FileScan parquet") == 2
