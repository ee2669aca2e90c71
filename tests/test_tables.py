"""The versioned table store: publish after write, widening appends, failed writes."""

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import NullKeyError
from strata.session import scratch_folder
from strata.sources.tables import TableStore


def test_replace_append_and_versions(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    store.replace("t", spark.createDataFrame([(1, "a")], "k long, v string"))
    store.append("t", spark.createDataFrame([(2, "b", 9.5)], "k long, v string, extra double"))
    df = store.read("t")
    assert df.columns == ["k", "v", "extra"]
    assert sorted((r.k, r.extra) for r in df.collect()) == [(1, None), (2, 9.5)]
    assert store.versions("t") == [1, 2]
    assert store.read("t", 1).count() == 1


def test_empty_append_publishes_nothing(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    store.replace("t", spark.createDataFrame([(1,)], "k long"))
    assert store.append("t", spark.createDataFrame([], "k long")) == 0
    assert store.versions("t") == [1]


def test_null_key_is_not_published(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    store.replace("t", spark.createDataFrame([(1,)], "k long"), required=("k",))
    with pytest.raises(NullKeyError):
        store.replace("t", spark.createDataFrame([(None,)], "k long"), required=("k",))
    assert [r.k for r in store.read("t").collect()] == [1]


def test_failed_write_leaves_previous_version(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    store.replace("t", spark.createDataFrame([(1,)], "k long"))
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(
        F.col("id")).cast("long").alias("k"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert [r.k for r in store.read("t").collect()] == [1]


def test_register_reads_in_place(spark, sf_small):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    store.register("dim_property", [f"{sf_small}/dim_property.parquet"])
    assert store.read("dim_property").count() == spark.read.parquet(f"{sf_small}/dim_property.parquet").count()


def test_partition_rewrite_touches_only_its_partitions(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    df = spark.createDataFrame([(1, 2020, "a"), (2, 2021, "b"), (3, 2022, "c")], "k long, y long, v string")
    store.replace("t", df, partition_by="y")
    before = store.manifest("t")["parts"]
    store.replace_partitions("t", spark.createDataFrame([(2, 2021, "B"), (4, 2021, "d")],
                                                        "k long, y long, v string"), "y")
    after = store.manifest("t")["parts"]
    assert after["2020"] == before["2020"] and after["2022"] == before["2022"]
    assert after["2021"] != before["2021"]
    got = sorted((r.k, r.y, r.v) for r in store.read("t").collect())
    assert got == [(1, 2020, "a"), (2, 2021, "B"), (3, 2022, "c"), (4, 2021, "d")]
    assert store.read("t").columns == ["k", "y", "v"]
    assert store.read("t").where("y = 2020").count() == 1


def test_compaction_keeps_rows_and_history(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    for i in range(3):
        store.append("t", spark.createDataFrame([(i, f"v{i}")], "k long, v string"))
    assert len(store.manifest("t")["segments"]) == 3
    assert store.compact("t") == 3
    m = store.manifest("t")
    assert len(m["segments"]) == 1 and m["compacted_from"] == 3
    assert sorted(r.k for r in store.read("t").collect()) == [0, 1, 2]
    assert store.read("t", 2).count() == 2


def test_sizing_scales_with_input():
    from strata.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, cores=8)
    big = sizing_conf(100 * 1024 ** 4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_expiry_deletes_only_files_that_no_kept_version_uses(spark):
    from pathlib import Path
    root = scratch_folder(spark, "expiry")
    outside = f"{root}/outside"
    spark.range(3).write.parquet(outside)
    store = TableStore(spark, f"{root}/store")
    store.register("t", [outside])
    for n in (10, 20):
        store.append("t", spark.range(n))
    store.replace("t", spark.range(5).selectExpr("id", "id % 2 AS part"), partition_by="part")
    store.replace_partitions("t", spark.range(7).selectExpr("id", "1L AS part"), "part")
    assert store.expire("t", 2) == [1, 2, 3]
    assert store.versions("t") == [4, 5]
    assert [store.read("t", v).count() for v in (4, 5)] == [5, 10]
    assert store.expire("t", 1) == [4]
    assert store.read("t").count() == 10
    folder = Path(f"{root}/store/t".replace("file:", ""))
    assert sorted(p.name for p in folder.glob("*/part=*")) == ["part=0", "part=1"]
    assert not list(folder.glob("seg-*"))
    assert spark.read.parquet(outside).count() == 3
    # A store opened later deletes nothing that it did not write.
    store.append("u", spark.range(1))
    store.append("u", spark.range(1))
    assert TableStore(spark, f"{root}/store").expire("u", 1) == []
