"""Keeping silver (and the star schema) current from bronze read as a stream.

Each micro-batch is typed, filtered and reduced to its newest row per merge key.
A ``merge_winners`` table holds the best version seen so far for every key, so
that across batches the newest ingestion wins however files were split. Silver
rows of the keys a batch touches are recomputed from the silver version the
stream started from and the current winners, so the final silver equals one
merge of the whole bronze table into the starting silver, and replaying a batch
rewrites the same rows. Each winner carries the run time at which its values first
won, which stamps its silver row: a source served again unchanged alters no silver
row and rewrites no silver folder. The tables are stored by list year and a hash bucket of
the merge key, and a batch reads and rewrites only the folders its keys fall in.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parse import parse_instant
from strata.operators.dedup import latest_per_key
from strata.plans import sales
from strata.plans.catalog import table_path
from strata.plans.gold import extend_dimension, fact_merge_source, merge_into_fact
from strata.plans.silver import merge_into_silver
from strata.session import scratch_folder
from strata.sources.tables import TableStore
from strata.streaming.source import run_available, stream_table


def _winner_order() -> list:
    stamp = sales.INGESTION_STAMP
    return sales.newest_first(parse_instant(stamp)) + [F.col(stamp).asc_nulls_first()]


# Stream-maintained tables are stored by list year and a hash bucket of the merge
# key, so that a batch rewrites only the (year, bucket) folders it touches. The
# bucket count is fixed when the stream first converts silver, from its size:
# about this many rows per folder, for tables spread over about 25 list years.
BUCKET_COLUMN = "merge_bucket"
LAYOUT = [sales.PARTITION_COLUMN, BUCKET_COLUMN]
ROWS_PER_FOLDER = 4_000_000
YEARS_SPREAD = 25


def bucket_count(rows: int) -> int:
    """The power of two that keeps (year, bucket) folders near ``ROWS_PER_FOLDER`` rows."""
    n = 1
    while n * YEARS_SPREAD * ROWS_PER_FOLDER < rows:
        n *= 2
    return n


def with_bucket(df: DataFrame, n: int) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*sales.MERGE_KEY), F.lit(n)))


# When the values of a winning row first won, and whether they won before this batch.
WON_AT, HELD = "won_at", "held"
# Versions of each maintained table that stay readable while a stream runs.
VERSIONS_KEPT = 2


def best_versions(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """The winner of each key; values that already won keep their ``won_at`` and are marked ``held``."""
    rows = old.withColumn(HELD, F.lit(True)).unionByName(fresh.withColumn(HELD, F.lit(False)))
    # Both windows need rows together by key, so one shuffle serves them.
    same_values = Window.partitionBy(*sales.MERGE_KEY, *sales.SILVER_TRACKED)
    rows = (rows.repartition(*sales.MERGE_KEY).withColumn(WON_AT, F.min(WON_AT).over(same_values))
            .withColumn(HELD, F.max(HELD).over(same_values)))
    return latest_per_key(rows, sales.MERGE_KEY, _winner_order())


def in_folders(folders: list[str]) -> Column:
    """Rows of the listed ``year/bucket`` folders; partition pruning reads only those."""
    return F.concat_ws("/", F.col(sales.PARTITION_COLUMN).cast("string"),
                       F.col(BUCKET_COLUMN).cast("string")).isin(folders)


class SilverMerger:
    """The ``foreachBatch`` body: merge one batch into the stored tables, once.

    Only the (list year, bucket) folders a batch touches are read and rewritten;
    the first batch converts an unpartitioned starting table once.
    """

    def __init__(self, store: TableStore, run_time, with_star: bool = False, buckets: int | None = None):
        self.store = store
        self.run_time = run_time
        self.with_star = with_star
        self.buckets = buckets

    def _state(self) -> tuple[int, int]:
        m = self.store.manifest("silver_sales")
        return m.get("epoch", -1), m.get("base_version", m["version"])

    def _bucket_count(self, base_version: int) -> int:
        m = self.store.manifest("silver_sales")
        if m.get("buckets"):
            return m["buckets"]
        if self.buckets:
            return self.buckets
        # First batch only: sized from the starting silver (one count).
        return bucket_count(self.store.read("silver_sales", base_version).count())

    def _laid_out(self, name: str, n: int, version: int | None = None) -> DataFrame:
        """A table with its bucket column, whether or not it is stored by bucket yet."""
        store = self.store
        m = store.manifest(name, version)
        if m.get("partition_by") == LAYOUT:
            return store.read(name, version, hidden=True)
        return with_bucket(store.read(name, version), n)

    def _base(self, base_version: int, n: int) -> DataFrame:
        """The silver the stream started from, readable by folder.

        A starting version not stored by (year, bucket) is copied once into
        ``silver_base`` in that layout, so later batches read only their folders.
        """
        store = self.store
        if store.manifest("silver_sales", base_version).get("partition_by") == LAYOUT:
            return store.read("silver_sales", base_version, hidden=True)
        if not store.exists("silver_base"):
            store.replace("silver_base", with_bucket(store.read("silver_sales", base_version), n),
                          partition_by=LAYOUT, hidden=[BUCKET_COLUMN], base_version=base_version)
        return store.read("silver_base", hidden=True)

    def _publish(self, name: str, part, whole, n: int, schema=None, required=(), **meta) -> None:
        """Rewrite the touched folders, or the whole table once if it is not laid out yet."""
        store = self.store
        if store.partition_by(name) == LAYOUT:
            store.replace_partitions(name, part(), LAYOUT, schema, required, **meta)
        else:
            store.replace(name, whole(), schema, required, partition_by=LAYOUT,
                          hidden=[BUCKET_COLUMN], buckets=n, **meta)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        store = self.store
        last_epoch, base_version = self._state()
        if epoch <= last_epoch:
            return
        n = self._bucket_count(base_version)
        # The batch's newest rows feed several steps; they are kept for the batch
        # (lineage stays, so lost blocks are recomputed) and released at the end.
        fresh = (with_bucket(sales.latest_sales(batch), n).withColumn(WON_AT, sales.time_literal(self.run_time))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        folders = self._folders(fresh)
        if folders:
            winners = self._update_winners(fresh, in_folders(folders), epoch, n)
            changed = winners.where(~F.col(HELD))
            folders = self._folders(changed)
            if folders:
                self._update_silver(changed, in_folders(folders), epoch, base_version, n)
            winners.unpersist()
            for name in ("merge_winners", "silver_sales", "dim_property", "fact_real_estate"):
                if store.exists(name):
                    store.expire(name, VERSIONS_KEPT)
        fresh.unpersist()

    @staticmethod
    def _folders(rows: DataFrame) -> list[str]:
        """The ``year/bucket`` folders of a batch's rows, bounded by list years times buckets.

        They are listed on the driver to prune partitions statically.
        """
        return [f"{r[0]}/{r[1]}" for r in rows.select(*LAYOUT).distinct().collect()]

    def _update_winners(self, fresh: DataFrame, here: Column, epoch: int, n: int) -> DataFrame:
        """Store the winners after this batch; return the batch's own, ``held`` if silver has them already."""
        store, keys = self.store, sales.MERGE_KEY
        if not store.exists("merge_winners"):
            store.replace("merge_winners", fresh, partition_by=LAYOUT, hidden=[BUCKET_COLUMN],
                          epoch=epoch, buckets=n)
            return fresh.withColumn(HELD, F.lit(False))
        # If a batch stopped after storing its winners, silver still lacks all of them.
        replayed = store.manifest("merge_winners")["epoch"] >= epoch
        touched = fresh.select(*keys)
        old = store.read("merge_winners", hidden=True).where(here)
        best = best_versions(old.join(touched, keys, "left_semi"), fresh)
        best = (best.withColumn(HELD, F.lit(False)) if replayed else best).persist(StorageLevel.MEMORY_AND_DISK)
        store.replace_partitions("merge_winners", old.join(touched, keys, "left_anti").unionByName(best.drop(HELD)),
                                 LAYOUT, epoch=epoch)
        return best

    def _update_silver(self, winners: DataFrame, here: Column, epoch: int, base_version: int, n: int) -> None:
        """Recompute the silver rows of the given winners, and the star schema's if asked for."""
        store, keys = self.store, sales.MERGE_KEY
        touched = winners.select(*keys)
        base = self._base(base_version, n).where(here).join(touched, keys, "left_semi")
        merged = with_bucket(merge_into_silver(base.drop(BUCKET_COLUMN), winners, stamp_column=WON_AT),
                             n).persist(StorageLevel.MEMORY_AND_DISK)
        current = self._laid_out("silver_sales", n)
        if self.with_star:
            self._refresh_star(merged, here, n)
        self._publish(
            "silver_sales",
            lambda: current.where(here).join(touched, keys, "left_anti").unionByName(merged),
            lambda: current.join(touched, keys, "left_anti").unionByName(merged),
            n, sales.SILVER_SCHEMA, sales.SILVER_REQUIRED, epoch=epoch, base_version=base_version)
        merged.unpersist()

    def _refresh_star(self, touched_silver: DataFrame, here: Column, n: int) -> None:
        store = self.store
        silver_rows = touched_silver.drop(BUCKET_COLUMN)
        dim = extend_dimension(store.read("dim_property"), silver_rows)
        store.replace("dim_property", dim, sales.DIM_SCHEMA, sales.DIM_REQUIRED)
        source, conflicts = fact_merge_source(silver_rows, store.read("dim_property"))
        # Keys left out of the fact because silver holds several sales under them.
        store.append("fact_conflicts", conflicts)
        fact = self._laid_out("fact_real_estate", n)
        self._publish(
            "fact_real_estate",
            lambda: with_bucket(merge_into_fact(fact.where(here).drop(BUCKET_COLUMN), source), n),
            lambda: with_bucket(merge_into_fact(fact.drop(BUCKET_COLUMN), source), n),
            n, sales.FACT_SCHEMA, sales.FACT_REQUIRED)


def _run(spark: SparkSession, tables_dir: str, label: str, seeds: list[str], run_time,
         folder: str | None, with_star: bool, max_files: int | None,
         bronze_path: str | None) -> DataFrame:
    folder = folder or scratch_folder(spark, label)
    store = TableStore(spark, folder)
    for name in seeds:
        if not store.exists(name):
            store.register(name, [table_path(tables_dir, name)])
    stream = stream_table(spark, bronze_path or table_path(tables_dir, "bronze_sales"), max_files)
    merger = SilverMerger(store, run_time, with_star)
    run_available(stream.writeStream.foreachBatch(merger), f"{folder}/_checkpoints/{label}")
    return store.read("silver_sales")


def stream_silver_upsert(spark: SparkSession, tables_dir: str, run_time=None, folder: str | None = None,
                         max_files: int | None = None, bronze_path: str | None = None) -> DataFrame:
    """Merge bronze into silver as files arrive; returns the published silver."""
    return _run(spark, tables_dir, "stream_silver_upsert", ["silver_sales"], run_time, folder,
                False, max_files, bronze_path)


def incremental_refresh(spark: SparkSession, tables_dir: str, run_time=None, folder: str | None = None,
                        max_files: int | None = None, bronze_path: str | None = None) -> DataFrame:
    """Merge only unprocessed bronze into silver, the dimension and the fact; returns silver."""
    return _run(spark, tables_dir, "incremental_refresh",
                ["silver_sales", "dim_property", "fact_real_estate"], run_time, folder, True,
                max_files, bronze_path)
