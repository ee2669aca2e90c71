"""Where the warehouse tables live and how a job opens them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_folder
from strata.sources.tables import TableStore


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A warehouse table stored as ``<tables_dir>/<name>.parquet``, with the columns of all its files."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def open_store(spark: SparkSession, tables_dir: str, label: str, tables: list[str], optional: tuple[str, ...] = ()) -> TableStore:
    """A fresh table store under the checkpoint root, seeded with the given tables.

    The seed tables are registered in place as each table's first version, so
    nothing is copied; new versions are written beside them in the store.
    ``optional`` tables may be absent: their first write creates them.
    """
    store = TableStore(spark, scratch_folder(spark, label))
    for name in [*tables, *[t for t in optional if table_exists(spark, tables_dir, t)]]:
        store.register(name, [table_path(tables_dir, name)])
    return store
