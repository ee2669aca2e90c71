"""Reading stored tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream of new files.

    The schema is read from the table at each start, so columns the table gained
    since the last run are picked up.
    """
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream with an available-now trigger and wait until it has caught up."""
    q = (query_builder.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
