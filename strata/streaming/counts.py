"""Running counts over bronze read as a stream, kept in the streaming state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.measures import finish_measures, mean_measures
from strata.operators.quality import passes_all
from strata.plans import sales
from strata.plans.catalog import table_path
from strata.session import scratch_folder
from strata.sources.tables import TableStore
from strata.streaming.source import run_available, stream_table


def rule_breaks(bronze: DataFrame) -> DataFrame:
    """One row per bronze row and rule (plus 'any'): its run and whether it broke the rule."""
    rules = sales.sales_rules()
    entries = [F.struct(F.lit(r.name).alias("rule"), (~r.passed()).cast("long").alias("broke"))
               for r in rules]
    entries.append(F.struct(F.lit("any").alias("rule"), (~passes_all(rules)).cast("long").alias("broke")))
    rows = sales.with_record_fields(bronze)
    return rows.select(sales.ingestion_run().alias("run_date"), F.inline(F.array(*entries)))


def stream_counts(spark: SparkSession, source: DataFrame, store: TableStore, table: str,
                  finish, label: str, folder: str) -> DataFrame:
    """Run a streaming aggregation in complete mode, publishing each snapshot to ``table``.

    The aggregation state lives in the checkpoint, so a restart neither loses nor
    double counts rows; each snapshot replaces the previous one, so a replayed
    batch rewrites the same result.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        store.replace(table, finish(batch))

    run_available(source.writeStream.outputMode("complete").foreachBatch(publish),
                  f"{folder}/_checkpoints/{label}")
    return store.read(table)


def stream_reject_counts(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         bronze_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Rejections per ingestion run and rule, kept current as bronze files arrive."""
    folder = folder or scratch_folder(spark, "stream_reject_counts")
    store = TableStore(spark, folder)
    bronze = stream_table(spark, bronze_path or table_path(tables_dir, "bronze_sales"), max_files)
    counts = rule_breaks(bronze).groupBy("run_date", "rule").agg(F.sum("broke").alias("rejected"))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("run_date", "rule", F.col("rejected").cast("long"))

    return stream_counts(spark, counts, store, "reject_counts", finish, "reject_counts", folder)


def stream_yearly_from_bronze(spark: SparkSession, tables_dir: str, folder: str | None = None,
                              bronze_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Yearly dashboard measures over bronze, kept current as bronze files arrive."""
    folder = folder or scratch_folder(spark, "stream_yearly_from_bronze")
    store = TableStore(spark, folder)
    bronze = stream_table(spark, bronze_path or table_path(tables_dir, "bronze_sales"), max_files)
    rows = sales.fact_measures(sales.kept_sales(bronze))
    sums = rows.groupBy(sales.recorded_year().alias("recorded_year")).agg(*mean_measures("listing_freq"))

    def finish(b: DataFrame) -> DataFrame:
        return finish_measures(b, ["recorded_year"], "listing_freq")

    return stream_counts(spark, sums, store, "yearly_summary", finish, "yearly", folder)
