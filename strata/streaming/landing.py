"""Landing raw pages into bronze as they arrive, read as a stream.

Each micro-batch of page deliveries is added to a ``page_buffer`` table. Once the
buffer shows a run complete, its readable pages are landed and listed in
``landed_pages``. A page of such a run that only arrives in readable form later,
after a cut-off delivery, is landed then. Batches replayed after a failure land nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.catalog import table_path
from strata.plans.ingest import iso_now, page_rows
from strata.session import scratch_folder
from strata.sources import pages as pg
from strata.sources.tables import TableStore
from strata.streaming.source import run_available, stream_table


class PageLander:
    """The ``foreachBatch`` body: buffer pages, land each page of complete runs once."""

    def __init__(self, store: TableStore, run_time: str):
        self.store = store
        self.run_time = run_time

    def _done(self, table: str, epoch: int) -> bool:
        """Has this batch, or a later one, already been published in the table?"""
        manifest = self.store.manifest(table)
        return manifest is not None and manifest.get("epoch", -1) >= epoch

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        store = self.store
        if not self._done("page_buffer", epoch):
            store.append("quarantine", pg.quarantine(batch).where(F.col("reason") != "http_error"))
            store.append("page_buffer", batch, epoch=epoch)
        if not store.exists("page_buffer"):
            return
        buffer = store.read("page_buffer")
        complete = pg.complete_runs(buffer).select(*pg.RUN)
        landed = store.read("landed_pages") if store.exists("landed_pages") else None
        if landed is not None:  # pages are only landed from complete runs
            complete = complete.union(landed.select(*pg.RUN)).distinct()
        ready = pg.parse_once(buffer.join(complete, pg.RUN, "left_semi"))
        if not ready.isEmpty():
            due = pg.last_delivery(ready, pg.ok_status() & F.col("records").isNotNull())
            if landed is not None:
                due = due.join(landed, pg.PAGE, "left_anti")
            if not self._done("bronze_sales", epoch):
                rows = page_rows(due, self.run_time, store.read("bronze_sales").columns)
                store.append("bronze_sales", rows, epoch=epoch)
            store.append("landed_pages", due.select(*pg.PAGE))
            # Whatever else the buffer holds of these runs is unreadable or a repeat.
            store.replace("page_buffer", buffer.join(complete, pg.RUN, "left_anti"), epoch=epoch)
        ready.unpersist()


def stream_land_pages(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                      folder: str | None = None, max_files: int | None = None,
                      pages_path: str | None = None) -> DataFrame:
    """Land pages continuously; returns every bronze row the stream has appended."""
    run_time = run_time or iso_now()
    folder = folder or scratch_folder(spark, "stream_land_pages")
    store = TableStore(spark, folder)
    if not store.exists("bronze_sales"):
        store.register("bronze_sales", [table_path(tables_dir, "bronze_sales")])
    seed = store.versions("bronze_sales")[0]
    stream = stream_table(spark, pages_path or table_path(tables_dir, "api_pages"), max_files)
    run_available(stream.writeStream.foreachBatch(PageLander(store, run_time)),
                  f"{folder}/_checkpoints/stream_land_pages")
    return store.read_added("bronze_sales", seed)
