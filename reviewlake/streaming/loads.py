"""Streaming jobs that merge incoming rows into warehouse tables.

A stored row is replaced only by one that is later in arrival order, so results do not depend on
micro-batch boundaries or processing order. All state is stored in the tables: there is no per-key
state in executor memory, and no watermark that drops late data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from reviewlake.parallel import ensure_parallelism
from reviewlake.plans import ingest, running_summary
from reviewlake.plans.options import LoadOptions
from reviewlake.storage.warehouse import Transaction
from reviewlake.streaming.sink import StreamJob

OUT_OF_ORDER_OPTIONS = LoadOptions(keep_later=True)


def merge_pages(pages: DataFrame) -> StreamJob:
    """Merge reviews from incoming pages into bronze, quarantining records that cannot be merged."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        ingest.load_pages(
            tx,
            ingest.stage_pages(tx, ensure_parallelism(batch_df)),
            OUT_OF_ORDER_OPTIONS,
        )

    return StreamJob("merge_pages", pages, process_batch)


def merge_catalog(responses: DataFrame, per_merchant: bool = False) -> StreamJob:
    """Merge responses into the catalog, and record failed lookups and answers without a SKU."""
    options = replace(OUT_OF_ORDER_OPTIONS, per_merchant=per_merchant)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        ingest.load_responses(tx, ensure_parallelism(batch_df), options)

    return StreamJob("merge_catalog", responses, process_batch)


def refresh_summary(deliveries: DataFrame) -> StreamJob:
    """Merge deliveries into bronze and refresh the summary for the affected products."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        running_summary.apply_deliveries(tx, batch_df, OUT_OF_ORDER_OPTIONS)

    return StreamJob("refresh_summary", deliveries, process_batch)
