"""Streaming jobs that incrementally update the stored tables and their derived tables.

Each batch writes only changed rows and recomputes only the affected hours or days.

Timestamp ties across batches are resolved by arrival order, as they are across batch runs. Each derived table tracks
its own progress, so a retried batch brings it up to date even when the merge is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattbook.operators.validation import parse_feed_readings
from wattbook.plans.derive import patch_metrics, update_daily_demand
from wattbook.plans.runs import Run
from wattbook.plans.transform import load_readings, transform
from wattbook.schemas import DEMAND, Dataset
from wattbook.sources import folders
from wattbook.sources.store import Store
from wattbook.streaming.arrivals import DocumentFileTracker, WatchOptions
from wattbook.streaming.batches import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    start_batch_stream,
    start_polling_stream,
)


def stream_documents(
    store: Store,
    watch: WatchOptions = WatchOptions(),
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Transform each batch of new documents, whether they landed as loose files or through the ingest job.

    Loose files must be published by atomic rename. Each file is processed once, including empty files. Batches with no
    new files log nothing.
    """
    folders.create(store.spark, store.bronze.files_folder)

    def process_batch(files_df: DataFrame, run: Run) -> None:
        transform(store, run, files=files_df)

    return start_polling_stream(
        store,
        "documents",
        DocumentFileTracker(store, watch.grace_days),
        watch,
        process_batch,
        options,
    )


def stream_rows(
    store: Store, rows: Source, dataset: Dataset, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge one dataset's raw feed rows into its table and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        load_readings(store, parse_feed_readings(batch_df), run, [dataset])

    return start_batch_stream(
        store, f"{dataset.name}-rows", rows, process_batch, options
    )


def stream_metrics(
    store: Store, rows: Source, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge both datasets' raw feed rows and update the metrics. One query handles both to ensure a single writer."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        load_readings(store, parse_feed_readings(batch_df), run)
        patch_metrics(store)

    return start_batch_stream(store, "metrics", rows, process_batch, options)


def stream_daily_demand(
    store: Store, rows: Source, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge demand rows and update each region's daily mean and peak."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        load_readings(store, parse_feed_readings(batch_df), run, [DEMAND])
        update_daily_demand(store)

    return start_batch_stream(store, "daily-demand", rows, process_batch, options)
