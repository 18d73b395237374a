"""Helpers for starting streams that process each micro-batch as a small batch run."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattbook.plans.runs import Run, make_run_id
from wattbook.sources import folders
from wattbook.sources.store import Store
from wattbook.streaming.arrivals import (
    FileTracker,
    TableFileTracker,
    WatchOptions,
    WatchedTables,
)
from wattbook.streaming.readers import read_trigger_stream

# A streaming DataFrame, or tables whose new files are discovered by listing arrival folders.
Source = DataFrame | WatchedTables


@dataclass(frozen=True)
class StreamOptions:
    """`every` is the trigger interval, such as `5 minutes`. If unset, the query processes the backlog and stops."""

    every: str | None = None
    code_version: str = "unknown"


AVAILABLE_NOW = StreamOptions()


@dataclass(frozen=True)
class BatchRun(Run):
    batch_no: int = 0


BatchHandler = Callable[[DataFrame, BatchRun], object]


def start_batch_stream(
    store: Store,
    name: str,
    source: Source,
    handler: BatchHandler,
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume the stream `name` of a store.

    Each run id uses the time Spark first planned the batch, so it is stable across retries. Watched tables use a
    separate checkpoint, `<name>-watched`, because they track progress differently from Spark's file source.
    """
    if isinstance(source, WatchedTables):
        tracker = TableFileTracker(
            store.taken_by(watched_name := f"{name}-watched"), source
        )
        return start_polling_stream(
            store, watched_name, tracker, source.watch, handler, options
        )
    checkpoint = store.checkpoint_folder(name)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        offsets = folders.read_text_file(
            store.spark, f"{checkpoint}/offsets/{batch_no}"
        )
        planned_at = datetime.fromtimestamp(
            int(re.search(r'"batchTimestampMs":(\d+)', offsets)[1]) // 1000,
            timezone.utc,
        )
        handler(
            batch_df,
            BatchRun(
                make_run_id(planned_at, f"{name}-{batch_no:08d}"),
                options.code_version,
                batch_no,
            ),
        )

    trigger = (
        {"availableNow": True}
        if options.every is None
        else {"processingTime": options.every}
    )
    writer = source.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def start_polling_stream(
    store: Store,
    name: str,
    tracker: FileTracker,
    watch: WatchOptions,
    handler: BatchHandler,
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume a stream that polls for new files. The handler is not called if a batch finds none."""

    def poll_files(_: DataFrame, run: BatchRun) -> None:
        if watch.sweeps(run.batch_no):
            tracker.reopen()
        for run_id, chunk_df in tracker.take(run.run_id, watch.files_at_once):
            handler(chunk_df, replace(run, run_id=run_id))
        tracker.close_old_folders()

    return start_batch_stream(
        store, name, read_trigger_stream(store.spark), poll_files, options
    )
