"""Streaming monitors for incoming source data: reject rate and progress per fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattbook.functions.flags import CURRENT_FLAG_RULES, FlagRules
from wattbook.operators.masks import single_bit_mask
from wattbook.operators.pages import FETCH_KEY, fetch_status, page_verdicts
from wattbook.operators.validation import validate_raw_rows
from wattbook.plans.runs import Run
from wattbook.schemas import DEMAND, FETCH_PROGRESS, ROW_SIGHTINGS
from wattbook.session import cached
from wattbook.sources.logs import collect_distinct_days
from wattbook.sources.store import Store
from wattbook.streaming.batches import (
    AVAILABLE_NOW,
    Source,
    StreamOptions,
    start_batch_stream,
)

_OUTCOMES = ("received", "rejected", "flagged")


def row_sightings(rows: DataFrame, rules: FlagRules = CURRENT_FLAG_RULES) -> DataFrame:
    """Return bitmasks of the received, rejected and flagged row ids, in blocks of 64 ids.

    Masks are combined with bitwise OR, so duplicate rows and retried batches count once without reading prior state.
    """
    is_valid = F.col("valid")
    mwh = F.col("mwh")
    row_bit = single_bit_mask(F.pmod("row_id", 64))
    flags = F.when(F.col("dataset") == DEMAND.name, rules.demand(mwh)).otherwise(
        rules.generation(mwh, F.col("kind"))
    )
    conditions = (F.lit(True), ~is_valid, is_valid & (flags != ""))
    return (
        validate_raw_rows(rows)
        .groupBy("dataset", "fetched_at", F.shiftright("row_id", 6).alias("id_block"))
        .agg(
            *(
                F.bit_or(F.when(condition, row_bit).otherwise(0)).alias(name)
                for name, condition in zip(_OUTCOMES, conditions)
            )
        )
    )


def stream_reject_rate(
    store: Store, rows: Source, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Log the validation outcomes of each batch of raw feed rows for `reject_rates`."""
    outcome_log = store.row_sightings
    return start_batch_stream(
        store,
        "reject-rate",
        rows,
        lambda batch_df, _: outcome_log.append(row_sightings(batch_df)),
        options,
    )


def reject_rates(store: Store) -> DataFrame:
    """Return distinct received, rejected and flagged row counts and the reject rate so far, per dataset and fetch."""
    blocks = store.row_sightings.read().groupBy(*ROW_SIGHTINGS.key)
    return (
        blocks.agg(*(F.bit_count(F.bit_or(name)).alias(name) for name in _OUTCOMES))
        .groupBy("dataset", "fetched_at")
        .agg(*(F.sum(name).alias(f"rows_{name}") for name in _OUTCOMES))
        .withColumn("reject_rate", F.col("rows_rejected") / F.col("rows_received"))
    )


def stream_fetch_progress(
    store: Store, pages: Source, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Log each page's validation result, then append the updated status of every fetch with pages in the batch.

    Duplicate pages and retried batches only add duplicate entries, which readers of both logs ignore.
    """
    verdict_log = store.page_verdicts
    progress_log = store.fetch_progress

    def process_batch(batch_df: DataFrame, _: Run) -> None:
        with cached(page_verdicts(batch_df)) as verdicts_df:
            run_id_bounds = F.min("run_id").alias("first"), F.max("run_id").alias(
                "last"
            )
            stats = verdict_log.append(
                verdicts_df, *run_id_bounds, collect_distinct_days(verdict_log.day())
            )
            same_days_df = verdict_log.rows_of([day for (day,) in stats["days"]])
            same_runs_df = same_days_df.filter(
                F.col("run_id").between(stats["first"], stats["last"])
            )
            fetch_verdicts_df = same_runs_df.join(
                verdicts_df.select(FETCH_KEY).distinct(), FETCH_KEY, "left_semi"
            ).distinct()
            progress_log.append(fetch_status(fetch_verdicts_df))

    return start_batch_stream(store, "fetch-progress", pages, process_batch, options)


def fetch_progress(store: Store) -> DataFrame:
    """Return the current status of each fetch, taken from the log entry with the highest page count."""
    status_columns = [
        column for column in FETCH_PROGRESS.columns if column not in FETCH_KEY
    ]
    latest_df = (
        store.fetch_progress.read()
        .groupBy(FETCH_KEY)
        .agg(F.max(F.struct(*status_columns)).alias("latest"))
    )
    return latest_df.select(*FETCH_KEY, "latest.*")
