"""Ingest stage: write source data to the landing zone from fetched API pages or a row feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.clock import utc_now
from wattbook.operators.pages import (
    build_bronze_documents,
    fetch_status,
    deduplicate_pages_by_origin,
    run_totals,
    verdicts_with_origins,
    with_origin,
)
from wattbook.operators.selection import LoadWindow, scan_labelled_windows
from wattbook.plans.runs import Run, log_stages, log_ingest_runs
from wattbook.schemas import API_PAGES, DATASETS, INGESTED_PAGES, Dataset
from wattbook.sources.logs import collect_distinct_days
from wattbook.sources.scratch import materialize, temporary_table
from wattbook.sources.store import Store


def land_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Land the pages of all non-aborted fetches with the secret redacted. Returns the fetch statuses of their runs.

    A run's pages may arrive in several batches, so its status is based on all pages recorded so far. Each page lands
    once and keeps its original label. Earlier pages are looked up only in the day partitions named by the run ids.
    """
    page_log = store.ingested_pages
    pages = with_origin(pages)
    with temporary_table(verdicts_with_origins(pages), "verdicts") as validated:
        days = (
            validated.agg(collect_distinct_days(page_log.day())).first().days
            if page_log.days()
            else []
        )
        existing = page_log.rows_of([day for (day,) in days]).join(
            validated, "run_id", "left_semi"
        )
        best_result = F.max(F.struct("passed", *INGESTED_PAGES.values)).alias("best")
        merged = (
            validated.select(INGESTED_PAGES.columns)
            .unionByName(existing)
            .groupBy(*API_PAGES.key)
            .agg(best_result)
        )
        fetches = materialize(
            fetch_status(merged.select(*API_PAGES.key, "best.*")), "fetches"
        )
        store.bronze.land_pages(
            build_bronze_documents(
                store.bronze.not_landed(deduplicate_pages_by_origin(pages, validated)),
                fetches,
            )
        )
        page_log.append(validated.join(existing, list(INGESTED_PAGES.key), "left_anti"))
    return fetches


def ingest_pages(
    store: Store,
    pages: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    code_version: str = "unknown",
) -> DataFrame:
    """Land the selected datasets' pages and log each run, including incomplete ones. Returns the run totals."""
    started_at = utc_now()
    selected = pages.filter(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    )
    runs = run_totals(land_pages(store, selected))
    log_ingest_runs(store, runs, started_at, code_version)
    return runs


def ingest_rows(
    store: Store,
    feed: DataFrame,
    regions: DataFrame,
    windows: list[LoadWindow],
    run: Run,
) -> None:
    """Land the listed regions' raw rows, labelled by load window, and write one ledger row per window."""
    started_at = utc_now()
    landing = store.bronze.land_rows(
        scan_labelled_windows(feed, regions, windows), run.run_id
    )
    row_counts = dict(
        store.bronze.rows([landing]).groupBy("window_label").count().collect()
    )
    entries = [
        {
            "run_id": (
                run.run_id if len(windows) == 1 else f"{run.run_id}-{window.first}"
            ),
            "stage": "ingest",
            "rows_received": row_counts.get(window.label, 0),
        }
        for window in windows
    ]
    log_stages(store, run, started_at, *entries)
