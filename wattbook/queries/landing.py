"""Queries for API page ingestion, bronze file validation and source row selection."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.operators import documents, drift, pages, selection
from wattbook.plans import ingest
from wattbook.sources.inputs import Inputs, Tables, open_tables
from wattbook.sources.store import Store

EXAMPLE_NOW = datetime(2024, 11, 14, 19, 30, tzinfo=timezone.utc)
EXAMPLE_WINDOW = selection.LoadWindow("2024-10-01T00", "2024-11-01T00")


def envelope_gate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each API page's envelope validation result and its row offset within the fetch."""
    return pages.with_row_offset(
        pages.page_verdicts(open_tables(spark, tables).pages)
    ).drop("attempts", "copies")


def page_completeness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the pagination status of each fetch: complete, partial or aborted."""
    return pages.fetch_status(
        pages.page_verdicts(open_tables(spark, tables).pages)
    ).drop("api_calls")


def bronze_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fetched pages to bronze with the API secret removed, then read back and return the documents."""
    store = Store.scratch(spark)
    ingest.land_pages(store, Inputs(spark, folder).pages)
    return pages.describe_landed(store.bronze.pages())


def ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job and return the ledger entry for each run."""
    return ingest.ingest_pages(Store.scratch(spark), Inputs(spark, folder).pages)


def flatten_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flatten the readable bronze documents into one row per element."""
    return documents.flatten(open_tables(spark, tables).files)


def bronze_rejects(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return malformed files and invalid elements in the landing zone, with their rejection reasons."""
    return documents.extract_rejects(open_tables(spark, tables).files)


def field_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report schema drift per field and JSON type: frequency, first occurrence and whether conversion drops it."""
    return drift.field_drift(open_tables(spark, tables).files)


def source_window_scan(
    spark: SparkSession, tables: Tables, window: selection.LoadWindow = EXAMPLE_WINDOW
) -> DataFrame:
    """Return the source rows for a manual load of the given window."""
    inputs = open_tables(spark, tables)
    return selection.scan_window(inputs.feed(), inputs.regions, window)


def incremental_slice(
    spark: SparkSession, tables: Tables, now: datetime = EXAMPLE_NOW
) -> DataFrame:
    """Return the source rows for the next incremental load, with the load window's bounds."""
    inputs = open_tables(spark, tables)
    window = selection.incremental_window(inputs.demand, now)
    bounds = {"window_start": F.lit(window.first), "window_end": F.lit(window.last)}
    return selection.scan_window(inputs.feed(), inputs.regions, window).withColumns(
        bounds
    )
