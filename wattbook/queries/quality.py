"""Data quality queries: coverage, gaps, freshness, quality flags, quarantine and the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from wattbook.operators import accounting, audit, outliers
from wattbook.operators import coverage as holdings
from wattbook.operators.revisions import union_long_form
from wattbook.operators.validation import parse_feed_readings
from wattbook.sources.inputs import Tables, open_tables


def coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the time range and distinct hour count of the stored demand data."""
    return holdings.coverage(open_tables(spark, tables).demand)


def coverage_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each region's ranges of consecutive missing hours as backfill windows."""
    inputs = open_tables(spark, tables)
    return holdings.coverage_gaps(inputs.demand, inputs.fuelmix)


def gap_recovery(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report which gaps pending feed rows would fill, so that only the remaining gaps are refetched."""
    return holdings.gap_recovery(
        coverage_gaps(spark, tables),
        parse_feed_readings(open_tables(spark, tables).feed()),
    )


def region_freshness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the data lag for each listed region and dataset."""
    inputs = open_tables(spark, tables)
    return holdings.region_freshness(inputs.demand, inputs.fuelmix, inputs.regions)


def region_labels(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each region's place and operator, including listed regions without data and unlisted ones with data."""
    inputs = open_tables(spark, tables)
    return holdings.region_labels(inputs.demand, inputs.fuelmix, inputs.regions)


def demand_outlier_screen(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect demand outliers relative to the region's baseline for the same hour of day."""
    return outliers.screen_outliers(open_tables(spark, tables).demand)


def quality_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return flagged row counts per `quality_flags` value and the total number of quarantined rows."""
    inputs = open_tables(spark, tables)
    return audit.quality_summary(inputs.demand, inputs.fuelmix, inputs.quarantine)


def recent_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the most recent run ledger entries."""
    return audit.recent_runs(open_tables(spark, tables).ledger)


def quarantine_per_day(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count newly quarantined rows per day."""
    return audit.quarantine_per_day(open_tables(spark, tables).ledger)


def quarantine_spikes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return alerts for transform runs whose quarantine rate spiked relative to the preceding week."""
    return audit.quarantine_spikes(open_tables(spark, tables).ledger)


def quarantine_reasons(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank failing fields by quarantined row count to help prioritize validation rule improvements."""
    return audit.quarantine_reasons(open_tables(spark, tables).quarantine)


def ledger_by_commit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate quarantine rate, upserted rows, API calls and runtime by Git commit and stage."""
    return audit.ledger_by_commit(open_tables(spark, tables).ledger)


def stopped_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return transform runs that were interrupted between writes."""
    inputs = open_tables(spark, tables)
    return audit.stopped_runs(inputs.ledger, inputs.quarantine)


def landing_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile each bronze file by counting its stored, superseded, quarantined and pending elements."""
    inputs = open_tables(spark, tables)
    stored_df = union_long_form(inputs.demand, inputs.fuelmix)
    return accounting.landing_audit(
        inputs.files_in_portions(), stored_df, inputs.quarantine
    )


def quarantine_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether each quarantined row was replaced by a valid value or its hour is still stale or missing."""
    inputs = open_tables(spark, tables)
    return accounting.quarantine_outcomes(
        inputs.quarantine, union_long_form(inputs.demand, inputs.fuelmix)
    )
