"""Queries that validate, convert and upsert raw rows, and analyze the resulting changes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattbook.operators import lag, provenance, sketches
from wattbook.operators.audit import replay_checksums
from wattbook.operators.documents import extract_readings
from wattbook.operators.revisions import union_long_form, convert_raw_rows, merge
from wattbook.operators.validation import get_invalid_rows
from wattbook.plans.history import write_history
from wattbook.plans.upsert import upsert
from wattbook.schemas import DATASETS, DEMAND, FUELMIX, Dataset
from wattbook.sources.inputs import Inputs, Tables, open_tables
from wattbook.sources.store import Store


def validate_demand(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the invalid demand rows, each with all its field errors."""
    return get_invalid_rows(open_tables(spark, tables).feed(DEMAND), DEMAND)


def validate_fuelmix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the invalid generation rows, each with all its field errors."""
    return get_invalid_rows(open_tables(spark, tables).feed(FUELMIX), FUELMIX)


def convert_demand(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the most recently fetched valid demand row per region and hour, with quality flags."""
    return _convert_feed(open_tables(spark, tables), DEMAND)


def convert_fuelmix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the most recently fetched valid generation row per region, hour and fuel, with quality flags."""
    return _convert_feed(open_tables(spark, tables), FUELMIX)


def upsert_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the demand feed and return the resulting table with each row's merge action."""
    return _upsert_feed(spark, folder, DEMAND)


def upsert_fuelmix(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the generation feed and return the resulting table with each row's merge action."""
    return _upsert_feed(spark, folder, FUELMIX)


def table_checksum(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return checksums of both tables as stored, after merging the feeds, and after replaying the merge."""
    inputs = open_tables(spark, tables)
    tables = (
        replay_checksums(
            inputs.read(dataset.table), _convert_feed(inputs, dataset), dataset
        )
        for dataset in DATASETS
    )
    return reduce(DataFrame.unionByName, tables)


def revision_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the hourly metrics that merging the feeds would add or change, without writing anything."""
    inputs = open_tables(spark, tables)
    prefilter = provenance.revision_impact_prefilter(inputs.feed())

    def preview_merge(dataset: Dataset) -> DataFrame:
        return merge(
            inputs.read(dataset.table).filter(prefilter),
            _convert_feed(inputs, dataset),
            dataset,
        )

    return provenance.revision_impact(preview_merge(DEMAND), preview_merge(FUELMIX))


def revision_lag(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure the source's revision lag, to check whether the incremental lookback window is long enough."""
    return lag.revision_lag(open_tables(spark, tables).feed())


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of hourly feed values, with validity ranges by fetch time."""
    store = Store.scratch(spark)
    write_history(store, Inputs(spark, folder).feed())
    return store.history.read()


def trace_to_bronze(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join stored values to their source records in the bronze layer."""
    inputs = open_tables(spark, tables)
    stored = union_long_form(inputs.demand, inputs.fuelmix)
    return provenance.join_source_readings(
        stored, extract_readings(inputs.files_in_portions())
    )


def approx_feed_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return approximate distinct hour and key counts per region in the raw generation feed."""
    return sketches.feed_coverage(open_tables(spark, tables).feed(FUELMIX))


def _convert_feed(inputs: Inputs, dataset: Dataset) -> DataFrame:
    return convert_raw_rows(inputs.feed(dataset), dataset)


def _upsert_feed(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    return upsert(
        Store.scratch(spark, base=folder),
        dataset,
        _convert_feed(Inputs(spark, folder), dataset),
    ).table
