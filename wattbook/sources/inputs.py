"""Read-only access to an input folder with one Parquet table, `<name>.parquet`, for each table in `schemas`."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattbook import schemas
from wattbook.schemas import Dataset, TableSpec
from wattbook.session import (
    PAGE_SCAN_CONF,
    apply_default_conf,
    limit_listing_parallelism,
)

# Default values for rows written before a column was added to the schema.
COLUMN_DEFAULTS = {"quality_flags": ""}

# Target amount of JSON per task. Sorting the parsed records takes about twice this much memory.
TEXT_BYTES_PER_TASK = 128 << 20

TableOverride = DataFrame | Callable[[], DataFrame]


def table_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.name}.parquet"


def configure_for_table(spark: SparkSession, spec: TableSpec) -> SparkSession:
    """Apply `PAGE_SCAN_CONF` if the table holds page bodies, and return the session."""
    return (
        apply_default_conf(spark, PAGE_SCAN_CONF) if "body" in spec.columns else spark
    )


def read_parquet(
    spark: SparkSession, spec: TableSpec, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with the current schema. Missing columns are null, and the result is empty if there are no paths."""
    if not paths:
        return empty_dataframe(spark, spec.schema)
    reader = (limit_listing_parallelism(spark) if paths[1:] else spark).read
    return reader.schema(spec.schema).options(**options).parquet(*paths)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{ddl}>) AS nothing) LIMIT 0"
    )


def literal_dataframe(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    """Build a small DataFrame from a plan literal, which needs no Python worker. `columns` is a DDL column list."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, default=datetime.isoformat)), f"array<struct<{columns}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def with_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    defaults = {
        column: value
        for column, value in COLUMN_DEFAULTS.items()
        if column in spec.columns
    }
    return rows.fillna(defaults) if defaults else rows


def wire_rows(feed: DataFrame, dataset: Dataset) -> DataFrame:
    """Normalize a batch or streaming feed to the shared schema: rename the series code to `kind` and add `dataset`."""
    return feed.withColumnRenamed(dataset.kind_field, "kind").withColumn(
        "dataset", F.lit(dataset.name)
    )


def in_portions(files: DataFrame) -> DataFrame:
    """Repartition `files` based on uncompressed size if any partition exceeds twice `TEXT_BYTES_PER_TASK`.

    Spark splits a table by compressed size and never within a row group, which can hold gigabytes of JSON.
    """
    partition_sizes_df = files.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("body")).alias("text")
    )
    max_bytes, total_bytes = partition_sizes_df.agg(
        F.max("text"), F.sum("text")
    ).first()
    if (max_bytes or 0) <= 2 * TEXT_BYTES_PER_TASK:
        return files
    num_tasks = max(
        math.ceil(total_bytes / TEXT_BYTES_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return files.repartition(num_tasks, "file_name")


class Inputs:
    """The tables in an input folder. `stand_ins` overrides individual tables with a DataFrame or a reader function.

    Report windows end at `anchor`, which defaults to one hour after the latest demand hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stand_ins: Mapping[TableSpec, TableOverride] | None = None,
        anchor: datetime | None = None,
    ):
        self.spark = apply_default_conf(spark)
        self.folder = str(folder)
        self.anchor = anchor
        self._tables = dict(stand_ins or {})
        self._scans_files = schemas.BRONZE_FILES not in self._tables

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a table's DataFrame, memoized so that all parts of a query see the same files."""
        if not isinstance(table := self._tables.get(spec), DataFrame):
            self._tables[spec] = self._scan(spec) if table is None else table()
        return self._tables[spec]

    def only(self, regions: Sequence[str] | None) -> "Inputs":
        """Return these inputs with the regions table filtered to `regions`. None keeps all regions."""
        if regions is None:
            return self
        regions_df = self.regions.filter(F.col("region").isin(list(regions)))
        return Inputs(
            self.spark,
            self.folder,
            {**self._tables, schemas.GRID_REGIONS: regions_df},
            self.anchor,
        )

    def until(self, anchor: datetime | None) -> "Inputs":
        """Return a copy whose report windows end at `anchor`, so future-dated rows cannot shift them."""
        return Inputs(self.spark, self.folder, self._tables, anchor)

    def feed(self, *datasets: Dataset) -> DataFrame:
        """Union the raw feed rows of the given datasets, or of both datasets by default."""
        feeds = (
            wire_rows(self.read(dataset.feed), dataset)
            for dataset in datasets or schemas.DATASETS
        )
        return reduce(DataFrame.unionByName, feeds)

    def files_in_portions(self) -> DataFrame:
        """Return `files`, repartitioned as needed for jobs that sort the parsed records.

        An override controls its own partitioning and is not scanned to measure its size.
        """
        return in_portions(self.files) if self._scans_files else self.files

    @property
    def pages(self) -> DataFrame:
        return self.read(schemas.API_PAGES)

    @property
    def files(self) -> DataFrame:
        return self.read(schemas.BRONZE_FILES)

    @property
    def demand(self) -> DataFrame:
        return self.read(schemas.DEMAND_HOURLY)

    @property
    def fuelmix(self) -> DataFrame:
        return self.read(schemas.FUELMIX_HOURLY)

    @property
    def metrics(self) -> DataFrame | None:
        """The stored metrics if these inputs come from a store with up-to-date metrics, otherwise None."""
        return (
            self.read(schemas.METRICS_HOURLY)
            if schemas.METRICS_HOURLY in self._tables
            else None
        )

    @property
    def regions(self) -> DataFrame:
        return self.read(schemas.GRID_REGIONS)

    @property
    def quarantine(self) -> DataFrame:
        return self.read(schemas.QUARANTINE)

    @property
    def ledger(self) -> DataFrame:
        return self.read(schemas.RUN_LEDGER)

    def _scan(self, spec: TableSpec) -> DataFrame:
        return with_defaults(
            read_parquet(
                configure_for_table(self.spark, spec),
                spec,
                table_path(self.folder, spec),
            ),
            spec,
        )


Tables = str | Inputs


def open_tables(spark: SparkSession, tables: Tables) -> Inputs:
    return tables if isinstance(tables, Inputs) else Inputs(spark, tables)
