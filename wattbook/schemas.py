"""Table names, primary keys and schemas. Reads always use an explicit schema rather than schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, primary key and schema."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    def with_columns(self, **columns: str) -> "TableSpec":
        """Return a copy of this spec with additional columns, given as `name=data_type`."""
        return TableSpec(
            self.name,
            self.key,
            StructType(
                [*self.schema, *_make_table_spec(self.name, (), **columns).schema]
            ),
        )


def _make_table_spec(name: str, key: tuple[str, ...], /, **columns: str) -> TableSpec:
    schema = StructType()
    for column, data_type in columns.items():
        schema.add(column, data_type)
    return TableSpec(name, key, schema)


def _make_feed_spec(name: str, kind_field: str) -> TableSpec:
    string_columns = (
        "fetched_at",
        "period",
        "respondent",
        "respondent_name",
        kind_field,
        "value",
        "value_units",
    )
    return _make_table_spec(
        name, ("row_id",), row_id="long", **dict.fromkeys(string_columns, "string")
    )


API_PAGES = _make_table_spec(
    "api_pages",
    ("run_id", "dataset", "page_no"),
    run_id="string",
    dataset="string",
    page_no="integer",
    window_label="string",
    fetched_at="string",
    attempts="integer",
    body="string",
)
BRONZE_FILES = _make_table_spec(
    "bronze_files", ("file_name",), file_name="string", body="string"
)
DEMAND_FEED = _make_feed_spec("demand_feed", "type")
FUEL_FEED = _make_feed_spec("fuel_feed", "fueltype")
GRID_REGIONS = _make_table_spec(
    "grid_regions",
    ("region",),
    region="string",
    place_name="string",
    operator_name="string",
    utc_offset_hours="integer",
)

DEMAND_HOURLY = _make_table_spec(
    "demand_hourly",
    ("region", "period_utc"),
    region="string",
    period_utc="timestamp",
    demand_mwh="long",
    quality_flags="string",
    fetched_at="string",
)
FUELMIX_HOURLY = _make_table_spec(
    "fuelmix_hourly",
    ("region", "period_utc", "fueltype"),
    region="string",
    period_utc="timestamp",
    fueltype="string",
    generation_mwh="long",
    quality_flags="string",
    fetched_at="string",
)
METRICS_HOURLY = _make_table_spec(
    "metrics_hourly",
    ("region", "period_utc"),
    region="string",
    period_utc="timestamp",
    renewable_share="double",
    net_load_mwh="long",
    ramp_mwh_per_h="long",
)
QUARANTINE = _make_table_spec(
    "quarantine",
    ("fetched_at", "raw"),
    run_id="string",
    fetched_at="string",
    raw="string",
    error="string",
)
RUN_LEDGER = _make_table_spec(
    "run_ledger",
    ("run_id", "stage"),
    run_id="string",
    stage="string",
    started_at="timestamp",
    git_sha="string",
    rows_received="long",
    rows_valid="long",
    rows_quarantined="long",
    rows_upserted="long",
    api_calls="long",
    runtime_seconds="double",
)

DEMAND_DAILY = _make_table_spec(
    "demand_daily",
    ("region", "day_utc"),
    region="string",
    day_utc="date",
    demand_hours="long",
    avg_demand_mwh="long",
    peak_hour="timestamp",
    peak_mwh="long",
)
ROW_SIGHTINGS = _make_table_spec(
    "row_sightings",
    ("dataset", "fetched_at", "id_block"),
    dataset="string",
    fetched_at="string",
    id_block="long",
    received="long",
    rejected="long",
    flagged="long",
)
PAGE_VERDICTS = _make_table_spec(
    "page_verdicts",
    ("run_id", "dataset", "page_no"),
    run_id="string",
    dataset="string",
    page_no="integer",
    attempts="integer",
    passed="boolean",
    total="long",
    row_count="long",
)
INGESTED_PAGES = TableSpec(
    "ingested_pages", (*PAGE_VERDICTS.key, "passed"), PAGE_VERDICTS.schema
)
REVISION_HISTORY = _make_table_spec(
    "revision_history",
    ("dataset", "region", "period_utc", "kind", "version_no"),
    dataset="string",
    region="string",
    period_utc="timestamp",
    kind="string",
    version_no="integer",
    mwh="long",
    valid_from="string",
    valid_to="string",
    fetches="long",
)
FETCH_PROGRESS = _make_table_spec(
    "fetch_progress",
    ("run_id", "dataset", "pages"),
    run_id="string",
    dataset="string",
    pages="long",
    rows_received="long",
    expected_rows="long",
    status="string",
)
TAKEN_FILES = _make_table_spec(
    "taken_files",
    ("path",),
    path="string",
    file_name="string",
    arrived="date",
    run_id="string",
    days_behind="integer",
)
REFETCH_WINDOWS = _make_table_spec(
    "refetch_windows",
    ("dataset", "region", "first_hour"),
    dataset="string",
    region="string",
    first_hour="timestamp",
    last_hour="timestamp",
    hour_count="long",
)
DEMAND_OUTLOOK = _make_table_spec(
    "demand_outlook",
    ("origin", "region", "period_utc"),
    origin="timestamp",
    region="string",
    period_utc="timestamp",
    lead_hours="integer",
    naive_mwh="long",
    predicted_mwh="double",
)


@dataclass(frozen=True, eq=False)
class Dataset:
    """One of the two source datasets, with its raw feed and its cleaned target table."""

    name: str
    feed: TableSpec
    table: TableSpec
    kind_field: str
    measure: str


DEMAND = Dataset(
    "demand", DEMAND_FEED, DEMAND_HOURLY, kind_field="type", measure="demand_mwh"
)
FUELMIX = Dataset(
    "fuelmix",
    FUEL_FEED,
    FUELMIX_HOURLY,
    kind_field="fueltype",
    measure="generation_mwh",
)
DATASETS = (DEMAND, FUELMIX)
