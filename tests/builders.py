"""Builders for small test inputs. All regions, values and keys are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattbook import schemas
from wattbook.schemas import Dataset, TableSpec
from wattbook.sources.inputs import wire_rows

EARLY, MIDDLE, LATE = (f"2024-11-0{day}T06:00:00.000001+00:00" for day in (2, 3, 4))
INPUT_TABLES = (
    schemas.API_PAGES,
    schemas.BRONZE_FILES,
    schemas.DEMAND_FEED,
    schemas.FUEL_FEED,
    schemas.DEMAND_HOURLY,
    schemas.FUELMIX_HOURLY,
    schemas.GRID_REGIONS,
    schemas.QUARANTINE,
    schemas.RUN_LEDGER,
)

# Numeric literals that a parser would reformat or round.
FORMAT_SENSITIVE_NUMBERS = [
    "12",
    "12.0",
    "12.00",
    "1e+30",
    "1E30",
    "1.5e-07",
    "9007199254740993.0",
    "1e400",
    "-0",
    str(10**45),
]


def hour(offset: int = 0) -> datetime:
    """Return the timestamp `offset` hours after 2024-11-01 00:00 UTC."""
    return datetime(2024, 11, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def period(offset: int = 0) -> str:
    return hour(offset).isoformat()[:13]


def demand_row(offset, mwh, region="NORTH", flags="", stamp=EARLY) -> tuple:
    return region, hour(offset), mwh, flags, stamp


def fuel_row(offset, fuel, mwh, region="NORTH", flags="", stamp=EARLY) -> tuple:
    return region, hour(offset), fuel, mwh, flags, stamp


def region_row(region="NORTH", offset=0) -> tuple:
    return region, f"{region.title()} Vale", None, offset


def feed_row(
    row_id, at=period(), value="100", kind="D", region="NORTH", stamp=EARLY, units="MWh"
) -> tuple:
    return row_id, stamp, at, region, "A long name", kind, value, units


def api_record(offset=0, value="100", fuel=None, **overrides) -> dict:
    type_field = {"type": "D"} if fuel is None else {"fueltype": fuel}
    return {
        "period": period(offset),
        "respondent": "NORTH",
        **type_field,
        "value": value,
        "value-units": "MWh",
        **overrides,
    }


def page_body(data, total=None, **extra_fields) -> dict:
    return {
        "response": {"total": str(len(data)) if total is None else total, "data": data},
        **extra_fields,
    }


def page_row(
    body, page_no=0, run_id="run-1", dataset="demand", attempts=1, stamp=EARLY
) -> tuple:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return (
        run_id,
        dataset,
        page_no,
        f"{period()}_{period(5)}",
        stamp,
        attempts,
        body_text,
    )


def document(data, stamp=EARLY, **dump_options) -> str:
    return json.dumps(
        {"fetched_at": stamp, "window": "w", "payload": {"response": {"data": data}}},
        **dump_options,
    )


def make_arrow_table(spec: TableSpec, rows) -> pa.Table:
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def make_df(spark: SparkSession, spec: TableSpec, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def feed(spark: SparkSession, dataset: Dataset, rows) -> DataFrame:
    return wire_rows(make_df(spark, dataset.feed, rows), dataset)


def write_inputs(input_dir: Path, **tables) -> str:
    """Write the given rows to one Parquet file per table and return the directory. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.pop(spec.name, [])),
            input_dir / f"{spec.name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(input_dir)


def read_input(input_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{input_dir}/{spec.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts via Arrow, so timestamps are in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
