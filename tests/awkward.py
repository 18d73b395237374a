"""Generate a small synthetic dataset with many ties, gaps, duplicates and unusual codes.

Values are drawn from narrow ranges, so means often land on a rounding midpoint and min/max values often tie.
Timestamps cluster around day, month, year and report window boundaries.
"""

import json
import random
from pathlib import Path

from tests.builders import (
    EARLY,
    LATE,
    MIDDLE,
    document,
    api_record,
    hour,
    page_body,
    page_row,
    period,
    write_inputs,
)

REGIONS = [
    "NORTH",
    "north",
    "NORTH ",
    'O"dd, Ö\nne',
    "DARK",
    "ZERO",
    "ONLYD",
    "ONLYF",
    "OLD",
]
INGEST_TIMESTAMPS = [EARLY, MIDDLE, LATE, "2024-11-04T06:00:00+00:00", "some time"]
EDGE_CASE_VALUES = [
    None,
    "",
    " 3 ",
    "+2",
    "1_0",
    "2.00",
    "2.5",
    "1e3",
    "-1000001",
    "1000000",
    "9223372036854775808",
    "٣",
]
EDGE_CASE_PERIODS = [
    None,
    "",
    "2024-02-30T05",
    "2024-10-31T24",
    "2024-11-07T01\n",
    "0000-01-01T00",
    "2032-01-01T00",
]
LATEST_HOUR_OFFSET = 185


def write_edge_case_inputs(input_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    boundaries = [
        LATEST_HOUR_OFFSET,
        120,
        0,
        -12 * 24,
        -305 * 24,
        *(LATEST_HOUR_OFFSET - days * 24 for days in (7, 30, 90, 182, 365, 372, 395)),
    ]
    hour_offsets = sorted(
        {
            boundary + delta
            for boundary in boundaries
            for delta in range(-26, 27)
            if boundary + delta <= LATEST_HOUR_OFFSET
        }
    )

    def sample_mwh(region: str) -> int:
        return (
            0 if region == "ZERO" else rng.choice([-3, -1, 0, 1, 2, 2, 3, 5, 5, 13, 19])
        )

    def sample_hour_offsets(region: str) -> list[int]:
        return [
            offset
            for offset in hour_offsets
            if rng.random() < 0.97 and (region != "OLD" or offset < -3000)
        ]

    demand_rows = [
        (
            region,
            hour(offset),
            sample_mwh(region),
            rng.choice([None, "", "a,b", "nonpositive_demand"]),
            rng.choice(INGEST_TIMESTAMPS),
        )
        for region in REGIONS
        if region != "ONLYF"
        for offset in sample_hour_offsets(region)
    ]
    fuelmix_rows = [
        (
            region,
            hour(offset + (region == "ONLYF") * 5),
            fuel,
            sample_mwh(region),
            "",
            rng.choice(INGEST_TIMESTAMPS),
        )
        for region in REGIONS
        if region != "ONLYD"
        for offset in sample_hour_offsets(region)
        for fuel in (["NG"] if region == "DARK" else ["SUN", "WND", "NG", "BAT", "sun"])
        if rng.random() < 0.8 and (fuel != "BAT" or offset > -1000)
    ]

    def generate_raw_fields(type_codes: list) -> tuple:
        region = rng.choice([*REGIONS, None, ""])
        raw_period = (
            rng.choice(EDGE_CASE_PERIODS)
            if rng.random() < 0.05
            else period(rng.choice([*hour_offsets[-40:], 0, -1, 186, 187]))
        )
        raw_value = (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.1
            else str(sample_mwh(region))
        )
        return (
            raw_period,
            region,
            rng.choice(type_codes),
            raw_value,
            rng.choice(["MWh"] * 20 + ["", None]),
        )

    def generate_feed_rows(type_codes: list) -> list[tuple]:
        rows = []
        for row_id in rng.sample(range(-5000, 5000), 2500):
            raw_period, region, type_code, raw_value, units = generate_raw_fields(
                type_codes
            )
            rows.append(
                (
                    row_id,
                    rng.choice(INGEST_TIMESTAMPS),
                    raw_period,
                    region,
                    None,
                    type_code,
                    raw_value,
                    units,
                )
            )
        return rows + rng.sample(rows, 100)

    demand_types = ["D"] * 20 + ["DF", "d", None]
    fuel_types = ["SUN", "WND", "NG", "BAT"] * 5 + ["", None]

    def generate_api_records(dataset: str) -> list:
        type_key, type_codes = (
            ("type", demand_types) if dataset == "demand" else ("fueltype", fuel_types)
        )
        records = [
            dict(
                zip(
                    ["period", "respondent", type_key, "value", "value-units"],
                    generate_raw_fields(type_codes),
                )
            )
            for _ in range(80)
        ]
        for non_string_value in (True, 7, 2.5, [1], {"b": None, "a": "é"}):
            rng.choice(records)[
                rng.choice(["value", "value", "respondent", "extra"])
            ] = non_string_value
        return [*records, None, 17, "text"]

    bronze_files = [
        (
            f"{dataset}_p{page_no:03d}.json{rng.choice(['', '.gz'])}",
            document(generate_api_records(dataset), rng.choice(INGEST_TIMESTAMPS)),
        )
        for dataset in ("demand", "fuelmix")
        for page_no in range(12)
    ]
    bronze_files += [
        ("demand_empty.json", ""),
        ("demand_none.json", document([])),
        ("fuelmix_lost.json.gz", None),
        ("fuelmix_types.json", document({})),
        ("demand_twice.json", document([api_record()]) * 2),
        ("Demand_stray.json", document([api_record()])),
    ]

    def generate_response_body() -> str | None:
        data = [api_record()] * rng.choice([0, 1, 2, 2, 3, 3]) + [1] * (
            rng.random() < 0.04
        )
        total = rng.choice(["6"] * 8 + [6, 6.0, True, " 9 ", "20", "20", "20", 2.5])
        return rng.choice(
            [json.dumps(page_body(data, total))] * 25 + [None, "[]", '{"response": 3}']
        )

    pages = [
        page_row(
            generate_response_body(),
            page_no,
            f"run-{run}",
            dataset,
            attempts=rng.randint(1, 3),
        )
        for run in range(15)
        for dataset in rng.sample(["demand", "fuelmix"], rng.randint(1, 2))
        for page_no in rng.sample([0, 1, 2, 1023, 1024, 5000], rng.randint(1, 4))
    ]

    def generate_counters() -> list[int]:
        return [rng.choice([0, 12, 3000]), *rng.choices([0, 9, 10], k=4)]

    errors = [
        "value: a; value: b",
        "period: x: y; value: z",
        "no colon",
        "",
        "row: odd; ",
    ]
    quarantine_rows = [
        (f"run-{i % 5}", INGEST_TIMESTAMPS[i % 2], str(i // 2 + 10), rng.choice(errors))
        for i in range(30)
    ]
    ledger_rows = [
        (
            f"run-{run}",
            stage,
            hour(rng.randint(20, 27)),
            rng.choice("ab"),
            *generate_counters(),
            1.5,
        )
        for run in range(12)
        for stage in (
            "ingest",
            "transform_demand",
            "transform_fuelmix",
            "Transform_x",
            "derive",
        )
        if rng.random() < 0.85
    ]
    region_rows = [
        (region, f"Place {i}", None, i * 3 - 11)
        for i, region in enumerate([*REGIONS[2:], "NORTH", "SILENT"])
    ]
    return write_inputs(
        input_dir,
        api_pages=pages + pages[::7],
        bronze_files=bronze_files,
        demand_feed=generate_feed_rows(demand_types),
        fuel_feed=generate_feed_rows(fuel_types),
        demand_hourly=demand_rows,
        fuelmix_hourly=fuelmix_rows,
        grid_regions=region_rows,
        quarantine=quarantine_rows,
        run_ledger=ledger_rows,
    )
