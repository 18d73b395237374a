import json
from datetime import datetime, timezone

from tests.builders import (
    EARLY,
    LATE,
    feed,
    hour,
    period,
    collect_dicts,
    collect_sorted_tuples,
    feed_row,
)
from wattbook.functions.flags import FlagRules
from wattbook.operators.revisions import convert_raw_rows
from wattbook.operators.validation import (
    validate_raw_rows,
    parse_feed_readings,
    get_invalid_rows,
)
from wattbook.schemas import DEMAND, FUELMIX

VALID_INTEGERS = {
    "12": 12,
    "+12": 12,
    "-0": 0,
    " \t12\r\n\x0b\x0c": 12,
    "12.000": 12,
    "1_200.0": 1200,
    "0" * 30 + "7": 7,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
}
INVALID_INTEGERS = [
    *(
        None,
        "",
        " ",
        "12.",
        ".0",
        "12.5",
        "12.01",
        "1e3",
        "0x1F",
        "1,204",
        "_1",
        "1_",
        "1__0",
        "1.0_0",
        "- 4",
        "+-4",
    ),
    *("true", "NaN", "٣", "\x0012", " 12", "9223372036854775808", "1_" * 50_000 + "1"),
]


def test_integer_parsing_accepts_format_variants_and_rejects_invalid_values(spark):
    raw_values = [*VALID_INTEGERS, *INVALID_INTEGERS]
    validated_df = validate_raw_rows(
        feed(
            spark,
            DEMAND,
            [feed_row(n, value=text) for n, text in enumerate(raw_values)],
        )
    )
    assert dict(
        collect_sorted_tuples(validated_df, "value", "mwh")
    ) == VALID_INTEGERS | dict.fromkeys(INVALID_INTEGERS)


def test_period_parsing_accepts_only_valid_utc_hours(spark):
    valid_periods = [
        "2024-02-29T23",
        "2024-03-10T02",
        "2024-11-03T01",
        "0001-01-01T00",
        "1582-10-10T10",
        "9999-12-31T23",
    ]
    invalid_periods = [
        "2023-02-29T11",
        "2024-08-13T24",
        "0000-01-01T00",
        "2024-13-01T00",
        "2024-9-3T7",
        "2024-08-13t01",
    ]
    invalid_periods += [
        "2024-08-13T01\n",
        " 2024-08-13T01",
        "2024-08-13T01:00",
        "",
        None,
    ]
    validated_df = validate_raw_rows(
        feed(
            spark,
            DEMAND,
            [
                feed_row(n, at=text)
                for n, text in enumerate(valid_periods + invalid_periods)
            ],
        )
    )
    expected = {
        text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
        for text in valid_periods
    }
    assert dict(
        collect_sorted_tuples(validated_df, "period", "period_utc")
    ) == expected | dict.fromkeys(invalid_periods)


def test_reports_all_failed_fields_and_invalid_date_only_if_sole_error(spark):
    rows = [
        feed_row(1, at="soon", region="", kind="DF", value=None, units=None),
        feed_row(2, at="2024-02-30T05"),
        feed_row(3, at="2024-02-30T05", value="x"),
        feed_row(3, at="2024-02-30T05", value="x"),
        feed_row(4, region=" ", units=""),
    ]
    rejects = collect_sorted_tuples(
        get_invalid_rows(feed(spark, DEMAND, rows), DEMAND),
        "row_id",
        "failed_fields",
        "error",
    )
    all_fields = "period,respondent,type,value,value_units"
    assert [row[:2] for row in rejects] == [
        (1, all_fields),
        (2, "period"),
        (3, "value"),
    ]
    for _, fields, error in rejects:
        assert [
            message.split(": ")[0] for message in error.split("; ")
        ] == fields.split(",")


def test_fuel_code_is_valid_unless_null_or_empty(spark):
    rows = [
        feed_row(1, kind="NEW", value="-5"),
        feed_row(2, kind=""),
        feed_row(3, kind=None),
    ]
    rejects_df = get_invalid_rows(feed(spark, FUELMIX, rows), FUELMIX)
    assert collect_sorted_tuples(rejects_df, "row_id", "failed_fields") == [
        (2, "fueltype"),
        (3, "fueltype"),
    ]


def test_rejected_row_is_serialized_as_sorted_compact_json(spark):
    (reading,) = collect_dicts(
        parse_feed_readings(
            feed(spark, FUELMIX, [feed_row(1, kind="SUN", region="SÜD", value=None)])
        )
    )
    parsed = json.loads(reading["raw"])
    assert (parsed["fueltype"], parsed["value"]) == ("SUN", None)
    assert reading["raw"] == json.dumps(
        parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )


def test_anomalous_demand_is_retained_and_flagged(spark):
    expected = {
        1: "",
        1_000_000: "",
        0: "nonpositive_demand",
        1_000_001: "extreme_value",
        -(2**63): "nonpositive_demand,extreme_value",
    }
    rows = [
        feed_row(n, at=period(n), value=str(value)) for n, value in enumerate(expected)
    ]
    assert (
        dict(
            collect_sorted_tuples(
                convert_raw_rows(feed(spark, DEMAND, rows), DEMAND),
                "demand_mwh",
                "quality_flags",
            )
        )
        == expected
    )


def test_flags_distinguish_storage_charging_from_negative_generation(spark):
    cases = [("BAT", "-2000"), ("NG", "0"), ("SUN", "-57"), ("UES", "-2000000")]
    feed_df = feed(
        spark,
        FUELMIX,
        [feed_row(n, kind=fuel, value=value) for n, (fuel, value) in enumerate(cases)],
    )
    assert dict(
        collect_sorted_tuples(
            convert_raw_rows(feed_df, FUELMIX), "fueltype", "quality_flags"
        )
    ) == {
        "BAT": "storage_charging",
        "NG": "",
        "SUN": "negative_generation",
        "UES": "negative_generation,extreme_value",
    }
    relaxed_rules = FlagRules(extreme_mwh=10**7, storage_fuels=("BAT", "UES"))
    assert (
        dict(
            collect_sorted_tuples(
                convert_raw_rows(feed_df, FUELMIX, relaxed_rules),
                "fueltype",
                "quality_flags",
            )
        )["UES"]
        == "storage_charging"
    )


def test_deduplicates_by_latest_valid_fetch_then_highest_row_id(spark):
    rows = [
        feed_row(1, value="7", stamp=LATE),
        feed_row(2, value="1", stamp=LATE),
        feed_row(3, value="9", stamp=EARLY),
        feed_row(4, at=period(1), value="5", stamp=EARLY),
        feed_row(5, at=period(1), value=None, stamp=LATE),
    ]
    latest_df = convert_raw_rows(feed(spark, DEMAND, rows), DEMAND)
    assert collect_sorted_tuples(
        latest_df, "period_utc", "demand_mwh", "fetched_at"
    ) == [(hour(0), 1, LATE), (hour(1), 5, EARLY)]
