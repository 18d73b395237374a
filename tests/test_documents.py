import gzip
import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import (
    EARLY,
    FORMAT_SENSITIVE_NUMBERS,
    LATE,
    document,
    api_record,
    make_df,
    read_input,
    collect_dicts,
    collect_sorted_tuples,
)
from wattbook.operators.documents import (
    extract_readings,
    extract_rejects,
    summarize_files,
    flatten,
)
from wattbook.operators.revisions import condense
from wattbook.plans.archive import archive_documents
from wattbook.plans.transform import quarantine_rejects
from wattbook.queries.landing import flatten_rows
from wattbook.schemas import BRONZE_FILES, QUARANTINE
from wattbook.sources.bronze import read_document_files
from wattbook.sources.folders import StagedVersion

VALID_DOCUMENT = document([api_record()])


def test_classifies_every_document_and_ignores_unrecognized_file_names(spark):
    # The malformed bodies are synthetic.
    bodies = {
        "ok": [
            VALID_DOCUMENT,
            document([], indent=2),
            f" {VALID_DOCUMENT}\n",
            VALID_DOCUMENT.replace('"window"', '"window": 1, "window"'),
        ],
        "unreadable": [
            None,
            "",
            VALID_DOCUMENT[:-9],
            VALID_DOCUMENT + "]",
            VALID_DOCUMENT + VALID_DOCUMENT,
            f"{VALID_DOCUMENT},{VALID_DOCUMENT}",
            f"[{VALID_DOCUMENT}]",
            "null",
            "{}",
        ],
        "wrong_types": [
            document(None),
            document({}),
            document("[]"),
            document([], stamp=7),
            document([], stamp=None),
        ],
    }
    files = {
        f"demand_{verdict}_{n}.json": (body, verdict)
        for verdict in bodies
        for n, body in enumerate(bodies[verdict])
    }
    unrecognized_names = [
        "notes.json",
        "Demand_1.json",
        "demand_1.json.tmp",
        "demand.json",
        "old-fuelmix_1.json.gz",
    ]
    rows = [(name, body) for name, (body, _) in files.items()] + [
        (name, VALID_DOCUMENT) for name in unrecognized_names
    ]
    summary_df = summarize_files(make_df(spark, BRONZE_FILES, rows))
    assert dict(collect_sorted_tuples(summary_df, "file_name", "verdict")) == {
        name: verdict for name, (_, verdict) in files.items()
    }


def test_json_values_parse_as_integers_only_without_fractional_part(spark):
    expected = {
        "12": 12,
        "12.0": 12,
        "1e3": 1000,
        "1e18": 10**18,
        "true": 1,
        "false": 0,
        '" 7 "': 7,
    }
    expected |= dict.fromkeys(
        [
            "12.5",
            "1e-3",
            "1e19",
            "9223372036854775808",
            '"true"',
            '"1e3"',
            "null",
            "[1]",
            "{}",
        ]
    )
    body = document([api_record(value=f"@{n}") for n in range(len(expected))])
    for n, literal in enumerate(expected):
        body = body.replace(f'"@{n}"', literal)
    readings_df = extract_readings(
        make_df(spark, BRONZE_FILES, [("demand_1.json", body)])
    )
    assert [
        mwh for _, mwh in collect_sorted_tuples(readings_df, "position", "mwh")
    ] == list(expected.values())


def test_text_fields_must_be_json_strings(spark):
    without_units = {
        key: value for key, value in api_record().items() if key != "value-units"
    }
    data = [
        api_record(respondent=4711),
        api_record(period=2024110507, type=None),
        without_units,
        {**without_units, "value_units": "MWh"},
        {**without_units, "value-units": None, "value_units": "MWh"},
        api_record(note={"b": None, "a": [1]}),
        ["not", "an object"],
        None,
    ]
    rejects_df = extract_rejects(
        make_df(
            spark,
            BRONZE_FILES,
            [("demand_1.json", document(data)), ("fuelmix_ä.json", "")],
        )
    )
    assert collect_sorted_tuples(rejects_df, "row_index", "reason") == [
        (-1, "unreadable"),
        (0, "respondent"),
        (1, "period,type"),
        (2, "value_units"),
        (4, "value_units"),
        (6, "row"),
        (7, "row"),
    ]
    raw_by_index = dict(collect_sorted_tuples(rejects_df, "row_index", "raw"))
    assert (raw_by_index[-1], raw_by_index[6], raw_by_index[7]) == (
        '{"bronze_file":"fuelmix_ä.json"}',
        '["not","an object"]',
        "null",
    )


def test_rejected_record_json_is_independent_of_key_order(spark):
    invalid_record = api_record(value=None, note={"z": "Zähler", "a": None})
    data = [invalid_record, dict(reversed(invalid_record.items()))]
    raw_records = collect_sorted_tuples(
        extract_rejects(
            make_df(spark, BRONZE_FILES, [("demand_1.json", document(data))])
        ),
        "raw",
    )
    assert (
        raw_records
        == [
            (
                json.dumps(
                    invalid_record,
                    sort_keys=True,
                    separators=(",", ":"),
                    ensure_ascii=False,
                ),
            )
        ]
        * 2
    )


def test_rejected_records_preserve_number_format_and_are_quarantined_once(spark, store):
    raw_records = [
        f'{{"a":"-1.0]","value":{number}}}' for number in FORMAT_SENSITIVE_NUMBERS
    ]
    bodies = [
        document([{"value": "@", "a": "-1.0]"}], indent=1).replace('"@"', number)
        for number in FORMAT_SENSITIVE_NUMBERS
    ]
    files_df = make_df(
        spark,
        BRONZE_FILES,
        [(f"demand_{n}.json", body) for n, body in enumerate(bodies)],
    )
    assert [
        raw
        for _, raw in collect_sorted_tuples(
            extract_rejects(files_df), "file_name", "raw"
        )
    ] == raw_records
    store.quarantine.append(
        make_df(
            spark,
            QUARANTINE,
            [("old", EARLY, raw, "value: odd") for raw in raw_records[2:]],
        )
    )
    assert quarantine_rejects(store, extract_readings(files_df), "new")["demand"] == 2
    assert collect_sorted_tuples(store.quarantine.read(), "raw") == sorted(
        (raw,) for raw in raw_records
    )


def test_deduplication_ranks_by_fetch_time_then_gzip_then_file_name_then_position(
    spark,
):
    files = [
        ("demand_a.json", document([api_record(0, "1")], LATE)),
        (
            "demand_b.json.gz",
            document(
                [api_record(0, "9"), api_record(1, "2"), api_record(2, "9")], EARLY
            ),
        ),
        (
            "demand_c.json.gz",
            document(
                [api_record(2, "3"), api_record(3, "9"), api_record(3, "4")], EARLY
            ),
        ),
        ("demand_d.json", document([api_record(1, "9")], EARLY)),
    ]
    latest_df = condense(extract_readings(make_df(spark, BRONZE_FILES, files)))
    assert [
        mwh for _, mwh in collect_sorted_tuples(latest_df, "period_utc", "mwh")
    ] == [1, 2, 3, 4]


def _reference_flatten(files: list[dict]) -> dict:
    expected = {}
    for file in files:
        name = file["file_name"]
        try:
            parsed = json.loads(file["body"])
            fetched_at, data = (
                parsed["fetched_at"],
                parsed["payload"]["response"]["data"],
            )
        except (ValueError, TypeError, KeyError):
            continue
        has_valid_name = name.startswith(("demand_", "fuelmix_")) and name.endswith(
            (".json", ".json.gz")
        )
        if has_valid_name and isinstance(fetched_at, str) and isinstance(data, list):
            dataset = name.split("_")[0]
            keys = [
                "period",
                "respondent",
                "type" if dataset == "demand" else "fueltype",
                "value",
            ]
            for index, item in enumerate(data):
                fields = [
                    item.get(key) if isinstance(item, dict) else None for key in keys
                ]
                expected[name, index] = [
                    dataset,
                    fetched_at,
                    *(f if isinstance(f, str) else None for f in fields),
                    item,
                ]
    return expected


def _index_by_key(flattened_df) -> dict:
    rows = [list(row.values()) for row in collect_dicts(flattened_df)]
    rows_by_key = {
        (name, index): [*fields, json.loads(item)]
        for name, index, *fields, item in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_flatten_matches_python_json_parsing(spark, small):
    assert _index_by_key(flatten_rows(spark, small)) == _reference_flatten(
        read_input(small, BRONZE_FILES)
    )


def test_flatten_preserves_duplicates_nulls_and_non_objects(spark):
    data = [
        api_record(value=3),
        api_record(value=3),
        None,
        "text",
        [1],
        api_record(fuel="SUN", respondent=None),
        {},
    ]
    rows = [
        ("demand_1.json", document(data)),
        ("fuelmix_1.json", document(data)),
        ("demand_2.json", document([])),
    ]
    expected = _reference_flatten(
        [dict(zip(BRONZE_FILES.columns, row)) for row in rows]
    )
    assert _index_by_key(flatten(make_df(spark, BRONZE_FILES, rows))) == expected


def test_read_document_files_includes_corrupt_and_empty_files(spark, tmp_path):
    # The corrupt bytes are synthetic.
    compressed = gzip.compress(VALID_DOCUMENT.encode())
    contents = {
        "demand_plain.json": (document([api_record()], indent=1).encode(), "ok"),
        "fuelmix_50% +ü.json.gz": (compressed, "ok"),
        "demand_cut.json.gz": (compressed[:-12], "unreadable"),
        "demand_garbled.json.gz": (
            compressed[:20] + bytes(20) + compressed[40:],
            "unreadable",
        ),
        "demand_unpacked.json.gz": (VALID_DOCUMENT.encode(), "unreadable"),
        "demand_latin.json": (
            VALID_DOCUMENT.replace("NORTH", "SÜD").encode("latin-1"),
            "unreadable",
        ),
        "demand_empty 50% +ü.json": (b"", "unreadable"),
        "demand_2024-11-01T00:00.json": (VALID_DOCUMENT.encode(), "ok"),
        "day=1/fuelmix_below.json.gz": (compressed, "ok"),
        "day=2/late/fuelmix_empty:below.json": (b"", "unreadable"),
    }
    folder = tmp_path / "100% länding"
    for name, (content, _) in {
        **contents,
        "notes.json": (b"", None),
        "_drafts/demand_1.json": (b"", None),
    }.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    files_df = read_document_files(spark, str(folder))
    verdicts = collect_sorted_tuples(summarize_files(files_df), "file_name", "verdict")
    assert verdicts == sorted(
        (Path(name).name, verdict) for name, (_, verdict) in contents.items()
    )
    assert "LocalRelation" not in files_df._jdf.queryExecution().analyzed().toString()


def test_missing_or_empty_folder_returns_no_rows(spark, tmp_path):
    assert (
        summarize_files(read_document_files(spark, str(tmp_path / "absent"))).count()
        == 0
    )
    assert summarize_files(read_document_files(spark, str(tmp_path))).count() == 0


def test_archiving_strips_only_whitespace_recovers_from_interruption_and_is_incremental(
    store, monkeypatch
):
    minified_json = '{"z":"a \\" b\\\\","fetched_at":"t 1","payload":{"response":{"data":[1.0e1,"\\u0020 ü",{"b":1,"a":2}]}}}'
    landing_dir = Path(store.bronze.files_folder)
    archive = store.bronze.archive
    landing_dir.mkdir(parents=True)
    padded_json = "\r\n" + minified_json.replace(",", " ,\n\t").replace(":", ": ") + " "
    for name, body in {
        "demand_1.json": padded_json,
        "demand_2.json": VALID_DOCUMENT[:-1],
        "demand_3.json": "",
        "notes": "?",
    }.items():
        (landing_dir / name).write_text(body)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedVersion, "publish", Mock(side_effect=InterruptedError))
        archive_documents(str(landing_dir), archive)
    skipped_df = archive_documents(str(landing_dir), archive)
    assert collect_sorted_tuples(skipped_df) == [
        ("demand_2.json", "unreadable"),
        ("demand_3.json", "unreadable"),
        ("notes", "stray"),
    ]
    assert collect_sorted_tuples(archive.documents()) == [
        ("demand_1.json", minified_json)
    ]

    (landing_dir / "demand_4.json.gz").write_bytes(
        gzip.compress(VALID_DOCUMENT.encode())
    )
    for _ in range(2):
        archive_documents(str(landing_dir), archive)
    assert collect_sorted_tuples(archive.documents(), "file_name") == [
        ("demand_1.json",),
        ("demand_4.json.gz",),
    ]
    originals_df = read_document_files(store.spark, str(landing_dir))
    assert collect_sorted_tuples(
        extract_readings(store.bronze.documents())
    ) == collect_sorted_tuples(extract_readings(originals_df))
