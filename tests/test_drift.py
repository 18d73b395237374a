from tests.builders import (
    EARLY,
    LATE,
    document,
    api_record,
    make_df,
    collect_sorted_tuples,
)
from wattbook.operators.drift import field_drift
from wattbook.schemas import BRONZE_FILES


def test_counts_fields_by_path_and_type_with_file_counts_and_fetch_times(spark):
    renamed_record = {
        "value_units" if key == "value-units" else key: value
        for key, value in api_record().items()
    }
    files = [
        (
            "demand_1.json",
            document(
                [
                    api_record(),
                    api_record(),
                    api_record(value=None),
                    [{"not": "entered"}],
                ],
                EARLY,
            ),
        ),
        ("demand_2.json", document([renamed_record, None], LATE)),
        ("demand_3.json", document([api_record(unread=1)], stamp=7)),
        ("fuelmix_1.json", document([api_record(value=True)])),
    ]
    stats_by_field = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            field_drift(make_df(spark, BRONZE_FILES, files))
        )
    }
    assert {
        key[1:]: stats for key, stats in stats_by_field.items() if key[0] == "demand"
    } == {
        ("", "object"): (4, 1, 2, EARLY, LATE, False),
        ("", "array"): (1, 1, 1, EARLY, EARLY, False),
        ("", "null"): (1, 1, 1, LATE, LATE, False),
        **{
            (path, "string"): (4, 1, 2, EARLY, LATE, False)
            for path in ("/period", "/respondent", "/type")
        },
        ("/value", "string"): (3, 0, 2, EARLY, LATE, False),
        ("/value", "null"): (1, 1, 1, EARLY, EARLY, False),
        ("/value-units", "string"): (3, 1, 1, EARLY, EARLY, False),
        ("/value-units", "absent"): (1, 0, 1, LATE, LATE, False),
        ("/value_units", "string"): (1, 0, 1, LATE, LATE, False),
    }
    fuel_fields = [("/fueltype", "absent"), ("/type", "string"), ("/value", "boolean")]
    assert [stats_by_field["fuelmix", *field][-1] for field in fuel_fields] == [
        False,
        True,
        False,
    ]


def test_traverses_deeply_nested_fields_with_escaped_and_duplicate_keys(spark):
    # This record is synthetic.
    nested_json = (
        '{"value":{"a/~1":{"":1e400,"x":1,"x":[{"y":1}]}},"~/":1,"~/":"last","d":'
    )
    nested_json += '{"d":' * 300 + "1.0" + "}" * 301
    files_df = make_df(
        spark,
        BRONZE_FILES,
        [("demand_1.json", document(["@"]).replace('"@"', nested_json))],
    )
    assert set(
        collect_sorted_tuples(
            field_drift(files_df).filter("dropped"), "field_path", "json_type"
        )
    ) == {
        ("/value/a~1~01", "object"),
        ("/value/a~1~01/", "number"),
        ("/value/a~1~01/x", "array"),
        ("/~0~1", "string"),
        *(("/d" * depth, "object") for depth in range(1, 301)),
        ("/d" * 301, "number"),
    }
