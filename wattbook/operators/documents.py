"""Parse landed files (`file_name`, `body`) into readings. Malformed files are flagged and never fail the job."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.json_text import (
    has_format_sensitive_number,
    quote_numbers,
    unquote_numbers,
)
from wattbook.functions.variants import (
    is_json_string,
    json_string,
    json_integer,
    member,
    with_parsed_json,
)
from wattbook.functions.wire import with_columns_evaluated_once
from wattbook.operators.validation import with_validation_result
from wattbook.schemas import DATASETS, DEMAND, FUELMIX, Dataset

_DATA_PATH = "payload.response.data"
_ELEMENT_KEYS = (
    "period",
    "respondent",
    "type",
    "fueltype",
    "value",
    "value-units",
    "value_units",
)
_ELEMENT_SCHEMA = (
    "struct<" + ", ".join(f"`{key}`: variant" for key in _ELEMENT_KEYS) + ">"
)


def is_document(datasets: Sequence[Dataset] = DATASETS) -> Column:
    """Return whether `file_name` matches `<dataset>_*.json[.gz]`."""
    file_name = F.col("file_name")
    has_dataset_prefix = reduce(
        or_, (file_name.startswith(f"{dataset.name}_") for dataset in datasets)
    )
    return has_dataset_prefix & (
        file_name.endswith(".json") | file_name.endswith(".json.gz")
    )


def validate_documents(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `<dataset>_*.json[.gz]` file with its `verdict` and, if `ok`, its `fetched_at` and `data`.

    The verdict is `unreadable` if the file is not a single JSON object with `fetched_at` and the data path, and
    `wrong_types` if those are not a string and an array. Files with other names are skipped. Columns in `keep` are
    passed through.
    """
    parsed = with_parsed_json(files.filter(is_document(datasets)), "body", "document")
    typed = with_columns_evaluated_once(
        parsed,
        stamp=json_string(member("document", "fetched_at")),
        elements=member("document", _DATA_PATH, "array<variant>"),
    )
    is_valid = F.isnotnull("stamp") & F.isnotnull("elements")
    has_required_fields = (
        member("document", "fetched_at").isNotNull()
        & member("document", _DATA_PATH).isNotNull()
    )
    return typed.select(
        "file_name",
        F.substring_index("file_name", "_", 1).alias("dataset"),
        F.when(is_valid, "ok")
        .when(has_required_fields, "wrong_types")
        .otherwise("unreadable")
        .alias("verdict"),
        F.when(is_valid, F.col("stamp")).alias("fetched_at"),
        F.when(is_valid, F.col("elements")).alias("data"),
        *keep,
    )


def summarize_files(files: DataFrame) -> DataFrame:
    """Return the verdict, fetch timestamp and element count of each landed document."""
    return (
        validate_documents(files)
        .withColumn("row_count", F.array_size("data").cast("long"))
        .drop("data")
    )


def flatten(files: DataFrame) -> DataFrame:
    """Explode readable documents into unvalidated elements, with the fetch timestamp and index that order revisions."""
    elements = _explode_elements(files, DATASETS).filter(F.col("verdict") == "ok")
    return elements.select(
        "file_name",
        "row_index",
        "dataset",
        "fetched_at",
        "period",
        "respondent",
        "kind",
        json_string(F.col("fields.value")).alias("value_text"),
        _element_json().alias("element"),
    )


def validate_elements(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return each `element` with its file's `verdict` and a `valid` flag, plus a null-element row per invalid file."""
    return with_validation_result(
        _explode_elements(files, datasets), json_integer(F.col("fields.value"))
    )


def extract_readings(
    files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return one reading per element, with its file's name and `row_count`.

    Each invalid file produces a single reject at position -1.
    """
    validated = validate_elements(files, datasets)
    verdict = F.col("verdict")
    is_non_object = F.isnull("fields")
    is_invalid_file = verdict != "ok"
    file_name_json = F.to_json(F.struct(F.col("file_name").alias("bronze_file")))
    error = F.when(is_invalid_file, F.concat(F.lit("file: "), verdict)).when(
        is_non_object, "row: not an object"
    )
    return validated.select(
        "dataset",
        F.coalesce("fetched_at", F.lit("")).alias("fetched_at"),
        "file_name",
        "row_count",
        F.coalesce("row_index", F.lit(-1)).alias("position"),
        (~is_invalid_file).alias("is_row"),
        "valid",
        F.col("respondent").alias("region"),
        "period_utc",
        "kind",
        "mwh",
        F.when(is_invalid_file, file_name_json)
        .when(~F.col("valid"), _element_json())
        .alias("raw"),
        F.when(is_invalid_file, verdict)
        .when(is_non_object, "row")
        .otherwise(F.col("failed_fields"))
        .alias("reason"),
        error.otherwise(F.col("error")).alias("error"),
    )


def extract_rejects(files: DataFrame) -> DataFrame:
    """Return every invalid file and element, including duplicates, with its location and rejection reason."""
    rejects = extract_readings(files).filter(~F.col("valid"))
    return rejects.select(
        "file_name",
        F.col("position").alias("row_index"),
        "dataset",
        "fetched_at",
        "raw",
        "reason",
    )


def _element_json() -> Column:
    """Serialize the element as compact JSON with sorted keys, preserving the original number formatting."""
    return F.coalesce(unquote_numbers(F.to_json("spelled")), F.to_json("element"))


def _explode_elements(files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return one row per element with its string fields, and one row of nulls per invalid file.

    `fields` is null unless the element is an object. Extracting a string from a variant is expensive and the unit name
    is never used, so any string unit is read as an empty string. Parsing normalizes numbers such as `12.0`, so the few
    documents that contain them are parsed again into `spelled`, which preserves their formatting.
    """
    documents = validate_documents(files, datasets, keep=["body"])
    quoted_doc = F.try_parse_json(
        F.when(has_format_sensitive_number("body"), quote_numbers("body"))
    )
    quoted_data = F.coalesce(
        F.try_variant_get(quoted_doc, f"$.{_DATA_PATH}", "array<variant>"),
        F.array().cast("array<variant>"),
    )
    pairs = F.posexplode_outer(
        F.arrays_zip("data", quoted_data.alias("spelled"))
    ).alias("row_index", "pair")
    metadata_columns = ["file_name", "dataset", "verdict", "fetched_at", "row_count"]
    exploded = (
        documents.filter((F.col("verdict") != "ok") | (F.array_size("data") > 0))
        .withColumn("row_count", F.array_size("data"))
        .select(*metadata_columns, pairs)
        .select(
            *metadata_columns,
            "row_index",
            F.col("pair.data").alias("element"),
            "pair.spelled",
        )
    )
    fields = F.col("fields")
    kind = F.when(F.col("dataset") == DEMAND.name, fields[DEMAND.kind_field]).otherwise(
        fields[FUELMIX.kind_field]
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            exploded, fields=F.col("element").try_cast(_ELEMENT_SCHEMA)
        ),
        period=json_string(fields["period"]),
        respondent=json_string(fields["respondent"]),
        kind=json_string(kind),
        value_units=F.when(
            is_json_string(F.coalesce(fields["value-units"], fields["value_units"])), ""
        ),
    )
