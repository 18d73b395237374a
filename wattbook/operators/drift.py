"""Schema drift in source rows: which fields appear, with which JSON types, and when they were seen."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.json_text import unquote_numbers
from wattbook.functions.variants import json_object_to_map, json_type
from wattbook.functions.wire import with_columns_evaluated_once
from wattbook.operators.documents import validate_elements
from wattbook.schemas import DEMAND, FUELMIX

# Fields required in addition to the dataset's series code, and the accepted alias for the units field.
REQUIRED_FIELDS = ("period", "respondent", "value", "value-units")
FALLBACK_UNITS_FIELD = "value_units"


def field_drift(files: DataFrame) -> DataFrame:
    """Profile the elements of all readable files, returning one row per dataset, field and JSON type.

    `field_path` is a JSON pointer, empty for the element itself. Arrays are not traversed, and a required field missing
    from an object has the type `absent`. `dropped` marks fields that the conversion does not read.

    Members are aggregated per file first, so only distinct nested objects are traversed.
    """
    file_keys = ["dataset", "file_name", "fetched_at"]
    aggregates = F.count("*").alias("elements"), F.count_if(~F.col("valid")).alias(
        "rejected"
    )
    member_counts = (
        _explode_members(files)
        .groupBy(*file_keys, "key", "json_type", "nested")
        .agg(*aggregates)
    )
    escaped_key = F.replace(
        F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    root_entry = F.array(
        F.struct(F.lit("").alias("below"), F.col("json_type").alias("type"))
    )
    fields = member_counts.select(
        "*", F.inline(F.concat(root_entry, _nested_fields("nested")))
    )
    is_read = F.isnull("key") | F.array_contains(
        F.array_append(_required_fields(), FALLBACK_UNITS_FIELD), F.col("key")
    )
    path = F.coalesce(F.concat(F.lit("/"), escaped_key, "below"), F.lit(""))
    return fields.groupBy(
        "dataset", path.alias("field_path"), F.col("type").alias("json_type")
    ).agg(
        *(F.sum(name).alias(name) for name in ("elements", "rejected")),
        F.count_distinct("file_name").alias("files"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.bool_and(~is_read | (F.col("below") != "")).alias("dropped"),
    )


def _required_fields() -> Column:
    kind_field = F.when(F.col("dataset") == DEMAND.name, DEMAND.kind_field).otherwise(
        FUELMIX.kind_field
    )
    return F.array(*map(F.lit, REQUIRED_FIELDS), kind_field)


def _explode_members(files: DataFrame) -> DataFrame:
    """Return one row for each element (with a null `key`), each of its members and each missing required field.

    `nested` holds the JSON text of members that are objects.
    """

    def make_entry(key: Column, value: Column) -> Column:
        return F.struct(
            key.cast("string").alias("key"), value.cast("variant").alias("value")
        )

    elements = with_columns_evaluated_once(
        validate_elements(files).filter("verdict = 'ok'"),
        members=json_object_to_map(F.col("element")),
    )
    root = F.array(make_entry(F.lit(None), F.col("element")))
    null_value = F.lit(None)
    absent = F.transform(
        F.array_except(_required_fields(), F.map_keys("members")),
        lambda key: make_entry(key, null_value),
    )
    entries = elements.select(
        "*",
        F.inline(F.coalesce(F.concat(root, F.map_entries("members"), absent), root)),
    )
    typed = entries.withColumn(
        "json_type", F.coalesce(json_type(F.col("value")), F.lit("absent"))
    )
    value_json = F.coalesce(
        unquote_numbers(F.to_json(json_object_to_map(F.col("spelled"))[F.col("key")])),
        F.to_json("value"),
    )
    return typed.withColumn(
        "nested",
        F.when(F.isnotnull("key") & (F.col("json_type") == "object"), value_json),
    )


def _nested_fields(json_column: str) -> Column:
    """List the relative path (`below`) and `type` of an object's members at any depth. Null gives an empty array."""
    type_names = {
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }

    def extract_fields(text: str | None) -> list[tuple[str, str]]:
        fields = []
        stack = [("", json.loads(text, parse_int=float))] if text else []
        while stack:
            parent_path, members = stack.pop()
            for key, value in members.items():
                fields.append(
                    (
                        f"{parent_path}/{key.replace('~', '~0').replace('/', '~1')}",
                        type_names[type(value)],
                    )
                )
                if isinstance(value, dict):
                    stack.append((fields[-1][0], value))
        return fields

    @F.arrow_udf("array<struct<below: string, type: string>>")
    def extract_fields_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_fields, texts.to_pylist()),
            pa.list_(pa.struct({"below": pa.string(), "type": pa.string()})),
        )

    return extract_fields_udf(json_column)
