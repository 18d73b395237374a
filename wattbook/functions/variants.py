"""Strictly typed access to JSON with an unknown schema, using Spark's variant type."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.wire import parse_integer, with_columns_evaluated_once

_END_SENTINEL = "wattbook:end-of-text"
_OBJECT_SCHEMA = "map<string,variant>"

# Maps the first two letters of a Spark type name to the corresponding JSON type.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "AR": "array",
    "OB": "object",
}
_JSON_TYPES |= dict.fromkeys(("BI", "DE", "DO"), "number")


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse the JSON in `input_col` into `output_col`, to be read with `member`.

    Spark stops after the first JSON value and ignores trailing content. To detect that, the text is parsed as the
    first element of an array whose second element must be a sentinel. Duplicate keys are valid JSON (the last value
    wins), so this also enables the session setting that allows them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = F.concat(F.lit("["), F.col(input_col), F.lit(f',"{_END_SENTINEL}"]'))
    return with_columns_evaluated_once(
        df, **{output_col: F.try_parse_json(wrapped_json)}
    )


def member(parsed_col: str, path: str = "", as_type: str = "variant") -> Column:
    """Extract the value at a dotted path from a `with_parsed_json` column, or the root value if the path is empty.

    Returns null if the text was not a single JSON value, the path is missing or the cast fails. As a variant, a JSON
    null is not SQL null, which distinguishes it from a missing key.
    """
    is_single_value = F.try_variant_get(parsed_col, "$[1]", "string") == _END_SENTINEL
    return F.when(
        is_single_value,
        F.try_variant_get(parsed_col, f"$[0].{path}" if path else "$[0]", as_type),
    )


def json_type(value: Column) -> Column:
    """Return `string`, `number`, `boolean`, `null`, `array` or `object`, or SQL null for a missing value."""
    return F.create_map(*map(F.lit, chain(*_JSON_TYPES.items())))[
        F.left(F.schema_of_variant(value), F.lit(2))
    ]


def json_object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map. Returns null for any other type."""
    return value.try_cast(_OBJECT_SCHEMA)


def is_json_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type. A plain cast would also stringify numbers."""
    return F.when(is_json_string(value), value.cast("string"))


def json_integer(value: Column) -> Column:
    """Convert a JSON integer string, whole number or boolean (1, 0) to a 64-bit integer."""
    variant_type = F.schema_of_variant(value)
    as_double = value.try_cast("double")
    is_integral_double = (
        (variant_type == "DOUBLE")
        & (as_double == F.rint(as_double))
        & (as_double < 2.0**63)
    )
    return F.coalesce(
        parse_integer(value.cast("string")),
        F.when(
            (variant_type == "BOOLEAN") | is_integral_double, value.try_cast("long")
        ),
    )


def drop_json_field(value: Column, *path: str) -> Column:
    """Drop the field at `path` from a JSON object. All parent objects must exist."""
    fields = json_object_to_map(value)
    head, *rest = path
    if rest:
        fields = F.transform_values(
            fields,
            lambda k, v: F.when(k == head, drop_json_field(v, *rest)).otherwise(v),
        )
    else:
        fields = F.map_filter(fields, lambda k, _: k != head)
    return F.to_variant_object(fields)


def append_json_field(json_object: Column, key: str, json_value: Column) -> Column:
    """Append a field to a minified JSON object string. `json_value` must already be serialized JSON."""
    prefix = F.left(json_object, F.length(json_object) - 1)
    comma = F.when(json_object == "{}", "").otherwise(",")
    return F.concat(prefix, comma, F.lit(f'"{key}":'), json_value, F.lit("}"))
