"""String-level JSON transformations, for cases where a parser would reformat values that must be preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_SENTINEL = "wattbook:number:7f3a9c1e:"

# Matches the end of a number that is not a plain integer. False positives inside strings only affect performance.
_FORMAT_SENSITIVE_NUMBER_PATTERN = r"[-\d](?:[.eE][-+\deE]*+|(?<=-)0|\d{37})\s*+[,}\]]"


def minify_json(text: Column | str) -> Column:
    """Remove whitespace outside strings from valid JSON, preserving all other characters."""
    return F.regexp_replace(text, rf'\G((?:[^"\s]++|{_STRING_PATTERN})*+)\s++', "$1")


def has_format_sensitive_number(text: Column | str) -> Column:
    """Check whether an object or array may contain a number that parsing would reformat (`12.0`, `1e+30`, `-0`)."""
    return F.regexp_like(text, F.lit(_FORMAT_SENSITIVE_NUMBER_PATTERN))


def quote_numbers(text: Column | str) -> Column:
    """Wrap every number in valid JSON in a sentinel-prefixed string so that parsers leave it unchanged."""
    return F.regexp_replace(
        text,
        rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)([-\d][-+\d.eE]*+)',
        f'$1"{_NUMBER_SENTINEL}$2"',
    )


def unquote_numbers(text: Column | str) -> Column:
    """Restore the numbers quoted by `quote_numbers`."""
    return F.regexp_replace(text, f'"{_NUMBER_SENTINEL}([^"]*+)"', "$1")
