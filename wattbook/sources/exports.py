"""CSV and JSON exports that round-trip exactly. Existing paths are never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Use RFC 4180 quoting and disable trimming, since whitespace in codes is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SECOND_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx",
}
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV with a header and nulls as empty fields, and return a DataFrame over the written files.

    The CSV reader cannot distinguish null strings from empty strings, so both are read back as empty strings.
    """
    df.write.options(**_CSV_OPTIONS, **_SECOND_TIMESTAMP_OPTIONS).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        **_CSV_OPTIONS, **_SECOND_TIMESTAMP_OPTIONS
    )
    return reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST").fillna("")


def export_json(
    df: DataFrame, path: str, sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as JSON Lines with explicit nulls, and return a DataFrame over the written files.

    If `sort_columns` is given, each region's rows are written contiguously to one file, sorted by those columns. Use
    it for series whose size is bounded by the date range, such as one row per day.
    """
    if sort_columns:
        df = df.repartition("region").sortWithinPartitions("region", *sort_columns)
    df.write.options(**_MICROSECOND_TIMESTAMP_OPTIONS).json(
        path, ignoreNullFields=False
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_MICROSECOND_TIMESTAMP_OPTIONS)
        .json(path, mode="FAILFAST")
    )
