"""Validate fetched API pages, determine the status of each fetch, and build the bronze documents.

A fetch is the set of pages for one `run_id` and `dataset`. Bodies are reduced to summary values before any sort.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions.json_text import (
    has_format_sensitive_number,
    quote_numbers,
    unquote_numbers,
)
from wattbook.functions.variants import (
    json_integer,
    member,
    with_parsed_json,
    append_json_field,
    drop_json_field,
)
from wattbook.functions.wire import with_columns_evaluated_once
from wattbook.operators.ordered import with_exclusive_prefix_sum
from wattbook.schemas import API_PAGES

FETCH_KEY = ["run_id", "dataset"]

# JSON path at which the API echoes back the caller's API key.
SECRET_PATH = ("request", "params", "api_key")

# Maximum number of duplicate-page or unfinished-fetch keys to broadcast. Above this, the page bodies are shuffled.
MAX_BROADCAST_KEYS = 2_000_000

_RESPONSE_PLACEHOLDER = '"wattbook:response:7f3a9c1e"'


def page_verdicts(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one validation result per distinct page, with its number of `copies` and any `extra_aggs`.

    A page passes if `response.total` is an integer and `response.data` is an array of objects.
    """
    envelopes = with_columns_evaluated_once(
        with_parsed_json(pages, "body", "page"),
        claimed=json_integer(member("page", "response.total")),
        objects=member("page", "response.data", "array<struct<any_key: boolean>>"),
    )
    total_ok = F.isnotnull("claimed")
    data_ok = F.forall("objects", lambda element: element.isNotNull()).eqNullSafe(True)
    passed = total_ok & data_ok
    return envelopes.groupBy(
        *API_PAGES.key,
        "attempts",
        total_ok.alias("total_ok"),
        data_ok.alias("data_ok"),
        passed.alias("passed"),
        F.when(passed, F.col("claimed")).alias("total"),
        F.when(passed, F.array_size("objects")).cast("long").alias("row_count"),
    ).agg(F.count("*").alias("copies"), *extra_aggs)


def with_origin(pages: DataFrame) -> DataFrame:
    """Add `origin`, a hash of each page's Parquet file path and row index. It is null for non-Parquet sources."""
    try:
        metadata = pages.metadataColumn("_metadata")
        return pages.withColumn(
            "origin", F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        return pages.withColumn("origin", F.lit(None).cast("long"))


def verdicts_with_origins(pages: DataFrame) -> DataFrame:
    """Validate the output of `with_origin`, adding each page's count of distinct `origins` and its `first_origin`."""
    return page_verdicts(
        pages,
        F.count_distinct("origin").alias("origins"),
        F.min("origin").alias("first_origin"),
    )


def with_row_offset(verdicts: DataFrame) -> DataFrame:
    """Add each page's `row_offset` in its fetch, based on the rows actually received, not the requested page size."""
    return with_exclusive_prefix_sum(
        verdicts, FETCH_KEY, "page_no", "row_count", "row_offset"
    )


def fetch_status(verdicts: DataFrame) -> DataFrame:
    """Return one row per fetch with its counts and status.

    A fetch is `aborted` if any page failed, `complete` if a page is empty or reaches the total, and otherwise `partial`.
    """
    row_count = F.col("row_count")
    passed = F.col("passed")
    is_last_page = (row_count == 0) | (
        F.col("row_offset") + row_count >= F.col("total")
    )
    status = (
        F.when(~F.bool_and(passed), "aborted")
        .when(F.bool_or(is_last_page), "complete")
        .otherwise("partial")
    )
    return (
        with_row_offset(verdicts)
        .groupBy(FETCH_KEY)
        .agg(
            F.count("*").alias("pages"),
            F.coalesce(F.sum(row_count), F.lit(0)).alias("rows_received"),
            F.max_by("total", F.when(passed, F.col("page_no"))).alias("expected_rows"),
            status.alias("status"),
            F.sum("attempts").alias("api_calls"),
        )
    )


def run_totals(fetches: DataFrame) -> DataFrame:
    """Sum landed pages, rows and API calls per run. The stage is `ingest_failed` unless all fetches are complete."""
    is_landed = F.col("status") != "aborted"
    return fetches.groupBy("run_id").agg(
        F.when(F.bool_and(F.col("status") == "complete"), "ingest")
        .otherwise("ingest_failed")
        .alias("stage"),
        F.sum(F.when(is_landed, F.col("pages")).otherwise(0)).alias("pages_landed"),
        F.sum(F.when(is_landed, F.col("rows_received")).otherwise(0)).alias(
            "rows_received"
        ),
        F.sum("api_calls").alias("api_calls"),
    )


def deduplicate_pages(pages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per page, sorting and shuffling only the few pages that `verdicts` shows to be duplicated."""
    key = list(API_PAGES.key)
    duplicate_keys = (
        verdicts.groupBy(key)
        .agg(F.sum("copies").alias("rows"))
        .filter("rows > 1")
        .select(key)
    )
    unique_pages, duplicate_pages = (
        pages.join(duplicate_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return unique_pages.unionByName(duplicate_pages.dropDuplicates(key))


def deduplicate_pages_by_origin(pages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per page, using the output of `verdicts_with_origins`.

    If every duplicate has a distinct origin, a filter selects one, so the bodies are read once and not sorted.
    Otherwise this falls back to `deduplicate_pages`, which reads them twice.
    """
    key = list(API_PAGES.key)
    first_origin = F.col("first_origin")
    aggs = (
        F.sum("copies").alias("rows"),
        F.sum("origins").alias("origins"),
        F.min(first_origin).alias("first_origin"),
    )
    duplicates = verdicts.groupBy(key).agg(*aggs).filter("rows > 1")
    key_count, ambiguous_count = duplicates.agg(
        F.count("*"), F.count_if(F.col("origins") < F.col("rows"))
    ).first()
    if ambiguous_count:
        return deduplicate_pages(pages, verdicts)
    joined = pages.join(
        _broadcast_if_small(duplicates.select(*key, first_origin), key_count),
        key,
        "left",
    )
    return joined.filter(
        first_origin.isNull() | (first_origin == F.col("origin"))
    ).drop("first_origin")


def redact_secret(pages: DataFrame) -> DataFrame:
    """Replace `body` with `payload`, the same document as compact JSON with the echoed API key removed.

    `response` makes up nearly all of a body, so it is extracted as text and reinserted, and only the few other fields
    are rebuilt. Numbers pass through as strings to preserve their formatting and precision.
    """
    text = F.col("text")
    response = F.col("response")
    placeholder = F.lit(_RESPONSE_PLACEHOLDER)
    safe_body = F.when(
        has_format_sensitive_number("body"), quote_numbers("body")
    ).otherwise(F.col("body"))
    quoted = with_columns_evaluated_once(pages, text=safe_body)
    split = with_columns_evaluated_once(
        quoted, response=F.from_json(text, "response string")["response"]
    )
    parsed = with_parsed_json(
        split.withColumn("envelope", F.replace(text, response, placeholder)),
        "envelope",
        "page",
    )
    has_secret = member("page", ".".join(SECRET_PATH)).isNotNull()
    envelope = drop_json_field(member("page"), "response")
    envelope = F.when(has_secret, drop_json_field(envelope, *SECRET_PATH)).otherwise(
        envelope
    )
    payload = unquote_numbers(
        append_json_field(
            F.replace(F.to_json(envelope), placeholder, response), "response", response
        )
    )
    passthrough_columns = [column for column in pages.columns if column != "body"]
    return parsed.select(
        *passthrough_columns, has_secret.alias("key_removed"), payload.alias("payload")
    )


def build_bronze_documents(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Build bronze documents with file names and fetch timestamps. `pages` must already be deduplicated.

    Partial fetches have already cost API calls, so they are kept and labelled; aborted ones are dropped. Only these
    two rare statuses are joined in, which keeps that side of the join small.
    """
    unfinished = fetches.filter(F.col("status") != "complete").select(
        *FETCH_KEY, "status"
    )
    with_status = redact_secret(pages).join(
        _broadcast_if_small(unfinished, unfinished.count()), FETCH_KEY, "left"
    )
    label = F.concat_ws("_", "window_label", "status")
    metadata_json = F.to_json(F.struct("fetched_at", label.alias("window")))
    return with_status.filter(~F.col("status").eqNullSafe("aborted")).select(
        F.format_string(
            "%s_%s_p%03d_%s.json.gz", "dataset", label, "page_no", "run_id"
        ).alias("file_name"),
        *API_PAGES.key,
        "fetched_at",
        "key_removed",
        append_json_field(metadata_json, "payload", F.col("payload")).alias("body"),
    )


def describe_landed(landed: DataFrame) -> DataFrame:
    """Return landed pages with the window label, fetch timestamp and row count parsed from their documents."""
    return with_parsed_json(landed, "body", "parsed").select(
        *API_PAGES.key,
        F.col("file_name").alias("bronze_name"),
        member("parsed", "window", "string").alias("window_label"),
        member("parsed", "fetched_at", "string").alias("fetched_at"),
        "key_removed",
        F.array_size(member("parsed", "payload.response.data", "array<boolean>"))
        .cast("long")
        .alias("row_count"),
        F.col("body").alias("document"),
    )


def _broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint to `keys` if `key_count` is at most `MAX_BROADCAST_KEYS`.

    Without it, Spark estimates their size from the unfiltered source table and shuffles the page bodies unnecessarily.
    """
    return F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys
