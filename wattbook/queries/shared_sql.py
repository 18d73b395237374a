"""SQL fragments shared by the `*_sql` modules, which provide DuckDB reference implementations of the queries.

The statements read the input tables as views with the same names. They favour simplicity over scalability, so that the
tests can compare each query against an independent implementation.
"""

PRESETS = "(VALUES ('7d', 7), ('30d', 30), ('90d', 90), ('6m', 182), ('12m', 365), ('all', NULL)) presets(preset, days)"
LISTED_REGIONS = "(SELECT region FROM grid_regions)"
UTC = "timezone('UTC', period_utc)"
DAY = f"CAST({UTC} AS DATE)"
MONTH = f"strftime({UTC}, '%Y-%m')"
SHARE_BASIS_POINTS = "CAST(round(renewable_share * 10000) AS BIGINT)"

RAW_ROWS = """(
    SELECT 'demand' AS dataset, row_id, fetched_at, period, respondent, type AS kind, value, value_units
    FROM demand_feed
    UNION
    SELECT 'fuelmix', row_id, fetched_at, period, respondent, fueltype, value, value_units FROM fuel_feed
)"""

STORED_ROWS = """(
    SELECT 'demand' AS dataset, region, period_utc, 'D' AS kind, demand_mwh AS mwh,
           coalesce(quality_flags, '') AS quality_flags, fetched_at
    FROM demand_hourly
    UNION ALL
    SELECT 'fuelmix', region, period_utc, fueltype, generation_mwh, quality_flags, fetched_at FROM fuelmix_hourly
)"""

FLAGS = """concat_ws(',',
    CASE WHEN dataset = 'demand' THEN CASE WHEN mwh <= 0 THEN 'nonpositive_demand' END
         WHEN mwh < 0 THEN CASE WHEN kind = 'BAT' THEN 'storage_charging' ELSE 'negative_generation' END END,
    CASE WHEN abs(CAST(mwh AS HUGEINT)) > 1000000 THEN 'extreme_value' END)"""


def hours(count: str | int) -> str:
    return f"to_hours(CAST({count} AS BIGINT))"


def window_end_sql(demand_table: str = "demand_hourly") -> str:
    return f"(SELECT max(period_utc) + {hours(1)} FROM {demand_table})"


def matches_hour_format_sql(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}'), false)"


def parse_hour_sql(expr: str) -> str:
    return f"""CASE WHEN {matches_hour_format_sql(expr)} AND left({expr}, 4) <> '0000' AND right({expr}, 2) < '24'
                    THEN timezone('UTC', try_strptime({expr}, '%Y-%m-%dT%H')) END"""


def parse_integer_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[[:space:]]*[+-]?[0-9]+(_[0-9]+)*(\.0+)?[[:space:]]*')
                     THEN TRY_CAST(regexp_replace({expr}, '\.0+|[_+[:space:]]', '', 'g') AS BIGINT) END"""


def json_number_text_sql(json_expr: str) -> str:
    """Build an expression that converts a JSON value to text for `parse_integer_sql`."""
    return f"""CASE json_type({json_expr})
        WHEN 'BOOLEAN' THEN CASE WHEN CAST({json_expr} AS BOOLEAN) THEN '1' ELSE '0' END
        ELSE json_extract_string({json_expr}, '$') END"""


def validate_rows_sql(raw_rows: str) -> str:
    """Build a subquery that validates raw rows, adding `period_utc`, `mwh`, a `problems` list, `failed_fields` and `error`."""
    return f"""(
        WITH parsed AS (SELECT *, {parse_hour_sql("period")} AS period_utc, {parse_integer_sql("value")} AS mwh FROM {raw_rows}),
        fields AS (
            SELECT *, list_filter([
                CASE WHEN NOT {matches_hour_format_sql("period")} THEN 'period: not of the form YYYY-MM-DDTHH' END,
                CASE WHEN coalesce(respondent, '') = '' THEN 'respondent: needs a region code' END,
                CASE WHEN dataset = 'demand' AND kind IS DISTINCT FROM 'D' THEN 'type: must be D' END,
                CASE WHEN dataset = 'fuelmix' AND coalesce(kind, '') = '' THEN 'fueltype: needs a fuel code' END,
                CASE WHEN mwh IS NULL THEN 'value: not a 64-bit whole number' END,
                CASE WHEN value_units IS NULL THEN 'value_units: needs text' END
            ], lambda problem: problem IS NOT NULL) AS found
            FROM parsed
        )
        SELECT * EXCLUDE (found),
               CASE WHEN len(found) = 0 AND period_utc IS NULL THEN ['period: no such UTC hour'] ELSE found END
                   AS problems,
               array_to_string([split_part(problem, ':', 1) FOR problem IN problems], ',') AS failed_fields,
               array_to_string(problems, '; ') AS error
        FROM fields
    )"""


def deduplicate_readings_sql(
    validated_rows: str, tie_breaker: str = "row_id DESC"
) -> str:
    return f"""(
        SELECT dataset, respondent AS region, period_utc, kind, mwh, {FLAGS} AS quality_flags, fetched_at
        FROM {validated_rows}
        WHERE len(problems) = 0
        QUALIFY row_number() OVER (
            PARTITION BY dataset, respondent, period_utc, kind ORDER BY fetched_at DESC, {tie_breaker}) = 1
    )"""


def merged(incoming_rows: str) -> str:
    """Build a subquery that returns both stored tables in long form after an upsert, with each row's merge `action`."""
    return f"""(
        WITH paired AS (
            SELECT dataset, region, period_utc, kind, held, sent,
                   CASE WHEN sent.mwh IS NULL THEN 'untouched'
                        WHEN held.mwh IS NULL THEN 'inserted'
                        WHEN sent.fetched_at > held.fetched_at THEN 'updated'
                        WHEN sent.fetched_at < held.fetched_at THEN 'stale'
                        WHEN sent.mwh <> held.mwh OR sent.quality_flags <> held.quality_flags THEN 'repaired'
                        ELSE 'replayed' END AS action
            FROM {STORED_ROWS} held FULL JOIN {incoming_rows} sent USING (dataset, region, period_utc, kind)
        ), chosen AS (
            SELECT *, CASE WHEN action IN ('untouched', 'stale') THEN held ELSE sent END AS kept FROM paired
        )
        SELECT dataset, region, period_utc, kind, kept.mwh, kept.quality_flags, kept.fetched_at, action,
               action IN ('inserted', 'updated', 'repaired') AS written
        FROM chosen
    )"""


def demand_sql(long_rows: str, *extra_columns: str) -> str:
    columns = ", ".join(
        [
            "region, period_utc, mwh AS demand_mwh, quality_flags, fetched_at",
            *extra_columns,
        ]
    )
    return f"SELECT {columns} FROM {long_rows} WHERE dataset = 'demand'"


def fuelmix_sql(long_rows: str, *extra_columns: str) -> str:
    columns = ", ".join(
        [
            "kind AS fueltype, mwh AS generation_mwh, quality_flags, fetched_at",
            *extra_columns,
        ]
    )
    return f"SELECT region, period_utc, {columns} FROM {long_rows} WHERE dataset = 'fuelmix'"


def metrics_sql(long_rows: str) -> str:
    return f"""
        WITH both_tables AS MATERIALIZED (SELECT * FROM {long_rows}),
        generated AS (
            SELECT region, period_utc, sum(greatest(mwh, 0)) AS total,
                   sum(CASE WHEN kind IN ('SUN', 'WND') THEN greatest(mwh, 0) ELSE 0 END) AS renewable
            FROM both_tables WHERE dataset = 'fuelmix' GROUP BY ALL
        ), balance AS (
            SELECT region, period_utc, CAST(mwh - renewable AS BIGINT) AS net_load_mwh,
                   round_even(CAST(renewable AS DOUBLE) / nullif(total, 0) * 10000, 0) / 10000 AS renewable_share
            FROM both_tables JOIN generated USING (region, period_utc) WHERE dataset = 'demand'
        )
        SELECT this.region, this.period_utc, this.renewable_share, this.net_load_mwh,
               this.net_load_mwh - earlier.net_load_mwh AS ramp_mwh_per_h
        FROM balance this
        LEFT JOIN balance earlier ON earlier.region = this.region AND earlier.period_utc = this.period_utc - {hours(1)}
    """


def json_text_sql(path_expr: str) -> str:
    return f"CASE WHEN json_type(element, {path_expr}) = 'VARCHAR' THEN json_extract_string(element, {path_expr}) END"


VALIDATED_FEEDS = validate_rows_sql(RAW_ROWS)
LATEST_FEED_READINGS = deduplicate_readings_sql(VALIDATED_FEEDS)
METRICS = f"({metrics_sql(STORED_ROWS)})"
HOURLY_ROWS = (
    f"(SELECT * FROM demand_hourly LEFT JOIN {METRICS} USING (region, period_utc))"
)

DOCUMENTS = r"""(
    WITH parsed AS (
        SELECT file_name, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS document
        FROM bronze_files WHERE regexp_full_match(file_name, '(demand|fuelmix)_.*\.json(\.gz)?', 's')
    ), typed AS (
        SELECT *, json_type(document, '$.fetched_at') AS stamp_type,
               json_type(document, '$.payload.response.data') AS data_type
        FROM parsed
    )
    SELECT file_name, split_part(file_name, '_', 1) AS dataset,
           CASE WHEN stamp_type IS NULL OR data_type IS NULL THEN 'unreadable'
                WHEN stamp_type = 'VARCHAR' AND data_type = 'ARRAY' THEN 'ok' ELSE 'wrong_types' END AS verdict,
           CASE WHEN verdict = 'ok' THEN json_extract_string(document, '$.fetched_at') END AS fetched_at,
           CASE WHEN verdict = 'ok' THEN json_extract(document, '$.payload.response.data[*]') END AS elements
    FROM typed
)"""

_KIND_KEY = "CASE dataset WHEN 'demand' THEN '/type' ELSE '/fueltype' END"
_UNITS_KEY = "CASE WHEN json_exists(element, '/value-units') THEN '/value-units' ELSE '/value_units' END"
ELEMENTS = f"""(
    SELECT *, {json_text_sql("'/period'")} AS period, {json_text_sql("'/respondent'")} AS respondent,
           {json_text_sql(_KIND_KEY)} AS kind, {json_text_sql(_UNITS_KEY)} AS value_units,
           {json_text_sql("'/value'")} AS value_text, {json_number_text_sql("json_extract(element, '/value')")} AS value
    FROM (
        SELECT file_name, dataset, fetched_at, unnest(elements) AS element,
               CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS row_index
        FROM {DOCUMENTS}
    )
)"""
VALIDATED_ELEMENTS = validate_rows_sql(ELEMENTS)
FILE_ORDER = "ends_with(file_name, '.gz') DESC, file_name DESC, row_index DESC"
LATEST_FILE_READINGS = deduplicate_readings_sql(VALIDATED_ELEMENTS, FILE_ORDER)
FILE_REJECTS = f"""(
    SELECT file_name, row_index, dataset, fetched_at, CAST(json_normalize(element) AS VARCHAR) AS raw,
           CASE WHEN json_type(element) = 'OBJECT' THEN failed_fields ELSE 'row' END AS reason,
           CASE WHEN json_type(element) = 'OBJECT' THEN error ELSE 'row: not an object' END AS error
    FROM {VALIDATED_ELEMENTS} WHERE len(problems) > 0
    UNION ALL
    SELECT file_name, -1, dataset, '', CAST(json_object('bronze_file', file_name) AS VARCHAR), verdict,
           'file: ' || verdict
    FROM {DOCUMENTS} WHERE verdict <> 'ok'
)"""


def requested_rows_sql(start: str, end: str) -> str:
    return f"""(
        SELECT * FROM {RAW_ROWS}
        WHERE period BETWEEN {start} AND {end} AND respondent IN {LISTED_REGIONS} AND (dataset = 'fuelmix' OR kind = 'D')
    )"""


INCREMENTAL_START = f"""(
    SELECT CASE WHEN count(*) = 0 THEN '2024-11-07T19'
                ELSE strftime(least(max({UTC}), TIMESTAMP '2024-11-14 19:30') - {hours(48)}, '%Y-%m-%dT%H') END
    FROM demand_hourly
)"""
INCREMENTAL_END = "'2024-11-14T19'"
