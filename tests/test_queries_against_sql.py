"""Check queries against their DuckDB reference SQL, where defined, on realistic, edge-case and empty tables."""

import pytest

from tests.comparison import assert_query_matches_sql
from wattbook.queries import (
    analysis,
    analysis_sql,
    conversion,
    conversion_sql,
    jobs,
    jobs_sql,
    landing,
    landing_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
)

MODULES = [
    (landing, landing_sql),
    (conversion, conversion_sql),
    (jobs, jobs_sql),
    (reporting, reporting_sql),
    (quality, quality_sql),
    (analysis, analysis_sql),
]
SQL_BY_QUERY = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
} | {
    reporting.export_hourly_csv: reporting_sql.HOURLY_RECENT,
    jobs.adhoc_sql: jobs_sql.BUSIEST_MONTHS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small, odd, empty, query):
    assert_query_matches_sql(spark, query, SQL_BY_QUERY[query], small, odd, empty)
