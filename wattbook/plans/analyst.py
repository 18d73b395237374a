"""Ad hoc SQL queries over the store's five tables."""

import re

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from wattbook import policy
from wattbook.operators.metrics import derive_metrics
from wattbook.sources.store import Store

_QUERY_PREFIX_PATTERN = re.compile(
    r"(?:\s|\(|--[^\n]*\n|/\*.*?\*/)*+(?:select|with)\b", re.IGNORECASE | re.DOTALL
)


class QueryRefused(ValueError):
    """Raised before execution when the SQL is not a single valid query."""


def run_query(
    store: Store, query: str, row_limit: int = policy.SQL_ROW_LIMIT
) -> DataFrame:
    """Return up to `row_limit` rows of a single SELECT or WITH query, using the table names defined in `schemas`.

    The SQL always runs as a subquery, where Spark's grammar disallows writes, DDL and multiple statements. This
    prevents accidents but is not a sandbox: a query can access anything its session can. Stale or missing metrics are
    derived on the fly from the current tables.
    """
    if not _QUERY_PREFIX_PATTERN.match(query):
        raise QueryRefused("only a SELECT or WITH query can be run")
    tables = {table.spec.name: table.read() for table in store.main_tables}
    if not store.metrics.is_current():
        tables[store.metrics.spec.name] = derive_metrics(
            *(tables[table.spec.name] for table in store.metrics.sources)
        )
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    try:
        escaped_query = (
            _as_subquery(store.spark, query).replace("{", "{{").replace("}", "}}")
        )
        return store.spark.sql(f"WITH {ctes} {escaped_query}", **tables).limit(
            row_limit
        )
    except AnalysisException as error:
        raise QueryRefused(f"not a single valid query: {error}") from error


def _as_subquery(spark: SparkSession, query: str) -> str:
    """Wrap the SQL in a subquery, using Spark's parser to check that it is a single query without executing it.

    A trailing semicolon is invalid in a subquery, so the SQL is truncated at its last semicolon until it parses.
    """
    parse = spark._jsparkSession.sessionState().sqlParser().parsePlan
    parse(query)
    while True:
        try:
            parse(wrapped := f"SELECT * FROM (\n{query}\n)")
            return wrapped
        except ParseException:
            if ";" not in query:
                raise
            query = query.rpartition(";")[0]
