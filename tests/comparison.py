"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

from collections.abc import Callable
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.builders import INPUT_TABLES
from wattbook.session import run_concurrently


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{input_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-11,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, (a, b) in enumerate(zip(actual_col, expected_col))
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(input_dir, sql))


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, *input_dirs: str
) -> None:
    """Compare the query with its SQL on all input directories concurrently, as each is too small to use every core."""

    def compare(input_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, input_dir), input_dir, sql)
        except AssertionError as error:
            error.add_note(f"on the tables in {input_dir}")
            raise

    run_concurrently(spark, *(partial(compare, input_dir) for input_dir in input_dirs))
