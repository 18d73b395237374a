"""Predefined queries. Each takes a SparkSession and a read-only input, and returns a DataFrame.

A `tables` parameter accepts a folder of input tables or a store's current state (`Store.with_inputs`). Queries with a
`folder` parameter run a job in a new store under the session's shared scratch folder. Default dates in October and
November 2024 are examples that callers should override.
"""
