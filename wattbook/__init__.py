"""Spark pipeline for hourly electricity demand and generation: ingestion, validation, upserts, metrics and reports."""

__version__ = "0.2.0"
