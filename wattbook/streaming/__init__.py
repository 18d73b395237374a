"""Structured Streaming versions of the jobs.

Revisions and duplicates can arrive arbitrarily late, so no watermark could bound operator state without dropping data.
State is therefore kept in the stored tables: each micro-batch runs an idempotent write, and Spark's checkpoint tracks
which input is new. Retrying a batch never applies a change twice.
"""
