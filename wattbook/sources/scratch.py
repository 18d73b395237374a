"""Intermediate tables on storage shared by all executors. They truncate lineage and survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattbook.sources.folders import OwnFolder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back. The files are kept for results that are evaluated later."""
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that a long-running stream does not accumulate them."""
    with OwnFolder(
        rows.sparkSession, f"{_shared_root(rows.sparkSession)}/{purpose}"
    ) as temp_dir:
        yield _write_and_read_back(rows, temp_dir.path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`. Only a single-machine session may leave it unset, and then gets a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattbook-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
