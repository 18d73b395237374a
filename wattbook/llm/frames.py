"""DataFrame utilities shared by the operators: row keys, intermediate tables and bounded sampling."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.sources.folders import OwnFolder
from wattbook.sources.scratch import scratch_folder

ROW_KEY = ["id", "digest"]
_NULL_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Return the non-null `id` and `digest` columns that identify and order documents, even with duplicate ids."""
    non_null_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID))
    return [non_null_id.alias("id"), F.xxhash64(text_column).alias("digest")]


def wrap_with_row_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Add the row key and nest all input columns in a `row` struct to avoid name collisions."""
    return documents.select(
        *row_key(id_column, text_column), F.struct("*").alias("row")
    )


def unwrap_rows(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the `row` struct. Each of `new_columns` replaces the field of the same name or is appended."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast if it has at most `max_rows` rows. Otherwise the join shuffles."""
    return F.broadcast(df) if df.count() <= max_rows else df


def hash_sample(df: DataFrame, max_rows: int, *key: str) -> DataFrame:
    """Sample up to `max_rows` rows with the smallest key hashes. The result does not depend on partitioning.

    A prefilter keeps about twice that many rows, so the final sort stays small regardless of the partition count.
    """
    key_hash = F.xxhash64(F.lit("sample"), *key)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= 2 * max_rows / max(1, df.count()))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def num_splits(row_count: Column | str, split_size: int) -> Column:
    """Return the number of splits needed to divide a group into about `split_size` rows each."""
    return F.ceil(
        (F.col(row_count) if isinstance(row_count, str) else row_count) / split_size
    ).cast("int")


class Workspace:
    """An operator's intermediate tables, in the shared folder `spark.checkpoint.dir`.

    A written table cuts lineage and outlives any executor, so the shuffle files behind it are released at once.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._temporary: dict[DataFrame, OwnFolder] = {}
        self._broadcasts: list[Broadcast] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.drop(*self._temporary)
        for broadcast in self._broadcasts:
            broadcast.destroy()

    def share[Value](self, value: Value) -> Callable[[], Value]:
        """Broadcast a value of bounded size until the context exits. Return a function that tasks call to load it."""
        broadcast = self._spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._broadcasts.append(broadcast)
        return lambda: pickle.loads(broadcast.value)

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly materialise `df` and return a scan of the stored copy, which is deleted when the context exits."""
        folder = self._new_folder()
        scan = self._write(df, folder)
        self._temporary[scan] = folder
        return scan

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise `df` like `table`, but keep the files after the context exits so the caller can read them."""
        return self._write(df, self._new_folder())

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            self._temporary.pop(table).discard()

    def _new_folder(self) -> OwnFolder:
        return OwnFolder(self._spark, scratch_folder(self._spark, self._purpose))

    def _write(self, df: DataFrame, folder: OwnFolder) -> DataFrame:
        with _temporary_conf_default(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.parquet(folder.path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a Spark config value for the duration of the context, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
