"""Versioned output folders that are published atomically on any file system Spark can write to.

Spark's overwrite mode deletes before it writes, so a failed job leaves neither the old nor the new data. Instead, a
job writes to a new folder and commits it with an empty marker file. Readers ignore folders without the marker.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession

PUBLISHED = "_PUBLISHED"
_VERSION = re.compile(r"/v(\d+)-[^/]*\Z")


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def date_glob_from(day: str) -> str:
    """Build a glob that matches `YYYY-MM-DD` dates on or after `day`, as well as names that start with a letter."""
    later_patterns = (
        f"{day[:i]}[{chr(ord(char) + 1)}-z]*"
        for i, char in enumerate(day)
        if char.isdigit()
    )
    return f"{{{','.join([day, *later_patterns])}}}"


def names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a folder's entry names using a paginated listing. Subfolder names have a trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            yield entry.getPath().getName() + "/" * entry.isDirectory()


def move(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _hadoop_path(spark, target)):
        raise OSError(f"could not move {path} to {target}")


def move_into(spark: SparkSession, files: Iterable[str], folder: str) -> None:
    create(spark, folder)
    for file in files:
        move(spark, file, f"{folder}/{file.rpartition('/')[2]}")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{marker}")
    fs.createNewFile(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def list_folders_with_marker(
    spark: SparkSession, pattern: str, marker: str
) -> list[str]:
    """Return the sorted folders that match a glob pattern and contain the marker file."""
    return [
        path.removesuffix(f"/{marker}")
        for path in glob_paths(spark, f"{pattern}/{marker}")
    ]


def list_published_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the published versions in a folder, oldest first."""
    return list_folders_with_marker(spark, f"{folder}/v*", PUBLISHED)


class OwnFolder:
    """A randomly named folder that only its creator writes to. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str, suffix: str = ""):
        self._spark = spark
        self.path = f"{prefix}-{uuid.uuid4().hex[:12]}{suffix}"

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published a version while this job was writing. Retry the job."""


class StagedVersion(OwnFolder):
    """The next version in a folder, hidden from readers until it is published."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ""):
        versions = [
            int(match[1])
            for path in glob_paths(spark, f"{folder}/v*")
            if (match := _VERSION.search(path))
        ]
        self.number = max(versions, default=0) + 1
        super().__init__(spark, f"{folder}/v{self.number:09d}", suffix)
        self._folder = folder
        self._builds_on = set(list_published_versions(spark, folder))

    def publish(self) -> None:
        """Publish this version, or discard it and raise if another writer has published since it was staged.

        This is a best-effort conflict check for accidentally overlapping runs, not a lock.
        """
        if set(list_published_versions(self._spark, self._folder)) - self._builds_on:
            self.discard()
            raise ConcurrentWriteError(f"{self._folder} was changed by another job")
        mark(self._spark, self.path, PUBLISHED)
