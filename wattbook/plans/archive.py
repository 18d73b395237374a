"""Landing zone maintenance: compact many small documents into a few compressed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.functions.json_text import minify_json
from wattbook.operators.documents import validate_documents, is_document
from wattbook.plans.runs import log
from wattbook.sources.bronze import Archive, read_listed_files
from wattbook.sources.listing import list_files
from wattbook.sources.scratch import materialize, temporary_table


def archive_documents(folder: str, archive: Archive) -> DataFrame:
    """Minify and archive the folder's readable documents that are not yet archived. Source files are not modified.

    The folder is listed once, and files already archived are not reopened. Returns the files left unarchived, each
    with its `verdict`, which is `stray` for a file that is not a document.
    """

    def exclude_archived(files: DataFrame) -> DataFrame:
        return files.join(archive.documents(), "file_name", "left_anti")

    with temporary_table(
        exclude_archived(list_files(archive.spark, folder)), "unpacked"
    ) as files:
        validated = validate_documents(
            read_listed_files(files.filter(is_document()), folder), keep=["body"]
        )
        readable = validated.filter(F.col("verdict") == "ok").select(
            "file_name", minify_json("body").alias("body")
        )
        log.info("%d documents packed into %s", archive.add(readable), archive.folder)
        skipped = materialize(exclude_archived(files), "unpacked")
    results = validate_documents(
        read_listed_files(skipped.filter(is_document()), folder)
    ).select("file_name", "verdict")
    return results.union(
        skipped.filter(~is_document()).select("file_name", F.lit("stray"))
    )
