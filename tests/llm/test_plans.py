"""Test execution properties shared by all operators that checking results on small datasets cannot verify."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows
from wattbook.llm import collocations, quality_rules, queries, spelling
from wattbook.sources import scratch

DOCUMENT_QUERIES = [
    queries.source_mix,
    queries.perplexity_verdicts,
    queries.packed_pieces,
    queries.simhash_duplicates,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.document_token_counts,
    queries.document_licenses,
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def statistics(spark, folder: str):
    return quality_rules.with_statistics(queries.read_table(spark, folder, "documents"))


PER_DOCUMENT_QUERIES = [
    queries.page_texts,
    queries.toxicity_scores,
    queries.document_token_counts,
    statistics,
]


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_per_document_queries_use_one_python_udf_and_no_shuffle(spark, tiny, query):
    plan = get_physical_plan(query(spark, tiny))
    assert plan.count("in_portions(") == 1 and not re.search(
        "Exchange|BatchEvalPython", plan
    )


def make_flaky_documents(spark, texts: list[str]):
    """Return documents ending in invalid UTF-8, with each task failing its first attempt after yielding all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    # The corrupted text is synthetic test data.
    corrupted_suffix = F.lit(b"cut \xe2\x80 short \xff " * 30 + b"\xe2").cast("string")
    df = (
        documents(spark, texts)
        .withColumn("text", F.concat("text", corrupted_suffix))
        .coalesce(1)
    )
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retries_and_invalid_utf8_do_not_affect_phrase_or_word_counts(spark):
    docs_df = make_flaky_documents(spark, ["letters, " * 25, "letter, " * 5])
    assert ("cut \ufffd short", 60) in sort_rows(
        collocations.top_collocations(docs_df)["phrase", "a"].collect()
    )
    assert sort_rows(
        spelling.find_spelling_variants(docs_df)["word", "root", "n"].collect()
    ) == [
        ("letter", "letters", 5),
        ("letters", "letters", 25),
    ]


@pytest.mark.parametrize("query", DOCUMENT_QUERIES, ids=lambda query: query.__name__)
def test_task_retries_and_invalid_utf8_do_not_drop_documents(
    spark, tiny, monkeypatch, query
):
    tables = {
        "documents": make_flaky_documents(spark, ["first", "second"]),
        "labels": queries.read_table(spark, tiny, "labels"),
    }
    monkeypatch.setattr(queries, "read_table", lambda _, folder, name: tables[name])
    rows = [
        row for row in query(spark, tiny).collect() if row.asDict().get("start", 0) == 0
    ]
    assert sort_rows(row[:1] for row in rows) == [(0,), (1,)]


def test_scratch_directory_retains_only_the_table_read_by_the_result(
    spark, tiny, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    input_dirs = {
        Path(file.removeprefix("file://")).parent
        for file in queries.repeated_passages(spark, tiny).inputFiles()
    }
    assert set(tmp_path.iterdir()) == input_dirs - {Path(tiny)}
