import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text, words
from wattbook.llm import queries


def collect_stage_outputs(spark, docs_df, folder: str, scratch_dir) -> list[list]:
    """Run the pipeline stages in order and return the output rows of each stage."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = stage(spark, docs_df, folder)
        assert name == "packing" or output_df.dtypes == docs_df.dtypes
        output_df.write.parquet(str(scratch_dir / name))
        docs_df = spark.read.parquet(str(scratch_dir / name))
        results.append(docs_df.collect())
    return results


def test_each_stage_consumes_previous_stage_output(spark, small, tmp_path):
    corpus_df = queries.read_table(spark, small, "documents")
    filtered, deduplicated, trimmed, mixed, pieces = collect_stage_outputs(
        spark, corpus_df, small, tmp_path
    )
    assert set(corpus_df.collect()) > set(filtered) > set(deduplicated)
    assert len({row.text for row in deduplicated}) == len(deduplicated) == len(trimmed)
    assert sum(row.n_chars for row in trimmed) < sum(
        row.n_chars for row in deduplicated
    )
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)
    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=10)
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == sorted(
        row.doc_id for row in mixed
    )
    assert sort_rows(corpus_pipeline.run_pipeline(spark, small).collect()) == sort_rows(
        pieces
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(None, generate_text(random.Random(1), 90), None, None)] * 2,
        ],
    ],
)
def test_all_stages_handle_empty_and_edge_case_input(spark, tiny, tmp_path, rows):
    docs_df = documents(spark, rows, clashing=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    assert bool(
        collect_stage_outputs(
            spark, docs_df.withColumn("doc_id", -1 - F.col("doc_id")), tiny, tmp_path
        )[-1]
    ) == bool(rows)


def test_stage_outputs_for_nulls_duplicate_rows_and_long_text(spark, tmp_path):
    # "zork" is a placeholder for a toxic word.
    rng = random.Random(2)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    rows = [(i, generate_text(rng, 30) + " zork" * (i % 2)) for i in range(100)]
    rows += [
        (200, None),
        (201, ""),
        *[(202, passage)] * 2,
        (None, f"{long_text} {passage}", None, None),
    ]
    spark.range(100).selectExpr("id AS doc_id", "id % 2 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    filtered, deduplicated, trimmed, mixed, pieces = collect_stage_outputs(
        spark, docs_df, str(tmp_path), tmp_path
    )
    non_toxic_ids = list(range(0, 100, 2))
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*non_toxic_ids, 200, 201, 202, 202, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*non_toxic_ids, 200, 202, None]
    )
    texts = {row.doc_id: row.text for row in trimmed}
    assert [texts[200], texts[202], texts[None]] == [None, passage, f"{long_text} "]
    assert {row.doc_id for row in mixed} == {*non_toxic_ids, 202, None}
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )
