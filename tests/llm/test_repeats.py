import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text
from wattbook.llm import queries, repeats
from wattbook.llm.suffixes import longest_previous_factors, suffix_array


def reference_spans(
    texts, window_size: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[i : i + window_size] for i in range(len(content) - window_size + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    spans = []
    for content, doc_windows in zip(contents, windows):
        covered = bytearray(len(content))
        for i, window in enumerate(doc_windows):
            if window in seen if keep_first else counts[window] > 1:
                covered[i : i + window_size] = b"x" * window_size
            seen.add(window)
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def collect_spans(spark, texts, *args, **kwargs) -> list[list[tuple[int, int]]]:
    spans_df = repeats.with_repeated_spans(
        documents(spark, texts), *args, **kwargs
    ).select("doc_id", "spans")
    return [list(map(tuple, row.spans)) for row in sorted(spans_df.collect())]


@given(st.text("ab", min_size=6, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    data, depth = text.encode(), 6
    starts = np.arange(len(data) - depth + 1)
    order, lcp = suffix_array(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[i : i + depth] for i in starts]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    expected = [
        max(
            (len(commonprefix([prefixes[i], other])) for other in prefixes[:i]),
            default=0,
        )
        for i in order
    ]
    assert longest_previous_factors(order, lcp).tolist() == expected


def test_repeated_passages_match_brute_force(spark, tiny):
    rows = sorted(queries.read_table(spark, tiny, "documents").collect())
    expected = []
    for row, spans in zip(
        rows, reference_spans([row.text for row in rows], 200, keep_first=False)
    ):
        content = row.text.encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(content)]
        deduplicated = b"".join(
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                row.doc_id,
                len(content),
                len(content) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    assert any(row[3] for row in expected)
    assert sort_rows(queries.repeated_passages(spark, tiny).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_frequent_passage_is_fully_matched_across_shards(spark, keep_first):
    rng = random.Random(1)
    common_passage = generate_text(rng, 90)
    long_text = generate_text(rng, 20_000)
    texts = [
        f"{generate_text(rng, 30)} {common_passage[rng.randrange(150) :]} {generate_text(rng, 30)}"
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[30_000:70_000],
        *(f"<{'q' * 3}{long_text[:size]}>" for size in range(150, 210, 7)),
    ]
    assert collect_spans(
        spark, texts, 200, keep_first, stretches_per_shard=8
    ) == reference_spans(texts, 200, keep_first)


@pytest.mark.parametrize(("size", "keep_first"), [(1, True), (9, True), (12, False)])
def test_dense_overlapping_matches(spark, size, keep_first):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    assert collect_spans(
        spark, texts, size, keep_first, stretches_per_shard=64
    ) == reference_spans(texts, size, keep_first)


def test_detects_self_overlapping_repeats(spark):
    texts = ["x" * 201, "y" * 200, "abcdefg" * 30]
    assert collect_spans(spark, texts) == [[(1, 201)], [], [(7, 210)]]


def test_match_requires_full_window_within_one_document(spark):
    passage = "".join(random.Random(2).choices("abcdefghij", k=200))
    texts = [
        f"1{passage}1",
        f"2{passage}2",
        f"3{passage[:199]}3",
        passage[:100],
        passage[100:],
    ]
    assert collect_spans(spark, texts) == [[], [(1, 201)], [], [], []]


def test_remove_repeats_preserves_first_occurrence_utf8_boundaries_and_other_columns(
    spark,
):
    passage = "".join(random.Random(3).choices("abcdefghij", k=300))
    rows = [
        (1, f"é{passage}ä"),
        (1, f"é{passage}ä"),
        (2, f"©{passage}ö"),
        (None, passage),
        (4, None),
        (5, ""),
    ]
    df = documents(spark, rows, clashing=True).selectExpr("*", "'mine' AS spans")
    deduplicated_df = repeats.remove_repeats(df)
    assert deduplicated_df.columns == df.columns
    expected = [*rows[:2], (2, "©ö"), (None, ""), *rows[4:]]
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "spans", "row").collect()
    ) == sort_rows((*row, "mine", "mine") for row in expected)


def test_duplicate_rows_count_as_repeats_of_each_other(spark):
    text = generate_text(random.Random(4), 100)
    assert (
        collect_spans(spark, [(1, text)] * 3, keep_first=False)
        == [[(0, len(text.encode()))]] * 3
    )


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []
