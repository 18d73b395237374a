"""Exact substring deduplication using sharded suffix arrays and their longest-previous-factor arrays.

A *window* is a substring of `min_bytes` bytes. Its *anchor* is its minimizer: the minimum hash of the shorter
substrings it contains. Equal windows have equal anchors, and adjacent windows usually share an anchor, so they are
shuffled as one *segment*. A segment whose anchor occurs only once cannot repeat, so its bytes are never shuffled. The
rest are sharded by anchor and matched with one suffix array per shard. Hashes are only used for partitioning; every
match is verified by comparing bytes.

A skewed anchor is salted across many shards. The first occurrences in each of those shards are compared in another
pass, where each window is its own anchor. Every pass leaves one copy per shard, so only a few passes are needed even
when one anchor covers a third of the corpus.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from wattbook.llm.batches import (
    binary_array,
    byte_view,
    columns,
    split_batches_by_bytes,
    rebatch_by_group,
)
from wattbook.llm.frames import (
    ROW_KEY,
    Workspace,
    wrap_with_row_key,
    num_splits,
    row_key,
    unwrap_rows,
)
from wattbook.llm.suffixes import longest_previous_factors, suffix_array

MIN_BYTES = 200
SEGMENTS_PER_SHARD = 512

# A passage is a whole text or, in later passes, a substring of one. It is keyed by its document and end offset.
_PASSAGE_KEY = [*ROW_KEY, "end"]
_SEGMENT_SCHEMA = "id long, digest long, end int, start int, windows int, anchor long, periodic boolean"
_MATCH_SCHEMA = "id long, digest long, start int, end int, undecided binary"
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_HASH_BASE = 0x9E3779B97F4A7C15
_TILE_SIZE = 1 << 15
_SEGMENTS_PER_BATCH = 256


def with_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    stretches_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Add a `spans` column with the maximal UTF-8 byte ranges (`start`, `end`) covered by repeated windows.

    With `keep_first`, a window is repeated if it also occurs earlier: in a document with a smaller id, or at a lower
    offset in the same document. Otherwise any other occurrence counts. Matches may overlap but never cross document
    boundaries. Null, empty and short texts have no spans. Rows with identical id and text count as other occurrences of
    each other, but neither is earlier. Different texts with the same id are ordered by their hash.
    """
    if min_bytes < 1 or stretches_per_shard < 8:
        raise ValueError(
            "a window needs a byte, and a shard needs room for 8 stretches"
        )
    content = F.col(text_column).cast("binary").alias("content")
    passages = documents.select(
        *row_key(id_column, text_column),
        F.octet_length(text_column).alias("end"),
        content,
    )
    anchor_bytes = max(1, min_bytes // 3)
    repeated_ranges = []
    with Workspace(documents.sparkSession, "repeats") as workspace:
        while True:
            candidates = _find_candidate_segments(
                passages, min_bytes, anchor_bytes, stretches_per_shard, workspace
            )
            shards = _with_segment_bytes(
                candidates, passages, min_bytes, keep_first
            ).repartition("shard")
            search = partial(
                _find_repeated_ranges, min_bytes=min_bytes, keep_first=keep_first
            )
            matches = workspace.table(
                shards.sortWithinPartitions("shard").mapInArrow(search, _MATCH_SCHEMA)
            )
            workspace.drop(candidates)
            repeated_ranges.append(matches.filter(F.col("undecided").isNull()))
            passages = (
                matches.filter(F.col("undecided").isNotNull())
                .drop("start")
                .toDF(*_PASSAGE_KEY, "content")
            )
            if passages.isEmpty():
                break
            anchor_bytes = min_bytes
        spans = workspace.result(_merge_spans(reduce(DataFrame.union, repeated_ranges)))
    joined = wrap_with_row_key(documents, id_column, text_column).join(
        spans, ROW_KEY, "left"
    )
    return unwrap_rows(
        joined, {"spans": F.coalesce("spans", F.array().cast(_SPANS_TYPE))}
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    id_column="doc_id",
    text_column="text",
) -> DataFrame:
    """Return every input row with the spans found by `with_repeated_spans` removed from its text.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Null texts stay null.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.struct("*").alias("document")
    )
    with_spans = with_repeated_spans(
        rows, min_bytes, keep_first, text_column=f"document.`{text_column}`"
    )
    text = remove_spans(F.col("row")[text_column], "spans", whole_characters=True).cast(
        "string"
    )
    return unwrap_rows(
        with_spans.withColumnRenamed("document", "row"), {text_column: text}
    )


def remove_spans(
    text: Column, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of `text` that fall outside `spans`, which must be sorted. Null texts stay null."""

    def remove_from_row(content: bytes, row_spans: list[dict]) -> bytes:
        chunks, position = [], 0
        for span in row_spans:
            start, end = span["start"], span["end"]
            while whole_characters and start < end and content[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < end < len(content)
                and content[end] & 0xC0 == 0x80
            ):
                end -= 1
            chunks.append(content[position:start])
            position = end
        return b"".join(chunks) + content[position:]

    @F.arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(contents, span_lists.to_pylist())
        return pa.array(
            (
                remove_from_row(content.as_py(), spans) if spans else None
                for content, spans in rows
            ),
            pa.binary(),
        )

    content = text.cast("binary")
    return F.coalesce(
        remove_spans_udf(F.when(F.size(spans) > 0, content), spans), content
    )


def _find_candidate_segments(
    passages, min_bytes: int, anchor_bytes: int, shard_size: int, workspace: Workspace
) -> DataFrame:
    """Collect each passage's segments with a non-unique anchor into `stretches`, assigning a shard to each."""
    extract = partial(_extract_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
    segments = workspace.table(passages.mapInArrow(extract, _SEGMENT_SCHEMA))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("int")).alias("count")
    )
    anchors = workspace.table(
        anchor_counts.filter("count > 1").select(
            "anchor", num_splits("count", shard_size).alias("parts")
        )
    )
    shard = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*_PASSAGE_KEY, "start", "parts"), "parts")
    )
    segment = F.struct(
        "start", "windows", shard.alias("shard"), (F.col("parts") > 1).alias("split")
    )
    grouped = (
        segments.join(anchors, "anchor")
        .groupBy(*_PASSAGE_KEY)
        .agg(F.collect_set(segment).alias("stretches"))
    )
    candidates = workspace.table(grouped)
    workspace.drop(segments, anchors)
    return candidates


def _with_segment_bytes(
    candidates: DataFrame, passages: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return one row per segment with its bytes.

    Duplicate rows are collapsed before the shuffle, since two copies are enough to detect a repeat.
    """
    copies = F.least(F.count("*"), F.lit(1 if keep_first else 2)).cast("int")
    deduplicated = passages.groupBy(*_PASSAGE_KEY).agg(
        F.first("content").alias("content"), copies.alias("copies")
    )
    exploded = F.inline(F.flatten(F.array_repeat("stretches", F.col("copies"))))
    segments = deduplicated.join(candidates, _PASSAGE_KEY).select(
        *_PASSAGE_KEY, "content", exploded
    )
    content = F.substring(
        "content", F.col("start") + 1, F.col("windows") + (min_bytes - 1)
    ).alias("content")
    document_offset = F.col("end") - F.length("content") + F.col("start")
    return segments.select(
        "shard", "split", *ROW_KEY, document_offset.alias("start"), content
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges and return one row per document."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    labelled = ranges.withColumn("opening", span_start).withColumn(
        "opening", F.max("opening").over(window_spec)
    )
    spans = labelled.groupBy(*ROW_KEY, F.col("opening").alias("start")).agg(
        F.max("end").alias("end")
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each passage into segments of consecutive windows that share an anchor.

    A segment is `periodic` if its anchor stays the same after one occurrence slides out of the window. Such a segment
    can contain its own repeats and has no length bound, so it is split at the maximum non-periodic segment length.
    """
    hashes_per_window = min_bytes - anchor_bytes + 1
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    powers, inverses = (
        np.cumprod(np.full(_TILE_SIZE + min_bytes, base, np.uint64)) for base in bases
    )
    for batch in split_batches_by_bytes(batches, "content"):
        data, offsets = byte_view(batch["content"])
        ends = offsets[1:] - min_bytes + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets], is_boundary[ends[ends > 0]], is_boundary[::_TILE_SIZE] = (
            True,
            True,
            True,
        )
        runs = []
        for tile_start in range(0, ends[-1], _TILE_SIZE):
            tile = data[tile_start : tile_start + _TILE_SIZE + min_bytes - 1]
            hashes = _rolling_hashes(tile, anchor_bytes, powers, inverses)
            min_hashes = _sliding_minimum(hashes, hashes_per_window)
            is_run_start = is_boundary[tile_start : tile_start + len(min_hashes)]
            is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchor_recurs = (hashes[: len(min_hashes)] == min_hashes) & ~np.append(
                is_run_start[1:], True
            )
            run_starts = np.flatnonzero(is_run_start)
            runs.append(
                (
                    tile_start + run_starts,
                    min_hashes[run_starts],
                    np.logical_or.reduceat(anchor_recurs, run_starts),
                )
            )
        if not runs:
            continue
        starts, anchors, periodic = map(np.concatenate, zip(*runs))
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        window_counts = np.where(
            starts < ends[row_idx], np.diff(starts, append=ends[-1]), 0
        )
        segment_counts = -(-window_counts // hashes_per_window)
        run_idx, offset_in_run = (
            lengths_to_row_indices(segment_counts),
            concat_ranges(0, segment_counts) * hashes_per_window,
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx[run_idx]) for name in _PASSAGE_KEY},
                "start": ((starts - offsets[row_idx])[run_idx] + offset_in_run).astype(
                    np.int32
                ),
                "windows": np.minimum(
                    window_counts[run_idx] - offset_in_run, hashes_per_window
                ).astype(np.int32),
                "anchor": anchors[run_idx].view(np.int64),
                "periodic": periodic[run_idx],
            }
        )


def _rolling_hashes(
    data: np.ndarray, width: int, powers: np.ndarray, inverses: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of every `width`-byte substring from differences of prefix sums."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * inverses[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[
        width : len(prefix_sums)
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_repeated_ranges(
    batches: Iterator[pa.RecordBatch], min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield byte ranges that repeat within a shard, plus `undecided` ranges from salted shards for the next pass."""
    for batch in rebatch_by_group(batches, "shard", _SEGMENTS_PER_BATCH):
        segments = batch.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
        (data, offsets), (starts, is_split) = byte_view(segments["content"]), columns(
            segments, "start", "split"
        )
        window_counts = np.diff(offsets) - min_bytes + 1
        has_earlier, has_later = _match_windows(segments["content"], min_bytes)
        is_repeated = has_earlier if keep_first else has_earlier | has_later
        for flags, is_resolved in (
            (is_repeated, True),
            (~has_earlier & np.repeat(is_split, window_counts), False),
        ):
            row_idx, run_starts, run_lengths = _find_flagged_runs(flags, window_counts)
            num_bytes = run_lengths + min_bytes - 1
            content = (
                None
                if is_resolved
                else binary_array(
                    data[concat_ranges(offsets[row_idx] + run_starts, num_bytes)],
                    num_bytes,
                )
            )
            yield pa.record_batch(
                {
                    **{name: segments[name].take(row_idx) for name in ROW_KEY},
                    "start": (starts[row_idx] + run_starts).astype(np.int32),
                    "end": (starts[row_idx] + run_starts + num_bytes).astype(np.int32),
                    "undecided": (
                        pa.nulls(len(row_idx), pa.binary()) if is_resolved else content
                    ),
                }
            )


def _match_windows(segments: pa.Array, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indicating whether each window also occurs earlier and whether it also occurs later.

    Segments must be in corpus order. Identical segments are deduplicated before building the suffix array.
    """
    encoded = segments.dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), byte_view(encoded.dictionary)
    window_counts = np.diff(offsets) - min_bytes + 1
    order, lcp = suffix_array(
        data, concat_ranges(offsets[:-1], window_counts), min_bytes
    )
    has_earlier, has_later = np.empty((2, len(order)), bool)
    has_earlier[order] = longest_previous_factors(order, lcp, min_bytes) > 0
    has_later[order] = longest_previous_factors(-order, lcp, min_bytes) > 0

    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    is_duplicate = np.arange(len(codes)) != first_idx[codes]
    has_duplicates = counts[codes] > 1
    window_idx = concat_ranges(
        lengths_to_offsets(window_counts)[codes], window_counts[codes]
    )
    sizes = window_counts[codes]
    return has_earlier[window_idx] | np.repeat(is_duplicate, sizes), has_later[
        window_idx
    ] | np.repeat(has_duplicates & ~is_duplicate, sizes)


def _find_flagged_runs(
    flags: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset and length of every run of true flags within a row."""
    row_idx = lengths_to_row_indices(lengths)
    boundaries = run_offsets(flags, row_idx)
    is_flagged = flags[boundaries[:-1]]
    starts = boundaries[:-1][is_flagged]
    return (
        row_idx[starts],
        starts - lengths_to_offsets(lengths)[row_idx[starts]],
        np.diff(boundaries)[is_flagged],
    )
