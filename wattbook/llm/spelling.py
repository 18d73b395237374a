"""Spelling variant detection: map words to a much more frequent word at edit distance 1, their likely canonical form.

A single edit changes a word's letter-count vector by a squared distance of at most 2, and its length by at most 1.
Words of two adjacent lengths therefore form a *block*. The Gram matrix of their letter counts gives all squared
distances at once, and only candidate pairs within 2 are compared letter by letter.

A block that is too large for one matrix is split without losing any pairs. The edit falls in either the first or the
second half of the *window* in which the block's words may differ, so each half yields smaller blocks of words that
match outside it. This bounds the work per word, however many words share a length, prefix or suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    slices,
)
from wattbook.llm.batches import (
    byte_view,
    columns,
    split_batches_by_bytes,
    rebatch_by_group,
)
from wattbook.llm.frames import Workspace, broadcast_if_small
from wattbook.llm.words import Words, ascii_lower, is_ascii_letter
from wattbook.session import get_shuffle_partitions

BLOCK_WORDS = 2048
MAX_BROADCAST_BLOCKS = 1_000_000

_PORTION_BYTES = 4 << 20
_WORDS_AT_ONCE = 8192
_SHARED_MATRIX_WORDS = 128
_LETTERS_AT_ONCE = 1 << 20

# Bucketing the alphabet and clipping the counts can only reduce distances, and keeps float32 arithmetic exact.
_MOST_COLUMNS = 128
_MOST_OF_A_LETTER = 255


@dataclass(frozen=True)
class GroupingConfig:
    """Thresholds for grouping spelling variants.

    A word is eligible if it has at least `min_length` code points and `min_count` occurrences. It is a variant of
    another word only if that word occurs at least `dominance` times as often.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_count < 1:
            raise ValueError(
                "a form must be commoner than its variants, and a word must occur"
            )


def find_spelling_variants(
    documents: DataFrame,
    config: GroupingConfig = GroupingConfig(),
    text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Count the words in all texts and group them with `group_variants`.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. Null and empty texts have no words, duplicate
    rows are counted each time, and empty input returns no rows.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES):
            data, offsets = byte_view(batch["text"])
            words = Words.cut(ascii_lower(data), offsets, is_letter(data)).values.view(
                pa.string()
            )
            word_counts = pc.value_counts(
                words.filter(pc.greater_equal(pc.utf8_length(words), config.min_length))
            )
            yield pa.record_batch(word_counts.flatten(), ["word", "n"])

    texts = documents.select(F.make_valid_utf8(text_column).alias("text"))
    return group_variants(
        texts.mapInArrow(count_words, "word string, n long"), config, block_words
    )


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word bytes in valid UTF-8. U+00C0 to U+00FF are the characters with lead byte 0xC3."""
    is_lead_byte = data == 0xC3
    return is_ascii_letter(data) | is_lead_byte | np.roll(is_lead_byte, 1)


def group_variants(
    counts: DataFrame,
    config: GroupingConfig = GroupingConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for each eligible word in `counts` (`word`, `n`).

    Words may be in any script. Counts are summed per word, and null words are ignored. `n_near` is the number of
    neighbours that differ by one inserted, deleted or substituted code point. The most frequent neighbour, with ties
    broken by code-point order, is the word's `form` if it meets the dominance threshold; otherwise `form` and `form_n`
    are null. `root` is the last word in the chain of `form` links.
    """
    word, n = F.col("word"), F.col("n")
    totals = (
        counts.filter(F.length(word) >= config.min_length)
        .groupBy("word")
        .agg(F.sum(n).cast("long").alias("n"))
    )
    with Workspace(counts.sparkSession, "spelling") as workspace:
        words = workspace.result(totals.filter(n >= config.min_count))
        best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
        neighbour_stats = (
            find_one_edit_neighbours(words, workspace, block_words)
            .groupBy("word", "n")
            .agg(F.count("*").alias("n_near"), best)
        )
        is_dominant = -F.col("best.rarity") >= config.dominance * n
        form_columns = {
            "form": F.when(is_dominant, F.col("best.near")),
            "form_n": F.when(is_dominant, -F.col("best.rarity")),
        }
        forms = workspace.result(
            neighbour_stats.withColumns(form_columns).drop("n", "best")
        )
        roots = _resolve_roots(
            forms.dropna().select("word", F.col("form").alias("root")), workspace
        )
    root = F.coalesce("root", "form", "word")
    n_near = F.coalesce("n_near", F.lit(0))
    joined = words.join(forms, "word", "left").join(roots, "word", "left")
    return joined.select(
        "word", "form", root.alias("root"), "n", n_near.alias("n_near"), "form_n"
    )


def find_one_edit_neighbours(
    words: DataFrame, workspace: Workspace, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Pair distinct words (`word`, `n`) with each neighbour at edit distance 1 (`near`, `near_n`).

    The result does not depend on the block size.
    """
    length = F.col("length")
    start = F.col("start")
    stop = F.col("stop")
    blocking_key = F.xxhash64(
        length, start, stop, F.left("word", start), F.right("word", length - stop)
    )
    midpoint = F.shiftright(start + stop, 1)
    lengths = F.explode(F.array(F.length("word") - 1, F.length("word")))
    pending = words.withColumn("length", lengths).withColumns(
        {"start": F.lit(0), "stop": length}
    )
    finalized = []
    while True:
        keyed = pending.withColumn("block", blocking_key)
        block_sizes = keyed.filter(stop - start > 1).groupBy("block").count()
        oversized = workspace.table(
            block_sizes.filter(F.col("count") > block_words).select("block")
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized, MAX_BROADCAST_BLOCKS)
        finalized.append(keyed.join(oversized, "block", "left_anti"))
        halves = F.stack(F.lit(2), start, midpoint, midpoint, stop).alias(
            "start", "stop"
        )
        pending = workspace.table(
            keyed.join(oversized, "block", "left_semi").select(
                "word", "n", "length", halves
            )
        )
    blocks = reduce(DataFrame.unionByName, finalized, keyed).repartition(
        get_shuffle_partitions(words.sparkSession), "block"
    )
    return blocks.sortWithinPartitions("block").mapInArrow(
        _find_pairs_in_blocks, "word string, n long, near string, near_n long"
    )


def _resolve_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Resolve the `root` of each `word` that is more than one hop from it.

    Word counts grow geometrically along a chain, so chains are short.
    """
    next_hops = edges.select(
        F.col("word").alias("root"), F.col("root").alias("further")
    )
    pending = edges.join(next_hops, "root").select(
        "word", F.col("further").alias("root")
    )
    resolved = []
    while True:
        joined = workspace.result(pending.join(next_hops, "root", "left"))
        resolved.append(joined.filter(F.isnull("further")).select("word", "root"))
        pending = joined.dropna().select("word", F.col("further").alias("root"))
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved)


def _find_pairs_in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "block", _WORDS_AT_ONCE):
        block, length, stop, n = columns(batch, "block", "length", "stop", "n")
        word_lengths = pc.utf8_length(batch["word"]).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            byte_view(batch["word"])[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        for left, right in _chunk_pairs(
            _close_pairs(
                _letter_counts(code_points, word_lengths), block, word_lengths == length
            ),
            word_lengths,
        ):
            edit_pos = _find_edit_positions(code_points, word_lengths, left, right)
            # A pair can appear in several blocks. Emit it only from the one whose window contains the first mismatch.
            should_emit = (edit_pos >= 0) & (
                np.minimum(edit_pos, length[left] - 1) < stop[left]
            )
            word_idx = np.concatenate((left[should_emit], right[should_emit]))
            near_idx = np.concatenate((right[should_emit], left[should_emit]))
            pairs = {
                "word": batch["word"].take(word_idx),
                "n": n[word_idx],
                "near": batch["word"].take(near_idx),
                "near_n": n[near_idx],
            }
            yield pa.record_batch(pairs)


def _letter_counts(code_points: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
    alphabet, letter_idx = np.unique(code_points, return_inverse=True)
    width = min(len(alphabet), _MOST_COLUMNS)
    counts = np.bincount(
        lengths_to_row_indices(word_lengths) * width + letter_idx % _MOST_COLUMNS,
        minlength=len(word_lengths) * width,
    )
    return (
        np.minimum(counts, _MOST_OF_A_LETTER)
        .reshape(len(word_lengths), width)
        .astype(np.float32)
    )


def _close_pairs(
    counts: np.ndarray, block: np.ndarray, is_short: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield candidate pairs from the same block whose letter counts are within a squared distance of 2.

    The left word has the block's shorter length; the right word can have either length. Small blocks share a matrix,
    since multiplying a few rows costs as much as multiplying a hundred.
    """
    block_offsets = run_offsets(block)
    half_norms = (counts**2).sum(axis=1) / 2
    for block_slice in slices(block_offsets, _SHARED_MATRIX_WORDS):
        start = block_offsets[block_slice.start]
        end = block_offsets[block_slice.stop]
        short_idx = start + np.flatnonzero(is_short[start:end])
        gram = counts[short_idx] @ counts[start:end].T
        gram -= half_norms[start:end]
        row, column = np.divmod(
            np.flatnonzero(gram >= half_norms[short_idx, None] - 1), end - start
        )
        left, right = short_idx[row], start + column
        yield np.stack((left, right))[
            :, (block[left] == block[right]) & ((left < right) | ~is_short[right])
        ]


def _chunk_pairs(
    pairs: Iterator[np.ndarray], word_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Rebatch pairs so that the total length of the left words in each chunk is bounded."""

    def split_buffer(buffer: list[np.ndarray]) -> Iterator[np.ndarray]:
        combined = np.concatenate(buffer, axis=1)
        return (
            combined[:, chunk]
            for chunk in slices(
                lengths_to_offsets(word_lengths[combined[0]]), _LETTERS_AT_ONCE
            )
        )

    buffer, num_letters = [], 0
    for batch in pairs:
        if num_letters >= _LETTERS_AT_ONCE:
            yield from split_buffer(buffer)
            buffer, num_letters = [], 0
        buffer.append(batch)
        num_letters += word_lengths[batch[0]].sum()
    yield from split_buffer(buffer)


def _find_edit_positions(
    code_points: np.ndarray,
    word_lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the position of each pair's first mismatch.

    The position is -1 unless a single substitution or insertion there turns the `left` word into the `right` word.
    """
    starts = lengths_to_offsets(word_lengths)
    length_diff = word_lengths[right] - word_lengths[left]
    pair_idx = lengths_to_row_indices(word_lengths[left])
    char_pos = concat_ranges(0, word_lengths[left])
    left_chars = code_points[starts[left][pair_idx] + char_pos]
    right_offsets = starts[right][pair_idx] + char_pos
    edit_pos = word_lengths[left]
    is_mismatch = left_chars != code_points[right_offsets]
    np.minimum.at(edit_pos, pair_idx[is_mismatch], char_pos[is_mismatch])
    is_after_edit = char_pos + length_diff[pair_idx] > edit_pos[pair_idx]
    edit_pos[
        pair_idx[
            is_after_edit
            & (left_chars != code_points[right_offsets + length_diff[pair_idx]])
        ]
    ] = -1
    return edit_pos
