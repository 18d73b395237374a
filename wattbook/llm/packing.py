"""Hierarchical multi-length packing of documents into training sequences.

Attention cost is quadratic in sequence length, so using the longest context for all short documents is wasteful. Each
document is assigned to the shortest *tier* that fits it. Tiers are packed longest first, and unused capacity is filled
from shorter tiers. Sequences of the same tier and similar cost are then grouped into *steps* to balance device load.

Spark distributes the tokenized documents evenly into pools of bounded size, and each pool is packed independently.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from wattbook.llm.batches import binary_array, byte_view, split_batches_by_bytes
from wattbook.llm.tokens import Encoder

SEQUENCE_LENGTH_TIERS = (256, 512, 1024, 2048)
SEQUENCES_PER_STEP = 8
TEXT_BYTES_PER_TASK = 16 << 20

_POOL_BYTES = 24 << 20
_ROW_BYTES = 128
_PIECE_SCHEMA = (
    "id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier int, step long, copy_id long"
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return Piece(length, self.document, self.start), Piece(
            self.length - length, self.document, self.start + length
        )


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    eos_id: int,
    tiers: Sequence[int] = SEQUENCE_LENGTH_TIERS,
    sequences_per_step: int = SEQUENCES_PER_STEP,
    id_column: str = "doc_id",
    text_column: str = "text",
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    Every token, including the `eos_id` appended to each document, belongs to exactly one piece. A piece has its
    document's id and `doc_tokens`, its `start` in the document, its `length`, and its `ids` as little-endian unsigned
    32-bit integers. It is placed at `offset` in sequence `sequence_id`, which has a capacity of `tier` tokens and
    belongs to `step`. All sequences are exactly full, except at most one per pool in the shortest tier.

    A null or empty text produces only the EOS token. Each input row is a separate document, so duplicate rows are each
    packed once, and the pieces of a row share a `copy_id` unique to that row. Documents of equal length are ordered by
    a hash of their id and tokens. Empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or sequences_per_step < 1:
        raise ValueError("tiers and steps must have positive sizes")
    total_bytes = (
        documents.agg(
            F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    tokenized = documents.select(
        F.col(id_column).cast("long").alias("id"), encoder.ids(text_column).alias("ids")
    )
    # Sort by hash to spread out adjacent rows and so that a retried task rebuilds the same pools.
    partitioned = tokenized.repartition(
        math.ceil(total_bytes / text_bytes_per_task)
    ).sortWithinPartitions(F.xxhash64("id", "ids"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = next_copy_id = TaskContext.get().partitionId() << 32
        for pool in _pool_batches(batches):
            indexed_pool = pool.append_column(
                "copy_id", pa.array(next_copy_id + np.arange(len(pool)))
            )
            pieces = _pack_pool(
                indexed_pool,
                encoder.id_type,
                eos_id,
                tiers,
                sequences_per_step,
                next_sequence_id,
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            next_copy_id = next_copy_id + len(pool)
            yield from split_batches_by_bytes([pieces], "ids", 4 << 20)

    return partitioned.mapInArrow(pack_partition, _PIECE_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token `ids` and the piece `lengths` for its attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    grouped = pieces.groupBy("step", "tier", "sequence_id").agg(sorted_pieces)
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "step",
        "tier",
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Return the packed sequences per tier for the given document lengths. `tiers` must be sorted ascending."""
    remaining, plan = [
        Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)
    ], {}
    for lower_tier, tier in reversed(list(zip([0, *tiers], tiers))):
        pieces = [part for piece in remaining for part in _split_piece(piece, tier)]
        sequences = _pack_best_fit_decreasing(
            [piece for piece in pieces if piece.length > lower_tier], tier
        )
        plan[tier], remaining = _filled(
            sequences,
            sorted(piece for piece in pieces if piece.length <= lower_tier),
            tier,
        )
    if remaining:
        plan[tiers[0]].append(remaining)
    return plan


def _split_piece(piece: Piece, max_length: int) -> Iterator[Piece]:
    while piece.length > max_length:
        head, piece = piece.cut(max_length)
        yield head
    yield piece


def _pack_best_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Assign each piece, longest first, to the sequence with the least free space that still fits it."""
    sequences, open_bins = [], []
    for piece in sorted(pieces, reverse=True):
        bin_index = bisect_left(open_bins, (piece.length, 0))
        free_space, sequence_index = (
            open_bins.pop(bin_index)
            if bin_index < len(open_bins)
            else (capacity, len(sequences))
        )
        if sequence_index == len(sequences):
            sequences.append([])
        sequences[sequence_index].append(piece)
        if free_space > piece.length:
            insort(open_bins, (free_space - piece.length, sequence_index))
    return sequences


def _filled(
    sequences: list[list[Piece]], remaining: list[Piece], capacity: int
) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences to capacity and return the full sequences and the pieces left over for shorter tiers.

    Free space is filled with the longest piece that fits from `remaining`, which must be sorted. If none fits, the
    shortest piece is split and its head is used. When no pieces remain, the emptiest sequence is unpacked to fill the
    others.
    """
    pending = sorted(sequences, key=_count_tokens)
    full = []
    while pending:
        sequence = pending.pop()
        free_space = capacity - _count_tokens(sequence)
        while free_space:
            if not remaining and not pending:
                return full, sequence
            remaining = remaining or sorted(pending.pop(0))
            piece = remaining.pop(
                max(0, bisect_right(remaining, (free_space, math.inf)) - 1)
            )
            if piece.length > free_space:
                piece, tail = piece.cut(free_space)
                insort(remaining, tail)
            sequence.append(piece)
            free_space -= piece.length
        full.append(sequence)
    return full, remaining


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _attention_cost(sequence: list[Piece]) -> int:
    return sum(piece.length**2 for piece in sequence)


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches_by_bytes(batches, "ids"):
        buffer.append(batch)
        buffered_bytes += batch.nbytes + _ROW_BYTES * len(batch)
        if buffered_bytes >= _POOL_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    pool: pa.RecordBatch,
    id_type: str,
    eos_id: int,
    tiers,
    sequences_per_step: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Pack one pool and return its pieces in sequence order. A step's id is the id of its first sequence."""
    data, byte_offsets = byte_view(pool["ids"])
    ends = byte_offsets[1:] // np.dtype(id_type).itemsize
    ids = np.insert(data.view(id_type).astype("<u4"), ends, eos_id)
    doc_tokens = np.diff(ends, prepend=0) + 1

    sequences, sequence_tiers, sequence_steps = [], [], []
    for tier, tier_sequences in plan_sequences(doc_tokens.tolist(), tiers).items():
        sequence_steps += [
            len(sequences) + i - i % sequences_per_step
            for i in range(len(tier_sequences))
        ]
        sequence_tiers += [tier] * len(tier_sequences)
        sequences += sorted(tier_sequences, key=_attention_cost, reverse=True)

    lengths, doc_indices, starts = np.array(
        [piece for sequence in sequences for piece in sequence]
    ).T
    piece_counts = np.array([len(sequence) for sequence in sequences])
    sequence_indices = lengths_to_row_indices(piece_counts)
    piece_offsets = lengths_to_offsets(lengths)
    source_offsets = lengths_to_offsets(doc_tokens)[doc_indices] + starts
    return pa.record_batch(
        {
            "id": pool["id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": binary_array(
                np.concatenate(
                    [
                        ids[offset : offset + size]
                        for offset, size in zip(source_offsets, lengths)
                    ]
                ),
                lengths,
            ),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_offsets[:-1]
            - piece_offsets[lengths_to_offsets(piece_counts)[sequence_indices]],
            "tier": np.array(sequence_tiers, np.int32)[sequence_indices],
            "step": first_sequence_id + np.array(sequence_steps)[sequence_indices],
            "copy_id": pool["copy_id"].take(doc_indices),
        }
    )
