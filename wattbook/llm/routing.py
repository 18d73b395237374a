"""Multi-stage shuffle that routes billions of small records to slots in packed blocks.

The cost is nearly independent of the number of slots. With many slots, splitting each buffer into one block per slot
would degenerate to one block per record, so each task writes to at most FAN_OUT targets. Above that limit, records are
first routed to a range of slots, then rebuffered and partitioned again: two hops reach 262,144 slots and three reach
134 million.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattbook.llm.arrays import run_offsets

FAN_OUT = 512
RECORDS_AT_ONCE = 1 << 19

_SCHEMA = "slot int, parts array<binary>"

# A columnar batch: one array per column, all of equal length.
Records = list[np.ndarray]
Producer = Callable[[Iterator[pa.RecordBatch]], Iterator[Records]]


class Codec(NamedTuple):
    """Functions that serialize records to block parts and deserialize them again.

    `addresser` is called once per task to create the function that maps records to slots.
    """

    pack: Callable[[Records], list[bytes]]
    unpack: Callable[[list[bytes]], Records]
    addresser: Callable[[], Callable[[Records], np.ndarray]]


def route_records(
    source: DataFrame, produce: Producer, codec: Codec, num_slots: int
) -> DataFrame:
    """Apply `produce` to the source rows and route the resulting records into blocks (`slot`, `parts`)."""
    for span in spans(num_slots)[:-1]:
        blocks = source.mapInArrow(
            partial(_pack_routed_blocks, produce, codec, span), _SCHEMA
        )
        source = blocks.hint("rebalance", "slot").sortWithinPartitions("slot")
        produce = partial(_unpack_routed_blocks, codec)
    return source.mapInArrow(partial(_pack_routed_blocks, produce, codec, 1), _SCHEMA)


def spans(num_slots: int) -> list[int]:
    """Return the number of slots per target at each hop."""
    num_hops = max(1, math.ceil(math.log(num_slots, FAN_OUT)))
    return [
        math.ceil(num_slots ** (1 / num_hops)) ** power
        for power in reversed(range(num_hops))
    ]


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, in input order."""
    shifted_keys = keys - keys.min(initial=keys.max(initial=0))
    order = np.argsort(
        shifted_keys.astype(np.min_scalar_type(shifted_keys.max(initial=0))),
        kind="stable",
    )
    for start, end in pairwise(run_offsets(keys[order])):
        yield int(keys[order[start]]), order[start:end]


def group_sorted_rows(
    batches: Iterator[pa.RecordBatch], *key: str
) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Group pre-sorted rows by key, converting one row at a time because the values are large."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    return groupby(rows, lambda row: tuple(row[name] for name in key))


def rebatch_records(
    blocks: Iterator[Records], batch_size: int = RECORDS_AT_ONCE
) -> Iterator[Records]:
    """Concatenate blocks into batches of roughly `batch_size` records."""
    buffer, num_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        num_buffered += len(block[0])
        if num_buffered >= batch_size:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, num_buffered = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _pack_routed_blocks(
    produce: Producer, codec: Codec, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"slot": pa.int32(), "parts": pa.list_(pa.binary())})
    get_slots = codec.addresser()
    for records in produce(batches):
        targets = group_indices_by_key(get_slots(records) // span)
        blocks = [
            {"slot": target, "parts": codec.pack([column[idx] for column in records])}
            for target, idx in targets
        ]
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _unpack_routed_blocks(
    codec: Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for _, rows in group_sorted_rows(batches, "slot"):
        yield from rebatch_records(
            (codec.unpack(row["parts"]) for row in rows), 3 * RECORDS_AT_ONCE
        )
