"""Interpolated modified Kneser-Ney smoothing for a single shard of n-gram counts.

An n-gram is encoded as one integer of bit-packed word IDs, with the predicted word in the lowest bits. If any ID is too
large to fit, the array holds one row of word IDs per n-gram. In both encodings, sorted n-grams are grouped by context.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from wattbook.llm.arrays import lookup_sorted, run_offsets

WORD_BITS = 21
WORD_MASK = (1 << WORD_BITS) - 1

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

NgramCounts = tuple[np.ndarray, np.ndarray]
_MERGE_THRESHOLD = 1 << 21


def encode_ngrams(*word_columns: np.ndarray) -> np.ndarray:
    if any(word_ids.max(initial=0) > WORD_MASK for word_ids in word_columns):
        return np.stack(word_columns, axis=1, dtype=np.int64)
    keys = np.zeros(len(word_columns[0]), np.int64)
    for word_ids in word_columns:
        keys = keys << WORD_BITS | word_ids
    return keys


def decode_ngrams(ngrams: np.ndarray, order: int) -> list[np.ndarray]:
    if ngrams.ndim == 2:
        return list(ngrams.T)
    return [
        ngrams >> (WORD_BITS * position) & WORD_MASK
        for position in reversed(range(order))
    ]


def _get_contexts(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[:, :-1] if ngrams.ndim == 2 else ngrams >> WORD_BITS


def _concat_ngrams(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate n-gram arrays of the same order, using the row encoding if any of them does."""
    if order := max((part.shape[1] for part in parts if part.ndim == 2), default=0):
        parts = [
            part if part.ndim == 2 else np.stack(decode_ngrams(part, order), axis=1)
            for part in parts
        ]
    return np.concatenate(parts)


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return integer keys that preserve the relative ordering of the given n-grams."""

    def rank_large_values(values: np.ndarray) -> np.ndarray:
        values, is_large = values.copy(), values > WORD_MASK
        values[is_large] = (
            WORD_MASK + 1 + np.unique(values[is_large], return_inverse=True)[1]
        )
        return values

    if ngrams.ndim == 1:
        return ngrams
    keys = ngrams[:, 0]
    for word_ids in map(rank_large_values, ngrams.T[1:]):
        keys = rank_large_values(keys) * (word_ids.max(initial=0) + 1) + word_ids
    return keys


def _lookup_ngrams(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    if 2 in (keys.ndim, queries.ndim):
        keys, queries = np.split(
            _to_sort_keys(_concat_ngrams([keys, queries])), [len(keys)]
        )
    return lookup_sorted(keys, values, queries, default)


def count_ngrams(ngrams: np.ndarray) -> NgramCounts:
    if ngrams.ndim == 2:
        _, first_indices, counts = np.unique(
            _to_sort_keys(ngrams), return_index=True, return_counts=True
        )
        return ngrams[first_indices], counts
    ngrams = np.sort(ngrams)
    offsets = run_offsets(ngrams)
    return ngrams[offsets[:-1]], np.diff(offsets)


def merged(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    """Sum partial counts by n-gram. Memory scales with the number of distinct n-grams, not the number of inputs."""

    def sum_counts(buffer: list[NgramCounts]) -> NgramCounts:
        ngrams = _concat_ngrams([part[0] for part in buffer])
        counts = np.concatenate([part[1] for part in buffer])
        keys = _to_sort_keys(ngrams)
        sort_indices = np.argsort(keys, kind="stable")
        run_starts = run_offsets(keys[sort_indices])[:-1]
        return ngrams[sort_indices[run_starts]], np.add.reduceat(
            counts[sort_indices], run_starts
        )

    buffer, num_pending = [(np.empty(0, np.int64),) * 2], 0
    for part in partial_counts:
        buffer.append(part)
        num_pending += len(part[0])
        if num_pending > _MERGE_THRESHOLD:
            buffer, num_pending = [sum_counts(buffer)], 0
    return sum_counts(buffer)


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with a count of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ using Chen and Goodman's formula."""
    if not count_freqs.all():
        return np.array(FALLBACK_DISCOUNTS)
    count = np.arange(1, 4)
    estimate = (
        count
        - (count + 1)
        * count_freqs[0]
        / (count_freqs[0] + 2 * count_freqs[1])
        * count_freqs[1:]
        / count_freqs[:-1]
    )
    return np.array([0.0, *estimate] if (estimate > 0).all() else FALLBACK_DISCOUNTS)


class Unigrams:
    """The model's lowest order. Needs no word IDs, only the number of words (`count_freqs`) per distinct `count`."""

    def __init__(self, count: np.ndarray, count_freqs: np.ndarray, vocab_size: int):
        self._discount = discounts(
            np.array([count_freqs[count == k].sum() for k in range(1, 5)])
        )
        self._total = max(1, int(count @ count_freqs))
        backoff_weight = (
            self._discount[np.minimum(count, 3)] @ count_freqs / self._total
            if len(count)
            else 1.0
        )
        self._even_share = backoff_weight / vocab_size

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return discounted probabilities for words with these counts, interpolated with a uniform distribution."""
        return (
            counts - self._discount[np.minimum(counts, 3)]
        ) / self._total + self._even_share


def context_totals(ngrams: np.ndarray, counts: np.ndarray, order: int) -> NgramCounts:
    """Return each context's total count and its number of continuations seen once, twice and three or more times.

    These are encoded as the counts of word IDs 0 to 3 after the context, so `merged` can combine them across shards.
    """
    run_starts = run_offsets(_to_sort_keys(_get_contexts(ngrams)))[:-1]
    stats = [
        np.add.reduceat(x, run_starts, dtype=np.int64)
        for x in (counts, counts == 1, counts == 2, counts > 2)
    ]
    context_columns = (
        np.repeat(word_ids, 4)
        for word_ids in decode_ngrams(ngrams[run_starts], order)[:-1]
    )
    return (
        encode_ngrams(*context_columns, np.tile(np.arange(4), len(run_starts))),
        np.stack(stats, axis=1).ravel(),
    )


class NgramLevel:
    """One shard of a single model order: a subset of its n-grams and the global `context_totals` of their contexts."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        totals: NgramCounts,
        discount: np.ndarray,
    ):
        self._grams = ngrams
        self._kept = counts - discount[np.minimum(counts, 3)]
        self._contexts, (total, *continuation_counts) = (
            _get_contexts(totals[0][::4]),
            totals[1].reshape(-1, 4).T,
        )
        backoff_mass = sum(
            num_words * amount
            for num_words, amount in zip(continuation_counts, discount[1:])
        )
        # The last entry is a sentinel for unseen contexts.
        self._total = np.append(total, 1)
        self._freed = np.append(backoff_mass, 1)

    def probabilities(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each n-gram's discounted probability, interpolated with the next lower order."""
        sort_indices = np.argsort(_to_sort_keys(ngrams))
        discounted_counts = np.empty(len(ngrams))
        context_indices = np.empty(len(ngrams), np.int64)
        discounted_counts[sort_indices] = _lookup_ngrams(
            self._grams, self._kept, ngrams[sort_indices], 0.0
        )
        context_indices[sort_indices] = _lookup_ngrams(
            self._contexts,
            np.arange(len(self._contexts)),
            _get_contexts(ngrams[sort_indices]),
            -1,
        )
        return (
            discounted_counts + self._freed[context_indices] * lower_order_probs
        ) / self._total[context_indices]


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns to bytes, grouping bytes of equal significance for compression."""
    table = np.stack(columns).astype("<i8", copy=False)
    byte_width = max(1, (int(table.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    planes = (
        table.view(np.uint8)
        .reshape(*table.shape, 8)[:, :, :byte_width]
        .transpose(0, 2, 1)
    )
    return np.array(planes.shape, "<u4").tobytes() + pa.compress(
        planes.copy().ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    num_columns, byte_width, num_rows = np.frombuffer(packed, "<u4", 3).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[12:], num_columns * byte_width * num_rows, "zstd"),
        np.uint8,
    )
    table = np.zeros((num_columns, num_rows, 8), np.uint8)
    for byte_index in range(byte_width):
        table[:, :, byte_index] = planes.reshape(num_columns, byte_width, num_rows)[
            :, byte_index
        ]
    return table.view("<i8")[:, :, 0]


def pack_counts(ngrams: np.ndarray, counts: np.ndarray, order: int) -> bytes:
    """Serialize sorted n-gram counts, delta-encoding each word ID against the previous n-gram if the prefixes match."""
    delta_columns = []
    same_prefix = np.ones(len(ngrams), bool)
    for word_ids in decode_ngrams(ngrams, order):
        deltas = np.diff(word_ids, prepend=0)
        delta_columns.append(np.where(same_prefix, deltas, word_ids))
        same_prefix &= deltas == 0
    return pack(*delta_columns, counts)


def unpack_counts(packed: bytes) -> NgramCounts:
    *delta_columns, counts = unpack(packed)
    word_columns = []
    prefix_changed = np.zeros(len(counts), bool)
    for deltas in delta_columns:
        # The cumulative sum may overflow, but its differences remain correct.
        running_total = np.cumsum(deltas)
        run_starts = np.maximum.accumulate(np.arange(len(deltas)) * prefix_changed)
        word_columns.append(running_total - (running_total - deltas)[run_starts])
        prefix_changed |= deltas != 0
    return encode_ngrams(*word_columns), counts
