"""N-gram counting with the stripes pattern: each prefix maps to counts of its next words (Lin and Dyer, 2010).

The end of a text segment also counts as a next word. After the stripes from all tasks are summed element-wise, a
stripe's total is the frequency of its prefix, its entries are the counts of the n-grams one word longer, and its
largest entry shows how much of the prefix's frequency a single such n-gram accounts for.

Stripes are shuffled once, packed many to a row. The few skewed prefixes with too many next words for one task are
detected on a sample and sliced by next word. The sample is only used for load balancing: all counts are exact and cover
the full input. A very common n-gram is still emitted by every chunk, so tasks aggregate incrementally as rows arrive.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
)
from wattbook.llm.batches import (
    binary_array,
    byte_view,
    columns,
    split_batches_by_bytes,
)
from wattbook.llm.frames import Workspace
from wattbook.llm.words import (
    Words,
    ascii_lower,
    between,
    is_any_of,
    is_space,
    is_section_start,
)
from wattbook.session import get_shuffle_partitions

SHARD_ENTRIES = 1 << 20
MAX_SLICED_PREFIXES = 1 << 20

# Segment delimiters, in addition to line breaks. N-grams never span a delimiter.
PUNCTUATION = b".,;:!?"

_PORTION_BYTES = 2 << 20
_SLICES_PER_SHARD = 4
_SHARDS_PER_TASK = 8
_SAMPLED_PER_SHARD = 256
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_BUNDLES = "shard int, lang string, sliced boolean, prefixes binary, widths binary, followers binary, counts binary"
_KIND = ("shard", "lang", "sliced")
_MERGED = "lang string, prefix binary, total long, largest long, next map<binary,long>"


def frequent_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    workspace: Workspace,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return the merged stripes for prefixes shorter than `max_words` that occur at least `min_count` times.

    `texts` has the columns `lang` and `text`. In the result, `prefix` has a space after each word, and the `total` of
    the empty prefix is the language's word count. `next` holds the next words seen at least `min_count` times, and
    `largest` is its maximum count, or 0 if it is empty. A sliced prefix spans several rows with disjoint next words,
    whose totals must be summed.
    """
    layout = _Layout.of(texts, max_words, shard_entries)
    get_layout = workspace.share(layout)

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_layout = get_layout()
        return (
            _Stripes.of(batch, max_words).bundled(task_layout)
            for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES)
        )

    shuffled = (
        texts.mapInArrow(build_bundles, _BUNDLES)
        .repartitionById(layout.tasks, "shard")
        .sortWithinPartitions(*_KIND)
    )
    merged = shuffled.mapInArrow(
        partial(_merge_stripes, least=min_count, shard_entries=shard_entries), _MERGED
    )
    string_casts = {
        "prefix": F.col("prefix").cast("string"),
        "next": F.col("next").cast("map<string,long>"),
    }
    return workspace.table(merged.withColumns(string_casts))


@dataclass(frozen=True)
class _Layout:
    """Partitioning plan for the shuffle. Both `tasks` and `shards` scale with the input size.

    `hashes` holds the sorted hashes of the skewed prefixes, and `slices` the number of slices for each.
    """

    tasks: int
    shards: int
    hashes: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, max_words: int, shard_entries: int) -> "_Layout":
        stride = max(1, math.isqrt(shard_entries // _SAMPLED_PER_SHARD))

        def sample_prefix_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES):
                stripes = _Stripes.of(batch, max_words)
                yield pa.record_batch(
                    {"hash": stripes.hashes[stripes.stripe[::stride]]}
                )

        sample = texts.sample(1 / stride, seed=0).mapInArrow(
            sample_prefix_hashes, "hash long"
        )
        prefix_loads = sample.rollup("hash").agg(
            (F.count("*") * stride**2 / shard_entries).alias("load")
        )
        skewed = (
            prefix_loads.filter(F.col("load") * _SLICES_PER_SHARD > 1)
            .orderBy(F.desc("load"))
            .limit(MAX_SLICED_PREFIXES)
        )
        skewed = skewed.toArrow()
        hashes, loads = columns(skewed.drop_null().sort_by("hash"), "hash", "load")
        total_load = pc.max(skewed["load"]).as_py() or 1
        num_tasks = max(
            get_shuffle_partitions(texts.sparkSession),
            math.ceil(total_load / _SHARDS_PER_TASK),
        )
        return cls(
            num_tasks,
            num_tasks * math.ceil(total_load / num_tasks),
            hashes,
            np.ceil(loads * _SLICES_PER_SHARD).astype(np.int64),
        )


@dataclass(frozen=True)
class _Stripes:
    """The stripes for one chunk of text, in columnar form.

    `language`, `prefixes` and `hashes` have one element per stripe. Entries are flattened into `stripe` (the stripe
    index), `follower` (the next word's index in `words`) and `count`. Each word has a trailing space, and the last
    word, a lone space, is the end-of-segment marker.
    """

    languages: pa.Array
    words: pa.Array
    word_hashes: np.ndarray
    language: np.ndarray
    prefixes: pa.Array
    hashes: np.ndarray
    stripe: np.ndarray
    follower: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, max_words: int) -> "_Stripes":
        data, offsets = byte_view(batch["text"])
        is_delimiter = is_any_of(data, PUNCTUATION) | between(data, 0x0A, 0x0D)
        word_mask = ~(is_delimiter | is_space(data))
        tokens = Words.cut(ascii_lower(data), offsets, word_mask)
        is_segment_start = is_section_start(offsets, word_mask, is_delimiter)
        word_ids, words = tokens.numbered()
        end_id = len(words)
        words = _append_suffixes(pa.concat_arrays([words, pa.array([b""])]), b" ")
        positions = np.arange(len(word_ids)) + np.cumsum(is_segment_start)
        stream = np.full(len(word_ids) + is_segment_start.sum() + 1, end_id)
        stream[positions] = word_ids

        encoded_langs = batch["lang"].dictionary_encode()
        word_hashes = _hash_values(words)
        prefix_ids = np.repeat(
            encoded_langs.indices.to_numpy().astype(np.int64), tokens.per_text
        )
        languages = encoded_langs.dictionary
        lang_ids = np.arange(len(languages))
        hashes = _hash_values(languages)
        level_prefixes = pa.array([b""] * len(languages))
        totals = np.bincount(prefix_ids, minlength=len(languages))
        levels = [
            (
                lang_ids,
                hashes,
                lang_ids,
                np.full(len(languages), end_id),
                totals,
                level_prefixes,
            )
        ]
        num_stripes = len(languages)
        for prefix_length in range(max_words):
            keys = prefix_ids * len(words) + stream[positions]
            keys, entry_ids, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            stripe_ids, follower_ids = np.divmod(keys, len(words))
            if prefix_length:
                levels.append(
                    (
                        lang_ids,
                        hashes,
                        num_stripes + stripe_ids,
                        follower_ids,
                        counts,
                        level_prefixes,
                    )
                )
                num_stripes += len(level_prefixes)
            if prefix_length + 1 < max_words:
                # Entries that do not end a segment become the prefixes of the next level.
                can_extend = follower_ids != end_id
                stripe_ids = stripe_ids[can_extend]
                follower_ids = follower_ids[can_extend]
                is_active = can_extend[entry_ids]
                prefix_ids = (np.cumsum(can_extend) - 1)[entry_ids[is_active]]
                positions = positions[is_active] + 1
                lang_ids = lang_ids[stripe_ids]
                hashes = hashes[stripe_ids] * _MIXER + word_hashes[follower_ids]
                level_prefixes = _append_suffixes(
                    level_prefixes.take(stripe_ids), words.take(follower_ids)
                )
        *numeric_columns, level_prefixes = zip(*levels)
        lang_ids, hashes, *entry_columns = map(np.concatenate, numeric_columns)
        prefixes = pa.concat_arrays(level_prefixes)
        return cls(
            languages,
            words,
            _to_non_negative(word_hashes),
            lang_ids,
            prefixes,
            _to_non_negative(hashes),
            *entry_columns
        )

    def bundled(self, layout: _Layout) -> pa.RecordBatch:
        """Pack the stripes into one row per (`shard`, `lang`, `sliced`) key. Prefixes are newline-terminated."""
        num_slices = lookup_sorted(layout.hashes, layout.slices, self.hashes, 1)[
            self.stripe
        ]
        is_sliced = num_slices > 1
        shard_keys = self.hashes[self.stripe]
        shard_keys[is_sliced] += (
            self.word_hashes[self.follower[is_sliced]] % num_slices[is_sliced]
        )
        bundle_ids = (
            shard_keys % layout.shards * len(self.languages)
            + self.language[self.stripe]
        ) * 2 + is_sliced
        order = np.argsort(
            bundle_ids.astype(np.min_scalar_type(bundle_ids.max())), kind="stable"
        )
        bundle_ids = bundle_ids[order]
        stripe_ids = self.stripe[order]
        bundle_offsets = run_offsets(bundle_ids)
        stripe_offsets = run_offsets(bundle_ids, stripe_ids)
        bundle_stripe_offsets = np.searchsorted(stripe_offsets, bundle_offsets)
        first_entries = order[bundle_offsets[:-1]]
        return pa.record_batch(
            {
                "shard": (shard_keys[first_entries] % layout.shards).astype(np.int32),
                "lang": self.languages.take(self.language[self.stripe[first_entries]]),
                "sliced": is_sliced[first_entries],
                "prefixes": _concat_groups(
                    _append_suffixes(
                        self.prefixes.take(stripe_ids[stripe_offsets[:-1]]), b"\n"
                    ),
                    bundle_stripe_offsets,
                ),
                "widths": binary_array(
                    np.diff(stripe_offsets).astype(np.int32),
                    np.diff(bundle_stripe_offsets),
                ),
                "followers": _concat_groups(
                    self.words.take(self.follower[order]), bundle_offsets
                ),
                "counts": binary_array(
                    self.count[order].astype(np.int32), np.diff(bundle_offsets)
                ),
            }
        )


@dataclass(frozen=True)
class _Counters:
    """Aggregation buffer for stripes. Each entry has a `stripe` index into `prefixes`, a next word and a count."""

    prefixes: pa.Array
    stripe: np.ndarray
    followers: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, bundles: pa.RecordBatch) -> "_Counters":
        widths, counts = (
            byte_view(bundles[name])[0].view(np.int32) for name in ("widths", "counts")
        )
        prefixes = _split_after(bundles["prefixes"], b"\n")
        followers = _split_after(bundles["followers"], b" ")
        return cls(prefixes, lengths_to_row_indices(widths), followers, counts)

    def rows(self, language: str, least: int) -> pa.RecordBatch:
        """Return one row per already merged stripe, keeping the next words with a count of `least` or more."""
        num_stripes = len(self.prefixes)
        frequent = np.flatnonzero(
            (self.counts >= least) & (pc.binary_length(self.followers).to_numpy() > 1)
        )
        frequent = frequent[np.argsort(self.stripe[frequent])]
        stripe_ids = self.stripe[frequent]
        counts = self.counts[frequent]
        max_counts = np.zeros(num_stripes, np.int64)
        np.maximum.at(max_counts, stripe_ids, counts)
        offsets = lengths_to_offsets(
            np.bincount(stripe_ids, minlength=num_stripes)
        ).astype(np.int32)
        words = pc.binary_slice(self.followers.take(frequent), 0, -1)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, num_stripes),
                "prefix": pc.binary_slice(self.prefixes, 0, -1),
                "total": np.bincount(self.stripe, self.counts).astype(np.int64),
                "largest": max_counts,
                "next": pa.MapArray.from_arrays(offsets, words, pa.array(counts)),
            }
        )


def _merge_stripes(
    batches: Iterator[pa.RecordBatch], least: int, shard_entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge the stripes of bundles sorted by `_KIND`. Slices only have partial totals, so they are never pruned."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(*columns(batch, *_KIND)))
    )
    for (_, language, is_sliced), bundles in groupby(
        runs, lambda run: [run[name][0].as_py() for name in _KIND]
    ):
        parts = _partial_aggregate(map(_Counters.of, bundles), shard_entries)
        yield _added(parts, 0 if is_sliced else least).rows(language, least)


def _partial_aggregate(
    parts: Iterable[_Counters], shard_entries: int
) -> list[_Counters]:
    """Merge parts incrementally, capping the buffer at about twice the larger of `shard_entries` and the distinct count."""
    buffered, num_entries, num_distinct = [], 0, 0
    for part in parts:
        if num_entries > 2 * max(shard_entries, num_distinct):
            buffered = [_added(buffered)]
            num_entries = num_distinct = len(buffered[0].counts)
        buffered.append(part)
        num_entries += len(part.counts)
    return buffered


def _added(parts: list[_Counters], least: int = 0) -> _Counters:
    """Sum the stripes element-wise and drop those whose total is below `least`."""
    prefixes = pa.concat_arrays([part.prefixes for part in parts]).dictionary_encode()
    part_offsets = lengths_to_offsets([len(part.prefixes) for part in parts])
    stripe_ids = prefixes.indices.to_numpy()[
        np.concatenate(
            [offset + part.stripe for offset, part in zip(part_offsets, parts)]
        )
    ]
    counts = np.concatenate([part.counts for part in parts])
    stripe_mask = np.bincount(stripe_ids, counts) >= least
    entry_mask = stripe_mask[stripe_ids]

    followers = (
        pa.concat_arrays([part.followers for part in parts])
        .filter(entry_mask)
        .dictionary_encode()
    )
    base = max(1, len(followers.dictionary))
    entry_keys = pa.array(
        (np.cumsum(stripe_mask) - 1)[stripe_ids[entry_mask]] * base
        + followers.indices.to_numpy()
    ).dictionary_encode()
    sums = np.bincount(entry_keys.indices.to_numpy(), counts[entry_mask]).astype(
        np.int64
    )
    stripe_ids, follower_ids = np.divmod(entry_keys.dictionary.to_numpy(), base)
    return _Counters(
        prefixes.dictionary.filter(stripe_mask),
        stripe_ids,
        followers.dictionary.take(follower_ids),
        sums,
    )


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(values),
    )


def _to_non_negative(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 8).view(np.int64)


def _append_suffixes(values: pa.Array, suffixes: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(values, suffixes, b"")


def _concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = byte_view(values)
    return binary_array(data, np.diff(offsets[group_offsets]))


def _split_after(values: pa.Array, delimiter: bytes) -> pa.Array:
    data, _ = byte_view(values)
    return binary_array(
        data, np.diff(np.flatnonzero(data == ord(delimiter)), prepend=-1)
    )
