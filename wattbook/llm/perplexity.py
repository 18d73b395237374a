"""Quality filter based on each text's perplexity under a Kneser-Ney trigram model trained on trusted text.

N-gram counts stay distributed. They are sharded by the word preceding the predicted word. Both the trigram and bigram
contexts end in that word, so a single shard can compute a token's full probability. Infrequent words share a shard. To
handle skew, a frequent word is split over a grid of shards: the word before it selects the row and the predicted word
the column. Bigram counts are replicated within a column, and trigram context totals within a row. Scoring joins each
token with its shard's counts. Counts, tokens and costs (negative log-probabilities) are shuffled as compressed blocks
(see `routing`).

The vocabulary size is also unbounded. Only the most frequent (*listed*) words are broadcast. The remaining *rare* words
stay in a table with their unigram counts and are joined to the texts that contain them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm import kneser_ney as kn
from wattbook.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from wattbook.llm.batches import columns, list_array, list_view, split_batches_by_bytes
from wattbook.llm.frames import ROW_KEY, Workspace, broadcast_if_small, row_key
from wattbook.llm.routing import (
    Codec,
    Producer,
    Records,
    rebatch_records,
    route_records,
    group_sorted_rows,
)
from wattbook.llm.words import split_lowercase_words
from wattbook.session import get_shuffle_partitions

MAX_VOCABULARY_SIZE = 1 << 20
TOKENS_PER_SHARD = 1 << 20
KEEP_QUANTILE = 0.9
PASSES = 2
FOLDS = 2
MAX_BROADCAST_IDS = 4_000_000

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_FIRST_RARE_WORD_ID = kn.WORD_MASK + 1
_CHUNK_BYTES = 4 << 20
_COST_SCALE = 1 << 20
_LOAD_SAMPLING = 32
_LEVELS_PER_NAT = 1000

# A block of n-gram counts or context `totals`. Only fully aggregated blocks have `readers`, the shards that need them.
_BLOCK_SCHEMA = "shard int, order int, totals boolean, counts binary, readers array<int>, of_counts array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """Maps the hashes of broadcast words to word ids (`numbers`), and word ids to shards.

    A word's contexts occupy `spread` shards starting at `home`, laid out as a grid that is `columns` wide. Rare word
    contexts are distributed across the last `rare_shards` shards.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    home: np.ndarray
    spread: np.ndarray
    columns: np.ndarray
    unknown_words: int
    rare_words: int
    rare_shards: int

    @property
    def listed_shards(self) -> int:
        return int(self.home[-1] + self.spread[-1])

    @property
    def shards(self) -> int:
        return self.listed_shards + self.rare_shards

    def listed_numbers(self, hashes: np.ndarray) -> np.ndarray:
        sort_order = np.argsort(hashes)
        word_ids = np.empty(len(hashes), np.int32)
        word_ids[sort_order] = lookup_sorted(
            self.hashes, self.numbers, hashes[sort_order], _UNKNOWN
        )
        return word_ids

    def trigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Records]:
        """Return each token's row index and trigram word ids, including an end token for every text with tokens."""
        words = split_lowercase_words(batch["text"], punctuation=True)
        local_ids, hashes = words.hashed()
        word_ids = self.listed_numbers(hashes)
        if self.rare_words:
            word_ids = np.maximum(
                word_ids,
                _lookup_rare_words(batch, "number", "hash", hashes.view(np.int64)),
            )
        end_offsets = lengths_to_offsets(words.per_text)[1:][words.per_text > 0]
        third = np.insert(word_ids[local_ids], end_offsets, _BOUNDARY)
        second = np.roll(third, 1)
        first = np.where(second == _BOUNDARY, _BOUNDARY, np.roll(third, 2))
        return lengths_to_row_indices(words.per_text + (words.per_text > 0)), [
            first,
            second,
            third,
        ]

    def shards_of(self, records: Records) -> np.ndarray:
        """Return the shard of each record. The first three columns must be the trigram's word ids."""
        first, second, third = records[:3]
        base_shard, n_shards, width = (
            array.take(second, mode="clip")
            for array in (self.home, self.spread, self.columns)
        )
        shard = base_shard + first % (n_shards // width) * width + third % width
        if self.rare_words:
            is_rare = second >= _FIRST_RARE_WORD_ID
            shard[is_rare] = self.listed_shards + second[is_rare] % self.rare_shards
        return shard

    def readers(self, shard: int, order: int, is_totals: bool) -> range:
        """Return the shards that read this shard's counts or context totals: itself, or its row, column or grid."""
        if shard >= self.listed_shards or order == 3 and not is_totals:
            return range(shard, shard + 1)
        word_id = np.searchsorted(self.home, np.int32(shard), "right") - 1
        base_shard, n_shards, width = (
            int(array[word_id]) for array in (self.home, self.spread, self.columns)
        )
        column = (shard - base_shard) % width
        if order == 3:
            return range(shard - column, shard - column + width)
        return (
            range(base_shard, base_shard + n_shards)
            if is_totals
            else range(base_shard + column, base_shard + n_shards, width)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sharded Kneser-Ney trigram model.

    `counts` holds packed trigram and bigram counts and context totals, each with the shards that read it. Only
    `listed`, the unigram counts of the broadcast words, is fully in memory. `rare` holds the hash, id and count of
    every other word.
    """

    vocabulary: Vocabulary
    counts: DataFrame
    listed: np.ndarray
    rare: DataFrame | None
    unigrams: kn.Unigrams
    discounts: dict[int, np.ndarray]


def select_trusted_documents(
    documents: DataFrame, labels: DataFrame, id_column="doc_id", label_column="quality"
) -> DataFrame:
    """Return the labelled documents whose labels are all positive. Null labels are ignored."""
    doc_labels = labels.groupBy(id_column).agg(
        F.min(F.col(label_column).cast("boolean")).alias("good")
    )
    trusted_ids = broadcast_if_small(
        doc_labels.filter("good").select(id_column), MAX_BROADCAST_IDS
    )
    return documents.join(trusted_ids, id_column, "left_semi")


def train_language_model(
    trusted_documents: DataFrame,
    vocabulary_size: int = MAX_VOCABULARY_SIZE,
    text_column: str = "text",
    tokens_per_shard: int = TOKENS_PER_SHARD,
    within: Workspace | None = None,
) -> LanguageModel:
    """Train a model by counting every trigram in the trusted texts. Tokens are lowercased words and punctuation runs.

    The vocabulary contains every token that occurs at least twice. Singletons estimate the out-of-vocabulary
    probability: they are counted as one unknown token and share its probability equally. Null and blank texts are
    ignored, and duplicate texts are counted each time. With no training text, the distribution is uniform.

    At most `vocabulary_size` words are broadcast and the rest are joined, so the value does not affect results. If a
    workspace is passed as `within`, the model is only valid for the lifetime of that workspace.
    """
    if not 0 < vocabulary_size <= kn.WORD_MASK - _FIRST_WORD:
        raise ValueError(f"a vocabulary lists 1 to {kn.WORD_MASK - _FIRST_WORD} words")
    texts = trusted_documents.select(F.make_valid_utf8(text_column).alias("text"))
    with Workspace(trusted_documents.sparkSession, "language-model") as workspace:
        vocabulary, rare_words = _build_vocabulary(
            texts, vocabulary_size, tokens_per_shard, workspace
        )
        get_vocabulary = workspace.share(vocabulary)
        materialize = within.table if within else workspace.result

        def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
            task_vocabulary = get_vocabulary()
            return (
                task_vocabulary.trigrams(batch)[1]
                for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES)
            )

        def aggregate_by_shard(blocks: DataFrame) -> DataFrame:
            partitioned = blocks.repartition("shard").sortWithinPartitions(
                "shard", "order", "totals"
            )
            return partitioned.mapInArrow(
                lambda batches: _sum_blocks(batches, get_vocabulary()), _BLOCK_SCHEMA
            )

        codec = Codec(
            _pack_trigrams, _unpack_trigrams, lambda: get_vocabulary().shards_of
        )
        blocks = route_records(
            _with_rare_words(texts, get_vocabulary, rare_words, workspace),
            extract_trigrams,
            codec,
            vocabulary.shards,
        )
        trigrams = materialize(
            aggregate_by_shard(
                blocks.selectExpr(
                    "slot AS shard", "3 AS order", "false AS totals", "parts[0] counts"
                )
            )
        )
        bigrams = materialize(aggregate_by_shard(trigrams.filter("readers IS NULL")))
        context_totals = materialize(
            aggregate_by_shard(bigrams.filter("readers IS NULL AND totals"))
        )
        partial_counts = (
            bigrams.filter("order = 1")
            .select("counts")
            .mapInArrow(_unpack_unigram_rows, "number long, count long")
        )
        unigram_counts = workspace.table(
            partial_counts.groupBy("number").agg(F.sum("count").alias("count"))
        )
        unigrams = kn.Unigrams(
            *_frequency_spectrum(unigram_counts),
            len(vocabulary.home) + vocabulary.rare_words,
        )
        word_ids, counts = columns(
            unigram_counts.filter(F.col("number") < _FIRST_RARE_WORD_ID).toArrow(),
            "number",
            "count",
        )
        if rare_words is not None:
            rare_words = materialize(rare_words.join(unigram_counts, "number"))

    listed_counts = np.zeros(len(vocabulary.home), np.int64)
    listed_counts[word_ids] = counts
    final_blocks = (
        trigrams.union(bigrams).union(context_totals).filter("readers IS NOT NULL")
    )
    return LanguageModel(
        vocabulary,
        final_blocks.drop("shard", "of_counts"),
        listed_counts,
        rare_words,
        unigrams,
        _estimate_discounts(final_blocks),
    )


def compute_perplexities(
    documents: DataFrame,
    model: LanguageModel,
    id_column="doc_id",
    text_column="text",
    passes: int = PASSES,
) -> DataFrame:
    """Compute the per-token `perplexity`, including the end token, for each distinct row key whose text has tokens.

    The corpus is joined with the counts in `passes` sequential chunks, so that shuffle storage holds only one chunk's
    tokens at a time. Costs are summed as integers, so results do not depend on the number of passes or partitions.
    """
    texts = documents.select(
        *row_key(id_column, text_column), F.make_valid_utf8(text_column).alias("text")
    )
    perplexity = F.exp(F.sum("cost") / F.sum("tokens") / _COST_SCALE).alias(
        "perplexity"
    )
    with Workspace(documents.sparkSession, "perplexity") as workspace:
        get_vocabulary = workspace.share(model.vocabulary)
        slots_per_shard = _estimate_tasks_per_shard(
            texts, get_vocabulary, model, passes, workspace
        )
        n_tasks = min(
            int(slots_per_shard.sum()),
            2 * get_shuffle_partitions(documents.sparkSession),
        )
        pass_results = []
        get_first_slots = workspace.share(lengths_to_offsets(slots_per_shard))
        counts = _replicate_counts_to_slots(model.counts, get_first_slots)
        scorer = _make_scorer(model, workspace)
        token_codec = Codec(
            _pack_tokens,
            _unpack_tokens,
            lambda: partial(_assign_slots, get_vocabulary(), get_first_slots()),
        )
        cost_codec = Codec(
            _pack_costs,
            _unpack_costs,
            lambda: lambda costs: (costs[0] + costs[1]) % n_tasks,
        )
        for pass_index in range(passes):
            pass_texts = texts.filter(F.pmod(F.xxhash64("id"), passes) == pass_index)
            with Workspace(documents.sparkSession, "rare-words") as pass_workspace:
                pass_texts = _with_rare_words(
                    pass_texts, get_vocabulary, model.rare, pass_workspace
                )
                tokens = route_records(
                    pass_texts,
                    lambda batches: _extract_token_records(batches, get_vocabulary()),
                    token_codec,
                    int(slots_per_shard.sum()),
                )
                tokens_and_counts = tokens.withColumns(
                    {"order": F.lit(0), "totals": F.lit(False)}
                ).unionByName(counts)
                partitioned = tokens_and_counts.repartitionById(
                    n_tasks, "slot"
                ).sortWithinPartitions("slot", F.desc("order"))
                cost_blocks = route_records(
                    partitioned, scorer, cost_codec, n_tasks
                ).repartition("slot")
                costs = cost_blocks.mapInArrow(
                    _sum_costs, "id long, digest long, tokens long, cost long"
                )
                pass_results.append(
                    workspace.result(costs.groupBy(*ROW_KEY).agg(perplexity))
                )
    return reduce(DataFrame.union, pass_results)


def evaluate_perplexity(
    documents: DataFrame,
    model: LanguageModel,
    quantile: float = KEEP_QUANTILE,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    passes: int = PASSES,
) -> DataFrame:
    """Return the id, language, `perplexity`, per-language `threshold` and `kept` flag for each input row.

    The threshold is the given quantile of the language's perplexities, rounded up to log-scale buckets 0.1% wide. Texts
    at or below it are kept, so ties get the same result. Null languages form their own group. Null or blank texts have
    a null perplexity and are not kept. Empty input returns no rows. Texts in the model's training set score far better
    than comparable unseen texts; use `evaluate_perplexity_out_of_fold` to avoid this leakage.
    """
    _validate_params(quantile)
    scores = compute_perplexities(documents, model, id_column, text_column, passes)
    return _apply_thresholds(
        documents, scores, quantile, id_column, text_column, language_column
    )


def evaluate_perplexity_out_of_fold(
    documents: DataFrame,
    trusted_documents: DataFrame,
    quantile: float = KEEP_QUANTILE,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    n_folds: int = FOLDS,
    vocabulary_size: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Like `evaluate_perplexity`, but for trusted texts that overlap with the documents being scored.

    Texts are assigned to folds by hash, and each fold is scored by a model trained on the other folds' trusted texts.
    No text is scored by a model trained on it or an exact duplicate, so trusted and other texts get comparable scores.
    """
    _validate_params(quantile, n_folds)
    fold = F.pmod(F.xxhash64(text_column), n_folds)
    scores = []
    for held_out_fold in range(n_folds):
        with Workspace(documents.sparkSession, "fold") as workspace:
            model = train_language_model(
                trusted_documents.filter(fold != held_out_fold),
                vocabulary_size,
                text_column,
                within=workspace,
            )
            scores.append(
                compute_perplexities(
                    documents.filter(fold == held_out_fold),
                    model,
                    id_column,
                    text_column,
                    passes=1,
                )
            )
    return _apply_thresholds(
        documents,
        reduce(DataFrame.union, scores),
        quantile,
        id_column,
        text_column,
        language_column,
    )


def _validate_params(quantile: float, n_folds: int = FOLDS) -> None:
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    if n_folds < 2:
        raise ValueError("it takes at least two folds")


def _apply_thresholds(
    documents: DataFrame,
    scores: DataFrame,
    quantile: float,
    id_column: str,
    text_column: str,
    language_column: str,
) -> DataFrame:
    passthrough_columns = F.col(id_column).alias("given_id"), F.col(
        language_column
    ).alias("language")
    joined = (
        documents.select(*row_key(id_column, text_column), *passthrough_columns)
        .join(scores, ROW_KEY, "left")
        .drop(*ROW_KEY)
    )
    with Workspace(documents.sparkSession, "perplexity") as workspace:
        scored = workspace.result(
            joined.withColumn("level", F.ceil(F.log("perplexity") * _LEVELS_PER_NAT))
        )
        # Bucketing bounds the number of distinct values that the exact percentile has to count.
        threshold = F.expr(
            f"percentile_disc({float(quantile)}D) WITHIN GROUP (ORDER BY level)"
        ).alias("limit")
        thresholds = workspace.result(
            scored.groupBy(F.col("language").alias("of")).agg(threshold)
        )
    return scored.join(
        thresholds, F.col("language").eqNullSafe(F.col("of")), "left"
    ).select(
        F.col("given_id").alias(id_column),
        F.col("language").alias(language_column),
        "perplexity",
        F.exp(F.col("limit") / _LEVELS_PER_NAT).alias("threshold"),
        F.coalesce(F.col("level") <= F.col("limit"), F.lit(False)).alias("kept"),
    )


def _frequency_spectrum(word_counts: DataFrame) -> list[np.ndarray]:
    """Return the distinct counts in descending order and the number of words with each count.

    The result is safe to collect: there are fewer than sqrt(2 * total count) distinct counts.
    """
    spectrum = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return columns(spectrum, "count", "words")


def _build_vocabulary(
    texts: DataFrame, vocabulary_size: int, tokens_per_shard: int, workspace: Workspace
) -> tuple[Vocabulary, DataFrame | None]:
    """Build the broadcast vocabulary, with ids by descending count, and a (`hash`, `number`) table of any rare words."""
    aggregated = (
        texts.mapInArrow(_count_words, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    totals = workspace.table(aggregated)
    word_counts = totals.filter(F.col("hash").isNotNull())
    frequency, n_words = _frequency_spectrum(word_counts)
    n_singletons = int(n_words[frequency == 1].sum())
    is_rare = (np.cumsum(n_words) > vocabulary_size) & (frequency > 1)
    max_rare_count = int(frequency[is_rare].max(initial=1))
    frequent_words = totals.filter(
        F.col("hash").isNull() | (F.col("count") > max_rare_count)
    ).toArrow()
    rare_words = None
    if is_rare.any():
        word_id = (F.monotonically_increasing_id() + _FIRST_RARE_WORD_ID).alias(
            "number"
        )
        rare_words = workspace.table(
            word_counts.filter(F.col("count").between(2, max_rare_count)).select(
                "hash", word_id
            )
        )
    workspace.drop(totals)
    n_texts = sum(
        frequent_words.filter(frequent_words["hash"].is_null())["count"].to_pylist()
    )
    ranked = frequent_words.drop_null().sort_by(
        [("count", "descending"), ("hash", "ascending")]
    )
    hashes, counts = columns(ranked, "hash", "count")

    token_counts = np.concatenate(([n_texts, n_singletons], counts))
    min_shards = np.maximum(1, -(-token_counts // tokens_per_shard))
    width = np.ceil(np.sqrt(min_shards)).astype(np.int64)
    n_shards = -(-min_shards // width) * width
    cumulative_tokens = np.cumsum(np.where(n_shards > 1, 0, token_counts))
    offsets = run_offsets(
        np.where(
            n_shards > 1,
            -1 - np.arange(len(token_counts)),
            cumulative_tokens // tokens_per_shard,
        )
    )
    base_shard = np.repeat(
        lengths_to_offsets(n_shards[offsets[:-1]])[:-1], np.diff(offsets)
    )
    sort_order = np.argsort(hashes.view(np.uint64))
    lookup_arrays = (
        values.astype(np.int32)
        for values in (sort_order + _FIRST_WORD, base_shard, n_shards, width)
    )
    n_rare_words = int(n_words[is_rare].sum())
    n_rare_shards = -(-int(frequency[is_rare] @ n_words[is_rare]) // tokens_per_shard)
    return (
        Vocabulary(
            hashes.view(np.uint64)[sort_order],
            *lookup_arrays,
            max(1, n_singletons),
            n_rare_words,
            n_rare_shards,
        ),
        rare_words,
    )


def _with_rare_words(
    texts: DataFrame,
    get_vocabulary: Callable[[], Vocabulary],
    rare_words: DataFrame | None,
    workspace: Workspace,
) -> DataFrame:
    """Add a `rare` array column with each text's matching `rare_words` rows. Skip the join if the table is None."""

    def extract_unlisted_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = get_vocabulary()
        for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            words = split_lowercase_words(batch["text"], punctuation=True)
            local_ids, hashes = words.hashed()
            is_unlisted = (vocabulary.listed_numbers(hashes) == _UNKNOWN)[local_ids]
            pairs, _ = kn.count_ngrams(
                lengths_to_row_indices(words.per_text)[is_unlisted] * len(hashes)
                + local_ids[is_unlisted]
            )
            row_indices, word_indices = np.divmod(pairs, len(hashes))
            yield pa.record_batch(
                {
                    "content": batch["content"].take(row_indices),
                    "hash": hashes.view(np.int64)[word_indices],
                }
            )

    if rare_words is None:
        return texts
    texts = texts.withColumn("content", F.xxhash64("text"))
    matches = (
        texts.select("content", "text")
        .mapInArrow(extract_unlisted_words, "content long, hash long")
        .join(rare_words, "hash")
    )
    rare_by_text = workspace.table(
        matches.groupBy("content").agg(
            F.collect_set(F.struct(*rare_words.columns)).alias("rare")
        )
    )
    # Force a sort-merge join: the arrays are many times larger in memory than on disk, so they must not be broadcast.
    return texts.join(rare_by_text.hint("merge"), "content", "left").drop("content")


def _lookup_rare_words(
    batch: pa.RecordBatch, value_field: str, key_field: str, lookup_keys: np.ndarray
) -> np.ndarray:
    """Look up `value_field` by `key_field` in the batch's rare words, returning 0 for missing keys."""
    rare_words = batch["rare"].flatten()
    keys, first_indices = np.unique(
        rare_words.field(key_field).to_numpy(), return_index=True
    )
    return lookup_sorted(
        keys, rare_words.field(value_field).to_numpy()[first_indices], lookup_keys, 0
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts keyed by hash. Rows with a null hash hold the number of texts that contain words."""
    for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        words = split_lowercase_words(batch["text"], punctuation=True)
        local_ids, hashes = words.hashed()
        yield pa.record_batch(
            {"hash": hashes.view(np.int64), "count": np.bincount(local_ids)}
        )
        yield pa.record_batch(
            {
                "hash": pa.nulls(1, pa.int64()),
                "count": [np.count_nonzero(words.per_text)],
            }
        )


def _pack_trigrams(records: Records) -> list[bytes]:
    """Count and serialize trigrams. An optional fourth column holds pre-aggregated counts."""
    ngrams = kn.encode_ngrams(*records[:3])
    return [
        kn.pack_counts(
            *(
                kn.merged([(ngrams, records[3])])
                if records[3:]
                else kn.count_ngrams(ngrams)
            ),
            3,
        )
    ]


def _unpack_trigrams(parts: list[bytes]) -> Records:
    ngrams, counts = kn.unpack_counts(parts[0])
    return [*kn.decode_ngrams(ngrams, 3), counts]


def _sum_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of each shard's blocks, plus partial aggregates keyed by the first shard that reads them.

    The partial aggregates are the next lower order's continuation counts (distinct words preceding each n-gram) and,
    for shards in a grid, the context totals.
    """
    types = [
        pa.int32(),
        pa.int32(),
        pa.bool_(),
        pa.binary(),
        pa.list_(pa.int32()),
        pa.list_(pa.int64()),
    ]
    schema = pa.schema(
        zip((column.split()[0] for column in _BLOCK_SCHEMA.split(",")), types)
    )

    def make_block(
        shard: int, order: int, is_totals: bool, counts: kn.NgramCounts, **extra_fields
    ) -> dict:
        first_reader = vocabulary.readers(shard, order, is_totals)[0]
        return {
            "shard": first_reader,
            "order": order,
            "totals": is_totals,
            "counts": kn.pack_counts(*counts, order),
            **extra_fields,
        }

    for (shard, order, is_totals), rows in group_sorted_rows(
        batches, "shard", "order", "totals"
    ):
        ngrams, counts = merged_counts = kn.merged(
            kn.unpack_counts(row["counts"]) for row in rows
        )
        readers = list(vocabulary.readers(shard, order, is_totals))
        blocks = [
            make_block(
                shard,
                order,
                is_totals,
                merged_counts,
                readers=readers,
                of_counts=kn.counts_of_counts(counts),
            )
        ]
        if not is_totals:
            blocks.append(
                make_block(
                    shard,
                    order - 1,
                    False,
                    kn.count_ngrams(
                        kn.encode_ngrams(*kn.decode_ngrams(ngrams, order)[1:])
                    ),
                )
            )
        if not is_totals and len(vocabulary.readers(shard, order, True)) > 1:
            blocks.append(
                make_block(shard, order, True, kn.context_totals(ngrams, counts, order))
            )
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _unpack_unigram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "counts", _CHUNK_BYTES):
        unigrams, counts = kn.merged(
            kn.unpack_counts(block.as_py()) for block in batch["counts"]
        )
        yield pa.record_batch(
            {"number": kn.decode_ngrams(unigrams, 1)[0], "count": counts}
        )


def _estimate_discounts(blocks: DataFrame) -> dict[int, np.ndarray]:
    sums = (
        blocks.filter("NOT totals")
        .groupBy("order")
        .agg(*(F.sum(F.col("of_counts")[i]) for i in range(4)))
    )
    counts_of_counts = {order: totals for order, *totals in sums.collect()}
    return {
        order: kn.discounts(np.array(counts_of_counts.get(order, [0] * 4)))
        for order in (2, 3)
    }


def _estimate_tasks_per_shard(
    texts: DataFrame,
    get_vocabulary: Callable[[], Vocabulary],
    model: LanguageModel,
    passes: int,
    workspace: Workspace,
) -> np.ndarray:
    """Estimate from a sample how many tasks each shard's tokens need. This affects load balancing, not results."""

    def count_tokens_per_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = get_vocabulary()
        for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            shards, token_counts = kn.count_ngrams(
                vocabulary.shards_of(vocabulary.trigrams(batch)[1])
            )
            yield pa.record_batch(
                {"shard": shards.astype(np.int32), "tokens": token_counts}
            )

    sample = _with_rare_words(
        texts.sample(1 / _LOAD_SAMPLING, seed=0), get_vocabulary, model.rare, workspace
    )
    sample = sample.mapInArrow(count_tokens_per_shard, "shard int, tokens long")
    shards, token_counts = columns(
        sample.groupBy("shard").sum("tokens").toArrow(), "shard", "sum(tokens)"
    )
    shard_load = (
        np.bincount(shards, token_counts, model.vocabulary.shards)
        * _LOAD_SAMPLING
        / passes
    )
    tokens_per_task = max(
        2 * TOKENS_PER_SHARD,
        shard_load.sum() / get_shuffle_partitions(texts.sparkSession),
    )
    return np.maximum(1, np.ceil(shard_load / tokens_per_task)).astype(np.int64)


def _replicate_counts_to_slots(
    counts: DataFrame, get_first_slots: Callable[[], np.ndarray]
) -> DataFrame:
    """Replicate each count block to every slot (sub-partition) of the shards that read it."""

    def expand_readers_to_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_slots = get_first_slots()
        for readers in batches:
            shards, lengths = list_view(readers)
            slots_per_shard = first_slots[shards + 1] - first_slots[shards]
            slots_per_block = np.diff(
                lengths_to_offsets(slots_per_shard)[lengths_to_offsets(lengths)]
            )
            yield list_array(
                concat_ranges(first_slots[shards], slots_per_shard).astype(np.int32),
                slots_per_block,
            )

    slot = F.explode(
        F.arrow_udf(expand_readers_to_slots, "array<int>")("readers")
    ).alias("slot")
    return counts.select(slot, F.array("counts").alias("parts"), "order", "totals")


def _extract_token_records(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Records]:
    """Yield each token's trigram word ids, row key and unigram count (0 unless the token is a rare word)."""
    for batch in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        row_indices, word_ids = vocabulary.trigrams(batch)
        is_rare = word_ids[2] >= _FIRST_RARE_WORD_ID
        rare_counts = np.zeros(len(row_indices), np.int64)
        if vocabulary.rare_words:
            rare_counts[is_rare] = _lookup_rare_words(
                batch, "count", "number", word_ids[2][is_rare]
            )
        yield [
            *word_ids,
            *(column[row_indices] for column in columns(batch, *ROW_KEY)),
            rare_counts,
        ]


def _assign_slots(
    vocabulary: Vocabulary, first_slots: np.ndarray, tokens: Records
) -> np.ndarray:
    shard = vocabulary.shards_of(tokens)
    base_slot = first_slots[shard]
    return base_slot + (tokens[3] ^ tokens[4]) % (first_slots[shard + 1] - base_slot)


def _pack_tokens(tokens: Records) -> list[bytes]:
    *word_ids, ids, digests, rare_counts = tokens
    offsets = run_offsets(ids, digests)
    parts = [
        kn.pack(*word_ids),
        kn.pack(ids[offsets[:-1]], digests[offsets[:-1]], np.diff(offsets)),
    ]
    return [*parts, kn.pack(rare_counts)] if rare_counts.any() else parts


def _unpack_tokens(parts: list[bytes]) -> Records:
    word_ids, (*key_columns, run_lengths), *rare_counts = map(kn.unpack, parts)
    return [
        *word_ids,
        *np.repeat(key_columns, run_lengths, axis=1),
        rare_counts[0][0] if rare_counts else np.zeros_like(word_ids[0]),
    ]


def _pack_costs(costs: Records) -> list[bytes]:
    return [kn.pack(*costs)]


def _unpack_costs(parts: list[bytes]) -> Records:
    return list(kn.unpack(parts[0]))


def _make_scorer(model: LanguageModel, workspace: Workspace) -> Producer:
    """Build a function that loads each slot's counts, streams its tokens and yields row keys, token counts and costs."""
    unigrams = model.unigrams
    discounts = model.discounts
    get_unigram_probs = workspace.share(unigrams.probabilities(model.listed))
    unknown_cost = math.log(model.vocabulary.unknown_words)

    def build_level(
        blocks: dict[tuple[int, bool], kn.NgramCounts], order: int
    ) -> kn.NgramLevel:
        counts = blocks.get((order, False)) or kn.merged([])
        return kn.NgramLevel(
            *counts,
            blocks.get((order, True)) or kn.context_totals(*counts, order),
            discounts[order],
        )

    def compute_costs(
        tokens: Records, unigram_probs: np.ndarray, levels: dict[int, kn.NgramLevel]
    ) -> Records:
        *word_ids, ids, digests, rare_counts = tokens
        probs = unigram_probs.take(word_ids[2], mode="clip")
        is_rare = word_ids[2] >= _FIRST_RARE_WORD_ID
        probs[is_rare] = unigrams.probabilities(rare_counts[is_rare])
        for order, level in levels.items():
            probs = level.probabilities(kn.encode_ngrams(*word_ids[-order:]), probs)
        costs = np.rint(
            (unknown_cost * (word_ids[2] == _UNKNOWN) - np.log(probs)) * _COST_SCALE
        ).astype(np.int64)
        offsets = run_offsets(ids, digests)
        return [
            ids[offsets[:-1]],
            digests[offsets[:-1]],
            np.diff(offsets),
            np.add.reduceat(costs, offsets[:-1]),
        ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        unigram_probs = get_unigram_probs()
        for _, slot_rows in group_sorted_rows(batches, "slot"):
            blocks = {}
            for order, rows in groupby(slot_rows, lambda row: row["order"]):
                if order:
                    blocks |= {
                        (order, row["totals"]): kn.unpack_counts(row["parts"][0])
                        for row in rows
                    }
                    continue
                levels = {order: build_level(blocks, order) for order in (2, 3)}
                for tokens in rebatch_records(
                    _unpack_tokens(row["parts"]) for row in rows
                ):
                    yield compute_costs(tokens, unigram_probs, levels)

    return score_partition


def _sum_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partially aggregate the shards' token counts and costs by row key, one buffer at a time."""
    for records in rebatch_records(
        _unpack_costs(parts.as_py()) for batch in batches for parts in batch["parts"]
    ):
        ids, digests, *metrics = np.stack(records)[:, np.lexsort(records[:2])]
        group_starts = run_offsets(ids, digests)[:-1]
        sums = [np.add.reduceat(metric, group_starts) for metric in metrics]
        yield pa.record_batch(
            [ids[group_starts], digests[group_starts], *sums],
            [*ROW_KEY, "tokens", "cost"],
        )
