"""License detection using an exact set-similarity join between text blocks and known license templates.

A *token* is a word bigram. A *block* is a paragraph or, for long paragraphs, a sliding window with 50% overlap that is
wide enough to contain any template. A block matches a template if it contains a minimum fraction of the template's
tokens, so notices are detected even when rewrapped, commented out, slightly reworded or embedded in other text.

Texts are scanned once, keeping only tokens that occur in a template. The join uses PPJoin (Xiao et al., 2008): with
tokens sorted by ascending corpus frequency, two sets with sufficient overlap must share a prefix token, so only the
prefixes are joined. Length and positional filters prune most candidate pairs, and the rest are verified exactly. The
templates are bounded in size and broadcast, so the join needs no shuffle and common notices cannot become hot keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
)
from wattbook.llm.batches import byte_view, columns, list_array, map_text
from wattbook.llm.frames import ROW_KEY, Workspace, row_key
from wattbook.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from wattbook.llm.words import Words, ascii_lower, between, is_section_start

MAX_CATALOG_WORDS = 200_000

_SCANNED = (
    "n_words long, places array<long>, base_labels array<string>, "
    "blocks array<struct<block_start: long, tokens: array<int>>>"
)


@dataclass(frozen=True)
class LicenseCatalog:
    """License templates and phrases as (label, text) pairs, limited to MAX_CATALOG_WORDS words in total.

    A template is a single paragraph of at least two words. It matches any block containing at least `min_containment`
    of its tokens. A phrase matches wherever its words appear consecutively. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased.
    """

    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES
    phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES
    min_containment: float = 0.8


def scan_licenses(
    documents: DataFrame,
    catalog: LicenseCatalog = LicenseCatalog(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id and a summary of its phrase and template matches.

    `n_base` is the number of phrase matches, `first_word` and `last_word` are the word positions of the first and last
    (null if there are none), and `base_labels` lists their labels. `labels` also includes the labels of matching
    templates. Both lists are sorted and comma-separated. A template match is suppressed if a better match covers all of
    its matched tokens, as with two versions of the same license. `score` is the highest containment, 1 for a phrase
    match and 0 for no match.

    Null or empty texts have zero words and empty labels. Duplicate rows are preserved, and empty input returns no rows.
    """
    reader = _Reader(catalog)
    with Workspace(documents.sparkSession, "licenses") as workspace:
        scanned = workspace.result(
            _scan_documents(documents, reader, id_column, text_column)
        )
        match_set = F.collect_set(F.struct("label", "containment", "shared")).alias(
            "found"
        )
        matches = _matches(scanned, reader, catalog).groupBy(*ROW_KEY).agg(match_set)
        labels = F.filter(
            "found",
            lambda match: ~F.exists("found", lambda other: _outranks(other, match)),
        )["label"]
        max_containment = F.array_max("found.containment").alias("best")
        match_summaries = workspace.result(
            matches.select(*ROW_KEY, labels.alias("added"), max_containment)
        )
    all_labels = F.array_union("base_labels", F.coalesce("added", "base_labels"))
    return scanned.join(match_summaries, ROW_KEY, "left").select(
        F.col("given_id").alias(id_column),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base_labels")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(all_labels), ",").alias("labels"),
        F.greatest("best", (F.size("places") > 0).cast("double")).alias("score"),
    )


def find_matching_blocks(
    documents: DataFrame,
    catalog: LicenseCatalog = LicenseCatalog(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per (input row, block, template) combination that meets the containment threshold.

    The columns are the id, `block_start` (position of the block's first word), `template` (index in the catalog),
    `label` and `containment`. Null or empty texts have no blocks.
    """
    reader = _Reader(catalog)
    with Workspace(documents.sparkSession, "licenses") as workspace:
        matches = _matches(
            workspace.result(
                _scan_documents(documents, reader, id_column, text_column)
            ),
            reader,
            catalog,
        )
    return matches.select(
        F.col("given_id").alias(id_column),
        "block_start",
        "template",
        "label",
        "containment",
    )


def _outranks(other: Column, match: Column) -> Column:
    def sort_key(candidate: Column) -> Column:
        return F.struct(
            candidate["containment"].alias("containment"),
            F.size(candidate["shared"]).alias("tokens"),
        )

    return (sort_key(other) > sort_key(match)) & (
        F.size(F.array_except(match["shared"], other["shared"])) == 0
    )


def _scan_documents(
    documents: DataFrame, reader: "_Reader", id_column: str, text_column: str
) -> DataFrame:
    scan_columns = F.col(id_column).alias("given_id"), map_text(
        text_column, reader.scan, _SCANNED
    ).alias("scan")
    return documents.select(*row_key(id_column, text_column), *scan_columns).select(
        *ROW_KEY, "given_id", "scan.*"
    )


def _matches(
    scanned: DataFrame, reader: "_Reader", catalog: LicenseCatalog
) -> DataFrame:
    """Join blocks to their matching templates, with the ranks of the overlapping tokens in `shared`."""
    blocks = scanned.select(*ROW_KEY, "given_id", F.inline("blocks"))
    ranks = _rank_tokens_by_frequency(blocks, len(reader.tokens))
    required_overlaps = [
        math.ceil(Fraction(str(catalog.min_containment)) * len(tokens))
        for tokens in reader.templates
    ]
    template_columns = {
        "template": pa.array(range(len(required_overlaps)), pa.int32()),
        "label": pa.array([label for label, _ in catalog.templates], pa.string()),
        "wanted": pa.array(
            [np.sort(ranks[tokens]) for tokens in reader.templates],
            pa.list_(pa.int32()),
        ),
        "needed": pa.array(required_overlaps, pa.int32()),
    }
    templates = scanned.sparkSession.createDataFrame(pa.table(template_columns))
    prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    prefix_index = templates.select(
        "template", "needed", F.explode(prefix).alias("rank")
    )

    size = F.size("tokens")
    min_overlap = min(required_overlaps, default=1)
    rank_lookup = F.split(F.lit(",".join(map(str, [*ranks, 0]))), ",").cast(
        "array<int>"
    )
    block_ranks = F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    ranked_blocks = blocks.filter(size >= min_overlap).withColumn("held", block_ranks)
    probes = ranked_blocks.select(
        "*",
        F.posexplode(F.slice("held", 1, size - min_overlap + 1)).alias("place", "rank"),
    )
    length_filter = size >= F.col("needed")
    positional_filter = size - F.col("place") >= F.col("needed")
    candidates = probes.join(F.broadcast(prefix_index), "rank").filter(
        length_filter & positional_filter
    )
    pairs = candidates.join(F.broadcast(templates.drop("needed")), "template")
    pairs = pairs.withColumn("shared", F.array_intersect("held", "wanted"))
    # A pair can join on several tokens. Deduplicate by keeping the first, for which the positional filter holds.
    matches = pairs.filter(
        (F.size("shared") >= F.col("needed")) & (F.array_min("shared") == F.col("rank"))
    )
    return matches.withColumn("containment", F.size("shared") / F.size("wanted"))


def _rank_tokens_by_frequency(blocks: DataFrame, tokens: int) -> np.ndarray:
    """Rank each catalog token by the number of blocks that contain it, rarest first."""
    token_counts = (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.bincount(
        *columns(token_counts, "token", "count"), minlength=tokens
    )
    return np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts into words and flag the first word of each paragraph. Lines without words separate paragraphs."""
    data, offsets = byte_view(texts)
    data = ascii_lower(data)
    word_mask = (
        between(data, ord("a"), ord("z"))
        | between(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )
    return Words.cut(data, offsets, word_mask), is_section_start(
        offsets, word_mask, data == ord("\n"), least=2
    )


class _Reader:
    """Encodes a catalog's words and tokens as integer ids and locates them in texts."""

    def __init__(self, catalog: LicenseCatalog):
        words, _ = _words(
            pa.array(
                [text for _, text in (*catalog.templates, *catalog.phrases)],
                pa.string(),
            )
        )
        word_ids, self.vocabulary = words.numbered()
        encoded = np.split(word_ids.astype(np.int64), np.cumsum(words.per_text))[:-1]
        templates = encoded[: len(catalog.templates)]
        self.phrases = encoded[len(catalog.templates) :]
        if not 0 < catalog.min_containment <= 1:
            raise ValueError("the containment must be above 0 and at most 1")
        if len(word_ids) > MAX_CATALOG_WORDS:
            raise ValueError(
                f"a catalog holds at most {MAX_CATALOG_WORDS} words; scan with one part of it at a time"
            )
        if any(len(template) < 2 for template in templates) or not all(
            map(len, self.phrases)
        ):
            raise ValueError("a template needs two words and a phrase one")
        self.labels = pa.array([label for label, _ in catalog.phrases], pa.string())
        self.tokens = np.unique(
            np.concatenate([np.empty(0, np.int64), *map(self._pairs, templates)])
        )
        self.templates = [
            np.unique(np.searchsorted(self.tokens, self._pairs(template)))
            for template in templates
        ]
        self.stride = max(map(len, templates), default=1)

    def scan(self, texts: pa.Array) -> pa.Array:
        words, is_paragraph_start = _words(texts)
        word_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        row_indices = lengths_to_row_indices(words.per_text)
        offsets = lengths_to_offsets(words.per_text)

        def group_by_text(
            values: np.ndarray | pa.Array, positions: np.ndarray
        ) -> pa.Array:
            return list_array(
                values, np.bincount(row_indices[positions], minlength=len(texts))
            )

        positions, phrase_ids = self._phrase_places(word_ids, offsets[1:][row_indices])
        starts, tokens = self._blocks(word_ids, is_paragraph_start)
        blocks = pa.StructArray.from_arrays(
            [starts - offsets[row_indices[starts]], tokens], ["block_start", "tokens"]
        )
        fields = {
            "n_words": words.per_text,
            "places": group_by_text(
                positions - offsets[row_indices[positions]], positions
            ),
            "base_labels": group_by_text(self.labels.take(phrase_ids), positions),
            "blocks": group_by_text(blocks, starts),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] * len(self.vocabulary) + word_ids[1:]

    def _phrase_places(
        self, word_ids: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and phrase id of every phrase match, sorted by position."""
        matches = [np.empty(0, np.int64)]
        for phrase_id, phrase in enumerate(self.phrases):
            positions = np.flatnonzero(word_ids == phrase[0])
            positions = positions[positions + len(phrase) <= text_ends[positions]]
            for offset, word_id in enumerate(phrase):
                positions = positions[word_ids[positions + offset] == word_id]
            matches.append(positions * len(self.phrases) + phrase_id)
        return np.divmod(np.sort(np.concatenate(matches)), max(1, len(self.phrases)))

    def _blocks(
        self, word_ids: np.ndarray, opens: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the start position and distinct catalog tokens of each block that has any, sorted by position."""
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & ~opens[1:]
        )
        tokens = lookup_sorted(
            self.tokens,
            np.arange(len(self.tokens)),
            self._pairs(word_ids)[positions],
            -1,
        )
        positions = positions[tokens >= 0]
        tokens = tokens[tokens >= 0]
        paragraph_offsets = np.flatnonzero(opens)
        paragraph_starts = paragraph_offsets[
            np.searchsorted(paragraph_offsets, positions, "right") - 1
        ]
        window_starts = positions - (positions - paragraph_starts) % self.stride
        windows = np.stack(
            (window_starts, np.maximum(window_starts - self.stride, paragraph_starts))
        )
        starts, tokens = np.divmod(
            np.unique(windows * len(self.tokens) + tokens), max(1, len(self.tokens))
        )
        block_offsets = run_offsets(starts)
        return starts[block_offsets[:-1]], list_array(
            tokens.astype(np.int32), np.diff(block_offsets)
        )
