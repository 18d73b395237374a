"""Collocation mining: find the most strongly associated phrases in each language.

All counts come from one table of merged stripes (see `stripes`). Its entries are the candidate phrases, its totals are
the subphrase frequencies, and its maxima identify candidates that mostly occur as the prefix of a longer candidate.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattbook.llm.frames import Workspace, broadcast_if_small
from wattbook.llm.stripes import SHARD_ENTRIES, frequent_stripes
from wattbook.session import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
MAX_BROADCAST_LANGUAGES = 100_000

# Score in millionths, rounded down. Decimal arithmetic keeps it exact for counts below 10^16.
SCORE_EXPR = "(CAST(a AS DECIMAL(16)) * a * 1000000) DIV (CAST(l AS DECIMAL(18)) * r)"

_PARTITION_MERGE_FAN_IN = 8


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining settings.

    Candidates are phrases of 2 to `max_words` words that occur at least `min_count` times. A candidate is dropped if a
    longer candidate containing it accounts for at least `subsumed_pct` percent of its occurrences. The `top`
    highest-ranked phrases are kept for each language.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_pct: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "a phrase has at least two words, and both the count and the top must be positive"
            )


def top_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    text_column: str = "text",
    language_column: str = "lang",
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return the top rows of `find_collocations` for each language, with a 1-based `rank`.

    Rows are ranked by score descending, then count descending, then phrase in byte order. Each language is ranked in
    hash partitions whose top rows are merged a few partitions at a time, so no task sorts all of a language's phrases.
    """
    scored = find_collocations(
        documents, config, text_column, language_column, shard_entries
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
    )
    ranked = scored
    for level in range(
        math.ceil(
            math.log(
                get_shuffle_partitions(documents.sparkSession), _PARTITION_MERGE_FAN_IN
            )
        ),
        -1,
        -1,
    ):
        partitioned = ranked.withColumn(
            "part", F.pmod(F.xxhash64("phrase"), _PARTITION_MERGE_FAN_IN**level)
        )
        ranked = partitioned.withColumn("rank", rank).filter(
            F.col("rank") <= config.top
        )
    return ranked.select("lang", F.col("rank").cast("long"), *scored.columns[1:])


def find_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    text_column: str = "text",
    language_column: str = "lang",
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return `lang`, `phrase`, `a`, `l`, `r`, `n` and `score` for every candidate not subsumed by a longer one.

    Text is tokenised on whitespace and `.,;:!?`, with A-Z lowercased. Phrases never span those punctuation marks or a
    line break. `a` is the phrase count, including overlapping occurrences, and `n` is the language's total word count.
    Each two-way split of a phrase scores `a * a / (l * r)` in whole millionths, where `l` and `r` are the counts of the
    left and right parts. The lowest-scoring split is used, with ties going to the earliest.

    A null language becomes `und`. Null and empty texts are ignored, duplicate rows are counted each time, and empty
    input returns no rows. `shard_entries` is roughly how many counts a task merges at once and does not affect results.
    """
    language = F.coalesce(
        F.make_valid_utf8(F.col(language_column).cast("string")),
        F.lit(UNKNOWN_LANGUAGE),
    )
    texts = documents.select(
        language.alias("lang"), F.make_valid_utf8(text_column).alias("text")
    )
    with Workspace(documents.sparkSession, "collocations") as workspace:
        stripes = frequent_stripes(
            texts, config.max_words, config.min_count, workspace, shard_entries
        )
        entries = stripes.select("lang", "prefix", F.explode("next").alias("word", "a"))
        candidates = entries.select(
            "lang", F.concat("prefix", "word").alias("phrase"), "a"
        )
        part_stats = workspace.table(_parts(stripes, candidates))

        def select_stats(key_alias: str, **aliases: str) -> DataFrame:
            return part_stats.select(
                "lang",
                F.col("part").alias(key_alias),
                *(F.col(source).alias(alias) for alias, source in aliases.items()),
            )

        is_subsumed = (F.col("inside") > 0) & (
            100 * F.col("inside") >= config.subsumed_pct * F.col("total")
        )
        subsumed = select_stats("phrase", total="total", inside="inside").filter(
            is_subsumed
        )
        splits = _explode_splits(
            candidates.join(subsumed, ["lang", "phrase"], "left_anti")
        )
        split_counts = splits.join(
            select_stats("first", l="total"), ["lang", "first"]
        ).join(select_stats("rest", r="total"), ["lang", "rest"])
        min_score_split = F.min(
            F.struct(F.expr(SCORE_EXPR).alias("score"), "cut", "l", "r")
        ).alias("weakest")
        language_totals = broadcast_if_small(
            part_stats.filter("part = ''").selectExpr("lang", "total AS n"),
            MAX_BROADCAST_LANGUAGES,
        )
        scored = (
            split_counts.groupBy("lang", "phrase", "a")
            .agg(min_score_split)
            .join(language_totals, "lang")
        )
        return workspace.result(
            scored.select(
                "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
            )
        )


def _parts(stripes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each prefix (`part`), its count (`total`) and the highest count of a candidate containing it (`inside`).

    Any longer phrase that contains it also contains a one-word left or right extension of it, so only those extensions
    need to be checked.
    """
    prefixes = stripes.select(
        "lang", F.rtrim("prefix").alias("part"), "total", "largest"
    )
    suffix = F.substr("phrase", F.instr("phrase", " ") + 1)
    suffixes = candidates.select("lang", suffix, F.lit(0), "a").filter(
        suffix.contains(" ")
    )
    aggregations = F.sum("total").alias("total"), F.max("largest").alias("inside")
    return prefixes.union(suffixes).groupBy("lang", "part").agg(*aggregations)


def _explode_splits(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and word boundary (`cut`), with the left (`first`) and right (`rest`) parts."""
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.regexp_count("phrase", F.lit(" "))))
    )
    with_prefix = splits.withColumn(
        "first", F.expr("substring_index(phrase, ' ', cut)")
    )
    return with_prefix.withColumn("rest", F.substr("phrase", F.length("first") + 2))
