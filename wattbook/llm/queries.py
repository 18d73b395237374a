"""Queries that run each operator with production settings on a full table from a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages` (page_id,
url, html) and `embeddings` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.llm import (
    collocations,
    embeddings,
    html_text,
    licenses,
    mixing,
    packing,
    perplexity,
    quality_rules,
    repeats,
    simhash,
    spelling,
    toxicity,
)
from wattbook.llm.frames import Workspace
from wattbook.llm.token_counts import (
    UnigramModel,
    count_tokens,
    load_sentencepiece_pieces,
)
from wattbook.llm.tokens import Encoder, tokenizer_path
from wattbook.session import apply_default_conf

RECIPE = mixing.MixingConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1

# Tasks process a few megabytes at a time, so Spark's larger default would waste memory in the JVM and Python workers.
ARROW_TUNING = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_default_conf(spark, ARROW_TUNING).read.parquet(
        f"{folder}/{name}.parquet"
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of documents whose labels are held out of toxicity training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(documents, labels.filter(~is_held_out()))


def build_training_pieces(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with a CRC-32 checksum of its token ids."""
    encoder = Encoder.from_file(tokenizer_path(PACKING_VOCABULARY, tokenizer_folder))
    pieces = packing.pack_documents(documents, encoder, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packing_columns = ["doc_tokens", "sequence_id", "offset", "tier", "step", "copy_id"]
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", *packing_columns, "ids"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text, preserving its layout."""
    return html_text.extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix of 150% of the corpus, capped at two epochs."""
    return mixing.build_mixing_plan(read_table(spark, folder, "documents"), RECIPE)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster within its label, at a cosine similarity of at least 0.93."""
    return embeddings.cluster_embeddings(read_table(spark, folder, "embeddings"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score out-of-fold perplexity using models trained on good documents, and flag the worst 10% of each language."""
    documents = read_table(spark, folder, "documents")
    trusted_documents = perplexity.select_trusted_documents(
        documents, read_table(spark, folder, "labels")
    )
    return perplexity.evaluate_perplexity_out_of_fold(documents, trusted_documents)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing duplicated 200-byte passages, including their first occurrences."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.with_repeated_spans(documents, keep_first=False).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.remove_spans(F.col("text"), "spans"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the held-out test set."""
    documents = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(
        documents, train_toxicity_model(documents, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics with the results of the fixed heuristics and the quality classifier."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    with Workspace(spark, "statistics") as workspace:
        doc_stats = workspace.result(quality_rules.with_statistics(texts).drop("text"))
    forest = quality_rules.fit_quality_trees(
        doc_stats, read_table(spark, folder, "labels")
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality_rules.evaluate_quality(doc_stats, forest)
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in packed sequences of at most 2048 tokens."""
    return build_training_pieces(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("ids")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram tokenizer."""
    model = UnigramModel.from_pieces(
        load_sentencepiece_pieces(tokenizer_path(COUNTING_VOCABULARY, tokenizer_folder))
    )
    return count_tokens(read_table(spark, folder, "documents"), model).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document by name or notice text."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations for each language."""
    return collocations.top_collocations(read_table(spark, folder, "documents"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to its more frequent spelling."""
    return spelling.find_spelling_variants(read_table(spark, folder, "documents"))
