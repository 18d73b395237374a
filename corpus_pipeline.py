"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves the columns of `documents`, including any extra columns. Texts are never truncated, null ids sort last,
and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattbook.llm import mixing, queries, repeats, simhash, toxicity
from wattbook.llm.frames import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled documents and filter out documents classified as toxic.

    Null or empty texts are scored on the bias term alone. Duplicate rows get the same prediction.
    """
    return toxicity.drop_toxic(
        docs,
        queries.train_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form a single cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes, keeping the first occurrence in the corpus.

    All rows are retained, even if their text becomes empty. Null texts remain null.
    """
    return _with_char_count(repeats.remove_repeats(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Copies keep the original document id.

    Texts with no words are excluded. A null source is treated as a separate source.
    """
    return _with_char_count(mixing.mix_sources(docs, queries.RECIPE))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document segment with its token ids.

    Each copy of a document has its own segments, which share a `copy_id`. A null or empty text is encoded as just the
    end-of-text token.
    """
    return queries.build_training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output in shared storage until the next one has been written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark, "corpus") as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.table(stage(spark, docs, sf_dir))
            workspace.drop(*previous_outputs)
            previous_outputs = [docs]
        return workspace.result(STAGES[-1][1](spark, docs, sf_dir))


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
