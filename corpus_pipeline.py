"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Extra input columns are ignored, and every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.jaccard_join import drop_near_duplicates
from wardlake.llm.jobs import sample_mixture, plan_sequences, read_table
from wardlake.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_filters,
)
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.session import store

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Monolingual prose scores above 0.9; an even mix of two languages scores near this threshold.
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the corpus labels and drop documents that match no language.

    Also drops texts that are null or contain no letters. Null labels are filled with the prediction.
    """
    predictions_df = identify_languages(
        docs.select(DOCUMENT_COLUMNS), train_language_filters(docs)
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    filtered_df = predictions_df.where(is_known).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return filtered_df.select(DOCUMENT_COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents left empty as a result."""
    deduped_df = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_lines")
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic."""
    return (
        sample_mixture(docs.select(DOCUMENT_COLUMNS))
        .where("copies > 0")
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per document piece."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
