"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.chat import format_conversations, summarize_examples
from wardlake.llm.exact_dedup import duplicate_groups, start_deduplication
from wardlake.llm.jaccard_join import group_similar_documents
from wardlake.llm.language import identify_languages, train_language_filters
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.llm.mixing import Marginal, mix_documents, profile_texts
from wardlake.llm.packing import tokenize_and_chunk, pack_pieces
from wardlake.llm.pii import detect_pii, format_spans, train_tagger
from wardlake.llm.pii_examples import generate_labelled_examples
from wardlake.llm.pii_patterns import PII_KINDS
from wardlake.llm.substring_dedup import remove_repeated_passages
from wardlake.llm.vector_search import quantize, top_inner_products
from wardlake.sources.lake import Lake

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
PACKING_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.json"

# Downweight large sources the most, and slightly upweight rare languages and topics.
MIX_MARGINALS = (
    Marginal("source", exponent=0.5),
    Marginal("lang", exponent=0.7),
    Marginal("topic", exponent=0.8),
)
MIXED_TOKEN_SHARE = 0.6


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``corpus_dir``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def plan_sequences(docs: DataFrame) -> DataFrame:
    """Assign each chunk a sequence and position, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, PACKING_VOCABULARY, SEQUENCE_TOKENS, EOS_TOKEN_ID, by_word=True
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Add token count, topic, sampling ``rate`` and sampled ``copies``, using ``MIX_MARGINALS``."""
    return mix_documents(profile_texts(docs), MIX_MARGINALS, MIXED_TOKEN_SHARE)


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format ``turns`` for training and compute per-conversation digests from the output."""
    return summarize_examples(format_conversations(turns, CHAT_VOCABULARY))


def best_fit_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, returning one row per chunk."""
    return plan_sequences(read_table(spark, corpus_dir, "documents"))


def top_k_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantized inner product."""
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language. A third are ``held_out`` from training for evaluation."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1"))
    predictions = identify_languages(
        docs.drop("lang"), train_language_filters(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mixing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's calibrated sampling ``probability`` and whether it was ``sampled``."""
    mixture = sample_mixture(read_table(spark, corpus_dir, "documents"))
    metadata_cols = "doc_id", "source", "lang", "topic", "n_tokens"
    return mixture.selectExpr(
        *metadata_cols, "rate AS probability", "copies > 0 AS sampled"
    )


def exact_dedup(
    spark: SparkSession, corpus_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run streaming deduplication and map each document to its group's canonical document.

    If ``lake_dir`` is from a previous run, only files added since that run are processed.
    """
    lake = Lake.at(spark, lake_dir)
    # A streaming source needs a directory or glob, but the table may be a single file.
    source_glob = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", corpus_dir) + "/{documents.parquet}"
    )
    start_deduplication(lake, source_glob).awaitTermination()
    return duplicate_groups(lake)


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages that are exact or near duplicates of earlier ones from each document."""
    docs = read_table(spark, corpus_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from each document."""
    docs = read_table(spark, corpus_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, corpus_dir, "documents")
    return group_similar_documents(docs, width=4, threshold=0.85)


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect PII ``spans`` in each document.

    The per-kind counts and ``base_sha256`` cover pattern matches only. ``n_learned`` counts the
    additional spans found by the tagger.
    """
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    detections = detect_pii(docs, train_tagger(generate_labelled_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: ~span.learned)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_learned"),
    )
