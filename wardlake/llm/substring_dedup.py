"""Exact and near-duplicate passage removal using MinHash LSH banding."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.documents import (
    join_annotations,
    document_key,
    join_texts,
    with_result_columns,
)
from wardlake.llm.linking import (
    JaccardThreshold,
    link_similar,
    build_shingle_sets,
    find_shared_shingles,
)
from wardlake.llm.paragraphs import PARAGRAPHS_TYPE, MinHashBanding, ParagraphExtractor
from wardlake.llm.spans import total_span_length, cuts_or_empty, complement_spans
from wardlake.llm.widening import widen_cuts
from wardlake.llm.workers import apply_text_udf
from wardlake.llm.workspace import Workspace
from wardlake.operators.frames import union_all

_CONTENT_HASH_COLUMNS = ["high", "low"]


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    min_words: int = 32,
    passage_words: int = 50,
    paragraph_words: int = 20,
) -> DataFrame:
    """Remove every paragraph that is an exact or near duplicate of an earlier one.

    A paragraph is a line or run of ``min_words``, or ``paragraph_words`` or more in shorter lines.
    Paragraphs that collide in a MinHash band are linked if the exact Jaccard similarity of their
    ``width``-word shingles is at least ``threshold``. The bands are tuned so that a pair at the
    threshold collides with probability ``recall``, and more similar pairs with higher probability.
    The first occurrence in each connected component is kept, ordered by ``doc_id`` (nulls first)
    and then position. A duplicate of ``passage_words`` words is always detected, even within or
    across lines (see ``paragraphs``), and is removed as far as it matches its first occurrence
    (see ``widening``).

    Returns every row with its other columns, the deduplicated ``text``, the ``removed`` spans as
    code point offsets into the original, their count ``n_removed`` and their total length
    ``removed_chars``. These replace input columns of the same names. Null, empty and short texts
    are unchanged. Rows with the same id and text get the same result.
    """
    jaccard_threshold = JaccardThreshold.at_least(threshold)
    banding = MinHashBanding.tuned(threshold, recall)
    extractor = ParagraphExtractor(
        width, min_words, passage_words, banding, paragraph_words
    )
    with Workspace(docs.sparkSession) as work:
        paragraphs_col = apply_text_udf(docs.sparkSession, extractor, PARAGRAPHS_TYPE)
        paragraphs_by_doc = docs.select(document_key(), paragraphs_col.alias("found"))
        # Use one workspace per phase so its large tables are deleted before the next phase starts.
        with Workspace(docs.sparkSession) as phase:
            paragraphs = phase.store(
                paragraphs_by_doc.select("document", F.inline("found"))
            )
            collisions = work.store(_find_band_collisions(paragraphs, phase))
            occurrences = union_all(
                map(
                    work.store,
                    _find_duplicate_candidates(paragraphs, collisions, phase),
                )
            )
        first_occurrence = F.min(F.struct("document", "start", "end")).alias("first")
        distinct_passages = work.store(
            occurrences.groupBy(_CONTENT_HASH_COLUMNS).agg(first_occurrence)
        )

        with Workspace(docs.sparkSession) as phase:
            candidates = distinct_passages.join(
                collisions.select("high").distinct(), "high", "left_semi"
            )
            candidates = phase.store(
                candidates.withColumn("item", F.monotonically_increasing_id())
            )
            shingle_sets = phase.store(
                build_shingle_sets(_fetch_passage_texts(candidates, docs, phase), width)
            )
            postings = collisions.join(candidates, "high").join(
                _count_shared_shingles(shingle_sets, phase), "item"
            )
            postings = postings.selectExpr(
                "key", "item", "size", "reach", "1L AS matches"
            )
            components = link_similar(
                phase.store(postings), shingle_sets, jaccard_threshold, phase
            )
            canonical = work.store(
                _find_canonical_occurrences(candidates, components, phase)
            )
        duplicates = work.store(
            _find_duplicate_occurrences(occurrences, distinct_passages, canonical)
        )
        cuts = work.keep(widen_cuts(duplicates, docs, passage_words - min_words, work))

    annotated = join_annotations(docs, cuts).select(
        "row", cuts_or_empty().alias("cuts")
    )
    text = F.when(F.size("cuts") > 0, F.col("row.text"))
    retained_parts = F.arrow_udf(_extract_substrings, "array<string>")(
        text, complement_spans(F.col("cuts"), F.length(text))
    )
    result_columns = {
        "text": F.coalesce(F.array_join(retained_parts, ""), "row.text"),
        "removed": F.col("cuts"),
        "n_removed": F.size("cuts").cast("long"),
        "removed_chars": total_span_length(F.col("cuts")).cast("long"),
    }
    return with_result_columns(annotated, result_columns)


def _find_band_collisions(paragraphs: DataFrame, work: Workspace) -> DataFrame:
    """Return the distinct (band key, content hash) pairs for keys shared by different passages."""
    bands = paragraphs.select(F.explode("bands").alias("key"), "high")
    repeated_keys = work.store(
        bands.groupBy("key").count().where("count > 1").select("key")
    )
    distinct_pairs = work.store(
        bands.join(repeated_keys, "key", "left_semi").distinct()
    )
    shared_keys = work.store(distinct_pairs.groupBy("key").count().where("count > 1"))
    return distinct_pairs.join(shared_keys, "key", "left_semi")


def _find_duplicate_candidates(
    paragraphs: DataFrame, collisions: DataFrame, work: Workspace
) -> list[DataFrame]:
    """Return paragraphs with a repeated content hash or a band collision, split in two by hash.

    Materializing the halves sequentially needs shuffle disk space for only half of ``paragraphs``.
    """
    repeated_hashes = paragraphs.groupBy("high").count().where("count > 1")
    candidate_hashes = work.store(
        repeated_hashes.select("high").union(collisions.select("high").distinct())
    )
    return [
        paragraphs.drop("bands")
        .where(predicate)
        .join(candidate_hashes.where(predicate), "high", "left_semi")
        for predicate in ("high < 0", "high >= 0")
    ]


def _fetch_passage_texts(
    passages: DataFrame, docs: DataFrame, work: Workspace
) -> DataFrame:
    """Read the ``text`` of each passage from the document containing its first occurrence."""
    spans = F.collect_list(F.struct("first.start", "first.end", "item")).alias("spans")
    source_docs = join_texts(
        work.store(passages.groupBy("first.document").agg(spans)), docs, work
    )
    passage_texts = F.arrow_udf(_extract_substrings, "array<string>")(
        "text", "spans"
    ).alias("text")
    passages_by_doc = source_docs.select(
        F.col("spans.item").alias("item"), passage_texts
    )
    return passages_by_doc.select(F.inline(F.arrays_zip("item", "text")))


def _count_shared_shingles(shingle_sets: DataFrame, work: Workspace) -> DataFrame:
    """Return each set's ``size`` and the number of shingles shared with other sets (``reach``)."""
    shared_shingles = find_shared_shingles(shingle_sets, work)
    return shared_shingles.groupBy("item", "size").agg(F.count("*").alias("reach"))


def _find_canonical_occurrences(
    candidates: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Map each near-duplicate passage to the first occurrence in its connected component."""
    members = work.store(candidates.join(components, "item"))
    canonical = work.store(
        members.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    return members.join(canonical, "component").select(*_CONTENT_HASH_COLUMNS, "keeper")


def _find_duplicate_occurrences(
    occurrences: DataFrame, distinct_passages: DataFrame, canonical: DataFrame
) -> DataFrame:
    """Return the occurrences that follow their canonical occurrence without overlapping it."""
    joined = occurrences.join(distinct_passages, _CONTENT_HASH_COLUMNS).join(
        canonical, _CONTENT_HASH_COLUMNS, "left"
    )
    joined = joined.withColumn("keeper", F.coalesce("keeper", "first"))
    duplicates = joined.where("document != keeper.document OR start >= keeper.end")
    return duplicates.select("document", "start", "end", "short", "first")


def _extract_substrings(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Slice each text by its spans. Spark's ``substring`` would rescan from the start per span."""
    substrings = [
        (
            None
            if text is None
            else [text[span["start"] : span["end"]] for span in text_spans.as_py()]
        )
        for text, text_spans in zip((scalar.as_py() for scalar in texts), spans)
    ]
    return pa.array(substrings, pa.list_(pa.string()))
