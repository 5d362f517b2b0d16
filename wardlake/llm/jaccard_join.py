"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

Shingles are ordered by ascending frequency. If two sets overlap enough, their prefixes in that
order share a shingle; if each prefix is extended by ``m - 1``, they share ``m``. A longer prefix
costs more to look up but leaves fewer candidates to verify, so ``m`` is chosen per document
(Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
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
from wardlake.llm.ragged import to_struct_array
from wardlake.llm.shingles import shingle_sets
from wardlake.llm.workers import apply_text_udf
from wardlake.llm.workspace import Workspace, broadcast_if_small

MAX_MATCHES = 8
# Per-shingle cost of verifying a candidate, relative to scanning one posting list entry.
VERIFY_COST = 0.1


def group_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components, linking pairs whose sets of ``width``-word
    shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and
    ``component_size`` for each row. Shingles are compared by 64-bit hash. A text with fewer than
    ``width`` words is one shingle; a null text or one with no words has none and forms a singleton.
    Identical rows count as duplicates, and ``component_id`` is null only if every id in the group
    is null. Other columns are ignored. Exact duplicates are collapsed to one representative before
    the similarity join, so their count does not affect its cost.
    """
    with Workspace(docs.sparkSession) as workspace:
        profiles, members = _cluster_documents(docs, width, threshold, workspace)
        return workspace.keep(
            profiles.join(members.drop("document"), "row", "left").select(
                "document.doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("keeper.doc_id", "document.doc_id").alias("component_id"),
                F.coalesce("members", F.lit(1)).alias("component_size"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``group_similar_documents`` group.

    Exactly one row per group is kept, even among identical rows, and all columns are preserved.
    Texts with no words are always kept.
    """
    with Workspace(docs.sparkSession) as workspace:
        _, members = _cluster_documents(docs, width, threshold, workspace)
        is_canonical = F.expr("document = keeper AS stays")
        keep_flags = workspace.keep(members.groupBy("document", is_canonical).count())
    annotated = join_annotations(docs, keep_flags)
    deduped = annotated.where("stays IS NULL OR stays AND count = 1")
    if not keep_flags.where("stays AND count > 1").isEmpty():
        deduped = deduped.union(
            annotated.where("stays AND count > 1").dropDuplicates(["document"])
        )
    return with_result_columns(deduped, {})


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle profile of every ``row`` and the group membership of non-singleton rows,
    including the group's canonical document (``keeper``) and size (``members``).
    """
    similarity = JaccardThreshold.at_least(threshold)
    profiles = workspace.store(_build_shingle_profiles(docs, width, threshold))
    aggregates = F.min("row").alias("original"), F.count("*").alias("copies")
    duplicates = (
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(*aggregates)
        .where("copies > 1")
    )
    rows = profiles.join(
        broadcast_if_small(workspace.store(duplicates)), "digest", "left"
    )
    rows = rows.withColumn("item", F.coalesce("original", "row"))

    candidates = workspace.store(
        _filter_candidates(rows.where("row = item"), similarity)
    )
    sets = workspace.store(
        build_shingle_sets(join_texts(candidates, docs, workspace), width)
    )
    prefixes = workspace.store(build_adaptive_prefixes(sets, similarity, workspace))
    components = link_similar(prefixes, sets, similarity, workspace)
    members = workspace.store(
        rows.join(broadcast_if_small(components), "item", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("row", "document", F.coalesce("component", "item").alias("component"))
    )
    canonical_doc = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    groups = members.groupBy("component").agg(
        canonical_doc.alias("keeper"), F.count("*").alias("members")
    )
    return profiles, members.join(workspace.store(groups), "component")


def build_adaptive_prefixes(
    sets: DataFrame, similarity: JaccardThreshold, workspace: Workspace
) -> DataFrame:
    """Build the postings for each set's prefix, in the format ``link_similar`` expects.

    A prefix that requires ``m`` matches hits ``scanned`` postings from other sets, so at most
    ``scanned / m`` of those sets can become candidates. ``m`` is chosen to minimize the combined
    scan and verification cost. Shingles unique to one set sort first; they count towards the prefix
    length but are not emitted.
    """
    item_window = Window.partitionBy("item")
    running_window = item_window.orderBy("count", "key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = find_shared_shingles(sets, workspace).select(
        "key",
        "item",
        "size",
        (
            F.count("*").over(item_window) - F.row_number().over(running_window) + 1
        ).alias("reach"),
        F.sum(F.col("count") - 1).over(running_window).alias("scanned"),
    )
    required_matches = similarity.least_overlap(F.col("size")) - F.col("reach") + 1
    max_prefixes = ranked.withColumn("m", required_matches).where(
        F.col("m") <= MAX_MATCHES
    )
    cost = F.expr(f"IF(m >= 1, scanned * (1 + {VERIFY_COST}D * size / m), NULL)")
    postings = max_prefixes.withColumn("matches", F.min_by("m", cost).over(item_window))
    return postings.where("m <= matches").select(
        "key", "item", "size", "reach", "matches"
    )


def _build_shingle_profiles(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each row's shingle count and sample its shingles in a fixed hash range (``probes``).

    The sampled fraction is well above the fraction of shingles by which similar sets may differ.
    """
    max_hash_prefix = int(min(1.0, (1 - threshold) * 5 / 3) * 0xFFFF)

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        in_range = sets.values.view(np.uint64) >> np.uint64(48) <= max_hash_prefix
        return to_struct_array(
            size=sets.lengths, probes=sets.where(in_range).to_arrow()
        )

    profile = apply_text_udf(
        docs.sparkSession, compute_profiles, "struct<size: long, probes: array<long>>"
    )
    rows = docs.select(document_key(), _text_digest(), profile.alias("found"))
    row_id = F.monotonically_increasing_id().alias("row")
    return rows.select(row_id, "document", "digest", "found.*")


def _filter_candidates(profiles: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Drop rows whose prefix provably contains only shingles unique to that row.

    Counting the sampled shingles across all documents rules out most of a corpus, with a fraction
    of the shuffle needed to count every shingle.
    """
    unique_counts = (
        profiles.select("row", F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("owners"))
        .where("owners = 1")
        .groupBy("row")
        .count()
    )
    size = F.col("size")
    max_overlap = size - F.coalesce("count", F.lit(0))
    rows = profiles.join(unique_counts, "row", "left")
    rows = rows.where((size > 0) & (max_overlap >= similarity.least_overlap(size)))
    return rows.select("item", "document")


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")
