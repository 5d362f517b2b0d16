"""Helpers for joining per-document results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.workspace import Workspace, broadcast_if_small
from wardlake.operators.sieve import BitmapFilter, hash_slot


def document_key() -> Column:
    """Return the join and sort key for documents: ``doc_id``, then a hash of ``text``.

    The hash only matters for duplicate or null ids. Rows that match on both count as one document.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def join_annotations(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``doc_annotations`` on the ``document`` key.

    Input columns are nested in a ``row`` struct so they cannot collide with the operator's columns.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(doc_annotations), "document", "left")


def join_texts(targets: DataFrame, docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``text`` to ``targets``, a materialized DataFrame with one row per ``document``.

    If ``targets`` is too large to broadcast, a bitmap filter prunes other texts before the shuffle.
    """
    texts = docs.select(document_key(), "text")
    hinted_targets = broadcast_if_small(targets)
    if hinted_targets is targets:
        slot = hash_slot("document")
        texts = BitmapFilter.of(targets, slot, workspace.store).keep(texts, slot)
    return texts.join(hinted_targets, "document").dropDuplicates(["document"])


def with_result_columns(annotated: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    input_cols = [
        name
        for name in annotated.schema["row"].dataType.names
        if name.lower() not in results
    ]
    computed = annotated.select(
        "row", *(value.alias(name) for name, value in results.items())
    )
    return computed.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *results
    )
