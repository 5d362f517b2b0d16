"""Extend removal spans to the actual boundaries of duplicated passages.

Matching paragraphs identify a duplicated passage but may not cover all of it. The context words
beyond each span boundary are therefore compared with those beyond the same boundary of the first
occurrence. Texts containing a boundary are shuffled once, regardless of how many duplicates they
have. Later stages shuffle only the hashes of the context words.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardlake.llm.documents import document_key
from wardlake.llm.spans import merge_spans
from wardlake.llm.workers import prepare_workers
from wardlake.llm.workspace import Workspace
from wardlake.operators.sieve import BitmapFilter, hash_slot

_WORD_PATTERN = regex.compile(r"[^ \t-\r]+")
_REVERSE_WORD_PATTERN = regex.compile(_WORD_PATTERN.pattern, regex.REVERSE)


def widen_cuts(
    repeats: DataFrame, docs: DataFrame, reach: int, work: Workspace
) -> DataFrame:
    """Merge ``repeats`` into ``cuts`` per ``document``, extended by up to ``reach`` words per side.

    ``repeats`` must be materialized. Each row is a word-aligned span (``document``, ``start``,
    ``end``) with the same three fields for the passage's ``first`` occurrence. A span that is its
    own first occurrence is only a near duplicate and is not extended. Spans of ``short`` lines are
    not extended either, and are merged last so they cannot hide the boundary of an exact duplicate.
    """
    short_spans = repeats.where("short").select("document", "start", "end")
    repeats = repeats.where("NOT short")
    cuts = work.store(merge_spans(repeats).select("document", F.inline("cuts")))
    boundaries = work.store(
        _find_cut_boundaries(repeats, cuts, "start").union(
            _find_cut_boundaries(repeats, cuts, "end")
        )
    )
    positions = boundaries.select(F.inline(F.array("own", "original"))).distinct()
    context_words = work.store(_get_context_words(positions, docs, reach, work))

    context_pairs = boundaries.join(
        context_words.withColumnRenamed("place", "own"), "own"
    ).join(
        context_words.selectExpr("place AS original", "words.hash AS expected"),
        "original",
    )
    word_matches = F.zip_with("words.hash", "expected", F.equal_null)
    match_length = F.array_position(F.array_append(word_matches, False), False) - 1
    new_boundaries = context_pairs.select(
        "own.*", F.get("words.far_end", (match_length - 1).cast("int")).alias("to")
    )
    extensions = new_boundaries.where(F.isnotnull("to")).select(
        "document",
        F.least("at", "to").alias("start"),
        F.greatest("at", "to").alias("end"),
    )
    return merge_spans(cuts.union(extensions).union(short_spans))


def _find_cut_boundaries(repeats: DataFrame, cuts: DataFrame, side: str) -> DataFrame:
    """Return ``own`` and ``original`` positions of exact duplicates at this ``side`` of a cut."""

    def build_position(document_col: str, offset_col: str) -> Column:
        forwards = F.lit(side == "end").alias("forwards")
        return F.struct(
            F.col(document_col).alias("document"),
            F.col(offset_col).alias("at"),
            forwards,
        )

    exact_duplicates = repeats.where(
        F.struct("document", "start", "end") != F.col("first")
    )
    return exact_duplicates.join(cuts, ["document", side], "left_semi").select(
        build_position("document", side).alias("own"),
        build_position("first.document", f"first.{side}").alias("original"),
    )


def _get_context_words(
    positions: DataFrame, docs: DataFrame, reach: int, work: Workspace
) -> DataFrame:
    """Return one row per position (``place``) with the next ``reach`` words in its direction."""
    result_type = pa.list_(
        pa.list_(pa.struct([("hash", pa.int64()), ("far_end", pa.int32())]))
    )

    def hash_context(texts: pa.Array, position_lists: pa.Array) -> pa.Array:
        contexts = [
            [
                _hash_next_words(text, reach, **position)
                for position in text_positions.as_py()
            ]
            for text, text_positions in zip(
                (scalar.as_py() for scalar in texts), position_lists
            )
        ]
        return pa.array(contexts, result_type)

    prepare_workers(work.spark)
    positions_col = F.collect_list(F.struct("at", "forwards")).alias("places")
    positions_by_doc = work.store(positions.groupBy("document").agg(positions_col))
    slot = hash_slot("document")
    texts = BitmapFilter.of(positions_by_doc, slot, work.store).keep(
        docs.select(document_key(), "text"), slot
    )
    words = F.arrow_udf(hash_context, "array<array<struct<hash: long, far_end: int>>>")(
        "text", "places"
    )
    return (
        texts.join(positions_by_doc, "document")
        .select("document", "places", words.alias("words"))
        .select("document", F.inline(F.arrays_zip("places", "words")))
        .select(
            F.struct("document", "places.at", "places.forwards").alias("place"), "words"
        )
        .dropDuplicates(["place"])
    )


def _hash_next_words(
    text: str, count: int, at: int, forwards: bool
) -> list[tuple[int, int]]:
    words = (
        _WORD_PATTERN.finditer(text, at)
        if forwards
        else _REVERSE_WORD_PATTERN.finditer(text, 0, at)
    )
    return [
        (
            xxh3_64_intdigest(word[0].encode().lower()) >> 1,
            word.end() if forwards else word.start(),
        )
        for word in islice(words, count)
    ]
