"""Compute exact connected components of similar sets from candidate buckets.

Comparing all pairs in a bucket would be quadratic for a cluster of near-duplicates, but items that
are already connected need no comparison. Each item is therefore first compared with one pivot per
bucket, which connects such a cluster in linear time. Only pairs that remain in different components
are then screened, in tiles of bounded size, using upper bounds that cost a few machine
instructions. Candidates are never capped, so no connection is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.components import connected_components
from wardlake.llm.ragged import RaggedArray, to_struct_array
from wardlake.llm.shingles import shingle_sets
from wardlake.llm.workers import apply_text_udf
from wardlake.llm.workspace import Workspace, broadcast_if_small
from wardlake.operators.frames import union_all

PARITY_WORDS = 8
PAIRS_PER_MEMBER = 16
TILE = 512


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity ``part / whole``, evaluated in exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardThreshold:
        """Convert ``threshold`` to the fraction that matches its decimal representation."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A similarity must be above 0 and at most 1, not {threshold}"
            )
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with ``overlap`` common elements meet the threshold."""
        return overlap * (self.part + self.whole) >= (size + other_size) * self.part

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of ``size`` needs with another to meet the threshold."""
        return F.call_function(
            "div", size * self.part + (self.whole - 1), F.lit(self.whole)
        )


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute ``width``-word ``shingles`` and a ``parity`` bitmap from each item's ``text``.

    Each shingle flips one bit of the bitmap, so the Hamming distance of two bitmaps is a lower
    bound on the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, width)
        num_bits = 64 * PARITY_WORDS
        bit_indices = (
            np.repeat(np.arange(len(batch)), sets.lengths) * num_bits
            + (sets.values >> 24) % num_bits
        )
        parity = np.packbits(
            np.bincount(bit_indices, minlength=len(batch) * num_bits) % 2
        ).view(np.int64)
        bitmaps = RaggedArray(parity, np.arange(len(batch) + 1) * PARITY_WORDS)
        return to_struct_array(shingles=sets.to_arrow(), parity=bitmaps.to_arrow())

    return_type = "struct<shingles: array<long>, parity: array<long>>"
    shingled = texts.select(
        "item",
        apply_text_udf(texts.sparkSession, shingle_batch, return_type).alias("set"),
    )
    return shingled.select("item", "set.*")


def find_shared_shingles(sets: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``item`` and ``size`` with every shingle ``key`` whose ``count`` exceeds one."""
    shingles = sets.selectExpr(
        "item", "bigint(size(shingles)) AS size", "explode(shingles) AS key"
    )
    return shingles.join(
        workspace.store(shingles.groupBy("key").count().where("count > 1")), "key"
    )


def link_similar(
    postings: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``component`` of each ``item`` that shares buckets with a similar item.

    ``sets`` comes from ``build_shingle_sets``. Each row of ``postings`` assigns an ``item`` to the
    bucket ``key``. It also holds the set's ``size``, ``matches`` (the number of buckets a candidate
    must share with the item) and ``reach`` (the maximum overlap with a candidate whose first shared
    bucket is this one). A pair must share at least the smaller of its two ``matches`` values.
    """
    members = workspace.store(
        _prune_postings(postings, threshold, workspace).join(
            sets.drop("shingles"), "item"
        )
    )
    edge_dfs, prev_num_pairs = [], math.inf
    for iteration in count():
        edge_dfs.append(
            workspace.store(
                _verify_candidate_pairs(
                    _join_pivots(members, iteration, workspace), sets, threshold
                )
            )
        )
        components = connected_components(union_all(edge_dfs), workspace)
        members, unresolved = _find_unresolved_buckets(members, components, workspace)
        num_pairs, num_members = unresolved.selectExpr(
            "sum(double(strays) * total)", "sum(total)"
        ).first()
        if not num_members:
            return components
        # Another pivot pass only pays off if many pairs remain and the last pass halved them.
        if not PAIRS_PER_MEMBER * num_members < num_pairs < prev_num_pairs / 2:
            break
        prev_num_pairs = num_pairs
    edge_dfs.append(
        workspace.store(_verify_candidate_pairs(_meet_strays(members), sets, threshold))
    )
    return connected_components(union_all(edge_dfs), workspace)


def _prune_postings(
    postings: DataFrame, threshold: JaccardThreshold, workspace: Workspace
) -> DataFrame:
    """Drop postings that cannot meet the threshold even with their bucket's smallest set, and items
    with no bucket that could be a first match. This prunes most of a loosely similar cluster.
    """
    bucket_stats = postings.groupBy("key").agg(
        F.min("size").alias("smallest"), F.count("*").alias("n")
    )

    def meets_threshold(overlap_expr: str) -> Column:
        return threshold.reached(F.expr(overlap_expr), F.col("size"), F.col("smallest"))

    return (
        postings.join(workspace.store(bucket_stats.where("n > 1")), "key")
        .where(meets_threshold("reach + matches - 1"))
        .withColumn(
            "can_begin",
            F.max(meets_threshold("reach")).over(Window.partitionBy("item")),
        )
        .where("can_begin")
        .selectExpr("key", "item", "size", "reach", "matches", "item AS component")
    )


def _entry() -> Column:
    return F.struct("item", "size", "reach", "matches", "component", "parity")


def _join_pivots(members: DataFrame, iteration: int, workspace: Workspace) -> DataFrame:
    """Join each member to its bucket's pivot.

    The first pass picks the member with the highest ``reach / size``. Later passes pick a
    pseudorandom member outside the bucket's largest component.
    """
    priority = (
        F.xxhash64("item", F.lit(iteration))
        if iteration
        else F.col("reach") / F.col("size")
    )
    pivot = F.max(F.struct(priority, _entry().alias("entry")))["entry"]
    eligible = members.where("component != main") if iteration else members
    pivots = workspace.store(eligible.groupBy("key").agg(pivot.alias("other")))
    return members.select("key", _entry().alias("one")).join(pivots, "key")


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the members and statistics of buckets that still span multiple components.

    ``total`` counts a bucket's members, ``main`` is its largest component, and ``strays`` counts
    the members outside that component.
    """
    labelled = workspace.store(
        members.select("key", "item", "size", "reach", "matches", "parity")
        .join(broadcast_if_small(components), "item", "left")
        .withColumn("component", F.coalesce("component", "item"))
    )
    unresolved = workspace.store(
        labelled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("component", "count").alias("main"),
            F.sum("count").alias("total"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .where("strays > 0")
    )
    return labelled.join(unresolved, "key"), unresolved


def _meet_strays(members: DataFrame) -> DataFrame:
    """Pair each member outside the ``main`` component with every other member of its bucket.

    Each pair appears once per bucket. The self-join is salted into square tiles of side ``TILE``.
    """
    row_tiles = F.ceil(F.col("strays") / TILE)
    col_tiles = F.ceil(F.col("total") / TILE)
    minority_members = members.where("component != main").select(
        "key",
        F.pmod(F.xxhash64("item"), row_tiles).alias("down"),
        F.explode(F.sequence(F.lit(0), col_tiles - 1)).alias("across"),
        _entry().alias("one"),
    )
    all_members = members.select(
        "key",
        F.explode(F.sequence(F.lit(0), row_tiles - 1)).alias("down"),
        F.pmod(F.xxhash64("item"), col_tiles).alias("across"),
        _entry().alias("other"),
        "main",
    )
    pairs = minority_members.join(all_members.hint("merge"), ["key", "down", "across"])
    return pairs.where("other.component = main OR one.item < other.item")


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return edges ``a``, ``b`` for unconnected pairs that share enough buckets and are similar.

    A pair appears at most once per bucket, but which item is ``one`` varies between buckets.
    """
    item_cols = "one.item", "other.item"
    sizes = F.col("one.size"), F.col("other.size")
    min_matches = F.least("one.matches", "other.matches")
    word_indices = range(PARITY_WORDS)
    hamming_expr = " + ".join(
        f"bit_count(one.parity[{i}] ^ other.parity[{i}])" for i in word_indices
    )
    bitmap_bound = F.expr(f"(one.size + other.size - ({hamming_expr})) div 2")
    positional_bound = F.least(
        F.least("one.reach", "other.reach") + min_matches - 1, *sizes
    )
    candidates = (
        pairs.where("one.component != other.component")
        .where(
            threshold.reached(positional_bound, *sizes)
            & threshold.reached(bitmap_bound, *sizes)
        )
        .groupBy(F.least(*item_cols).alias("a"), F.greatest(*item_cols).alias("b"))
        .agg((F.count("*") >= F.min(min_matches)).alias("enough"))
        .where("enough")
    )
    left_sets = sets.selectExpr("item AS a", "shingles AS first")
    right_sets = sets.selectExpr("item AS b", "shingles AS second")
    overlap = F.size(F.array_intersect("first", "second")).cast("long")
    is_similar = threshold.reached(
        overlap, F.size("first").cast("long"), F.size("second")
    )
    return (
        candidates.join(left_sets, "a")
        .join(right_sets, "b")
        .where(is_similar)
        .select("a", "b")
    )
