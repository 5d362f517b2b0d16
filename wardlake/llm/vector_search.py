"""Exact top-k maximum inner product search using cover trees over query and data blocks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from wardlake.llm.workers import prepare_workers


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to a long, ``floor(scale * x)``, or null if null or not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_rows: int = 4096,
    blocks_per_task: int = 8,
    leaf_size: int = 128,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` by inner product for each query, or all if fewer.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and a
    query never matches its own id. Rows are excluded if the id, the vector or any component is
    null, or if their scores could overflow a long. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest vector. The result is empty if either input is empty.

    Both inputs are hash-partitioned by id into blocks of about ``block_rows``, so duplicate vectors
    do not cause skew, and each block is indexed once. Each task searches one query tree against
    ``blocks_per_task`` data trees, and only its top ``k`` matches per query are shuffled.
    """
    prepare_workers(data.sparkSession)
    query_trees, num_query_blocks = _build_cover_trees(queries, block_rows, leaf_size)
    data_trees, num_data_blocks = _build_cover_trees(data, block_rows, leaf_size)
    num_stripes = math.ceil(num_data_blocks / blocks_per_task)

    def search_trees(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not query_table.num_rows:
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        trees = [
            CoverTree.from_bytes(tree.as_py())
            for tree in (*query_table["tree"], *data_table["tree"])
        ]
        num_dims = max(tree.points.shape[1] for tree in trees)
        search = DualTreeSearch(_pad_tree_points(trees[0], num_dims), k)
        for tree in trees[1:]:
            search.visit(_pad_tree_points(tree, num_dims))
        has_score = search.scores != NO_SCORE
        query_ids = np.repeat(search.queries.ids, has_score.sum(axis=1))
        columns = query_ids, search.matches[has_score], search.scores[has_score]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    query_side = query_trees.select(
        "block", explode_range(num_stripes).alias("stripe"), "tree"
    )
    data_side = data_trees.select(
        (F.col("block") % num_stripes).alias("stripe"), "tree"
    )
    data_side = data_side.select(
        explode_range(num_query_blocks).alias("block"), "stripe", "tree"
    )
    cogrouped = query_side.groupBy("block", "stripe").cogroup(
        data_side.groupBy("block", "stripe")
    )
    local_top_k = cogrouped.applyInArrow(
        search_trees, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _build_cover_trees(
    vectors: DataFrame, block_rows: int, leaf_size: int
) -> tuple[DataFrame, int]:
    """Return one serialized ``tree`` per ``block`` of valid ``vectors``, and the block count."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    valid_vectors = vectors.where(
        F.isnotnull("vec_id") & (squared_norm < 2.0**62)
    ).select(
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block"),
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
    )

    def build_tree(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        lengths = pc.list_value_length(block["vector"]).to_numpy()
        points = np.zeros((len(lengths), lengths.max()), np.int64)
        points[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
            block["vector"]
        )
        ids = block["vec_id"].to_numpy()
        order = np.lexsort([*points.T[::-1], ids])
        order = order[np.unique(ids[order], return_index=True)[1]]
        tree = CoverTree.build(ids[order], points[order], leaf_size)
        return pa.table({"block": [key[0].as_py()], "tree": [tree.to_bytes()]})

    return (
        valid_vectors.groupBy("block").applyInArrow(
            build_tree, "block long, tree binary"
        ),
        num_blocks,
    )


def _pad_tree_points(tree: CoverTree, num_dims: int) -> CoverTree:
    return tree._replace(
        points=np.pad(tree.points, [(0, 0), (0, num_dims - tree.points.shape[1])])
    )
