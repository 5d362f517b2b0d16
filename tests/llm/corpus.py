"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import create_local_df

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "found",
    "cuts",
    "lines",
    "start",
    "end",
    "size",
    "count",
    "item",
    "key",
    "digest",
    "shingles",
    "cell",
    "labels",
    "ids",
    "length",
    "piece",
    "shard",
    "block",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    return create_local_df(spark, rows, f"doc_id long, text string{schema_suffix}")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *extra_cols), F.lit("mine"))
    )


def words(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(num_words, seed, alphabet))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component, by brute force over all pairs."""
    labels = {node: node for node in nodes}
    for a, b in combinations(labels, 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels |= {node: low for node in labels if labels[node] == high}
    return labels
