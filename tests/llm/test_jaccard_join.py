from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tests.llm.corpus import (
    components,
    documents,
    generate_text,
    shingles,
    with_conflicting_columns,
    words,
)
from tests.rows import assert_rows
from wardlake.llm import linking
from wardlake.llm.components import connected_components
from wardlake.llm.jaccard_join import (
    build_adaptive_prefixes,
    drop_near_duplicates,
    group_similar_documents,
)
from wardlake.llm.linking import JaccardThreshold
from wardlake.llm.workspace import Workspace
from wardlake.operators.frames import create_local_df


def generate_near_duplicates() -> list[str]:
    """Generate texts by small cumulative edits, so many pairs fall near any similarity threshold."""
    rng, texts = Random(3), []
    for cluster_id in range(12):
        variants = [words(rng.choice([3, 8, 20, 60, 150]), cluster_id, "abc")]
        for _ in range(25):
            edited = list(rng.choice(variants))
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[pos : pos + rng.randrange(3)] = words(
                rng.randrange(3), rng.randrange(4)
            )
            variants.append(edited)
        texts += [rng.choice([" ", "\n", " \t"]).join(variant) for variant in variants]
    return texts


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE", 4)
    long_text = generate_text(50_000, "long")
    boundary_words = words(23, "seventeen of twenty")
    texts = [
        *generate_near_duplicates(),
        None,
        "",
        " \n",
        "A b",
        "a B",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[4:]),
    ]
    sets = [shingles(text, 4) for text in texts]
    labels = components(
        range(len(sets)),
        lambda a, b: sets[a]
        and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]),
    )
    sizes = Counter(labels.values())

    result_df = group_similar_documents(
        with_conflicting_columns(documents(spark, enumerate(texts))), 4, 0.85
    )
    assert_rows(
        result_df,
        [
            (n, len(shingle_set), labels[n], sizes[labels[n]])
            for n, shingle_set in enumerate(sets)
        ],
    )


def test_revision_chains_preserve_non_pivot_edges(spark):
    rng, texts = Random(5), []
    for chain in range(20):
        revision = words(110, f"chain {chain}")
        for step in range(20):
            texts.append(" ".join(revision))
            for pos in rng.sample(range(110), 2):
                revision[pos] = f"edit{chain}.{step}.{pos}"
    sets = [shingles(text, 4) for text in texts]
    labels = components(
        range(len(sets)),
        lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]),
    )

    result_df = group_similar_documents(documents(spark, enumerate(texts)), 4, 0.85)
    assert (
        result_df.select("component_id").distinct().count()
        == len(set(labels.values()))
        == 20
    )
    assert_rows(
        result_df,
        [(n, len(shingle_set), labels[n], 20) for n, shingle_set in enumerate(sets)],
    )


def test_deduplicates_large_cluster_without_enumerating_pairs(spark, monkeypatch):
    monkeypatch.delattr(linking, "_meet_strays")
    base = generate_text(100, "hot")
    rows = [(n, f"{base} own{n}") for n in range(10, 3000)] + [
        (n, base) for n in range(3000, 4000)
    ]
    rows += [
        (None, base),
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
        (2, None),
        (3, None),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "stays")
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(10, f"{base} own10"), (1, "twice"), (1, "other"), (2, None), (3, None)],
    )


def test_adaptive_prefix_extends_only_over_rare_shingles(spark):
    common_shingles = list(range(1000, 1020))
    rows = [
        (0, list(range(20))),
        (1, list(range(20))),
        (2, [*range(5), *common_shingles[:15]]),
    ]
    rows += [(n, common_shingles) for n in range(3, 200)]
    shingles_df = create_local_df(spark, rows, "item long, shingles array<long>")
    with Workspace(spark) as workspace:
        prefixes_df = build_adaptive_prefixes(
            shingles_df, JaccardThreshold.at_least(0.8), workspace
        ).where("item < 3")
        assert_rows(
            prefixes_df.groupBy("item", "matches").count(),
            [(0, 3, 7), (1, 3, 7), (2, 1, 5)],
        )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_documents(documents(spark, [])).collect() == []


def test_contraction_merges_long_chains_and_star_graphs(spark):
    edges_df = spark.range(3000).selectExpr(
        "id AS a", "if(id < 2000, id + int(id <> 999), -1) AS b"
    )
    with Workspace(spark) as workspace:
        components_df = connected_components(
            edges_df.where("a <> 1999"), workspace, links_per_task=400
        )
        stats_df = components_df.groupBy("component").agg(
            F.min("item"), F.max("item"), F.count("*")
        )
        expected = [(0, 999, 1000), (1000, 1999, 1000), (-1, 2999, 1001)]
        assert_rows(stats_df.drop("component"), expected)


def test_small_graph_is_contracted_within_input_partitions(spark, monkeypatch):
    permuted_df = spark.range(0, 1000, 1, 4).selectExpr("id * 377 % 1000 AS a")
    edges_df = permuted_df.selectExpr("a", "a + 1 AS b").where("a <> 499")
    with Workspace(spark) as workspace:
        original_store, file_counts = workspace.store, []

        def counting_store(df):
            stored_df = original_store(df)
            file_counts.append(len(stored_df.inputFiles()))
            return stored_df

        monkeypatch.setattr(workspace, "store", counting_store)
        components_df = connected_components(edges_df, workspace)
        stats_df = components_df.groupBy("component").agg(
            F.min("item"), F.max("item"), F.count("*")
        )
        assert_rows(stats_df.drop("component"), [(0, 499, 500), (500, 1000, 501)])
    assert file_counts[0] == 4
