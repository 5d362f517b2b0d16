import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    shingles,
    with_conflicting_columns,
    words,
)
from wardlake.llm import substring_dedup, workspace
from wardlake.llm.paragraphs import MinHashBanding, ParagraphExtractor
from wardlake.llm.ragged import RaggedArray, lengths_to_offsets
from wardlake.llm.substring_dedup import remove_repeated_passages
from wardlake.llm.workspace import Workspace
from wardlake.sources.files import Folder

BANDING = MinHashBanding.tuned(0.8, 0.99)


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def wrap_lines(text: str, words_per_line: int) -> str:
    tokens = text.split()
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, len(tokens), words_per_line)
    )


def jaccard_similarity(a: str, b: str) -> float:
    return len(shingles(a, 5) & shingles(b, 5)) / len(shingles(a, 5) | shingles(b, 5))


@pytest.mark.parametrize("common", [80, 30])
def test_band_collision_rate_matches_tuned_probability(common):
    hashes = np.random.default_rng(0).integers(0, 2**64, (4000, 100), np.uint64)
    set_size = (100 + common) // 2
    left_keys, right_keys = (
        BANDING.keys(
            RaggedArray(subset.ravel(), lengths_to_offsets([set_size] * len(hashes)))
        )
        for subset in (hashes[:, :set_size], hashes[:, -set_size:])
    )
    collision_rate = (left_keys == right_keys).any(axis=1).mean()
    assert collision_rate == pytest.approx(
        BANDING.collision_chance(common / 100), abs=0.012
    )
    assert BANDING.collision_chance(0.8) >= 0.99


def test_shared_fifty_word_passage_yields_common_paragraph():
    extractor = ParagraphExtractor(5, 32, 50, BANDING)
    for seed in range(200):
        passage = words(50, seed, "abcäö😀")
        texts = [
            " ".join(words(seed % 7, "a") + passage + words(30, seed + 0.5)),
            "\n".join(words(40, -seed - 1) + passage),
        ]
        left, right = (
            {
                (p["high"], p["low"], *text[p["start"] : p["end"]].split())
                for p in paragraphs
            }
            for text, paragraphs in zip(texts, extractor(pa.array(texts)).to_pylist())
        )
        assert left & right


def test_removes_only_direct_transitive_and_embedded_duplicates(spark):
    base = generate_text(60, "base")
    passage = generate_text(200, "passage")
    filler = generate_text(80_000, "long")
    similar = replace_words(base, 20)
    transitive = replace_words(base, 20, 40)
    dissimilar = replace_words(base, 10, 25, 35, 50)
    assert (
        jaccard_similarity(base, similar)
        >= 0.8
        > jaccard_similarity(base, transitive)
        > jaccard_similarity(base, dissimilar)
    )
    rows = [
        (1, f"é\n{base}\nsame short line"),
        (2, f"😀 intro\n{similar}\nsame short line"),
        (3, transitive.upper()),
        (4, dissimilar),
        (5, f"{generate_text(300, 5)} {passage} {generate_text(300, 6)}"),
        (6, f"{filler} {passage} the end"),
        (7, f"{generate_text(40, 7)}\n{generate_text(40, 7)}"),
        *[(8, generate_text(40, 8))] * 2,
        (None, generate_text(40, 9)),
        (10, None),
        (11, ""),
        *((100 + n, f"{base} own{n}") for n in range(300)),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "removed")
    ).collect()
    inputs = dict(rows)
    outputs = {row.doc_id: row.text for row in result}

    assert len(result) == len(rows)
    assert all(
        outputs[doc_id] == inputs[doc_id] for doc_id in (1, 4, 5, 8, None, 10, 11)
    )
    assert (outputs[2], outputs[3], outputs[7]) == (
        "😀 intro\n\nsame short line",
        "",
        generate_text(40, 7) + "\n",
    )
    assert all(outputs[100 + n] == "" for n in range(300))
    assert outputs[6] == f"{filler}  the end"
    for row in result:
        text = inputs[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text
        assert row.removed_chars == len(inputs[row.doc_id] or "") - len(text or "")


def test_removes_passage_exactly_from_first_to_last_word(spark):
    rows, expected = [], {}
    for seed in range(60):
        passage = words(50 + seed, seed, "abcäö😀")
        prefix = generate_text(seed % 4 * 40, f"before {seed}")
        suffix = generate_text(60, f"after {seed}")
        if seed % 2:
            prefix, suffix = suffix, prefix
        original = " ".join(
            words(seed % 3 * 9, f"own {seed}") + passage + words(seed % 5, "x")
        )
        duplicate = (" ", "\n", " \t")[seed % 3].join(passage).replace("a", "A")
        rows += [
            (seed, original),
            *[(100 + seed, f"{prefix} {duplicate} {suffix}")] * 2,
        ]
        expected |= {seed: original, 100 + seed: f"{prefix}  {suffix}"}
    repeated = generate_text(70, "twice")
    rows.append((None, f"first {repeated} then {repeated} last"))
    expected[None] = f"first {repeated} then  last"

    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    assert {row.doc_id: row.text for row in result} == expected


def test_removes_near_duplicates_regardless_of_line_wrapping(spark):
    base = generate_text(60, "base")
    short_text = generate_text(24, "brief")
    long_text = generate_text(600, "long")
    rows = [
        (1, base),
        (2, f"intro\n\n{wrap_lines(replace_words(base, 30), 7)}\n\nthe end"),
        (3, wrap_lines(short_text, 9)),
        (4, wrap_lines(short_text, 5)),
        (5, wrap_lines(replace_words(base, 10, 25, 35, 50), 7)),
        (6, wrap_lines(long_text, 11)),
        (7, wrap_lines(replace_words(long_text, *range(30, 600, 50)), 8)),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "short")
    ).collect()
    expected_changes = {2: "intro\n\n\n\nthe end", 4: "", 7: ""}
    assert {row.doc_id: row.text for row in result} == dict(rows) | expected_changes


def test_short_lines_are_merged_consistently_regardless_of_context():
    passage = generate_text(600, "passage")
    texts = [
        wrap_lines(f"{generate_text(40 * n, n)} {passage} {generate_text(300, -n)}", n)
        for n in (7, 12)
    ]
    left_hashes, right_hashes = (
        {(p["high"], p["low"]) for p in paragraphs if p["bands"]}
        for paragraphs in ParagraphExtractor(5, 32, 50, BANDING)(
            pa.array(texts)
        ).to_pylist()
    )
    assert len(left_hashes & right_hashes) >= 4


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_band_and_shingle_files_are_deleted_before_widen_cuts(spark, monkeypatch):
    original_keep = Workspace.keep
    original_widen_cuts = substring_dedup.widen_cuts
    folders = []
    file_counts = []

    def spy_keep(ws, df, path=None):
        if {"bands", "shingles"} & set(df.columns):
            folders.append(Folder(spark, path))
        return original_keep(ws, df, path)

    def spy_widen_cuts(*args):
        file_counts.extend(folder.count("*.parquet") for folder in folders)
        return original_widen_cuts(*args)

    monkeypatch.setattr(Workspace, "keep", spy_keep)
    monkeypatch.setattr(substring_dedup, "widen_cuts", spy_widen_cuts)
    text = " ".join(words(60, 1))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    result = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.text for row in result] == [text, ""]
    assert file_counts == [0, 0]


def test_shuffles_only_part_of_corpus_at_once_when_broadcast_is_disabled(
    spark, settings, monkeypatch, capsys
):
    original_keep = Workspace.keep
    text_shuffle_sizes = []
    paragraph_shuffle_sizes = []

    def get_max_shuffle_rows(df):
        df.collect()
        df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return max(map(float, row_counts))

    def spy_keep(ws, df, path=None):
        if "shingles" in df.columns:
            text_shuffle_sizes.append(get_max_shuffle_rows(df))
        elif {"short", "high"} <= set(df.columns) and "bands" not in df.columns:
            paragraph_shuffle_sizes.append(get_max_shuffle_rows(df))
        return original_keep(ws, df, path)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(Workspace, "keep", spy_keep)
    originals = {n or None: generate_text(45, n) for n in range(400)}
    duplicates = {1000 + n: replace_words(generate_text(45, n), 44) for n in range(10)}
    result = remove_repeated_passages(
        documents(spark, (originals | duplicates).items())
    ).collect()

    assert {row.doc_id: row.text for row in result} == originals | dict.fromkeys(
        duplicates, ""
    )
    assert text_shuffle_sizes == [2 * len(duplicates)]
    assert sum(paragraph_shuffle_sizes) == len(result) and max(
        paragraph_shuffle_sizes
    ) < 0.6 * len(result)
