from dataclasses import replace

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wardlake.llm.jobs import language_id, read_table
from wardlake.llm.language import identify_languages, train_language_filters

# Ten synthetic languages, so the bitmask needs two bytes. Adjacent alphabets overlap by half.
LETTERS = "abcdefghijklmnopqrstuvwxyzäöüжзик"
ALPHABETS = {f"l{index}": LETTERS[3 * index : 3 * index + 6] for index in range(10)}


def labelled(spark):
    rows = [
        (0, generate_text(80, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(40)
    ]
    mislabelled = [(0, generate_text(80, "copied", ALPHABETS["l0"]), "l5")] * 500
    edge_cases = [(0, None, "l1"), (0, "abc", None), (0, "123", "digits")]
    return documents(spark, rows + mislabelled + edge_cases, ", lang string")


def test_classifies_unseen_and_edge_case_texts(spark):
    filters = train_language_filters(
        with_conflicting_columns(labelled(spark), "texts", "gram")
    )
    cases = [
        (generate_text(12, "unseen", alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    majority_last_text = (
        generate_text(20_000, 1, ALPHABETS["l2"])
        + " "
        + generate_text(40_000, 2, ALPHABETS["l8"])
    )
    cases += [
        (majority_last_text, "l8"),
        (None, "und"),
        ("", "und"),
        ("1 + 2 ½ 😀", "und"),
        cases[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases]), "score"
    )

    predictions = identify_languages(docs, filters).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.6 < row.score <= 1
        for row in predictions
    )
    assert {row["row"] for row in predictions} == {"mine"}


def test_coverage_corrects_for_false_positives_in_undersized_filters(spark):
    undersized_filters = train_language_filters(labelled(spark), cell_bits=13)
    unknown_lang_texts = pa.array([generate_text(3000, 0, "αβγδεζηθικλμνξοπρστυφχψω")])
    uncorrected_filters = replace(
        undersized_filters, false_positives=0 * undersized_filters.false_positives
    )
    assert uncorrected_filters.coverage(unknown_lang_texts)[0].max() > 0.4
    assert np.median(undersized_filters.coverage(unknown_lang_texts)[0]) < 0.05


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = documents(spark, [], ", lang string")
    filters = train_language_filters(empty_df)
    assert identify_languages(empty_df, filters).collect() == []
    assert identify_languages(documents(spark, [(1, "a")]), filters).first() == (
        1,
        "a",
        "und",
        0,
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    ground_truth_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        language_id(spark, sample_dir).join(ground_truth_df, "doc_id").where("held_out")
    )
    num_rows, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 0.28 < num_rows / ground_truth_df.count() < 0.39 and accuracy > 0.98
