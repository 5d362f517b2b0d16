"""All addresses and numbers in these tests are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wardlake.llm.lstm_crf import BiLstmCrf, viterbi_decode
from wardlake.llm.pii import CORE, detect_pii, tag_texts, train_tagger
from wardlake.llm.pii_examples import generate_labelled_examples
from wardlake.llm.pii_patterns import find_pattern_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@._+- ()a1",
    "1.2.",
    "255",
    "256",
    "007",
    "4111 1111",
    "1111",
    "+1 (555) 010",
    "b.c",
]


@pytest.fixture(scope="module")
def tagger(spark):
    corpus = documents(
        spark,
        [(n, generate_text(50, n, "adotxé").capitalize() + ".") for n in range(200)],
    )
    return train_tagger(generate_labelled_examples(with_conflicting_columns(corpus)))


def is_valid_match(pii_type: str, text: str) -> bool:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
    return {
        "email": True,
        "ip": all(int(octet) <= 255 for octet in re.findall("[0-9]+", text)),
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[pii_type]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    expected = [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(pii_type, match[0])
    ]
    assert find_pattern_spans(text) == sorted(expected, key=lambda span: span[1])


def test_patterns_avoid_quadratic_time_and_find_adjacent_matches():
    assert find_pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []
    assert find_pattern_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstmCrf(
        *(rng.normal(size=param.shape) for param in BiLstmCrf.random(6, 3, 2, 3, rng))
    )
    symbols = rng.integers(6, size=(7, 2))
    tags = rng.integers(3, size=(7, 2))
    loss, gradients = model.gradient(symbols, tags)
    for weights, analytic_grad in zip(model, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numeric_grad = (model.gradient(symbols, tags)[0] - loss) / 1e-7
            weights[index] -= 1e-7
            assert analytic_grad[index] == pytest.approx(numeric_grad, abs=1e-4)


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_decode_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([6, 0, 1, 5])
    emissions = 3 * rng.normal(size=(3, 12)) + [[3], [0], [0]]
    transitions = rng.normal(size=(3, 3))

    def find_best_path(seq_emissions: np.ndarray) -> tuple[int, ...]:
        def score_path(path: tuple[int, ...]) -> float:
            emission_score = sum(
                seq_emissions[tag, position] for position, tag in enumerate(path)
            )
            return emission_score + transitions[(0, *path), (*path, 0)].sum()

        return max(product(range(3), repeat=seq_emissions.shape[1]), key=score_path)

    expected = [
        tag
        for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1], 1)
        for tag in find_best_path(seq_emissions)
    ]
    assert viterbi_decode(emissions, transitions, lengths).tolist() == expected


def test_tagger_predicts_exact_spans_on_held_out_data(spark, tagger):
    held_out_df = documents(
        spark, [(n, generate_text(50, f"unseen {n}", "adotxé")) for n in range(100)]
    )
    rows = generate_labelled_examples(held_out_df, examples=1000).collect()
    predictions = tag_texts(tagger, [row.text for row in rows])
    assert (
        np.mean(
            [
                spans == list(map(tuple, row.spans))
                for spans, row in zip(predictions, rows)
            ]
        )
        > 0.97
    )


def test_span_crossing_window_boundary_is_not_split(tagger):
    starts = range(CORE - 20, CORE + 3)
    texts = [
        f"{generate_text(99, 1)[: start - 2]}a (555) 010-2233 {generate_text(99, 2)}"
        for start in starts
    ]
    assert tag_texts(tagger, texts) == [
        [("phone", start, start + 14)] for start in starts
    ]


def test_tagger_supplements_patterns_without_flagging_clean_text(spark, tagger):
    cases = {
        None: [],
        "": [],
        f"Version 2.0 of 2024-03-10, {generate_text(3000, 0)}": [],
        "😀 ask ann@example.com at 10.0.0.7 now": [
            ("ann@example.com", False),
            ("10.0.0.7", False),
        ],
        "write to anna [at] example [dot] com today": [
            ("anna [at] example [dot] com", True)
        ],
        "not 4111111111111112 but 4111.1111.1111.1111 pays": [
            ("4111.1111.1111.1111", True)
        ],
        f"{generate_text(60_000, 1)} 555-010-2233 ends": [("555-010-2233", True)],
    }
    docs = with_conflicting_columns(
        documents(spark, [(1, text) for text in cases] * 2), "spans"
    )
    rows = detect_pii(docs, tagger).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert [(row.text[s.start : s.end], s.learned) for s in row.spans] == cases[
            row.text
        ]


def test_empty_training_set_yields_only_pattern_matches(spark):
    empty_df = documents(spark, [])
    untrained_tagger = train_tagger(generate_labelled_examples(empty_df))
    assert detect_pii(empty_df, untrained_tagger).collect() == []
    docs = documents(spark, [(1, "a@b.co 555-010-2233")])
    assert detect_pii(docs, untrained_tagger).first().spans == [("email", 0, 6, False)]
    assert (
        detect_pii(documents(spark, [(1, None)]), untrained_tagger).first().spans == []
    )
