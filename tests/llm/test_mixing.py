import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wardlake.llm import mixing
from wardlake.llm.jobs import MIX_MARGINALS
from wardlake.llm.mixing import Marginal, mix_documents, profile_texts, rake
from wardlake.operators.frames import create_local_df

CELLS = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    sizes = np.array([400.0, 100, 200, 300])
    sampled = sizes * rake(
        CELLS, sizes, [np.array([3.0, 1]), np.array([1.0, 1])], 100, 1
    )
    table = sampled.reshape(2, 2)
    assert table.sum(axis=1) == pytest.approx([75, 25])
    assert table.sum(axis=0) == pytest.approx([50, 50])
    assert sampled[0] * sampled[3] / (sampled[1] * sampled[2]) == pytest.approx(6)


def test_rare_category_is_capped_unless_oversampling_is_allowed():
    sizes = np.array([490.0, 490, 10, 10])
    uniform_weights = [np.ones(2), np.ones(2)]
    assert sizes * rake(CELLS, sizes, uniform_weights, 200, 1) == pytest.approx(
        [90, 90, 10, 10]
    )
    assert sizes * rake(CELLS, sizes, uniform_weights, 200, 8) == pytest.approx(
        [50] * 4
    )


def test_contradictory_targets_are_logged(caplog):
    weights = [np.array([9.0, 1]), np.array([1.0, 9])]
    rates = rake(np.array([[0, 1], [0, 1]]), np.array([100.0, 100]), weights, 50, 1)
    assert rates == pytest.approx([0.05, 0.45]) and "cannot all be met" in caplog.text


def test_sample_matches_three_marginals_despite_source_skew(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "10 + id % 91 AS n_tokens",
        "if(id % 2 = 0, 'web', if(id % 3 = 0, 'books', if(id % 5 = 0, 'spam', 'news'))) AS source",
        "if(id % 7 < 3 + 3 * int(source = 'web'), 'en', 'de') AS lang",
        "least(id % 11, 2) AS topic",
    )
    marginals = [
        Marginal("source", {"web": 2, "books": 1, "news": 1}),
        Marginal("lang", {"en": 0.6, "de": 0.4}),
        Marginal("topic", exponent=0.5),
    ]
    mixed_pdf = mix_documents(
        with_conflicting_columns(docs, "rate"), marginals, 0.25, max_copies=2
    ).toPandas()
    targets = {
        "source": [0.25, 0.25, 0, 0.5],
        "lang": [0.4, 0.6],
        "topic": [0.2, 0.2, 0.6],
    }
    for weight_col, tolerance in (("rate", 1e-3), ("copies", 0.015)):
        shares = (
            mixed_pdf[weight_col]
            * mixed_pdf.n_tokens
            / (0.25 * mixed_pdf.n_tokens.sum())
        )
        for column, target in targets.items():
            assert shares.groupby(mixed_pdf[column]).sum().tolist() == pytest.approx(
                target, abs=tolerance
            )


@pytest.mark.parametrize("name, exponent", [("source", 0.5), ("lang", 0.7)])
def test_high_cardinality_column_gets_per_value_targets(spark, name, exponent):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "0 AS source", "0 AS lang", "0 AS topic"
    )
    docs = docs.withColumn(name, docs.doc_id)
    uniform_pdf = mix_documents(
        docs.selectExpr("*", "100 AS n_tokens"), MIX_MARGINALS, 0.6
    ).toPandas()
    assert (uniform_pdf.rate.min(), uniform_pdf.rate.max()) == pytest.approx((0.6, 0.6))

    mixed_pdf = mix_documents(
        docs.selectExpr("*", "500 + doc_id AS n_tokens"), MIX_MARGINALS, 0.6
    ).toPandas()
    weights = mixed_pdf.n_tokens**exponent
    targets = 0.6 * mixed_pdf.n_tokens.sum() * weights / weights.sum()
    assert (mixed_pdf.rate * mixed_pdf.n_tokens).tolist() == pytest.approx(
        targets.tolist()
    )


@pytest.mark.parametrize(
    "marginals, token_share, contradictory",
    [
        (
            [Marginal("source", exponent=0.5), Marginal("lang", {"0": 1, "1": 1.1})],
            0.1,
            False,
        ),
        ([Marginal("source", exponent=0)], 0.6, False),
        (
            [Marginal("lang", {"0": 9, "1": 1}), Marginal("lang", {"0": 1, "1": 9})],
            0.1,
            True,
        ),
        ([Marginal("lang", {"0": 1})], 0.9, False),
    ],
)
def test_distributed_fit_matches_local_fit(
    spark, monkeypatch, caplog, marginals, token_share, contradictory
):
    docs = spark.range(900).selectExpr(
        "id AS doc_id",
        "nullif(id div 3, 7) AS source",
        "id % 3 AS lang",
        "10 + id AS n_tokens",
    )

    def compute_rates() -> dict[int, float]:
        return dict(
            mix_documents(docs, marginals, token_share)
            .select("doc_id", "rate")
            .collect()
        )

    expected = compute_rates()
    caplog.clear()
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 1)
    monkeypatch.delattr(mixing, "_fit_locally")
    assert compute_rates() == pytest.approx(expected)
    assert ("cannot all be met" in caplog.text) == contradictory


def test_handles_nulls_rare_values_duplicates_and_empty_input(spark):
    rows = [
        (1, "big", 300),
        (1, "big", 300),
        (2, "rare", 100),
        (None, None, 100),
        (4, "big", None),
    ]
    docs = create_local_df(spark, rows, "doc_id long, source string, n_tokens long")
    marginals = [Marginal("source", exponent=0)]
    mixed_rows = mix_documents(docs, marginals, 0.3).collect()
    assert [row.rate for row in mixed_rows] == pytest.approx(
        [2 / 15, 2 / 15, 0.8, 0.8, 2 / 15]
    )
    assert mixed_rows[0] == mixed_rows[1]
    assert mix_documents(docs.limit(0), marginals, 0.3).collect() == []
    assert mix_documents(docs.where("doc_id = 4"), marginals, 0.3).first()[-2:] == (
        0,
        0,
    )


def test_texts_with_same_keyword_share_a_topic(spark):
    texts = [
        None,
        "",
        *(
            f"{generate_text(n, n)} Harbours\nharbours harbours"
            for n in (0, 5, 100_000)
        ),
    ]
    profiles = profile_texts(
        with_conflicting_columns(documents(spark, enumerate(texts)), "topic")
    ).collect()
    assert [row.n_tokens for row in profiles] == [0, 0, 3, 8, 100_003]
    assert len({row.topic for row in profiles[2:]}) == 1
