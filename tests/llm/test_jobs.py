import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql
from tests.llm.corpus import shingles
from wardlake.llm import jobs, jobs_sql
from wardlake.llm.pii_patterns import PII_KINDS, find_pattern_spans


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    docs = jobs.read_table(spark, sample_dir, "documents")
    return dict(sorted(docs.select("doc_id", "text").collect()))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.top_k_search, jobs_sql.TOP_INNER_PRODUCTS),
        (jobs.exact_dedup, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.line_dedup, jobs_sql.TEXTS_WITHOUT_REPEATED_LINES),
        (jobs.jaccard_join, jobs_sql.SIMILARITY_COMPONENTS),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)


def test_pii_job_reports_all_pattern_spans(spark, sample_dir, texts):
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_email for row in rows) > 0
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in find_pattern_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(base_spans).count(kind) for kind in PII_KINDS
        )
        actual_spans = row.spans.split(",") if row.spans else []
        assert (
            set(base_spans) <= set(actual_spans)
            and len(actual_spans) == len(base_spans) + row.n_learned
        )


def test_packing_covers_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, texts
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PACKING_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, piece_tokens in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    piece,
                    2048 * piece,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    pieces = jobs.best_fit_packing(spark, sample_dir).collect()
    assert sorted(row[:5] for row in pieces) == expected

    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1


def test_substring_dedup_removes_repeated_passages_and_preserves_unique_texts(
    spark, sample_dir, texts
):
    deduped_texts = dict(
        jobs.substring_dedup(spark, sample_dir).select("doc_id", "text").collect()
    )
    seen_passages = set()
    seen_phrases = set()
    num_with_repeats = 0
    num_unique = 0
    for doc_id, text in texts.items():
        doc_passages, doc_phrases = (
            set(map(hash, shingles(text, width))) for width in (50, 16)
        )
        assert seen_passages.isdisjoint(map(hash, shingles(deduped_texts[doc_id], 50)))
        num_with_repeats += not seen_passages.isdisjoint(doc_passages)
        if (
            seen_phrases.isdisjoint(doc_phrases)
            and len(doc_phrases) == len(text.split()) - 15
        ):
            assert deduped_texts[doc_id] == text
            num_unique += 1
        seen_passages |= doc_passages if len(text.split()) >= 50 else set()
        seen_phrases |= doc_phrases
    assert num_with_repeats > 50 and num_unique > 500


def test_mixing_upweights_low_resource_languages_to_targets(spark, sample_dir):
    mixed_pdf = jobs.source_mixing(spark, sample_dir).toPandas()
    token_budget = jobs.MIXED_TOKEN_SHARE * mixed_pdf.n_tokens.sum()
    for marginal in jobs.MIX_MARGINALS:
        weights = mixed_pdf.groupby(marginal.column).n_tokens.sum() ** marginal.exponent
        expected_tokens = (
            (mixed_pdf.probability * mixed_pdf.n_tokens)
            .groupby(mixed_pdf[marginal.column])
            .sum()
        )
        assert expected_tokens.tolist() == pytest.approx(
            (token_budget * weights / weights.sum()).tolist()
        )
    assert mixed_pdf.n_tokens[mixed_pdf.sampled].sum() == pytest.approx(
        token_budget, rel=0.1
    )
