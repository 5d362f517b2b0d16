"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored bit-sliced: cell ``i`` holds bit ``i`` of every language. The bitwise AND
of an n-gram's cells gives the bitmask of all languages that contain it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.documents import with_result_columns
from wardlake.llm.ragged import lengths_to_offsets, to_struct_array
from wardlake.llm.sampling import uniform
from wardlake.llm.shingles import MULTIPLIER, mix_hashes
from wardlake.llm.workers import iter_text_blocks, apply_text_udf, prepare_workers
from wardlake.llm.workspace import Workspace, broadcast_if_small

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4, 5)
NUM_HASHES = 3
MAX_FILTER_BYTES = 64 * 1024 * 1024

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    The filter for language ``8 * lane + bit`` is stored in that ``bit`` of each byte in
    ``cells[lane]``. ``false_positives`` holds each filter's false positive rate.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positives: np.ndarray

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated fraction of n-grams per language, and its letter count."""
        ngrams, letter_counts = hash_char_ngrams(texts)
        bin_offsets = 256 * np.repeat(np.arange(len(texts)), letter_counts)
        hits = np.zeros((len(texts), len(self.cells), 8))
        for hashes in ngrams:
            indices = _bloom_indices(hashes, self.cells.shape[1])
            for lane, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce([cells[idx] for idx in indices])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, lane] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        hits = hits.reshape(len(texts), 8 * len(self.cells))[:, : len(self.languages)]
        hit_rate = hits / np.maximum(len(NGRAM_ORDERS) * letter_counts, 1)[:, None]
        corrected = (hit_rate - self.false_positives) / np.maximum(
            1 - self.false_positives, 1e-9
        )
        return np.clip(corrected, 0, 1), letter_counts

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the language with the highest coverage for each text, along with that score."""
        coverage, letter_counts = self.coverage(texts)
        # The extra column selects UNDETERMINED only when there are no letters or no languages.
        scores = np.column_stack([coverage, np.where(letter_counts > 0, -1.0, 2.0)])
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return to_struct_array(
            lang_pred=labels, score=coverage.max(axis=1, initial=0.0)
        )


def hash_char_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one n-gram hash per letter for each of ``NGRAM_ORDERS``, and each text's letter count.

    An n-gram starts one character before its letter and is truncated at the end of the word. Case
    is ignored, and any non-letter counts as a word boundary.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    joined = " " + " ".join(lowercased) + " " * max(NGRAM_ORDERS)
    characters = np.frombuffer(joined.encode("utf-32-le"), "<U1")
    codes = characters.view("<u4") * np.char.isalpha(characters)
    positions = np.flatnonzero(codes)
    ngrams = []
    hashes = (codes[positions - 1] + np.uint64(1)) * MULTIPLIER
    in_word = True
    for order in range(2, max(NGRAM_ORDERS) + 1):
        next_codes = codes[order - 2 :][positions] * in_word
        hashes = mix_hashes(hashes + next_codes)
        in_word = next_codes != 0
        if order in NGRAM_ORDERS:
            ngrams.append(hashes)
    offsets = np.searchsorted(
        positions, lengths_to_offsets([len(text) + 1 for text in lowercased])
    )
    return ngrams, np.diff(offsets)


def train_language_filters(
    labelled_docs: DataFrame,
    texts_per_language: int = 2_000,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    cell_bits: int = 20,
) -> LanguageFilters:
    """Train one Bloom filter per ``lang`` from ``text``. Rows with a null in either column are
    dropped, and duplicate texts count once.

    Each language is trained on a hash-based sample of about ``texts_per_language`` full texts. An
    n-gram is included if it makes up at least ``min_rate`` of the language's n-grams, which bounds
    the number of entries, and is at least ``min_relative_rate`` times as frequent as in any other
    language, which excludes quotations and mislabelled texts. There are ``2 ** cell_bits`` cells,
    or fewer if the filters would exceed ``MAX_FILTER_BYTES``.
    """
    labelled_docs = labelled_docs.select("lang", "text").dropna()
    with Workspace(labelled_docs.sparkSession) as workspace:
        n_texts = F.approx_count_distinct(F.xxhash64("text")).alias("texts")
        text_counts = workspace.store(labelled_docs.groupBy("lang").agg(n_texts))
        languages = [
            row.lang for row in text_counts.orderBy(F.desc("texts"), "lang").collect()
        ]
        n_lanes = max(1, math.ceil(len(languages) / 8))
        n_cells = 1 << min(cell_bits, (MAX_FILTER_BYTES // n_lanes).bit_length() - 1)

        is_sampled = uniform("text") * F.col("texts") < texts_per_language
        sample = labelled_docs.join(broadcast_if_small(text_counts), "lang").where(
            is_sampled
        )
        ngram_counts = workspace.store(
            _count_ngrams(sample.select("lang", "text").distinct())
        )
        totals = workspace.store(
            ngram_counts.groupBy("lang").agg(F.sum("count").alias("total"))
        )
        rate = F.col("count") / F.col("total")
        selected_ngrams = (
            ngram_counts.join(broadcast_if_small(totals), "lang")
            .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
            .where((rate >= min_rate) & (rate >= min_relative_rate * F.col("highest")))
        )

        def build_filter(key: tuple[pa.Scalar, ...], ngrams: pa.Table) -> pa.Table:
            bits = np.zeros(n_cells, bool)
            bits[
                np.concatenate(
                    _bloom_indices(ngrams["gram"].to_numpy().view(np.uint64), n_cells)
                )
            ] = True
            return pa.table(
                {"lang": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]}
            )

        by_language = selected_ngrams.select("lang", "gram").groupBy("lang")
        filters = dict(
            by_language.applyInArrow(build_filter, "lang string, bits binary").collect()
        )

    cells = np.zeros((n_lanes, n_cells), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for i, language in enumerate(languages):
        if language in filters:
            bits = np.unpackbits(
                np.frombuffer(filters[language], np.uint8), count=n_cells
            )
            cells[i // 8] |= bits << (i % 8)
            fill_ratios[i] = bits.mean()
    return LanguageFilters(tuple(languages), cells, fill_ratios**NUM_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row based on its full ``text``, without a shuffle.

    The score is the fraction of the text's n-grams found in the language's filter, from 0 to 1.
    Ties go to the language with more training texts. The result is ``und`` with a score of 0 if the
    text is null or has no letters, or if no languages were trained. Existing ``lang_pred`` and
    ``score`` columns are replaced.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_filters.value.identify(texts),
        "struct<lang_pred: string, score: double>",
    )
    annotated = docs.select(F.struct("*").alias("row"), prediction.alias("found"))
    return with_result_columns(
        annotated, {name: F.col("found")[name] for name in ("lang_pred", "score")}
    )


def _count_ngrams(sample: DataFrame) -> DataFrame:
    prepare_workers(sample.sparkSession)
    partial_counts = sample.mapInArrow(_tallies, "lang string, gram long, count long")
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for each block of texts in the same language."""
    for batch in batches:
        for language in batch["lang"].unique():
            for block in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                hashes = np.concatenate(hash_char_ngrams(block)[0]).view(np.int64)
                ngrams, counts = np.unique(hashes, return_counts=True)
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})


def _bloom_indices(hashes: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return the Bloom filter cell indices for each hash. ``n_cells`` must be a power of two."""
    shift = np.uint64(65 - n_cells.bit_length())
    indices = []
    for _ in range(NUM_HASHES):
        hashes = hashes * MULTIPLIER
        indices.append((hashes >> shift).view(np.int64))
    return indices
