"""PII detection using regex patterns and a character-level BiLSTM-CRF.

The model scores every character of every text in overlapping windows. Each character takes its
emission scores from the window that gives it the most context. Viterbi decoding then runs over the
full text, so spans that cross a window boundary are not split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.documents import with_result_columns
from wardlake.llm.lstm_crf import BiLstmCrf, viterbi_decode, train
from wardlake.llm.pii_patterns import (
    PII_KINDS,
    Span,
    in_order,
    is_plausible,
    find_pattern_spans,
)
from wardlake.llm.ragged import lengths_to_offsets, ragged_ranges
from wardlake.llm.workers import apply_text_udf, prepare_workers

EMBEDDED, HIDDEN = 8, 12
CORE, MARGIN = 320, 32
TRAINING_WINDOW = 80
WINDOWS_PER_BATCH = 512

# Map letters and digits to character classes so the model does not memorize corpus words as PII.
_OTHER, _SYMBOLS = 128, 129
_ASCII = np.arange(_SYMBOLS, dtype=np.uint8)
_ASCII[ord("A") : ord("Z") + 1] = ord("A")
_ASCII[ord("0") : ord("9") + 1] = ord("0")
_ASCII[[ord(letter) for letter in "bcefghijklmnpqrsuvwxyz"]] = ord("x")
_PADDING = ord("\n")
_DETECTED_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("learned", pa.bool_()),
    ]
)


def train_tagger(
    labelled_df: DataFrame, max_windows: int = 20_000, updates: int = 900, seed: int = 0
) -> BiLstmCrf:
    """Train a PII tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Executors split the texts into windows, and the model is fitted on a hash-based sample of at
    most ``max_windows`` distinct windows (3 MB by default). Null texts and null spans are treated
    as empty. If there are no windows, the returned tagger predicts no spans.
    """
    prepare_workers(labelled_df.sparkSession)
    windows = labelled_df.select("text", "spans").mapInArrow(
        _iter_training_windows, "window binary"
    )
    sample = (
        windows.distinct().orderBy(F.xxhash64("window", F.lit(seed))).take(max_windows)
    )
    rng = np.random.default_rng(seed)
    model = BiLstmCrf.random(_SYMBOLS, 1 + len(PII_KINDS), EMBEDDED, HIDDEN, rng)
    if not sample:
        model.readout[:], model.bias[0] = 0, 1
        return model
    pairs = np.frombuffer(b"".join(row.window for row in sample), np.uint8)
    symbols, tags = pairs.reshape(-1, 2, TRAINING_WINDOW).swapaxes(0, 1)
    return train(model, symbols, tags, updates, rng)


def detect_pii(docs: DataFrame, tagger: BiLstmCrf) -> DataFrame:
    """Add a ``spans`` column with the PII found in each row's full ``text``, without a shuffle.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``learned`` flag.
    All pattern matches are kept. Tagger predictions are added with ``learned`` set if they pass
    validation for their kind and are not fully covered by pattern matches. Spans are sorted by
    start, then kind. Null and empty texts have no spans. An existing ``spans`` column is replaced,
    and each row's result depends only on its text.
    """

    def detect_spans(block: pa.Array) -> pa.Array:
        texts, rows = block.to_pylist(), []
        for text, predicted_spans in zip(texts, tag_texts(tagger, texts)):
            pattern_spans = find_pattern_spans(text)
            learned = (
                _filter_learned_spans(text, predicted_spans, pattern_spans)
                if predicted_spans
                else set()
            )
            rows.append(
                [
                    (*span, span in learned)
                    for span in in_order([*pattern_spans, *learned])
                ]
            )
        return pa.array(rows, pa.list_(_DETECTED_SPAN_TYPE))

    result_type = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
    spans_col = apply_text_udf(docs.sparkSession, detect_spans, result_type)
    rows = docs.select(F.struct("*").alias("row"), spans_col.alias("spans"))
    return with_result_columns(rows, {"spans": F.col("spans")})


def format_spans(spans: Column) -> Column:
    """Format ``spans`` as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def tag_texts(tagger: BiLstmCrf, texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans that ``tagger`` predicts for each text, without pattern matching."""
    lengths = np.array([len(text) for text in texts], int)
    offsets = lengths_to_offsets(lengths)
    scores = _score_in_windows(tagger, _encode_symbols("".join(texts)), lengths)
    tags = viterbi_decode(scores, tagger.transitions, lengths)
    boundaries = np.union1d(np.flatnonzero(tags[1:] != tags[:-1]) + 1, offsets)
    is_pii = tags[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_pii]
    ends = boundaries[1:][is_pii]
    spans = [[] for _ in texts]
    for row, start, end in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends
    ):
        offset = offsets[row]
        spans[row].append(
            Span(PII_KINDS[tags[start] - 1], int(start - offset), int(end - offset))
        )
    return spans


def _encode_symbols(text: str) -> np.ndarray:
    characters = np.frombuffer(text.encode("utf-32-le"), "<U1")
    symbols = _ASCII.take(characters.view("<u4"), mode="clip")
    non_ascii = np.flatnonzero(symbols == _OTHER)
    symbols[non_ascii[np.char.isalpha(characters[non_ascii])]] = ord("x")
    return symbols


def _score_in_windows(
    tagger: BiLstmCrf, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Score ``CORE``-character windows, each with ``MARGIN`` of same-text context on both sides."""
    counts = -(-lengths // CORE)
    offsets = lengths_to_offsets(counts * CORE + 2 * MARGIN)
    padded = np.full(offsets[-1], _PADDING, np.uint8)
    padded[ragged_ranges(offsets[:-1] + MARGIN, lengths).values] = symbols
    starts = (
        np.repeat(offsets[:-1], counts)
        + CORE * ragged_ranges(0 * counts, counts).values
    )

    scores = np.empty((len(tagger.bias), len(starts), CORE), np.float32)
    for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        windows = padded[np.arange(CORE + 2 * MARGIN)[:, None] + starts[batch]]
        scores[:, batch] = tagger.emissions(windows)[MARGIN:-MARGIN].transpose(1, 2, 0)
    unpadded_indices = ragged_ranges(
        CORE * lengths_to_offsets(counts)[:-1], lengths
    ).values
    return scores.reshape(len(scores), CORE * len(starts)).take(
        unpadded_indices, axis=1
    )


def _filter_learned_spans(
    text: str, predicted_spans: list[Span], pattern_spans: list[Span]
) -> set[Span]:
    is_covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    return {
        Span(kind, start, end)
        for kind, start, end in predicted_spans
        if not is_covered[start:end].all() and is_plausible(kind, text[start:end])
    }


def _iter_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of windows with 50% overlap, each serialized as symbols followed by tags."""
    for batch in batches:
        windows = []
        for row in batch.to_pylist():
            symbols = _encode_symbols(row["text"] or "")
            pair = np.zeros((2, len(symbols) + TRAINING_WINDOW), np.uint8)
            pair[0], pair[0, : len(symbols)] = _PADDING, symbols
            for span in row["spans"] or ():
                pair[1, span["start"] : span["end"]] = 1 + PII_KINDS.index(span["kind"])
            starts = range(0, len(symbols), TRAINING_WINDOW // 2)
            starts = starts[: max(1, len(starts) - 1)]
            windows += [
                pair[:, start : start + TRAINING_WINDOW].tobytes() for start in starts
            ]
        yield pa.record_batch({"window": pa.array(windows, pa.binary())})
