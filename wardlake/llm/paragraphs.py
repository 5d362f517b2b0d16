"""Split texts into paragraphs and compute their MinHash band keys.

A paragraph is a line with a minimum number of words. However, a duplicated passage often appears
mid-line or is wrapped differently, so fixed-length word spans also count as paragraphs. They start
at anchors selected by winnowing (Schleimer, Wilkerson and Aiken, 2003), which depends only on
nearby words: two copies of a sufficiently long passage are guaranteed to share such a span.

Lines shorter than these spans are also merged into paragraphs, so that near-duplicates are found
regardless of line wrapping. They are delimited by blank lines and by content-defined boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from wardlake.llm.ragged import (
    RaggedArray,
    to_list_array,
    lengths_to_offsets,
    ragged_ranges,
    to_struct_array,
)
from wardlake.llm.shingles import encode_utf8, hash_word_ngrams, mix_hashes, hash_words

PARAGRAPHS_TYPE = "array<struct<start: int, end: int, short: boolean, high: long, low: long, bands: array<long>>>"


@dataclass(frozen=True)
class MinHashBanding:
    """LSH banding of MinHash signatures into ``bands`` bands of ``rows`` values each."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, max_bands: int = 12
    ) -> MinHashBanding:
        """Return the most selective banding within ``max_bands`` that achieves ``recall`` for pairs
        with similarity ``threshold``. If none does, use as many single-row bands as needed.
        """

        def required_bands(rows: int) -> int:
            miss_prob = 1 - threshold**rows
            return (
                math.ceil(math.log(1 - recall) / math.log(miss_prob))
                if miss_prob
                else 1
            )

        rows = 1
        while rows < 16 and required_bands(rows + 1) <= max_bands:
            rows += 1
        return cls(required_bands(rows), rows)

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this ``similarity`` collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: RaggedArray) -> np.ndarray:
        """Return one key per band for each row of ``shingles``. Rows must be non-empty."""
        keys = np.zeros((self.bands, len(shingles.lengths)), np.uint64)
        permuted = shingles.values
        for band in range(self.bands):
            for _ in range(self.rows):
                permuted = mix_hashes(permuted)
                min_hashes = np.minimum.reduceat(permuted, shingles.offsets[:-1])
                keys[band] = mix_hashes(keys[band] + min_hashes)
        return keys.T


@dataclass(frozen=True)
class ParagraphExtractor:
    """Extracts lines and anchored spans of at least ``min_words`` words, so that any duplicated
    passage of ``passage_words`` words contains one. Shorter lines are merged into paragraphs of at
    least ``paragraph_words`` words. Shingles have ``width`` words.
    """

    width: int
    min_words: int
    passage_words: int
    banding: MinHashBanding
    paragraph_words: int = 20

    def __post_init__(self):
        if not self.width <= self.min_words <= self.passage_words:
            raise ValueError(
                "A shingle must fit into a paragraph, and that into a passage"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the paragraphs of each text.

        Each has its code point offsets, a flag for whether it consists of ``short`` lines, a
        128-bit hash of its words, and its band keys. Anchored spans are numerous and overlap, so
        they have no band keys and only match exact duplicates.
        """
        encoded = encode_utf8(texts)
        words = hash_words(encoded)
        char_starts, char_ends, line_bounds = _locate_words(encoded, words)
        shingles = hash_word_ngrams(words.values, self.width)

        is_long = np.diff(line_bounds) >= self.min_words
        line_starts = line_bounds[:-1][is_long]
        line_ends = line_bounds[1:][is_long]
        merged_spans = self._of_short_lines(shingles, words, line_bounds, is_long)
        lsh_starts = np.r_[merged_spans[:, 0], line_starts]
        lsh_ends = np.r_[merged_spans[:, 1], line_ends]
        shingle_indices = ragged_ranges(
            lsh_starts, lsh_ends - lsh_starts - self.width + 1
        )
        keys = self.banding.keys(
            RaggedArray(shingles[shingle_indices.values], shingle_indices.offsets)
        )

        anchors = self._anchors(shingles, words)
        starts, ends = (
            np.r_[lsh_starts, anchors],
            np.r_[lsh_ends, anchors + self.min_words],
        )
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        word_hashes = memoryview(words.values)
        digests = [
            xxh3_128_digest(word_hashes[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        bands = RaggedArray(
            keys.ravel().view(np.int64),
            lengths_to_offsets((order < len(lsh_starts)) * self.banding.bands),
        )
        paragraphs = to_struct_array(
            start=char_starts[starts],
            end=char_ends[ends - 1],
            short=order < len(merged_spans),
            high=high,
            low=low,
            bands=bands.to_arrow(),
        )
        return to_list_array(paragraphs, np.searchsorted(starts, words.offsets))

    def _of_short_lines(
        self,
        shingles: np.ndarray,
        words: RaggedArray,
        line_bounds: np.ndarray,
        is_long: np.ndarray,
    ) -> np.ndarray:
        """Return the start and end word indices of the paragraphs between long lines.

        Blank lines delimit blocks of at least ``paragraph_words`` words; consecutive smaller blocks
        are merged. Each block is returned both whole and split at shingle hashes that are the
        minimum within ``min_words`` positions on either side.
        """
        long_starts = line_bounds[:-1][is_long]
        min_length = max(self.paragraph_words, self.width)
        hard_bounds = np.r_[words.offsets, long_starts, line_bounds[1:][is_long]]

        def split_at(*positions: np.ndarray) -> np.ndarray:
            bounds = np.unique(np.concatenate([hard_bounds, *positions], axis=None))
            is_paragraph = (np.diff(bounds) >= min_length) & ~np.isin(
                bounds[:-1], long_starts
            )
            return np.c_[bounds[:-1], bounds[1:]][is_paragraph]

        blocks = split_at(line_bounds[:-1][np.diff(line_bounds) == 0])
        spans = split_at(blocks)
        num_candidates = np.maximum(
            spans[:, 1] - spans[:, 0] - 2 * self.min_words - self.width + 1, 0
        )
        split_points = ragged_ranges(
            spans[:, 0] + self.min_words, num_candidates
        ).values
        for shift in range(1, self.min_words + 1):
            hashes = shingles[split_points]
            split_points = split_points[
                (hashes < shingles[split_points - shift])
                & (hashes <= shingles[split_points + shift])
            ]
        return np.unique(np.r_[spans, split_at(blocks, split_points)], axis=0)

    def _anchors(self, shingles: np.ndarray, words: RaggedArray) -> np.ndarray:
        """Return the span start with the minimum shingle hash in each ``passage_words`` window."""
        window_counts = np.maximum(words.lengths - self.passage_words + 1, 0)
        window_starts = ragged_ranges(words.offsets[:-1], window_counts)
        if not window_starts.values.size:
            return window_starts.values
        windows = sliding_window_view(shingles, self.passage_words - self.min_words + 1)
        anchors = window_starts.values + windows.argmin(axis=1)[window_starts.values]
        return anchors[np.diff(anchors, prepend=-1) != 0]


def _locate_words(
    texts: list[bytes], words: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end code point within its text, and each line's word offset."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    # Dropping UTF-8 continuation bytes leaves one byte per code point.
    is_lead_byte = data & 0xC0 != 0x80
    text_starts = np.cumsum(is_lead_byte)[
        lengths_to_offsets([len(text) + 1 for text in texts])[:-1]
    ]
    data = data[is_lead_byte]
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    line_bounds = np.searchsorted(word_bounds[::2], np.flatnonzero(data == ord("\n")))
    char_offsets = (word_bounds - np.repeat(text_starts, 2 * words.lengths)).astype(
        np.int32
    )
    return char_offsets[::2], char_offsets[1::2], line_bounds
