"""64-bit hashing of words and word shingles.

Texts are split into words on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from wardlake.llm.ragged import RaggedArray, lengths_to_offsets, ragged_ranges

# 2^64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that the high bits depend on all input bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIER


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_words(texts: Sequence[bytes], at_least: int = 0) -> RaggedArray:
    """Hash the words of each text, padding non-empty rows to ``at_least`` with empty words."""
    rows = [text.lower().split() for text in texts]
    for words in filter(None, rows):
        words.extend([b""] * (at_least - len(words)))
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(rows)), np.uint64)
    return RaggedArray(hashes, lengths_to_offsets([len(words) for words in rows]))


def hash_word_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of ``width`` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        hashes = mix_hashes(hashes + word_hashes[offset : offset + num_ngrams])
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text as signed integers.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = hash_words(encode_utf8(texts), at_least=width)
    positions = ragged_ranges(
        words.offsets[:-1], np.maximum(words.lengths - width + 1, 0)
    )
    hashes = hash_word_ngrams(words.values, width)[positions.values].view(np.int64)
    for start, end in zip(positions.offsets, positions.offsets[1:]):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[positions.offsets] = True
    return RaggedArray(hashes, positions.offsets).where(is_first_occurrence[:-1])
