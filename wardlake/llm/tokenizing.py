"""Tokenization using a pretrained vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlake.sources.files import Folder

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 680_000

_WORDS_PER_CALL = 64
_WORD_SEPARATOR = "~"


def broadcast_vocabulary(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file (a few megabytes) to all executors.

    ``file`` is a URL that Spark can read, a local path, or a file name in ``$TOKENIZER_DIR``.
    """
    folder, name = os.path.split(file)
    folder = folder or os.environ["TOKENIZER_DIR"]
    url = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return spark.sparkContext.broadcast(Folder(spark, url).read_text(name))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes texts as token ids, serialized as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


class WordEncoder(TextEncoder):
    """An encoder with a per-word cache, for vocabularies that discard whitespace.

    Tokens in such a vocabulary never span two words, so each word only needs to be encoded once.
    This produces the same ids as ``TextEncoder`` several times faster.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._known: dict[str, bytes] = {}
        self._divider = self._ids(_WORD_SEPARATOR)
        if not np.array_equal(
            self._ids(" a\n b\t"), np.r_[self._ids("a"), self._ids("b")]
        ):
            raise ValueError(
                "This vocabulary keeps white space, so texts must be encoded whole"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        rows = pc.ascii_split_whitespace(texts)
        cache = self._known
        dict_encoded = rows.flatten().dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(cache.get, words)), pa.binary())
        uncached = words[ids.is_null().to_numpy(zero_copy_only=False)].tolist()
        batches = (
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        new_ids = list(chain.from_iterable(map(self._encode_words, batches)))
        # Common words appear early, so keep a full cache until a high miss rate suggests that the
        # corpus language has changed.
        if len(cache) < REMEMBERED_WORDS:
            cache.update(zip(uncached, new_ids))
        elif len(uncached) > 0.75 * len(words):
            cache.clear()
        ids = pc.replace_with_mask(ids, ids.is_null(), pa.array(new_ids, pa.binary()))
        ids_by_text = pa.ListArray.from_arrays(
            rows.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode ``words`` in one call using a separator, or individually if it is ambiguous."""
        ids = self._ids(f" {_WORD_SEPARATOR} ".join(words))
        sep_offsets = np.flatnonzero(ids == self._divider[0]) * ID_TYPE.itemsize
        if len(self._divider) != 1 or len(sep_offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        starts = [0, *(sep_offsets + ID_TYPE.itemsize).tolist()]
        return [
            data[start:end]
            for start, end in zip(starts, [*sep_offsets.tolist(), len(data)])
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str, by_word: bool) -> TextEncoder:
    """Return the cached encoder shared by all tasks in this worker process."""
    return (WordEncoder if by_word else TextEncoder)(definition)
