import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wardlake.llm import tokenizing
from wardlake.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from wardlake.llm.tokenizing import TextEncoder, WordEncoder


def read_tokenizer_json(filename: str) -> str:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], filename), encoding="utf-8"
    ) as file:
        return file.read()


@settings(database=None, deadline=None)
@given(st.integers(1, 70), st.data())
def test_best_fit_packer_matches_linear_scan(capacity, data):
    packer = BestFitPacker(capacity)
    bin_loads = defaultdict(int)
    for length in data.draw(st.lists(st.integers(1, capacity), max_size=80)):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = packer.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


@pytest.mark.parametrize("length", [0, 9])
def test_packer_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        BestFitPacker(8).place(length)


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    text_encoder, word_encoder = (
        cls(read_tokenizer_json("word_bpe_49k.json"))
        for cls in (TextEncoder, WordEncoder)
    )
    edge_cases = [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "~",
        "'s",
        "ΟΣ",
        "e",
        "́",
        "<|endoftext|>",
    ]
    text_strategy = st.lists(st.sampled_from(edge_cases) | st.text(max_size=4)).map(
        "".join
    )

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(text_strategy, max_size=3))
    def assert_encodings_match(texts):
        batch = pa.array(texts, pa.string())
        assert word_encoder.encode(batch) == text_encoder.encode(batch)

    assert_encodings_match()


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="keeps white space"):
        WordEncoder(read_tokenizer_json("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    ("vocabulary", "by_word", "per_shard"),
    [("word_bpe_49k.json", True, 100_000), ("byte_bpe_50k.json", False, 500)],
)
def test_documents_round_trip_through_packed_sequences(
    spark, vocabulary, by_word, per_shard
):
    texts = [
        None,
        "",
        " ",
        generate_text(60_000, "long"),
        *(generate_text(n % 40, n % 150) for n in range(300)),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "offset")
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, vocabulary, 128, 7, by_word), 128, per_shard
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for piece in sorted(packed_df.drop("ids").collect()):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) == 128 * piece.piece
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer_json(vocabulary))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert tokens_by_doc == dict(enumerate(expected))

    lengths = [row.length for row in sequences.values()]
    assert max(lengths) == 128 and sum(lengths) == sum(map(len, expected))
    assert len(lengths) <= 1.02 * sum(lengths) / 128


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    def pack(*rows):
        pieces_df = tokenize_and_chunk(
            documents(spark, rows), "word_bpe_49k.json", 4, 0
        )
        return (
            pack_pieces(pieces_df, 4)
            .select("doc_id", "sequence_id", "offset")
            .collect()
        )

    assert pack((1, "a"), (1, "a"), (None, "a a")) == [
        (None, 0, 0),
        (1, 1, 0),
        (1, 1, 2),
    ]
    assert pack() == []
