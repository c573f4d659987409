"""Tests that token ids and decoded text match the sentencepiece library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cuadre.llm.piece_model import PieceModel, read_piece_model
from cuadre.llm.sentence_pieces import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
    piece_digests,
    round_trip,
)
from cuadre.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path, unpack_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import rows_of

TOKENIZER_FILE = resolve_tokenizer_path("piece_bpe_32k.model")
MODEL = read_piece_model(TOKENIZER_FILE)
LIBRARY = SentencePieceProcessor(model_file=str(TOKENIZER_FILE))
ENCODER, DECODER = Encoder(MODEL), Decoder(MODEL)


def reference_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_bos=True, add_eos=True)


def encode_token_ids(encoder: Encoder, text: str) -> list[int]:
    return np.frombuffer(
        encoder.encode(pa.array([text]))[0].as_py(), TOKEN_ID_DTYPE
    ).tolist()


@settings(max_examples=1500, deadline=None)
@given(
    st.text()
    | st.text(" ▁\n\r=-*aeht", max_size=80)
    | st.lists(st.sampled_from(list(MODEL.ids))).map("".join)
)
def test_encoding_matches_sentencepiece(text):
    assert encode_token_ids(ENCODER, text) == reference_token_ids(text)


@pytest.mark.parametrize("character", " =-.0a")
def test_tied_merges_in_repeated_characters_match_sentencepiece(character):
    for text in (
        f"x{character * count}{suffix}" for count in range(70) for suffix in ("", "the")
    ):
        assert encode_token_ids(ENCODER, text) == reference_token_ids(text)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(MODEL.ids[" "])))
def test_decoding_matches_sentencepiece(ids):
    packed = pa.array([np.array(ids, TOKEN_ID_DTYPE).tobytes()])
    assert DECODER.decode(packed).to_pylist() == [LIBRARY.decode(ids) if ids else ""]


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-3, 0)),
    st.text("ab", min_size=1, max_size=24),
)
def test_encoding_matches_naive_bpe_for_arbitrary_scores(merges, text):
    scores = {"a": 0, "b": 0, **merges}
    ids = {piece: token_id for token_id, piece in enumerate(scores, 3)}
    symbols = list(text)
    while positions := [
        n for n in range(len(symbols) - 1) if "".join(symbols[n : n + 2]) in scores
    ]:
        best = max(positions, key=lambda n: scores["".join(symbols[n : n + 2])])
        symbols[best : best + 2] = ["".join(symbols[best : best + 2])]
    encoder = Encoder(PieceModel(ids, scores, [], [], 1, 2, adds_leading_space=False))
    assert encode_token_ids(encoder, text) == [1, *map(ids.get, symbols), 2]


def test_sample_digests_match_sentencepiece_without_shuffle(spark, sample_folder):
    expected = []
    df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    for doc_id, text in rows_of(df, "doc_id", "text"):
        ids = reference_token_ids(text)
        outputs = np.array(ids, TOKEN_ID_DTYPE).tobytes(), LIBRARY.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in outputs))
        )
    digests = piece_digests(spark, sample_folder)
    assert "Exchange" not in physical_plan(digests)
    assert physical_plan(digests).count("ArrowEvalPython") == 1
    assert rows_of(digests) == expected


def test_handles_edge_cases_and_conflicting_columns(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "ids", "decoded")
    round_trip_df = round_trip(df, MODEL)
    assert rows_of(round_trip_df) == rows_of(
        decode_documents(encode_documents(df, MODEL), MODEL)
    )
    rows = round_trip_df.select("text", unpack_ids("ids"), "decoded").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            reference_token_ids(text),
            (text or "").replace("▁", " "),
        )


def test_handles_null_ids_and_empty_input(spark):
    null_ids_df = spark.sql("SELECT cast(NULL AS binary) AS ids")
    assert rows_of(decode_documents(null_ids_df, MODEL), "decoded") == [("",)]
    assert round_trip(documents(spark, []), MODEL).isEmpty()


def test_rejects_non_bpe_model(tmp_path):
    # Synthetic model file that only sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(bytes([0x12, 2, 0x18, 1]))
    with pytest.raises(ValueError, match="not a BPE model"):
        read_piece_model(tmp_path / "other.model")
