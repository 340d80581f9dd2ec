"""Tests for SentencePiece encoding and decoding, checked against the library and a naive BPE implementation."""

from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ebbline.llm.piece_codec import PieceDecoder, PieceEncoder
from ebbline.llm.piece_model import NORMAL, PieceModel, load_piece_model, tokenizer_file
from ebbline.llm.pieces import decode_ids, encode_texts
from ebbline.llm.queries import PIECE_MODEL
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_edge_case_documents_df, make_edge_case_rows

MODEL = load_piece_model(tokenizer_file(PIECE_MODEL))
LIBRARY = sentencepiece.SentencePieceProcessor(
    model_file=str(tokenizer_file(PIECE_MODEL))
)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)


def encode(text: bytes, encoder: PieceEncoder = ENCODER) -> list[int]:
    return encoder.encode([text]).to_pylist()[0]


@settings(max_examples=1_500, deadline=None)
@given(
    st.text()
    | st.text(" \n\r\t▁ae=-.<s>")
    | st.lists(st.sampled_from(MODEL.pieces[:8_000])).map("".join)
)
@example(" " * 5_001 + "x")
@example("=" * 4_099 + "ab" * 3_000)
def test_encoding_and_decoding_match_sentencepiece(text):
    ids = encode(text.encode())
    assert ids == LIBRARY.encode(text)
    assert DECODER.decode(np.array(ids, int)) == LIBRARY.decode(ids)


def test_whitespace_runs_match_sentencepiece_despite_tied_scores():
    texts = [f"a{' ' * n}{suffix}" for n in range(70) for suffix in ("", "b", "\n")]
    assert ENCODER.encode(map(str.encode, texts)).to_pylist() == LIBRARY.encode(texts)


@given(st.binary())
def test_encoding_invalid_utf8_matches_sentencepiece(raw_bytes):
    assert encode(raw_bytes) == LIBRARY.encode(raw_bytes)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from([0, 1, 2, 35, 132, 153, 229, 28_705]),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    assert DECODER.decode(np.array(ids)) == LIBRARY.decode(ids)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab ", min_size=2, max_size=4), st.integers(0, 4), max_size=25
    ),
    st.text("ab "),
)
def test_backtracking_matches_naive_bpe_for_any_vocabulary(scores, text):
    symbols = list(text)
    while merges := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, pos = min(merges)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    pieces = ("a", "b", " ", *scores)
    model = PieceModel(
        pieces, (0, 0, 0, *scores.values()), (NORMAL,) * len(pieces), dummy_prefix=False
    )
    assert [pieces[i] for i in encode(text.encode(), PieceEncoder(model))] == symbols


def test_rejects_non_bpe_models(tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="not of the merge type"):
        load_piece_model(tmp_path / "defaults.model")


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    encoded_df = encode_texts(docs, MODEL, ids_col="size", decoded_col="score")
    assert set(encoded_df.columns) == set(docs.columns) - {"text"}
    id_lists = LIBRARY.encode([text or "" for _, text, _, _ in make_edge_case_rows()])
    expected = [
        (row[0], ids, LIBRARY.decode(ids), "a.b")
        for row, ids in zip(make_edge_case_rows(), id_lists)
    ]
    actual = map(tuple, encoded_df.select("doc_id", "size", "score", "`a.b`").collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decodes_stored_ids_and_returns_null_for_invalid_ids(spark):
    id_lists = [LIBRARY.encode(" two  words"), [], None, [300, None], [32_000], [-1]]
    decoded_df = decode_ids(
        table(spark, list(enumerate(id_lists)), "n int, ids array<int>"), MODEL
    )
    assert_same_rows(
        decoded_df, list(enumerate([" two  words", "", "", None, None, None]))
    )
