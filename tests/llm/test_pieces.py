"""Test the backtracking encoder and the decoder against SentencePiece and a naive BPE reference."""

import gc
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import EDGE_CASE_ROWS
from tests.support.building import create_df
from tests.support.comparing import assert_rows, values
from tierline.llm import pieces, queries
from tierline.llm.piece_model import PieceType, Piece, PieceModel
from tierline.llm.tokenizing import WordwiseEncoder, vocabulary_path

TEXT_FRAGMENTS = [
    *"aet.,= \n\t\r▁é日😀\x00\ufffd",
    "the",
    "ing",
    "    ",
    "<s>",
    "\U000e0001",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)
IDS = (
    st.integers(0, 31_999)
    | st.integers(0, 262)
    | st.sampled_from([0, 1, 2, 28_705, 198, 172])
)


@cache
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(queries.PIECE_MODEL))


@cache
def model():
    return PieceModel.read(vocabulary_path(queries.PIECE_MODEL))


@cache
def codec():
    return pieces.Codec(model())


def merged(text, scores):
    tokens = list(text)
    while merge_positions := [
        i for i, pair in enumerate(pairwise(tokens)) if "".join(pair) in scores
    ]:
        best_pos = max(merge_positions, key=lambda i: scores[tokens[i] + tokens[i + 1]])
        tokens[best_pos : best_pos + 2] = [tokens[best_pos] + tokens[best_pos + 1]]
    return tokens


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("aabbc", max_size=40),
)
def test_backtracking_matches_naive_bpe_with_tied_scores(scores, text):
    assert pieces.BpeSplitter(scores).split(text) == merged(text, scores)


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encode_matches_sentencepiece(texts):
    assert codec().encode(pa.array(texts)).to_pylist() == library().encode(
        texts, num_threads=1
    )


def test_encode_matches_sentencepiece_on_repeated_characters_and_long_word():
    texts = [f"a{char * size}b" for char in " =.a" for size in range(70)] + [
        "thethe" * 20_000
    ]
    assert codec().encode(pa.array(texts)).to_pylist() == library().encode(
        texts, num_threads=1
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(IDS, max_size=8))
def test_decode_matches_sentencepiece(ids):
    assert codec().decode(pa.array([ids], pieces.TOKEN_IDS_TYPE)).to_pylist() == [
        library().decode(ids)
    ]


def test_encodes_pieces_spanning_word_boundaries():
    vocabulary = [
        Piece(text, -rank, PieceType.NORMAL)
        for rank, text in enumerate(["a b", "a ", *"ab "])
    ]
    multiword_codec = pieces.Codec(PieceModel(tuple(vocabulary), leading_space=False))
    assert multiword_codec.encode(pa.array(["a b"])).to_pylist() == [[0]]


def test_rejects_non_bpe_model(tmp_path):
    # Append a trainer spec with the unigram model type, which overrides the original spec.
    model_bytes = Path(vocabulary_path(queries.PIECE_MODEL)).read_bytes()
    (path := tmp_path / "unigram.model").write_bytes(model_bytes + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.read(str(path))


def test_encodes_and_decodes_edge_case_rows(odd_docs):
    encoded = [
        (doc_id, library().encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, len(ids), library().decode(ids)) for doc_id, ids in encoded
    ]
    two_step_df = pieces.decode(pieces.encode(odd_docs, model()), model())
    for result_df in (two_step_df, pieces.round_trip(odd_docs, model())):
        assert_rows(
            result_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
        )


def test_handles_null_token_ids_and_empty_input(spark, no_docs):
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([None, *library().encode("a")],)]
    )
    assert values(pieces.decode(token_ids_df, model()), "decoded") == ["", "a"]
    assert pieces.round_trip(no_docs, model()).collect() == []
    with pytest.raises(IndexError):
        codec().decode(pa.array([[len(model().pieces)]]))


def test_sample_data_matches_sentencepiece(spark, sample_dir, sample_docs):
    def build_expected_row(row):
        ids = library().encode(row.text)
        texts = ",".join(map(str, ids)), library().decode(ids)
        return (
            row.doc_id,
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows(
        queries.piece_round_trip(spark, sample_dir),
        map(build_expected_row, sample_docs.collect()),
    )


def test_unreferenced_codec_is_freed_without_cyclic_gc():
    def count_live_instances():
        tracked_types = pieces.Codec, pieces.BpeSplitter, WordwiseEncoder
        return sum(type(obj) in tracked_types for obj in gc.get_objects())

    gc.disable()
    try:
        initial_count = count_live_instances()
        pieces.Codec(model()).encode(pa.array(["some words to remember"]))
        assert count_live_instances() == initial_count
    finally:
        gc.enable()
