"""Tests for n-best segmentation against exhaustive enumeration and SentencePiece, plus encode/decode round trips."""

import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flagfall.llm.queries import PIECE_MODEL
from flagfall.llm.segmentation import (
    MIN_VECTORIZED_CHARS,
    NBestSearch,
    decode,
    encode_n_best,
)
from flagfall.llm.tokens import vocabulary_path
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Appending these bytes to a model file sets its model type to unigram without changing its pieces.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@cache
def models():
    model_bytes = Path(vocabulary_path(PIECE_MODEL)).read_bytes()
    return NBestSearch(model_bytes), SentencePieceProcessor(
        model_proto=model_bytes + UNIGRAM_MODEL_OVERRIDE
    )


def get_n_best_segmentations(text, n):
    segmentations = models()[0].segmentations([text], n)
    return [
        (score, struct.unpack(f"<{len(ids) // 4}i", ids))
        for _, _, score, ids in segmentations
    ]


def enumerate_segmentations(text):
    processor = models()[1]
    if not text:
        yield 0, ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            for score, suffix_ids in enumerate_segmentations(text[end:]):
                yield processor.get_score(piece_id) + score, (piece_id, *suffix_ids)


@settings(deadline=None, database=None, max_examples=150)
@given(st.text("aeinrst .é", min_size=1, max_size=11), st.integers(1, 12))
def test_n_best_segmentations_match_exhaustive_enumeration(text, n):
    all_segmentations = sorted(
        enumerate_segmentations(f" {text}".replace(" ", "▁")), reverse=True
    )
    actual = get_n_best_segmentations(text, n)
    assert [score for score, _ in actual] == [
        score for score, _ in all_segmentations[:n]
    ]
    assert len(set(actual)) == len(actual) and set(actual) <= set(all_segmentations)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.text("aeinrst .é=\n中\U0001f695", min_size=1, max_size=30)
        | st.text(min_size=1),
        max_size=12,
    )
)
def test_vectorized_search_matches_sequential_search(segments):
    model = models()[0].model
    segments = pa.array(segments, pa.string())
    for vectorized, sequential in zip(
        model.best_in_step(segments), model.best_one_by_one(segments)
    ):
        assert vectorized.tolist() == sequential.tolist()


def test_preserves_order_of_mixed_long_and_short_segments():
    processor = models()[1]
    text = (
        f"a {'in' * MIN_VECTORIZED_CHARS} rest {'=' * 3 * MIN_VECTORIZED_CHARS} a rest"
    )
    expected = [
        sum(map(processor.get_score, ids))
        for ids in processor.nbest_encode(text, nbest_size=4)
    ]
    actual = get_n_best_segmentations(text, 4)
    assert [score for score, _ in actual] == expected
    assert {processor.decode(list(ids)) for _, ids in actual} == {text}


@pytest.mark.parametrize("seed", range(5))
def test_scores_match_sentencepiece_n_best(seed):
    processor = models()[1]
    text = " ".join(generate_text(seed, 25).split())
    expected = [
        sum(map(processor.get_score, ids))
        for ids in processor.nbest_encode(text, nbest_size=8)
    ]
    assert [score for score, _ in get_n_best_segmentations(text, 8)] == expected


def test_every_segmentation_decodes_to_original_text(spark):
    path = vocabulary_path(PIECE_MODEL)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        generate_text(2),
        generate_text(2),
    ]
    encoded = encode_n_best(
        with_conflicting_columns(make_documents_df(spark, texts), "rank", "ids"), path
    )
    rows = decode(encoded, path).collect()
    for doc_id, text in enumerate(texts):
        doc_rows = sorted(
            (row for row in rows if row.doc_id == doc_id), key=lambda row: row.rank
        )
        assert [
            (row.score, tuple(row.ids)) for row in doc_rows
        ] == get_n_best_segmentations(text or "", 3)
        assert [row.rank for row in doc_rows] == [1, 2, 3][: len(doc_rows)]
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)
        assert [row.score for row in doc_rows] == sorted(
            (row.score for row in doc_rows), reverse=True
        )
        assert all(
            row.lossless and row.text == (text or "") == models()[1].decode(row.ids)
            for row in doc_rows
        )


def test_decode_handles_null_special_and_invalid_ids(spark):
    incomplete_utf8_id = models()[1].piece_to_id("<0xC3>")
    df = make_df(
        spark,
        "ids array<int>",
        [[None], [[]], [[1, 2]], [[incomplete_utf8_id]], [[-1, None, 10**6]]],
    )
    assert values(decode(df, vocabulary_path(PIECE_MODEL)), "text") == [
        None,
        "",
        "",
        "�",
        "�" * 3,
    ]
