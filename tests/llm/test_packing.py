"""Tests for sequence packing: the bitset packer against brute-force best fit, and token ID round trips."""

import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flagfall.llm import queries, tokens
from flagfall.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from flagfall.llm.tokens import tokenize, vocabulary_path
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def encode_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(vocabulary_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        struct.pack(f"<{len(encoding) + 1}I", *encoding.ids, 0)
        for encoding in encodings
    ]


def filled_sequences(pieces, capacity):
    """Return the token count of each sequence, asserting that its pieces are contiguous and within capacity."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= capacity
    return token_counts


def brute_force_best_fit(lengths, capacity, max_open_bins):
    """Yield each item's offset in its best-fit bin, found by scanning all open bins."""
    open_bins = []
    for length in lengths:
        used = max((used for used in open_bins if used + length <= capacity), default=0)
        if used:
            open_bins.remove(used)
        if used + length < capacity:
            if len(open_bins) == max_open_bins:
                open_bins.remove(max(open_bins))
            open_bins.append(used + length)
        yield used


@pytest.mark.parametrize("limit", [1, 2, 7, 1000])
def test_bitset_packer_matches_brute_force_best_fit(limit):
    lengths = random.Random(limit).choices(range(1, 41), k=2000)
    bins = OpenBins(40, limit)
    assert [bins.place(length)[1] for length in lengths] == list(
        brute_force_best_fit(lengths, 40, limit)
    )


def test_fullest_bin_is_closed_first():
    bins = OpenBins(10, 2)
    assert [bins.place(length) for length in (8, 6, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000)]
    assert collect_sorted_tuples(
        tokenize(make_documents_df(spark, texts), vocabulary_path(name))
    ) == list(enumerate(encode_token_ids(name, texts)))


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    encoder = tokens.TextEncoder(
        Path(vocabulary_path(queries.PACKING_TOKENIZER)).read_bytes()
    )
    texts = [None, *(generate_text(seed % 4) for seed in range(8)), ""]
    actual = [
        encoder.encode(pa.array([text], pa.string()))[0].as_py() + bytes(4)
        for text in texts
    ]
    assert actual == encode_token_ids(queries.PACKING_TOKENIZER, texts)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(1, 60))]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "piece", "length", "offset"
    )
    packed = pack_documents(
        docs, vocabulary_path(queries.PACKING_TOKENIZER), capacity=64
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed), "sequence_id", "ids")
    )
    restored = [b""] * len(texts)
    for doc_id, _, sequence_id, offset, length in collect_sorted_tuples(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert restored == encode_token_ids(queries.PACKING_TOKENIZER, texts)


def test_stream_packing_is_efficient_and_independent_of_partitioning(spark):
    lengths = random.Random(3).choices(range(1, 70), k=6000)
    rows = [*((n, 0, length) for n, length in enumerate(lengths)), *[(None, 0, 5)] * 2]
    pieces = make_df(spark, "doc_id long, piece int, length long", rows)
    packed = pack_pieces(with_conflicting_columns(pieces, "offset"), 3, capacity=100)
    assert len(filled_sequences(packed.collect(), 100)) <= 1.01 * sum(lengths) / 100
    assert collect_sorted_tuples(packed) == collect_sorted_tuples(
        pack_pieces(pieces.repartition(5), 3, capacity=100)
    )


def test_packed_pieces_on_sample_corpus(spark, odd_corpus):
    texts = dict(
        collect_sorted_tuples(
            queries.read_table(spark, odd_corpus, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            piece,
            start // 4,
            len(ids[start : start + 8192]) // 4,
            zlib.crc32(ids[start : start + 8192]),
        )
        for doc_id, ids in zip(
            texts, encode_token_ids(queries.PACKING_TOKENIZER, texts.values())
        )
        for piece, start in enumerate(range(0, len(ids), 8192))
    ]
    pieces = queries.packed_pieces(spark, odd_corpus).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    assert (
        len(filled_sequences(pieces, 2048))
        <= 1.01 * sum(piece.length for piece in pieces) / 2048
    )
