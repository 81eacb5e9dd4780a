"""N-best SentencePiece encoding and decoding of whole documents.

A segmentation's score is the sum of its piece scores. For a unigram model, the top segmentation matches the
library's own encoding. A BPE model's scores are merge ranks, so its best path may differ from greedy merging.

A document's lattice splits into independent segments wherever no piece can span two adjacent bytes.
The distinct segments of a batch share one Viterbi pass. The N best paths can deviate from the best path only
in the N - 1 segments with the smallest regret (the score gap between the top two paths), so the A* search
is restricted to those segments and the result is still exact.
"""

import struct
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from flagfall.llm.lattice import Arc, best_path, best_paths, ranked_paths
from flagfall.llm.piece_trie import NO_PIECE, PieceTrie
from flagfall.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    extend_schema,
    map_batches,
    distribute_package,
    slice_batches,
)
from flagfall.llm.tokens import ID_BYTES, broadcast_vocabulary

N_BEST = 3
SCORE_UNITS = 2**20
UNKNOWN_PENALTY = 10
# Longer segments are too rare to benefit from vectorization. They are processed individually, with the same result.
MIN_VECTORIZED_CHARS = 64
ROWS_PER_BATCH = 256
SPACE_MARK = "▁"

_NORMALIZATION_PROBE = " A  ｂ\n é "


def encode_n_best(docs: DataFrame, model_path: str, n: int = N_BEST) -> DataFrame:
    """Return the ``n`` best segmentations of each row's text, or all of them if there are fewer.

    The output has ``doc_id``, a 1-based ``rank``, ``score``, ``ids`` and ``lossless``, which is true if the
    ids decode to exactly the original text. Ties are broken deterministically, based only on the text. A null
    or empty text has one segmentation with no ids. Duplicate rows are preserved; other columns are ignored.
    """
    if n < 1:
        raise ValueError("ask for at least one segmentation")
    get_searcher = broadcast_vocabulary(docs.sparkSession, model_path, NBestSearch)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        searcher = get_searcher()
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].fill_null("").to_pylist()
            segmentations = searcher.segmentations(texts, n)
            while chunk := list(islice(segmentations, ROWS_PER_BATCH)):
                row_indices, ranks, scores, packed_ids = as_columns(chunk)
                ids = _unpack_id_lists(packed_ids)
                lossless = [
                    decoded == texts[i]
                    for i, decoded in zip(row_indices, searcher.model.decode(ids))
                ]
                yield batch["doc_id"].take(
                    list(row_indices)
                ), ranks, scores, ids, lossless

    schema = extend_schema(
        docs, ["doc_id"], "rank int, score double, ids array<int>, lossless boolean"
    )
    return map_batches(docs.select("doc_id", "text"), encode_batches, schema)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing that column if it exists.

    Null ids decode to null and control pieces to an empty string. Invalid UTF-8 and out-of-range ids become U+FFFD.
    """
    distribute_package(df.sparkSession)
    get_model = broadcast_vocabulary(df.sparkSession, model_path, PieceModel)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.array(get_model().decode(ids), pa.string())

    return df.withColumn("text", decode_ids("ids"))


class PieceModel:
    """A SentencePiece vocabulary. Pieces are stored with real spaces, so a literal U+2581 in a text is preserved."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._prefix = " " if processor.normalize("a") != "a" else ""
        escaped_probe = (self._prefix + _NORMALIZATION_PROBE).replace(" ", SPACE_MARK)
        self._rewrites = processor.normalize(_NORMALIZATION_PROBE) != escaped_probe
        # Maps piece text to (score, packed id). Prefixes that are not pieces themselves map to an empty tuple.
        self._entries: dict[str, tuple] = {}
        self._byte_ids: dict[int, bytes] = {}
        self.spannable = np.zeros((256, 256), dtype=bool)
        self.spannable[:, 0x80:0xC0] = True
        piece_bytes = [
            self._learn(piece_id) for piece_id in range(processor.piece_size())
        ]
        self._spellings = pa.array([*piece_bytes, "�".encode()], pa.binary())
        self._unknown = (
            min(entry[0] for entry in self._entries.values() if entry)
            - UNKNOWN_PENALTY * SCORE_UNITS
        )

    def _learn(self, piece_id: int) -> bytes:
        """Register a piece in the lookup tables and return the bytes it decodes to."""
        processor = self._processor
        packed_id = struct.pack("<i", piece_id)
        text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            byte = int(text.strip("<>"), 16)
            self._byte_ids[byte] = packed_id
            return bytes([byte])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        if not processor.is_unused(piece_id):
            for end in range(1, len(text)):
                self._entries.setdefault(text[:end], ())
            self._entries[text] = (
                round(processor.get_score(piece_id) * SCORE_UNITS),
                packed_id,
            )
            for byte_pair in pairwise(text.encode()):
                self.spannable[byte_pair] = True
        return text.encode()

    def normalize(self, text: str) -> str:
        """Apply the normalization the model expects before segmentation."""
        if self._rewrites:
            return self._processor.normalize(text).replace(SPACE_MARK, " ")
        return text and self._prefix + text

    def arcs(self, text: str) -> list[Arc]:
        """Return a lattice arc per piece match. Out-of-vocabulary characters use byte fallback or the unknown piece."""
        arcs = []
        lookup = self._entries.get
        stop = len(text) + 1
        for start, char in enumerate(text):
            arcs.append((start, start + 1) + (lookup(char) or self._fallback(char)))
            for end in range(start + 2, stop):
                entry = lookup(text[start:end])
                if entry is None:
                    break
                if entry:
                    arcs.append((start, end) + entry)
        return arcs

    def best_in_step(
        self, segments: pa.StringArray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Run vectorized Viterbi over short segments and return each best path's packed ids, score and regret."""
        code_points = np.frombuffer(
            "".join(segments.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            dtype="<u4",
        )
        offsets = np.r_[0, np.cumsum(pc.utf8_length(segments).to_numpy())]
        paths = best_paths(offsets, partial(self._trie.arcs_from, code_points))
        is_unknown = paths.pieces == NO_PIECE
        fallback_ids = [
            self._fallback(chr(code_point))[1]
            for code_point in code_points[paths.ends[is_unknown] - 1]
        ]
        ids = pc.replace_with_mask(
            self._trie.ids.take(paths.pieces),
            is_unknown,
            pa.array(fallback_ids, pa.binary()),
        )
        ids_per_segment = pa.ListArray.from_arrays(
            np.searchsorted(paths.ends, offsets, side="right"), ids
        )
        return pc.binary_join(ids_per_segment, b""), paths.scores, paths.regrets

    def best_one_by_one(
        self, segments: pa.StringArray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Non-vectorized equivalent of :meth:`best_in_step`, which is cheaper for a few long segments."""
        ids, scores, regrets = as_columns(
            best_path(self.arcs(text)) for text in segments.to_pylist()
        ) or ([], [], [])
        return (
            pa.array(ids, pa.binary()),
            np.array(scores, dtype=float),
            np.array(regrets, dtype=float),
        )

    @cached_property
    def _trie(self) -> PieceTrie:
        return PieceTrie(self._entries, self._unknown)

    def _fallback(self, char: str) -> tuple[int, bytes]:
        if self._byte_ids:
            return self._unknown, b"".join(
                self._byte_ids[byte] for byte in char.encode()
            )
        return self._unknown, struct.pack("<i", self._processor.unk_id())

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text."""
        invalid_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(invalid_id).to_numpy()
        pieces = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > invalid_id), invalid_id, flat_ids)
        )
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
        ).to_pylist()
        return [
            (
                None
                if raw is None
                else raw.decode(errors="replace").removeprefix(self._prefix)
            )
            for raw in raw_texts
        ]


class NBestSearch:
    """Finds the N best segmentations for a batch of texts."""

    def __init__(self, model_proto: bytes):
        self.model = PieceModel(model_proto)

    def segmentations(
        self, texts: list[str], n: int
    ) -> Iterator[tuple[int, int, float, bytes]]:
        """Yield (text index, rank, score, packed ids) for each segmentation."""
        segments, text_bounds = self._segments(texts)
        ids, scores, regrets = self._best_paths(segments)
        offsets = np.r_[0, np.cumsum(pc.binary_length(ids).to_numpy())]
        best_ids = memoryview(ids.buffers()[2] or b"")
        for text_index, (start, end) in enumerate(pairwise(text_bounds)):
            ambiguous = start + np.sort(
                np.argsort(regrets[start:end], kind="stable")[: n - 1]
            )
            fixed_parts = [
                best_ids[offsets[a] : offsets[b]]
                for a, b in zip([start, *(ambiguous + 1)], [*ambiguous, end])
            ]
            paths = ranked_paths(
                [self.model.arcs(segments[i].as_py()) for i in ambiguous]
            )
            best_score = scores[start:end].sum()
            for rank, (loss, parts) in enumerate(islice(paths, n), 1):
                yield text_index, rank, (best_score - loss) / SCORE_UNITS, b"".join(
                    chain(*zip(fixed_parts, [*parts, b""]))
                )

    def _best_paths(
        self, segments: pa.DictionaryArray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        is_long = pc.utf8_length(segments.dictionary).to_numpy() > MIN_VECTORIZED_CHARS
        short_results = self.model.best_in_step(segments.dictionary.filter(~is_long))
        ids, scores, regrets = zip(
            short_results,
            self.model.best_one_by_one(segments.dictionary.filter(is_long)),
        )
        indices = (
            np.where(is_long, len(ids[0]) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
        )
        indices = indices[segments.indices.to_numpy()]
        return (
            pa.concat_arrays(ids).take(indices),
            np.concatenate(scores)[indices],
            np.concatenate(regrets)[indices],
        )

    def _segments(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the segments of all texts in order, and the segment offsets that delimit each text."""
        encoded = [self.model.normalize(text).encode() for text in texts]
        text_bytes = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.ones(len(text_bytes) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.model.spannable[text_bytes[:-1], text_bytes[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text_bytes)
        )
        return segments.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _unpack_id_lists(packed_ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_BYTES
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_ids), dtype="<i4")
    )
