"""An array-backed vocabulary trie for vectorized matching at many text positions."""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from flagfall.llm.lattice import UNREACHED, ArcBatch

# The root node id, also used for out-of-vocabulary characters.
NO_PIECE = 0

_ALPHABET_SIZE = sys.maxunicode + 1


class PieceTrie:
    """A trie over ``entries``, which maps pieces to (score, packed id) and non-piece prefixes to an empty tuple.

    Nodes are numbered by length and then by text. This sorts the edges by parent and character, so
    an edge's index is also the id of its child node.
    """

    def __init__(self, entries: Mapping[str, tuple], unknown_score: int):
        texts = sorted(entries, key=lambda text: (len(text), text))
        node_ids = {text: node_id for node_id, text in enumerate(["", *texts])}
        edges = (node_ids[text[:-1]] * _ALPHABET_SIZE + ord(text[-1]) for text in texts)
        self._edges = np.array([-1, *edges, len(node_ids) * _ALPHABET_SIZE])
        scores, ids = zip(*(entries.get(text) or (UNREACHED, b"") for text in node_ids))
        self._scores = np.array(scores, dtype=float)
        self._unknown_score = unknown_score
        self.ids = pa.array(ids, pa.binary())

    def arcs_from(
        self, characters: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[ArcBatch]:
        """Yield the pieces matching at each start up to its limit, shortest first. One character always matches."""
        start_idx = np.arange(len(starts))
        ends = starts + 1
        nodes = self._children(NO_PIECE, characters[starts])
        in_vocab = self._scores[nodes] > UNREACHED
        yield ArcBatch(
            start_idx,
            ends,
            np.where(in_vocab, self._scores[nodes], self._unknown_score),
            nodes * in_vocab,
        )
        while len(active := np.flatnonzero((nodes != NO_PIECE) & (ends < limits))):
            start_idx = start_idx[active]
            ends = ends[active] + 1
            limits = limits[active]
            nodes = self._children(nodes[active], characters[ends - 1])
            scores = self._scores[nodes]
            terminal = np.flatnonzero(scores > UNREACHED)
            yield ArcBatch(
                start_idx[terminal], ends[terminal], scores[terminal], nodes[terminal]
            )

    def _children(self, nodes: np.ndarray | int, characters: np.ndarray) -> np.ndarray:
        edge_keys = nodes * _ALPHABET_SIZE + characters.astype(np.int64)
        indices = np.searchsorted(self._edges, edge_keys)
        return np.where(self._edges[indices] == edge_keys, indices, NO_PIECE)
