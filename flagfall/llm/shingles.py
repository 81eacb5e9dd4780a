"""Build word shingle sets and find the shingles that occur in more than one document.

Nearly all shingles in a corpus occur only once and cannot produce a match. They are filtered out while still
in packed arrays, so only shared shingles become Spark rows. Each shingle is represented by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flagfall.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    as_rows,
    map_batches,
    run_bounds,
    slice_batches,
    split_words,
)

SHINGLES_PER_BUCKET = 2**21

_HASH_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, ignoring ASCII case.

    A text with at least one but fewer than ``shingle_size`` words produces a single shingle.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        dtype=np.uint64,
    )
    # Zero-pad each text so that sliding windows do not cross into the next one.
    pad_offsets = np.arange(len(texts)) * shingle_size
    padded = np.zeros(len(words) + len(texts) * shingle_size, dtype=np.uint64)
    padded[np.arange(len(words)) + np.repeat(pad_offsets, word_counts)] = hashes[
        encoded.indices.to_numpy()
    ]
    window_hashes = padded.copy()
    for shift in range(1, shingle_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes[:-shift] += padded[shift:]
    starts = np.cumsum(word_counts) - word_counts + pad_offsets
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(window_hashes[start:end]) for start, end in zip(starts, ends)
    )
    return [shingles[run_bounds(shingles)[:-1]] for shingles in sorted_shingles]


def fingerprint_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return the ``size`` and 128-bit ``fingerprint`` of each document's shingle set. Equal sets hash equally."""

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            yield batch["doc_id"], list(map(len, shingle_sets)), list(
                map(xxh3_128_digest, shingle_sets)
            )

    return map_batches(
        docs, fingerprint_batches, "doc_id long, size long, fingerprint binary"
    )


def find_shared_shingles(
    docs: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return a (``doc_id``, ``shingle``) row for each shingle of a document that also occurs in another.

    ``total_shingles`` is the sum of all set sizes. Each batch routes at most two occurrences of a shingle to
    that shingle's bucket. The rest are known to be shared and are partitioned by document id to avoid skew.
    """
    n_buckets = max(1, math.ceil(total_shingles / SHINGLES_PER_BUCKET))

    def pack_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
            )
            yield as_columns(
                _partition_shingles(
                    np.concatenate(shingle_sets).view(np.int64), doc_ids, n_buckets
                )
            )

    packed = map_batches(
        docs,
        pack_shingles,
        "bucket int, known boolean, shingles binary, holders binary",
    )
    return map_batches(
        packed.repartitionById(n_buckets, "bucket"),
        _drop_singleton_shingles,
        "doc_id long, shingle long",
    )


def _partition_shingles(
    shingles: np.ndarray, doc_ids: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, bool, bytes, bytes]]:
    known_shared = pd.Index(shingles).duplicated()
    known_shared[known_shared] = pd.Index(shingles[known_shared]).duplicated()
    doc_id_hashes = (
        (doc_ids.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)
    ).view(np.int64)
    group_keys = (
        np.where(known_shared, doc_id_hashes, shingles) % n_buckets * 2 + known_shared
    ).astype(np.min_scalar_type(2 * n_buckets))
    order = np.argsort(group_keys, kind="stable")
    for start, end in pairwise(run_bounds(group_keys[order])):
        indices = order[start:end]
        bucket, is_known_shared = divmod(int(group_keys[indices[0]]), 2)
        yield bucket, bool(is_known_shared), shingles[indices].tobytes(), doc_ids[
            indices
        ].tobytes()


def _drop_singleton_shingles(bucket: Batches) -> Iterator[Columns]:
    """Drop shingles that occur only once in a bucket, unless they are already flagged as shared."""
    packed_shingles = bytearray()
    packed_doc_ids = bytearray()
    shared_flags = bytearray()
    for _, is_known_shared, shingle_chunk, doc_id_chunk in chain.from_iterable(
        map(as_rows, bucket)
    ):
        packed_shingles += shingle_chunk
        packed_doc_ids += doc_id_chunk
        shared_flags += bytes([is_known_shared]) * (len(shingle_chunk) // _HASH_BYTES)
    shingles = np.frombuffer(packed_shingles, dtype=np.int64)
    doc_ids = np.frombuffer(packed_doc_ids, dtype=np.int64)
    is_shared = np.frombuffer(shared_flags, dtype=bool) | pc.is_in(
        shingles, _find_duplicate_values(shingles)
    ).to_numpy(zero_copy_only=False)
    yield doc_ids[is_shared], shingles[is_shared]


def _find_duplicate_values(values: np.ndarray) -> pa.Array:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pa.array(duplicates[run_bounds(duplicates)[:-1]])
