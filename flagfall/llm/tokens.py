"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from flagfall.llm.tasks import (
    Batches,
    Columns,
    extend_schema,
    map_batches,
    slice_batches,
    split_words,
)

T = TypeVar("T")

ID_BYTES = 4
MAX_VOCABULARY_BYTES = 128 * 2**20
# About 50 MB per Python worker.
MAX_REMEMBERED_WORDS = 1_400_000
TEXTS_PER_CALL = 4096

_SPACING_PROBE = " one two  3\tfour,\nfive \r\n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(
    spark: SparkSession, path: str, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file from the driver and return a getter for the object ``build`` creates from it.

    Each worker builds the object once and reuses it, along with any cached state, across the job's tasks.
    """
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    broadcast = spark.sparkContext.broadcast(
        _LazyVocabulary(Path(path).read_bytes(), build)
    )
    return lambda: broadcast.value.built


class _LazyVocabulary(Generic[T]):
    def __init__(self, content: bytes, build: Callable[[bytes], T]):
        self._content, self._build = content, build

    @cached_property
    def built(self) -> T:
        return self._build(self._content)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row: the token ids followed by ``end_id``, packed as little-endian uint32.

    The tokenizer adds no special tokens. Null text is treated as empty.
    """
    get_encoder = broadcast_vocabulary(docs.sparkSession, tokenizer_path, TextEncoder)

    def encode(batches: Batches) -> Iterator[Columns]:
        encoder = get_encoder()
        for batch in slice_batches(batches, "text"):
            yield batch["doc_id"], pc.binary_join_element_wise(
                encoder.encode(batch["text"]), _pack_ids([end_id]), b""
            )

    return map_batches(
        docs.select("doc_id", "text"),
        encode,
        extend_schema(docs, ["doc_id"], "ids binary"),
    )


class TextEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when the tokenizer discards whitespace."""

    def __init__(self, vocabulary: bytes):
        # Each task is allocated one core, so disable the tokenizer's multithreading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._drops_spacing = text_ids == b"".join(word_ids)
        self._known = self._learn(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self._drops_spacing:
            return pa.array(
                self._encode_each(texts.fill_null("").to_pylist()), pa.binary()
            )
        words, counts = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)], ids), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = self._learn(words.filter(pc.invert(pc.is_in(words, hits["word"]))))
        # Frequent words are cached early, so evict the newer half when the cache is full.
        retained = (
            self._known
            if len(self._known) < MAX_REMEMBERED_WORDS
            else self._known[: MAX_REMEMBERED_WORDS // 2]
        )
        self._known = pa.concat_tables([retained, misses]) if len(misses) else retained
        lookup = pa.concat_tables([hits, misses])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _learn(self, words: pa.Array) -> pa.Table:
        ids = self._encode_each(words.to_numpy(zero_copy_only=False).tolist())
        return pa.table({"word": words, "ids": pa.array(ids, pa.binary())})

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield _pack_ids(encoding.ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
