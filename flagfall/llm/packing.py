"""Pack documents into training sequences using bounded-space online best-fit bin packing.

A packer keeps a bounded number of sequences open. Each chunk goes to the open sequence it fits most tightly,
and opening a sequence beyond the limit closes the fullest one (Csirik and Johnson, "Bounded Space On-Line
Bin Packing: Best Is Better than First", 2001). Chunks are hash-partitioned, with one packer per partition.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from flagfall.llm.tasks import Batches, Columns, as_columns, extend_schema, map_batches
from flagfall.llm.tokens import ID_BYTES, tokenize

SEQUENCE_TOKENS = 2048
MAX_OPEN_SEQUENCES = 2048
DOCUMENTS_PER_STREAM = 16_384
ROUNDS_PER_STREAM = 4
SEQUENCES_PER_STREAM = 2**32


class OpenBins:
    """Tracks up to ``max_open`` open bins. Bit n of a bitset is set when some bin has n free slots."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity, self._limit = capacity, max_open
        self._free_bits = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and the item's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {self._capacity}"
            )
        if fit_mask := self._free_bits >> length:
            free = length + _lowest_bit(fit_mask)
            bin_id = self._take(free)
        else:
            free, bin_id = self._capacity, self._opened
            self._opened += 1
        if free > length:
            if self._open == self._limit:
                self._take(_lowest_bit(self._free_bits))
            self._keep(bin_id, free - length)
        return bin_id, self._capacity - free

    def _take(self, free: int) -> int:
        bins = self._by_free[free]
        if len(bins) == 1:
            self._free_bits ^= 1 << free
        self._open -= 1
        return bins.pop()

    def _keep(self, bin_id: int, free: int) -> None:
        self._by_free[free].append(bin_id)
        self._free_bits |= 1 << free
        self._open += 1


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize rows into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and little-endian uint32 ``ids``.

    Only documents longer than ``capacity`` tokens are split, and only the last chunk can be shorter than that.
    A null or empty text produces one chunk containing just ``eos_id``. Input rows are not deduplicated.
    """
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")
    starts = sequence(lit(0).cast("long"), num_tokens - 1, lit(capacity).cast("long"))
    chunks = tokenize(docs, tokenizer_path, eos_id).select(
        "*", posexplode(starts).alias("piece", "start")
    )
    ids = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    length = least(num_tokens - col("start"), lit(capacity))
    return chunks.select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack_pieces(
    chunks: DataFrame,
    num_partitions: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    Requires ``doc_id``, ``piece`` and ``length``. Chunks are hashed into ``num_partitions`` partitions to avoid
    skew from any one source or long document. Each partition is packed in a few rounds, longest chunks first, so
    short chunks fill gaps in sequences that are still open. The order is fixed, so task retries are deterministic.
    """
    if max_open < 1:
        raise ValueError("at least one sequence must be open")
    chunks = chunks.drop("sequence_id", "offset")
    round_id = pmod(xxhash64("doc_id", "piece"), lit(ROUNDS_PER_STREAM))
    partitioned = chunks.repartition(num_partitions, "doc_id", "piece")
    partitioned = partitioned.sortWithinPartitions(
        round_id, desc("length"), "doc_id", "piece"
    )
    partitioned = partitioned.select(
        struct("*").alias("row"), "length", spark_partition_id().alias("stream")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        bins = OpenBins(capacity, max_open)
        for batch in filter(len, batches):
            base_id = batch["stream"][0].as_py() * SEQUENCES_PER_STREAM
            bin_ids, offsets = as_columns(map(bins.place, batch["length"].to_pylist()))
            yield batch["row"], [base_id + bin_id for bin_id in bin_ids], offsets

    packed = map_batches(
        partitioned,
        pack_partition,
        extend_schema(partitioned, ["row"], "sequence_id long, offset long"),
    )
    return packed.select("row.*", "sequence_id", "offset")


def choose_stream_count(docs: DataFrame) -> int:
    """Return a partition count that bounds partition size while leaving each enough chunks to pack well."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_STREAM))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Run :func:`chunk_documents` followed by :func:`pack_pieces`. Empty input produces empty output."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_path, capacity, eos_id),
        choose_stream_count(docs),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
