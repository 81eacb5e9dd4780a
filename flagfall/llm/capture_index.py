"""A two-level index from URLs to the storage locations of their captures.

CDXJ lines are sorted by SURT (reversed-host) key and compressed in blocks. Each sorted partition has a sparse
index with one entry per block. A lookup binary-searches the sparse index and reads only the blocks
that may contain the key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json

from flagfall.llm.members import read_members, write_members
from flagfall.llm.tasks import Batches, Columns, as_columns, as_rows, map_batches
from flagfall.llm.urls import surt_key
from flagfall.sources.storage import Folder

LINES_PER_BLOCK = 1024
ROWS_PER_BATCH = 8192

_PARTS_DIR = "parts"
_LOCATION_SCHEMA = "file string, offset long, length long"
_KEY_RANGE_SCHEMA = f"first string, last string, {_LOCATION_SCHEMA}"


class KeyRange(NamedTuple):
    """The key range and storage location of a block or of a partition's sparse index."""

    first: str
    last: str
    file: str
    offset: int
    length: int


class CaptureIndex:
    """Writes and queries a capture index stored in a folder."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def write(
        self,
        captures: DataFrame,
        timestamp: str,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Index captures by ``url``. Captures of the same URL may span any number of blocks and partitions."""
        self._folder.create()
        index_uri = self._folder.uri
        keyed = captures.withColumn("key", surt_key(col("url")))
        sort_cols = "key", "file", "offset"
        metadata = to_json(
            struct("url", "digest", col("file").alias("filename"), "offset", "length")
        )
        lines = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        lines = lines.select(
            concat_ws(" ", "key", lit(timestamp), metadata).alias("line")
        )

        def write_partition(batches: Batches) -> Iterator[Columns]:
            line_iter = chain.from_iterable(
                batch["line"].to_pylist() for batch in batches
            )
            blocks = iter(lambda: list(islice(line_iter, lines_per_block)), [])
            members = (
                (
                    (_parse_key(block[0]), _parse_key(block[-1])),
                    "\n".join([*block, ""]).encode(),
                )
                for block in blocks
            )
            for member in members:
                filename, locations = write_members(
                    index_uri, ".cdx.gz", chain([member], members)
                )
                key_ranges = [
                    KeyRange(*keys, filename, offset, length)
                    for keys, offset, length in locations
                ]
                filename, [(_, *byte_range)] = write_members(
                    index_uri,
                    ".idx.gz",
                    iter([(None, json.dumps(key_ranges).encode())]),
                )
                yield as_columns(
                    [
                        KeyRange(
                            key_ranges[0].first,
                            key_ranges[-1].last,
                            filename,
                            *byte_range,
                        )
                    ]
                )

        map_batches(lines, write_partition, _KEY_RANGE_SCHEMA).write.parquet(
            self._folder / _PARTS_DIR
        )

    def find(self, ranges: DataFrame) -> DataFrame:
        """Return ``url``, ``file``, ``offset`` and ``length`` for captures with keys from ``first`` through ``last``."""
        index_uri = self._folder.uri
        spark = self._folder.spark
        # Small enough to collect: there is one row per task that wrote the index.
        partitions = sorted(
            KeyRange(*row)
            for row in spark.read.schema(_KEY_RANGE_SCHEMA)
            .parquet(self._folder / _PARTS_DIR)
            .collect()
        )

        def find_blocks(batches: Batches) -> Iterator[Columns]:
            read_sparse_index = lru_cache(2)(
                lambda partition: [
                    KeyRange(*entry)
                    for entry in json.loads(_read(index_uri, partition[2:]))
                ]
            )
            yield from _batch_rows(
                (first_key, last_key, *block[2:])
                for first_key, last_key in chain.from_iterable(map(as_rows, batches))
                for partition in _find_overlapping_ranges(
                    partitions, first_key, last_key
                )
                for block in _find_overlapping_ranges(
                    read_sparse_index(partition), first_key, last_key
                )
            )

        def find_captures(batches: Batches) -> Iterator[Columns]:
            read_block = lru_cache(1)(
                lambda location: _read(index_uri, location).split("\n")[:-1]
            )
            yield from _batch_rows(
                capture
                for first_key, last_key, *location in chain.from_iterable(
                    map(as_rows, batches)
                )
                for capture in _iter_captures(
                    read_block(tuple(location)), first_key, last_key
                )
            )

        query_ranges = ranges.select("first", "last").distinct().orderBy("first")
        blocks = map_batches(query_ranges, find_blocks, _KEY_RANGE_SCHEMA).repartition(
            "file", "offset"
        )
        return map_batches(
            blocks.sortWithinPartitions("file", "offset"),
            find_captures,
            f"url string, {_LOCATION_SCHEMA}",
        )


def _find_overlapping_ranges(
    key_ranges: Sequence[KeyRange], first_key: str, last_key: str
) -> Sequence[KeyRange]:
    start = bisect_left(key_ranges, first_key, key=lambda key_range: key_range.last)
    return key_ranges[
        start : bisect_right(
            key_ranges, last_key, key=lambda key_range: key_range.first
        )
    ]


def _iter_captures(
    lines: Sequence[str], first_key: str, last_key: str
) -> Iterator[tuple[str, str, int, int]]:
    for line in lines[
        bisect_left(lines, first_key, key=_parse_key) : bisect_right(
            lines, last_key, key=_parse_key
        )
    ]:
        metadata = json.loads(line.split(" ", 2)[2])
        yield metadata["url"], metadata["filename"], metadata["offset"], metadata[
            "length"
        ]


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]


def _read(index_uri: str, location: tuple[str, int, int]) -> str:
    [content] = read_members(index_uri, [location])
    return content.decode()


def _batch_rows(rows: Iterator[tuple]) -> Iterator[Columns]:
    return iter(lambda: as_columns(islice(rows, ROWS_PER_BATCH)), [])
