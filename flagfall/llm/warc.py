"""Write pages to WARC 1.1 files and read them back by URL through a capture index.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated: each is
stored once and its other captures become revisit records. Tasks read and write the files directly through
Arrow filesystems. Only indexed records are part of the archive.
"""

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    struct,
    unhex,
    when,
)

from flagfall.llm.capture_index import LINES_PER_BLOCK, CaptureIndex
from flagfall.llm.members import read_members, write_members
from flagfall.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    as_columns,
    as_rows,
    map_batches,
    slice_batches,
)
from flagfall.llm.urls import surt_key, target_uri
from flagfall.operators.joins import broadcast_if_small, null_safe_join
from flagfall.sources.scratch import Materializer, materialize, work_tables
from flagfall.sources.storage import Folder

FILE_BYTES = 256 * 2**20
# Records that start in the same file chunk of this size are read by the same task.
READ_BATCH_BYTES = 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to string, "
    "payload_digest string, payload binary"
)


class WebArchive:
    """A directory of WARC files and their capture index."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._index = CaptureIndex(Folder(spark, self._folder / "index"))

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write a new archive with one record per row, using the UTF-8 encoded ``html`` as the payload.

        Among identical payloads of at least ``min_revisit_bytes``, the lowest ``page_id`` is written as a response
        and the rest as revisits. Null HTML is treated as empty, and a null URL becomes ``about:invalid``. Null ids
        sort first, duplicate rows produce duplicate records, and other columns are ignored.
        """
        if self._folder.has("index"):
            raise FileExistsError(f"{self._folder.path} holds an archive already")
        self._folder.create()
        archive_uri = self._folder.uri
        timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
        date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"

        def write_files(batches: Batches) -> Iterator[Columns]:
            rows = chain.from_iterable(map(as_rows, slice_batches(batches, "payload")))
            records = (_format_record(date, *row) for row in rows)
            for record in records:
                file_name, byte_ranges = write_members(
                    archive_uri, ".warc.gz", chain([record], records), file_bytes
                )
                yield as_columns(
                    (*capture, file_name, offset, length)
                    for capture, offset, length in byte_ranges
                )

        payload = coalesce("html", lit("")).cast("binary")
        pages = pages.select(
            col("page_id").cast("long"),
            target_uri(col("url")),
            payload,
            unhex(F.sha1(payload)),
        )
        pages = pages.toDF("page_id", "url", "payload", "digest")
        with work_tables(pages.sparkSession) as store:
            revisits = _find_revisits(
                pages.filter(F.length("payload") >= min_revisit_bytes), store
            )
            records = null_safe_join(
                pages, broadcast_if_small(revisits), ["page_id", "digest"], "left"
            )
            schema = "url string, digest string, file string, offset long, length long"
            captures = store(map_batches(records, write_files, schema))
            self._index.write(captures, f"{timestamp:%Y%m%d%H%M%S}", lines_per_block)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch the records of all captures whose SURT key matches that of a ``url``; see :func:`surt_key`.

        Records have ``page_id``, ``url``, ``record_id``, ``record_type`` and ``payload_digest``. Responses also have
        a ``payload``, verified against the digest. Revisits have the original's record id in ``refers_to``.
        """
        key = surt_key(target_uri(col("url")))
        return self._read(
            self._index.find(urls.select(key.alias("first"), key.alias("last")))
        )

    def fetch_below(self, urls: DataFrame) -> DataFrame:
        """Like :meth:`fetch`, but match each ``url`` by key prefix to fetch a whole host or directory."""
        key = surt_key(target_uri(col("url")))
        ranges = urls.select(
            key.alias("first"), concat(key, lit(chr(0x10FFFF))).alias("last")
        )
        return self._read(self._index.find(ranges).distinct())

    def _read(self, captures: DataFrame) -> DataFrame:
        archive_uri = self._folder.uri
        # Index rows are much smaller than their records, so derive the partition count from the bytes to be read.
        byte_ranges = materialize(captures.select("file", "offset", "length"))
        n_partitions = 1 + (byte_ranges.agg(F.sum("length")).first()[0] or 0) // (
            16 * READ_BATCH_BYTES
        )
        byte_ranges = byte_ranges.repartition(
            n_partitions, "file", floor(col("offset") / READ_BATCH_BYTES)
        )

        def read_records(batches: Batches) -> Iterator[Columns]:
            for raw_records in _batch_by_size(
                read_members(archive_uri, chain.from_iterable(map(as_rows, batches)))
            ):
                yield as_columns(map(_parse_record, raw_records))

        return map_batches(
            byte_ranges.sortWithinPartitions("file", "offset"),
            read_records,
            _RECORD_SCHEMA,
        )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response that each revisit refers to.

    The struct is null for responses and for revisits whose response is not in ``records``.
    """
    records = materialize(records)
    referenced_ids = broadcast_if_small(
        materialize(records.select(col("refers_to").alias("record_id")).distinct())
    )
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select(
        col("record_id").alias("target"), struct(*columns).alias("original")
    )
    # Join responses on their own id to avoid skew: a null join key would send them all to one task.
    join_condition = coalesce("refers_to", "record_id") == col("target")
    joined = records.join(
        broadcast_if_small(materialize(originals)), join_condition, "left"
    ).drop("target")
    return joined.withColumn(
        "original", when(col("refers_to").isNotNull(), col("original"))
    )


def _find_revisits(pages: DataFrame, store: Materializer) -> DataFrame:
    """Return pages that duplicate an earlier page's payload, with that ``original``. Payloads are not shuffled."""
    digests = store(pages.drop("payload"))
    original = F.min(struct("page_id", "url")).alias("original")
    duplicate_digests = store(
        digests.groupBy("digest")
        .agg(original, count("*").alias("times"))
        .filter("times > 1")
    )
    duplicates = digests.join(broadcast_if_small(duplicate_digests), "digest")
    duplicates = duplicates.filter(~col("page_id").eqNullSafe(col("original.page_id")))
    return store(duplicates.select("page_id", "digest", "original").distinct())


def _format_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    original: dict | None,
) -> tuple[tuple[str, str], bytes]:
    digest = b32encode(sha1).decode()
    block = _HTTP_HEADER % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(date, digest, **original)
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (url, digest), _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def _record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _parse_record(content: bytes) -> tuple:
    header, _, body = content.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not have its digest"
            )
    page_id = int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
    metadata = (
        fields["WARC-Target-URI"],
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        fields.get("WARC-Refers-To"),
    )
    return page_id, *metadata, digest, payload


def _batch_by_size(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
