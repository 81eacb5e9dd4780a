"""Write multi-member gzip files to shared storage from tasks, and read individual members by byte range."""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import TypeVar

from pyarrow.fs import FileSystem

T = TypeVar("T")

GZIP_WBITS = 16 + zlib.MAX_WBITS
BUFFER_BYTES = 2**20


def write_members(
    directory: str,
    suffix: str,
    members: Iterator[tuple[T, bytes]],
    max_bytes: float = float("inf"),
) -> tuple[str, list[tuple[T, int, int]]]:
    """Write the content of each (metadata, content) pair as a gzip member until the new file reaches ``max_bytes``.

    Return the file name and a (metadata, offset, length) entry per member. The file is written to a temporary
    path and renamed to its content hash only once complete, so task retries are safe.
    """
    fs, path = FileSystem.from_uri(directory)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    entries = []
    size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for metadata, content in members:
            compressed = zlib.compress(content, wbits=GZIP_WBITS)
            stream.write(compressed)
            digest.update(compressed)
            entries.append((metadata, size, len(compressed)))
            size += len(compressed)
            if size >= max_bytes:
                break
    name = digest.hexdigest()[:32] + suffix
    fs.move(temp_path, f"{path}/{name}")
    return name, entries


def read_members(
    directory: str, locations: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed member at each (file name, offset, length), reading only those byte ranges."""
    fs, path = FileSystem.from_uri(directory)
    for name, ranges in groupby(locations, key=lambda location: location[0]):
        with fs.open_input_file(f"{path}/{name}") as file:
            for _, offset, length in ranges:
                yield zlib.decompress(file.read_at(length, offset), wbits=GZIP_WBITS)
