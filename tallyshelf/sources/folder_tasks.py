"""Executor-side functions for listing folders and fetching file content.

Spark's own file readers silently skip empty files and names that start with an underscore, and
deliveries contain both. Folders are therefore read through Arrow's file systems.
"""

import os
import re
import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import cache
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 16 * 1024 * 1024
NAMES_PER_BATCH = 10_000
# The success marker and staging directory created by Hadoop's output committers.
WRITER_ARTIFACTS = ("_SUCCESS", "_temporary")


def normalize_location(location: str) -> str:
    """Normalize a location to an Arrow-compatible URI or absolute path."""
    location = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", location))
    return location.rstrip("/") if "://" in location else os.path.abspath(location)


def list_entries(
    folders: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    """List the matching files and the subfolders (null ``size``) directly under each folder.

    If a path points to a file rather than a folder, the file itself is listed.
    """
    get_cached_filesystem = cache(_get_filesystem)
    for folder in (
        name for batch in folders for name in batch["file_name"].to_pylist()
    ):
        host, path = _split_host_and_path(folder)
        filesystem, root = get_cached_filesystem(host)
        entries = [filesystem.get_file_info(root + path)]
        if not entries[0].is_file:
            entries = (
                e
                for e in _iter_folder_entries(filesystem, root + path)
                if _should_include_entry(e, pattern)
            )
        entries = iter(entries)
        while entry_batch := list(islice(entries, NAMES_PER_BATCH)):
            names = pa.array(
                [host + entry.path.removeprefix(root) for entry in entry_batch],
                pa.string(),
            )
            sizes = pa.array(
                [entry.size if entry.is_file else None for entry in entry_batch],
                pa.int64(),
            )
            yield pa.record_batch({"file_name": names, "size": sizes})


def fetch(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each listed chunk into a ``content`` column, yielding batches of bounded size."""
    get_cached_filesystem = cache(_get_filesystem)
    for batch in listing:
        contents, buffered_bytes = [], 0
        for num_read, chunk in enumerate(batch.to_pylist(), 1):
            host, path = _split_host_and_path(chunk["file_name"])
            filesystem, root = get_cached_filesystem(host)
            with filesystem.open_input_file(root + path) as file:
                start, end = (
                    _find_chunk_start(file, chunk[bound], chunk["split_at"])
                    for bound in ("start", "end")
                )
                contents.append(file.read_at(end - start, start))
            buffered_bytes += end - start
            if buffered_bytes >= BATCH_BYTES or num_read == len(batch):
                fetched_batch = batch[num_read - len(contents) : num_read]
                yield fetched_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def count_records(
    listing: Iterator[pa.RecordBatch], pair_separator: str
) -> Iterator[pa.RecordBatch]:
    """Add a ``records`` count to each chunk of key-value text, or null if it is not valid UTF-8."""

    def count_chunk_records(content: bytes, record_separator: str) -> int | None:
        try:
            return sum(
                pair_separator in segment
                for segment in content.decode().split(record_separator)
            )
        except UnicodeDecodeError:
            return None

    for batch in fetch(listing):
        counts = map(
            count_chunk_records,
            batch["content"].to_pylist(),
            batch["split_at"].to_pylist(),
        )
        yield batch.drop_columns("content").append_column(
            "records", pa.array(counts, pa.int64())
        )


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, lazily if it is local. Arrow lists remote folders only in full."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def _find_chunk_start(file: pa.NativeFile, offset: int, separator: str) -> int:
    """Align a chunk's nominal start ``offset`` to a record boundary, just after a separator.

    The search begins at a line break, so an ambiguous sequence such as ``=======`` is split at the
    same position as in a sequential read from the start of the file.
    """
    if offset == 0 or not separator:
        return offset
    read_size = 4096
    while offset < file.size():
        buffer = file.read_at(read_size, offset)
        line_break = re.search(rb"[\r\n]", buffer)
        separator_index = (
            buffer.find(separator.encode(), line_break.end()) if line_break else -1
        )
        if separator_index >= 0:
            return offset + separator_index + len(separator.encode())
        if len(buffer) < read_size:
            break
        read_size *= 4
    return file.size()


def _should_include_entry(entry: fs.FileInfo, pattern: str) -> bool:
    name = entry.base_name
    if name.startswith(".") or name in WRITER_ARTIFACTS:
        return False
    return (
        fnmatchcase(name, pattern)
        if entry.is_file
        else entry.type == fs.FileType.Directory
    )


def _split_host_and_path(location: str) -> tuple[str, str]:
    """Return the host and path. Only the host is parsed as a URI, so paths need no escaping."""
    host = re.match(r"(\w+://[^/]*)?", location).group()
    return host, location.removeprefix(host)


def _get_filesystem(host: str) -> tuple[fs.FileSystem, str]:
    """Return the host's file system and its path prefix, such as a bucket name."""
    if not host:
        return fs.LocalFileSystem(), ""
    filesystem, root = fs.FileSystem.from_uri(f"{host}/")
    return filesystem, root.rstrip("/")
