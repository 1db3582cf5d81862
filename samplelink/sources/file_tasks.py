"""Executor-side tasks that list folders and read files through Arrow file systems.

This module imports nothing else from the package, so it can be pickled by value with the task.
Files are identified by their path relative to ``root``, a Hadoop-style URI. A ``location`` holds a
file's full ``address`` and the ``length`` and modification time (``millis``) it had when listed.
"""

import hashlib
import os
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from io import BufferedReader
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

ENTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "length": pa.int64(),
        "millis": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
ENTRIES_PER_BATCH = 10_000
CHUNK_BYTES = 2 << 20
READ_AHEAD_BYTES = 256 << 10

Batches = Iterator[pa.RecordBatch]


def open_root(root: str) -> tuple[FileSystem, str]:
    """Resolve ``root`` to an Arrow file system and a path within it."""
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else root)


def list_folders(root: str, folders: Batches) -> Batches:
    """List the direct children of ``folders`` as ``ENTRY_SCHEMA`` rows. Folder names end in "/"."""
    file_system, base_path = open_root(root)
    list_folder = (
        _list_without_sizes
        if isinstance(file_system, LocalFileSystem)
        else _list_with_sizes
    )
    entries = (
        (folder + name + "/" * is_folder, length, millis, is_folder)
        for folder in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in folders
        )
        for name, length, millis, is_folder in list_folder(
            file_system, f"{base_path}/{folder}"
        )
    )
    for chunk in batched(entries, ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), ENTRY_SCHEMA)


def _list_without_sizes(_: FileSystem, folder: str) -> Iterator[tuple]:
    """List a folder, deferring sizes to ``measure_files``: on a mount, each one costs a request."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            is_checksum = entry.name.startswith(".") and entry.name.endswith(".crc")
            if not is_checksum:
                name = os.fsencode(entry.name).decode(errors="replace")
                yield name, None, None, _is_traversable_dir(entry)


def _is_traversable_dir(entry: os.DirEntry) -> bool:
    """Return whether ``entry`` is a directory, or a directory symlink that does not form a cycle."""
    if not entry.is_symlink():
        return entry.is_dir()
    link = Path(entry)
    return os.path.isdir(link) and not any(map(link.samefile, link.parents))


def _list_with_sizes(file_system: FileSystem, folder: str) -> Iterator[tuple]:
    for info in file_system.get_file_info(
        FileSelector(folder.rstrip("/"), allow_not_found=True)
    ):
        yield info.base_name, *_version(info), info.type == FileType.Directory


def measure_files(root: str, entries: Batches) -> Batches:
    """Fill in each entry's length and modification time. Both are null if the file is missing."""
    file_system, base_path = open_root(root)
    for batch in entries:
        if batch["length"].null_count:
            paths = [f"{base_path}/{name}" for name in batch["file_name"].to_pylist()]
            lengths, millis = zip(*map(_version, file_system.get_file_info(paths)))
            columns = [batch["file_name"], lengths, millis, batch["is_folder"]]
            batch = pa.record_batch(columns, ENTRY_SCHEMA)
        yield batch


def read_files(
    root: str, names: pa.Array, lengths: pa.Array, millis: pa.Array
) -> pa.Array:
    """Return each file's bytes, or null if its length or modification time no longer matches."""
    file_system, base_path = open_root(root)

    def read_if_unchanged(path: str, expected_version: tuple) -> bytes | None:
        with suppress(FileNotFoundError), file_system.open_input_stream(
            path, None
        ) as file:
            content = file.read()
            if _version(file_system.get_file_info(path)) == expected_version:
                return content
        return None

    files = zip(names.to_pylist(), zip(lengths.to_pylist(), millis.to_pylist()))
    return pa.array(
        [
            name and read_if_unchanged(f"{base_path}/{name}", version)
            for name, version in files
        ],
        pa.binary(),
    )


def digest_files(locations: pa.Array) -> pa.Array:
    """Stream each file and return its SHA-256, or null if it has no location or has changed."""

    def hash_file(location: dict) -> str | None:
        hasher = hashlib.sha256()
        for chunk in _stream_file(
            location, lambda file: iter(partial(file.read, CHUNK_BYTES), b"")
        ):
            if chunk is None:
                return None
            hasher.update(chunk)
        return hasher.hexdigest()

    return pa.array(
        [location and hash_file(location) for location in locations.to_pylist()],
        pa.string(),
    )


def read_ranges(ranges: Batches) -> Batches:
    """Read each byte range from ``split`` to ``end``, yielding a row per ``whole_lines`` chunk.

    The chunk is appended as ``text``. If the file is missing or no longer matches its ``location``,
    the range's last text is null.
    """
    for batch in ranges:
        for index, byte_range in enumerate(batch.to_pylist()):
            row = batch.slice(index, 1).drop_columns("location")
            for text in _stream_file(
                byte_range["location"],
                partial(whole_lines, byte_range["split"], byte_range["end"]),
            ):
                yield row.append_column("text", pa.array([text], pa.binary()))


def whole_lines(start: int, end: int, file: BufferedReader) -> Iterator[bytes]:
    """Yield the lines that begin in ``[start, end)``, in chunks without the final line feed.

    Adjacent ranges therefore yield every line exactly once. A leading byte order mark is skipped.
    """
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    elif file.read(len(BOM_UTF8)) != BOM_UTF8:
        file.seek(0)
    while (remaining := end - file.tell()) > 0 and (
        text := file.read(min(remaining, CHUNK_BYTES))
    ):
        rest_of_line = b"" if text.endswith(b"\n") else file.readline()
        yield (text + rest_of_line).removesuffix(b"\n")


def _stream_file(
    location: dict, read_chunks: Callable[[BufferedReader], Iterable[bytes]]
) -> Iterator[bytes | None]:
    """Yield a file's chunks, followed by ``None`` if it is missing or has changed since listing."""
    file_system, path = open_root(location["address"])
    with suppress(FileNotFoundError), file_system.open_input_file(path) as file:
        yield from read_chunks(BufferedReader(file, READ_AHEAD_BYTES))
        if _version(file_system.get_file_info(path)) == (
            location["length"],
            location["millis"],
        ):
            return
    yield None


def _version(info: FileInfo) -> tuple[int | None, int | None]:
    return (info.size, info.mtime_ns // 1_000_000) if info.is_file else (None, None)
