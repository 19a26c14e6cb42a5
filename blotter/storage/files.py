"""Utilities to list, read and write individual files on any file system shared by the cluster."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_MAX_FILES_TO_STAT = 64
_READ_CHUNK_BYTES = 2 << 20


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to `path`, so that it resolves identically on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total input file size of `df`, or None if it has no files or too many to stat."""
    # `DataFrame.inputFiles` would fetch the names one at a time, and there may be millions.
    paths = df._jdf.inputFiles()
    if not 0 < len(paths) <= _MAX_FILES_TO_STAT:
        return None
    files = (resolve_hadoop_path(df.sparkSession, unquote(path)) for path in paths)
    return sum(file_system.getFileStatus(path).getLen() for file_system, path in files)


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under `folder`, or an empty list if it does not exist."""
    escaped_folder = re.sub(r"([*?\[\]{}])", r"\\\1", folder)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_directory(uri: str) -> list[str]:
    """List the entry names in the folder at a qualified path. A missing folder has no entries."""
    file_system, path = _resolve_arrow_path(uri)
    entries = file_system.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    return [entry.base_name for entry in entries]


def file_exists(uri: str) -> bool:
    """Return whether a file or folder exists at a qualified path."""
    file_system, path = _resolve_arrow_path(uri)
    return file_system.get_file_info(path).type != arrow_fs.FileType.NotFound


def file_size(uri: str) -> int | None:
    """Return the size in bytes of the file at a qualified path, or None if it does not exist."""
    file_system, path = _resolve_arrow_path(uri)
    return file_system.get_file_info(path).size


def read_file(uri: str) -> bytes | None:
    """Return the contents of the file at a qualified path, or None if it does not exist."""
    try:
        return b"".join(read_chunks(uri))
    except FileNotFoundError:
        return None


def read_files(folder: str, names: Iterable[str]) -> Iterator[bytes | None]:
    """Yield the contents of small files under a qualified path, with None for each missing file."""
    file_system, path = _resolve_arrow_path(folder)
    for name in names:
        try:
            with file_system.open_input_file(f"{path}/{name}") as stream:
                yield stream.read()
        except FileNotFoundError:
            yield None


def create_files(folder: str, files: Iterable[tuple[str, bytes]]) -> None:
    """Write small files, given as (name, content) pairs, to a new folder at a qualified path.

    The writes are not atomic, so expose the folder to readers only after this returns.
    """
    file_system, path = _resolve_arrow_path(folder)
    file_system.create_dir(path)
    for name, content in files:
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None
        ) as stream:
            stream.write(content)


def read_json(uri: str, default=None):
    """Parse a small JSON file, or return `default` if it does not exist."""
    content = read_file(uri)
    return default if content is None else json.loads(content)


def write_json(uri: str, value) -> None:
    """Atomically write `value` to a small JSON file, replacing any existing file."""
    replace_file(uri, [json.dumps(value).encode()])


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield the contents of the file at a qualified path in chunks."""
    file_system, path = _resolve_arrow_path(uri)
    with file_system.open_input_file(path) as stream:
        size = stream.size()
        for offset in range(0, size, _READ_CHUNK_BYTES):
            yield stream.read(min(_READ_CHUNK_BYTES, size - offset))


def read_range(uri: str, offset: int, length: int) -> bytes:
    """Read a byte range of the file at a qualified path. A negative offset counts from the end."""
    file_system, path = _resolve_arrow_path(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read_at(
            length, offset if offset >= 0 else max(stream.size() + offset, 0)
        )


def replace_file(uri: str, chunks: Iterable[bytes]) -> None:
    """Atomically write the file at a qualified path, so that readers never see a partial write.

    This is idempotent and needs no SparkSession, so it is safe in tasks that may be retried.
    """
    file_system, path = _resolve_arrow_path(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


def _resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if urlsplit(uri).scheme == "s3a":
        uri = "s3" + uri.removeprefix("s3a")
    return arrow_fs.FileSystem.from_uri(quote(uri, safe="/:@"))
