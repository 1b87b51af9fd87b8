"""Direct binary file I/O from Spark tasks, in a folder accessible to all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def created(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to ``name`` on success.

    This keeps readers from seeing partial output from a failed task. Every task attempt must write
    the same bytes to the same file names, because the first attempt to commit a file wins.
    """
    fs, path = _resolve(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if fs.get_file_info(f"{path}/{name}").is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{path}/{name}")


def opened(file: str) -> pa.NativeFile:
    """Open a file for sequential reads, without decompression."""
    fs, path = _resolve(file)
    return fs.open_input_stream(path, compression=None)


def open_seekable(file: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve(file)
    return fs.open_input_file(path)


def _resolve(location: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path, escaping Spark's qualified path to the URI Arrow expects."""
    return FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )
