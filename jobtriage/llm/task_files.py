"""Direct file I/O from Spark tasks, on any file system that PyArrow can access."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from jobtriage.sources.files import glob_exists, locate, qualify_path


def validate_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its qualified path. A non-empty folder is rejected, never cleared."""
    if glob_exists(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    return check_reachable(qualify_path(spark, folder))


def check_reachable(location: str) -> str:
    """Return a location resolved by Spark, or raise before any task starts if PyArrow cannot access it."""
    error_message = f"tasks cannot reach {location}: they open it with PyArrow, whose schemes and credentials are its own"
    try:
        file_system, path = _resolve_filesystem(location)
        is_missing = file_system.get_file_info(path).type == fs.FileType.NotFound
    except (OSError, pa.ArrowException) as error:
        raise OSError(error_message) from error
    if is_missing:
        raise OSError(error_message)
    return location


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"(?:([\w+.-]+):)?(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `location` on success.

    A failed task leaves at most a hidden temporary file. Task retries are idempotent, since they write
    the same content to `location`.
    """
    file_system, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
