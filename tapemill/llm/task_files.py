"""Direct file I/O from Python for mounted directories, HDFS and object stores."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tapemill.sources.files import Location


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its URI. Raise ``FileExistsError`` if it is not empty."""
    output_dir = Location(spark, path)
    if output_dir.names() or output_dir.names(hidden=True):
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    return output_dir.uri()


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed on success, so failed or duplicate tasks are safe."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, _, file_name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_bytes(uri: str) -> bytes:
    with open_input_file(uri) as stream:
        return stream.read()


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map a mounted file. Pages are loaded on demand and shared by all processes on the machine."""
    with pa.memory_map(_resolve_filesystem(path)[1]) as file:
        return file.read_buffer()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if not re.match(r"\w+:/", uri):
        return FileSystem.from_uri(os.path.abspath(uri))
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
